"""Released years add up to their original spend; years that cannot are held back with a reason."""

import datetime as dt
from decimal import Decimal

import pytest

from mediaspend.plans.release import model_input_release


def test_only_whole_years_are_released(spark, tmp_path):
    """Made-up deliveries: one whole year, one without impressions, one outside the interest series."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    day = dt.date(2018, 1, 1)
    rows = [(1, day + dt.timedelta(7 * w), "s", Decimal(10 + w), 100 + 7 * w) for w in range(50)]
    rows += [(1, dt.date(2019, 3, 4), "v", Decimal(9), 0), (1, dt.date(2020, 3, 2), "s", Decimal(5), 10)]
    write("ad_delivery", rows, "advertiser_id long, report_date date, product string, cost decimal(18,2), impressions long")
    write("product_media", [("s", "Search"), ("v", "WebTV")], "product string, media_type string")
    interest = [(1, "brand", "SE", day + dt.timedelta(7 * w - 8), str(20 + w), dt.datetime(2021, 1, 1))
                for w in range(56) if w % 10]
    interest.append((1, "brand", "SE", day - dt.timedelta(8), "20", dt.datetime(2021, 1, 1)))
    write("search_trend", interest, "advertiser_id long, search_term string, geo string, week_start date, interest string, "
                                    "retrieved_at timestamp")
    out = model_input_release(spark, str(tmp_path), str(tmp_path / "out")).toPandas()
    assert sorted(set(out["year_week"] // 100)) == [2018, 2021]
    year = out[out["year_week"] < 201900]
    assert len(year) == 52 and year["search_original"].sum() == sum(10 + w for w in range(50))
    for column in ("search_distributed", "search_trend_neutral"):
        assert year[column].sum() == pytest.approx(year["search_original"].sum())
    held = {r["iso_year"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "held_back")).collect()}
    assert held == {2019: "video spend without impressions", 2020: "Search spend without usable interest"}
