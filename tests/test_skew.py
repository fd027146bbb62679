"""Results do not depend on the join strategy, also with one hot key.

The delivery rows are made up for the test: one product carries a third of
all rows.  With broadcasts disabled the lookup and header joins become
sort-merge joins (the plan used if a lookup outgrows the broadcast limit);
the weekly totals and the parsed export lines must equal those of the
default (broadcast) plans.
"""

import datetime as dt
from decimal import Decimal


from mediaspend.operators.allocate import weekly_totals
from mediaspend.operators.classify import classify, with_iso_week
from mediaspend.sources.export_lines import parse_lines, parsed_rows

FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


def _with_conf(spark, conf, fn):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return fn()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _delivery(spark):
    products = ["HOT"] * 4 + ["A", "B", "C", "D", "E", "F", "G", "UNKNOWN"]
    rows = [(i % 5, dt.date(2020, 1, 1) + dt.timedelta(days=i % 400), products[i % len(products)],
             Decimal(i % 997) / 100, i % 50) for i in range(6000)]
    return spark.createDataFrame(
        rows, "advertiser_id bigint, report_date date, product string, cost decimal(18,2), impressions bigint")


def _lookup(spark):
    pairs = [("HOT", "Search"), ("A", "Search"), ("B", "WebTV"), ("C", "WebTV"), ("C", "WebTV"),
             ("D", "Display"), ("E", "Display"), ("F", "Search"), ("G", "Search"), ("G", "WebTV")]
    return spark.createDataFrame(pairs, "product string, media_type string")


def _totals(spark):
    rows = with_iso_week(classify(_delivery(spark).repartition(8), _lookup(spark)))
    return weekly_totals(rows, ["advertiser_id", "media_type", "year_week", "iso_year"])


def test_weekly_totals_equal_under_sort_merge(spark, capsys):
    default = sorted(_totals(spark).collect())

    def forced():
        df = _totals(spark)
        rows = sorted(df.collect())
        df.explain()
        return rows

    assert _with_conf(spark, FORCED, forced) == default
    assert "SortMergeJoin" in capsys.readouterr().out


def test_export_lines_equal_under_sort_merge(spark):
    body = [("hot.csv", 1, "ReportDate,Product,Cost,Impressions")]
    body += [("hot.csv", i, f"2020-01-{1 + i % 28:02d},P{i % 3},{i}.50,{i}") for i in range(2, 3000)]
    body += [("small.csv", 1, "Account;ReportDate;Product;Cost;Impressions"),
             ("small.csv", 2, "7;2020/02/03;X;1,25;4"), ("small.csv", 3, "bad line")]
    lines = spark.createDataFrame(body, "file_name string, line_no int, line string").repartition(6)
    default = sorted(parsed_rows(parse_lines(lines)).collect())
    forced = _with_conf(spark, FORCED, lambda: sorted(parsed_rows(parse_lines(lines)).collect()))
    assert forced == default
    assert len(default) == 2999
