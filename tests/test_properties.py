"""Properties of the allocation rules on generated weekly tables.

The generated years have positive spend, impressions and index, the
condition under which redistribution and neutralising keep yearly spend.
"""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediaspend.operators.allocate import allocate_by_weight, neutralize

SCHEMA = "advertiser_id bigint, iso_year int, year_week int, cost decimal(18,2), impressions bigint, idx double"

weeks = st.lists(
    st.tuples(st.integers(1, 2), st.sampled_from([2019, 2020]), st.integers(1, 52),
              st.integers(1, 10_000_00), st.integers(1, 50_000), st.floats(1.0, 100.0)),
    min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1], t[2]))

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows, scale=1.0):
    from decimal import Decimal
    return spark.createDataFrame(
        [(a, y, y * 100 + w, Decimal(c) / 100, i, x * scale) for a, y, w, c, i, x in rows], SCHEMA)


def _yearly(df, col):
    return {(r[0], r[1]): r[2] for r in df.groupBy("advertiser_id", "iso_year").agg(F.sum(col)).collect()}


@SETTINGS
@given(rows=weeks)
def test_allocation_keeps_yearly_spend(spark, rows):
    df = allocate_by_weight(_df(spark, rows), "cost", "impressions", ["advertiser_id", "iso_year"])
    original = _yearly(df.withColumn("c", F.col("cost").cast("double")), "c")
    distributed = _yearly(df, "distributed")
    for k, v in original.items():
        assert math.isclose(distributed[k], v, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(rows=weeks, scale=st.floats(0.1, 10.0))
def test_neutralising_ignores_index_scale_and_keeps_spend(spark, rows, scale):
    def run(s):
        df = allocate_by_weight(_df(spark, rows, s), "cost", "impressions", ["advertiser_id", "iso_year"])
        out = neutralize(df, "distributed", "idx", "yearly_value", ["advertiser_id", "iso_year"])
        return {r["year_week"] * 10 + r["advertiser_id"]: r["trend_neutral"] for r in out.collect()}, out

    base, out = run(1.0)
    scaled, _ = run(scale)
    for k, v in base.items():
        assert math.isclose(scaled[k], v, rel_tol=1e-9, abs_tol=1e-6)
    spend = _yearly(out.withColumn("c", F.col("cost").cast("double")), "c")
    neutral = _yearly(out, "trend_neutral")
    for k, v in spend.items():
        assert math.isclose(neutral[k], v, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(rows=weeks)
def test_constant_index_changes_nothing(spark, rows):
    flat = [(a, y, w, c, i, 7.0) for a, y, w, c, i, _ in rows]
    df = allocate_by_weight(_df(spark, flat), "cost", "impressions", ["advertiser_id", "iso_year"])
    out = neutralize(df, "distributed", "idx", "yearly_value", ["advertiser_id", "iso_year"])
    for r in out.collect():
        assert math.isclose(r["trend_neutral"], r["distributed"], rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(rows=weeks)
def test_repartitioning_changes_nothing(spark, rows):
    df = _df(spark, rows)
    a = allocate_by_weight(df, "cost", "impressions", ["advertiser_id", "iso_year"])
    b = allocate_by_weight(df.repartition(7), "cost", "impressions", ["advertiser_id", "iso_year"])
    key = lambda r: (r["advertiser_id"], r["year_week"])
    left = sorted(a.collect(), key=key)
    right = sorted(b.collect(), key=key)
    assert [key(r) for r in left] == [key(r) for r in right]
    for x, y in zip(left, right):
        assert math.isclose(x["distributed"], y["distributed"], rel_tol=1e-12)
