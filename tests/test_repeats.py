"""Repeated rows and their totals against counting in Python.

The rows are made up for the test.  (NULL, 1) and (1, NULL) are different rows
and must not count as repeats of each other.
"""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediaspend.operators.repeats import repeated_rows, repeats_by

SCHEMA = "file string, a bigint, b bigint, cost decimal(18,2)"
ROWS = [
    ("f1", None, 1, Decimal("1.00")), ("f1", 1, None, Decimal("1.00")),
    ("f1", 2, 2, Decimal("2.50")), ("f1", 2, 2, Decimal("2.50")), ("f1", 2, 2, Decimal("2.50")),
    ("f1", 3, 3, None), ("f1", 3, 3, None),
    ("f2", None, None, None), ("f2", None, None, None),
    ("f2", 4, 4, Decimal("4.00")),
    ("f3", 5, 5, Decimal("5.00")),
] + [("f4", 9, 9, Decimal("0.01"))] * 500


def test_repeated_rows_with_nulls(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    got = sorted((tuple(r) for r in repeated_rows(df).collect()), key=repr)
    brute = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1).collect())
    assert got == sorted((tuple(r) for r in brute), key=repr)
    assert ("f1", None, 1, Decimal("1.00"), 2) not in got


def test_repeats_per_file(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = {r["file"]: (r["rows"], r["distinct_rows"], r["extra_cost"])
           for r in repeats_by(df, ["file"], "cost", "extra_cost").collect()}
    assert got == {"f1": (7, 4, Decimal("5.00")), "f2": (3, 2, Decimal("0.00")),
                   "f4": (500, 1, Decimal("4.99"))}


small = st.sampled_from([None, 0, 1])
rows = st.lists(st.tuples(st.sampled_from(["f1", "f2"]), small, small,
                          st.sampled_from([None, Decimal("1.00"), Decimal("2.50")])),
                min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows)
def test_repeated_rows_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in repeated_rows(df).collect()), key=repr)
    counts = {}
    for r in rows:
        counts[r] = counts.get(r, 0) + 1
    expected = sorted((r + (n,) for r, n in counts.items() if n > 1), key=repr)
    assert got == expected


def test_one_scan_and_one_shuffle_of_whole_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    plan = repeats_by(df, ["file"], "cost", "extra_cost")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan") == 1 and "Join" not in plan


def test_rows_are_dealt_out_before_they_are_grouped(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for grouped in (repeats_by(df, ["file"], "cost", "extra_cost"), repeated_rows(df)):
        plan = grouped._jdf.queryExecution().sparkPlan().toString()
        assert "Aggregate" not in plan.split("Exchange")[-1]
