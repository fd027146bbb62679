"""Adding a batch of totals to stored totals, against re-summing everything.

The totals are made up for the test and include NULL keys, keys only in
the store, keys only in the batch and keys in both.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from mediaspend.streaming.store import add_totals

SCHEMA = "advertiser_id bigint, week int, cost decimal(28,2), rows bigint"


def test_added_totals_equal_a_full_regroup(spark):
    old = spark.createDataFrame([
        (1, 201801, Decimal("1.00"), 1), (1, 201802, Decimal("2.00"), 2),
        (None, 201801, Decimal("3.00"), 3), (2, None, None, 4), (3, 201805, Decimal("5.00"), 5),
    ], SCHEMA)
    added = spark.createDataFrame([
        (1, 201802, Decimal("0.50"), 1), (None, 201801, Decimal("1.00"), 1),
        (2, None, Decimal("7.00"), 2), (4, 201801, Decimal("9.00"), 9),
    ], SCHEMA)
    keys = ["advertiser_id", "week"]
    brute = (old.unionByName(added).groupBy(*keys)
             .agg(F.sum("cost").cast("decimal(28,2)").alias("cost"), F.sum("rows").alias("rows")))
    expected = sorted((tuple(r) for r in brute.collect()), key=repr)
    assert len(expected) == 6
    for limit in (0, 1000):  # joined by key beyond the limit, broadcast under it
        got = sorted((tuple(r) for r in add_totals(old, added, keys, limit).collect()), key=repr)
        assert got == expected
    assert add_totals(None, added, keys) is added


def test_small_batches_are_broadcast(spark, capsys):
    old = spark.range(0, 1000).selectExpr("id AS advertiser_id", "CAST(id % 7 AS INT) AS week",
                                          "CAST(id AS DECIMAL(28,2)) AS cost", "id AS rows")
    added = old.limit(3)
    add_totals(old, added, ["advertiser_id", "week"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
