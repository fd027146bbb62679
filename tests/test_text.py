"""Hand-typed numbers: interest, rating points."""

import pytest

from mediaspend.functions import point_decimal


@pytest.mark.parametrize("text, value", [
    ("12", 12.0), (" 12.5 ", 12.5), ("\t7\n", 7.0), ("-3", -3.0), (".5", 0.5), ("12.", 12.0),
    ("<1", None), ("", None), ("   ", None), (None, None), ("n/a", None), ("12,5", None),
    ("NaN", None), ("Infinity", None), ("1e3", None), ("1 000", None),
])
def test_point_decimal(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(point_decimal("t")).first()[0] == value
