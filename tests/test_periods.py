"""Week keys near New Year, in every calendar the jobs use."""

import datetime as dt

import pytest

from mediaspend.functions import (
    BLOCK_WEEK_SPINE,
    CATEGORY_SPINE,
    LEGACY_CATEGORY_SPINE,
    LEGACY_MODEL_SPINE,
    MODEL_SPINE,
    block_week_key,
    calendar_iso_week_key,
    iso_week_key,
    iso_year,
    legacy_trend_week_key,
    month_key,
    parse_week_label,
    trend_week_key,
)

# date, ISO key, calendar-year key, block key, trend key, legacy trend key
CASES = [
    ("2016-12-31", 201652, 201652, 201653, 201701, 201653),
    ("2017-01-01", 201652, 201752, 201701, 201701, 201801),
    ("2017-12-31", 201752, 201752, 201753, 201801, 201801),
    ("2018-12-31", 201901, 201801, 201853, 201902, 201902),
    ("2020-01-06", 202002, 202002, 202001, 202003, 202003),
    ("2020-12-27", 202052, 202052, 202052, 202053, 202053),
    ("2021-01-03", 202053, 202153, 202101, 202101, 202101),
    ("2022-01-02", 202152, 202252, 202201, 202201, 202253),
]


def test_week_keys(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(c[0]),) for c in CASES], "d date")
    got = df.select(iso_week_key("d"), calendar_iso_week_key("d"), block_week_key("d"),
                    trend_week_key("d"), legacy_trend_week_key("d")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in CASES]


def test_iso_year_matches_python(spark):
    days = [dt.date(2015, 12, 20) + dt.timedelta(days=i) for i in range(0, 2600, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(iso_year("d")).collect()]
    assert got == [d.isocalendar()[0] for d in days]


def test_month_key(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),)], "d date")
    assert df.select(month_key("d")).first()[0] == 202002


@pytest.mark.parametrize("label, expected", [
    ("052020", (2020, 202005)), ("532019", (2019, 201953)), ("012016", (2016, 201601)),
    ("002020", (None, None)), ("542020", (None, None)), ("2020-05", (None, None)),
    ("5 2020", (None, None)), ("", (None, None)), (None, (None, None)),
    ("0520201", (None, None)), ("052020\n", (None, None)), ("00202l", (None, None)),
])
def test_week_labels(spark, label, expected):
    df = spark.createDataFrame([(label,)], "label string")
    year, key = parse_week_label("label")
    assert tuple(df.select(year, key).first()) == expected


def test_spine_sizes():
    assert len(MODEL_SPINE) == 200 and MODEL_SPINE[0] == 201801 and MODEL_SPINE[-1] == 202143
    assert len(LEGACY_MODEL_SPINE) == 202
    assert len(CATEGORY_SPINE) == 313 and 202053 in CATEGORY_SPINE and 201953 not in CATEGORY_SPINE
    assert len(LEGACY_CATEGORY_SPINE) == 317 and 201653 not in LEGACY_CATEGORY_SPINE
    assert len(BLOCK_WEEK_SPINE) == 318

