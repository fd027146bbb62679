"""Period keys as integer ``year * 100 + period`` Columns.

Four week calendars meet in advertising data and they disagree near New
Year, so each has its own helper:

* ISO weeks (Monday start, week 1 holds the first Thursday), keyed by the
  ISO year: :func:`iso_week_key`.
* Calendar year joined to the ISO week, as older spend sheets key delivery
  rows: :func:`calendar_iso_week_key`.
* 7-day blocks counted from 1 January, as campaign sheets key their days:
  :func:`block_week_key`.
* ``WWYYYY`` text labels of planning workbooks: :func:`parse_week_label`.

All keys are built by arithmetic on built-in date functions, so they stay in
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediaspend.functions.text import as_col

# Hand corrections that the legacy trend keying applies after "ISO week + 1":
# keys of Sundays before week 1 of 2018-2021 and the one after week 53 of 2020.
LEGACY_TREND_KEY_PATCHES = {201753: 201801, 201853: 201901, 201953: 202001, 202154: 202101}


def monday_index(d) -> Column:
    """Day of the week counted from Monday = 0 to Sunday = 6."""
    return (F.dayofweek(as_col(d)) + 5) % 7


def iso_year(d) -> Column:
    """ISO year: the calendar year of the Thursday of the date's ISO week."""
    d = as_col(d)
    return F.year(F.date_add(d, 3 - monday_index(d)))


def iso_week(d) -> Column:
    return F.weekofyear(as_col(d))


def iso_week_key(d) -> Column:
    """ISO year * 100 + ISO week, e.g. 2018-12-31 -> 201901."""
    d = as_col(d)
    return (iso_year(d) * 100 + iso_week(d)).cast("int")


def iso_week_monday(key) -> Column:
    """The Monday of an ISO week key: 201901 -> 2018-12-31."""
    key = as_col(key)
    fourth = F.make_date(F.floor(key / 100).cast("int"), F.lit(1), F.lit(4))
    return F.date_add(fourth, (key % 100 - 1) * 7 - monday_index(fourth))


def calendar_iso_week_key(d) -> Column:
    """Calendar year * 100 + ISO week: 2018-12-31 -> 201801, 2021-01-01 -> 202153."""
    d = as_col(d)
    return (F.year(d) * 100 + iso_week(d)).cast("int")


def trend_week_key(week_start) -> Column:
    """Spend week a search-interest row measures: ISO key of week_start + 7 days."""
    return iso_week_key(F.date_add(as_col(week_start), 7))


def legacy_trend_week_key(week_start, patches: dict[int, int] | None = None) -> Column:
    """Trend key as the legacy sheets build it: ISO week + 1 without roll-over.

    The year is the calendar year, plus one for a December date already in
    ISO week 1; then the hand patches are applied.  Outside 2017-2021 the
    result is known to be wrong (2022-01-02 gives 202253); it exists for
    parity checks only.
    """
    d = as_col(week_start)
    week = iso_week(d)
    year = F.year(d) + F.when((F.month(d) == 12) & (week == 1), 1).otherwise(0)
    key = (year * 100 + week + 1).cast("int")
    patches = LEGACY_TREND_KEY_PATCHES if patches is None else patches
    out = None
    for old, new in patches.items():
        out = (F.when(key == old, F.lit(new)) if out is None
               else out.when(key == old, F.lit(new)))
    return key if out is None else out.otherwise(key).cast("int")


def block_week_key(d) -> Column:
    """Calendar year * 100 + 7-day block from 1 January (30-31 Dec are week 53)."""
    d = as_col(d)
    return (F.year(d) * 100 + F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int")


def month_key(d) -> Column:
    d = as_col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def week_label_is_valid(label) -> Column:
    """True for exactly six ASCII digits ``WWYYYY`` with WW in 01-53."""
    label = as_col(label)
    return (label.rlike(r"\A[0-9]{6}\z")
            & F.substring(label, 1, 2).try_cast("int").between(1, 53))


def parse_week_label(label) -> tuple[Column, Column]:
    """(year, year_week) of a ``WWYYYY`` label; both null when it is not valid."""
    label = as_col(label)
    ok = F.coalesce(week_label_is_valid(label), F.lit(False))
    year = F.when(ok, F.substring(label, 3, 4).try_cast("int"))
    week = F.when(ok, F.substring(label, 1, 2).try_cast("int"))
    return year, (year * 100 + week).cast("int")


# ---------------------------------------------------------------- spines --

def iso_week_keys(first_key: int, last_key: int) -> list[int]:
    """Every ISO week key from ``first_key`` to ``last_key`` inclusive."""
    start = dt.date.fromisocalendar(first_key // 100, first_key % 100, 1)
    end = dt.date.fromisocalendar(last_key // 100, last_key % 100, 1)
    keys = []
    day = start
    while day <= end:
        y, w, _ = day.isocalendar()
        keys.append(y * 100 + w)
        day += dt.timedelta(days=7)
    return keys


def iso_year_keys(first_year: int, last_year: int) -> list[int]:
    """Every ISO week key of ISO years ``first_year`` to ``last_year``."""
    last_week = dt.date(last_year, 12, 28).isocalendar()[1]
    return iso_week_keys(first_year * 100 + 1, last_year * 100 + last_week)


def block_week_keys(first_year: int, last_year: int) -> list[int]:
    """Every 7-day-block key of the calendar years: weeks 1-53 of each year."""
    return [y * 100 + w for y in range(first_year, last_year + 1) for w in range(1, 54)]


def key_ranges(*ranges: tuple[int, int]) -> list[int]:
    """Integer key ranges, inclusive, as legacy sheets list their spines."""
    return [k for lo, hi in ranges for k in range(lo, hi + 1)]


# Spines of the modelling period, as week keys.
MODEL_SPINE = iso_week_keys(201801, 202143)                 # 200 ISO weeks
LEGACY_MODEL_SPINE = key_ranges((201801, 201853), (201901, 201953),
                                (202001, 202053), (202101, 202143))   # 202 keys
CATEGORY_SPINE = iso_year_keys(2016, 2021)                  # 313 ISO weeks
LEGACY_CATEGORY_SPINE = key_ranges((201601, 201652), (201701, 201753), (201801, 201853),
                                   (201901, 201953), (202001, 202053), (202101, 202153))
BLOCK_WEEK_SPINE = block_week_keys(2016, 2021)              # 318 block weeks
