"""Text-to-value Columns for hand-typed feed values.

Feeds carry numbers as text: search interest ("<1" for a trace), rating
points padded with spaces or written with a decimal comma, "n/a" and empty
cells.  These helpers read such text with the built-in regex and cast
functions, so a bad value becomes NULL instead of failing the job under
ANSI mode, and NaN or Infinity spellings never become numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written with a point: "12", "12.5", "-3", ".5".
POINT_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optionally signed whole number.
INTEGER = r"\A[+-]?[0-9]+\z"
# A decimal number written with a comma: "12", "12,5", "-3".
COMMA_DECIMAL = r"\A[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)\z"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space at both ends (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(c), r"\A\s+|\s+\z", "")


def point_decimal(c, trim: bool = True) -> Column:
    """Text read as a decimal number with a point, else NULL, as double."""
    c = strip_space(c) if trim else as_col(c)
    return F.when(c.rlike(POINT_DECIMAL), c.try_cast("double"))


def is_blank(c) -> Column:
    return as_col(c).isNull() | (strip_space(c) == "")
