"""Sums with explicit missing-value rules.

Spark's ``sum`` skips NULL but returns NULL when every input is NULL, which
is neither rule the spend tables use:

* a *lenient* sum skips missing values and gives 0 when all are missing;
* a *strict* sum is missing as soon as one input is missing.

Both work as grouped aggregates and, with ``over(window)``, as window
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from mediaspend.functions.text import as_col


def lenient_sum(c, dtype: str | None = None, over: WindowSpec | None = None) -> Column:
    """Σc skipping NULL, 0 when nothing is left; ``dtype`` fixes the result type."""
    s = F.sum(as_col(c))
    if over is not None:
        s = s.over(over)
    zero = F.lit(0)
    out = F.coalesce(s, zero if dtype is None else zero.cast(dtype))
    return out if dtype is None else out.cast(dtype)


def strict_sum(c, over: WindowSpec | None = None) -> Column:
    """Σc, or NULL when any input is NULL."""
    c = as_col(c)
    total, filled, rows = F.sum(c), F.count(c), F.count(F.lit(1))
    if over is not None:
        total, filled, rows = total.over(over), filled.over(over), rows.over(over)
    return F.when(filled == rows, total)


def decimal_sum(c, precision: int = 28, scale: int = 2) -> Column:
    """Lenient sum of a money column as ``decimal(precision, scale)``."""
    return lenient_sum(c, f"decimal({precision},{scale})")
