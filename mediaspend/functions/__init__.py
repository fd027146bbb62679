"""Column helpers shared by every job: period keys, text parsing and sums."""

from mediaspend.functions.periods import (
    BLOCK_WEEK_SPINE,
    CATEGORY_SPINE,
    LEGACY_CATEGORY_SPINE,
    LEGACY_MODEL_SPINE,
    LEGACY_TREND_KEY_PATCHES,
    MODEL_SPINE,
    block_week_key,
    calendar_iso_week_key,
    iso_week,
    iso_week_key,
    iso_week_monday,
    iso_year,
    legacy_trend_week_key,
    month_key,
    parse_week_label,
    trend_week_key,
    week_label_is_valid,
)
from mediaspend.functions.sums import decimal_sum, lenient_sum, strict_sum
from mediaspend.functions.text import is_blank, point_decimal, strip_space

__all__ = [
    "BLOCK_WEEK_SPINE", "CATEGORY_SPINE", "LEGACY_CATEGORY_SPINE", "LEGACY_MODEL_SPINE",
    "LEGACY_TREND_KEY_PATCHES", "MODEL_SPINE", "block_week_key", "calendar_iso_week_key",
    "iso_week", "iso_week_key", "iso_week_monday", "iso_year", "legacy_trend_week_key", "month_key",
    "parse_week_label", "trend_week_key", "week_label_is_valid", "decimal_sum",
    "lenient_sum", "strict_sum", "is_blank", "point_decimal", "strip_space",
]
