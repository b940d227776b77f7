"""Column-level helpers used throughout the library."""

from civiq.functions.columns import (
    INSTANT_PATTERN,
    NA_TOKENS,
    UNICODE_SPACE_CLASS,
    coords_latitude_text,
    coords_longitude_text,
    day_start_utc,
    duration_days,
    duration_hours,
    format_day,
    instant_to_micros,
    is_missing,
    is_na_token,
    local_day,
    norm_key,
    null_if_na,
    parse_decimal,
    parse_instant,
    parse_labels,
    parse_whole_number,
    strip_unicode,
)

__all__ = [
    "INSTANT_PATTERN",
    "NA_TOKENS",
    "UNICODE_SPACE_CLASS",
    "coords_latitude_text",
    "coords_longitude_text",
    "day_start_utc",
    "duration_days",
    "duration_hours",
    "format_day",
    "instant_to_micros",
    "is_missing",
    "is_na_token",
    "local_day",
    "norm_key",
    "null_if_na",
    "parse_decimal",
    "parse_instant",
    "parse_labels",
    "parse_whole_number",
    "strip_unicode",
]
