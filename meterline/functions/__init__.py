"""Column expressions used across the pipeline; each returns a native ``Column``."""

from meterline.functions.expressions import (
    NULL_KEY_TOKEN,
    VENDOR_NAMES,
    day_bucket,
    duration_minutes,
    exact_sum,
    fill_default,
    is_weekend,
    mean_of,
    month_bucket,
    month_start,
    parse_day,
    percent_of,
    surrogate_key,
    to_int,
    to_money,
    vendor_name,
    week_start,
    whole_seconds_between,
)

__all__ = [
    "NULL_KEY_TOKEN", "VENDOR_NAMES", "day_bucket", "duration_minutes", "exact_sum",
    "fill_default", "is_weekend", "mean_of", "month_bucket", "month_start", "parse_day",
    "percent_of", "surrogate_key", "to_int", "to_money", "vendor_name", "week_start",
    "whole_seconds_between",
]
