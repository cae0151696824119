"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from fieldbook.functions.expressions import (
    DATE_TEXT,
    STRICT_EMAIL_PATTERN,
    TIMESTAMP_TEXT,
    TIMESTAMP_TEXT_ISO,
    band,
    contains_at_sign,
    elapsed_seconds,
    first_day_of_month,
    first_instant_of_month,
    guarded_ratio,
    negative_to_zero,
    parse_date,
    parse_int_lenient,
    parse_timestamp,
    positive_or_zero,
    strict_email,
    trim_spaces,
    utc_day,
)

__all__ = [
    "DATE_TEXT",
    "STRICT_EMAIL_PATTERN",
    "TIMESTAMP_TEXT",
    "TIMESTAMP_TEXT_ISO",
    "band",
    "contains_at_sign",
    "elapsed_seconds",
    "first_day_of_month",
    "first_instant_of_month",
    "guarded_ratio",
    "negative_to_zero",
    "parse_date",
    "parse_int_lenient",
    "parse_timestamp",
    "positive_or_zero",
    "strict_email",
    "trim_spaces",
    "utc_day",
]
