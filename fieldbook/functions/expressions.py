"""Column expressions: lenient parsing, elapsed time with explicit NULL policies, guarded
ratios, ordered bands, calendar buckets and email rules.

Everything here is a Catalyst expression, so it stays inside whole-stage code generation and
is evaluated on the executors. Lenient parsers use the ``try_*`` family, which gives NULL
on bad input whether or not ANSI mode is on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text layouts of the raw tables.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_TEXT_ISO = "yyyy-MM-dd'T'HH:mm:ss"
DATE_TEXT = "yyyy-MM-dd"

# A strict email: one or more characters, '@', one or more characters, a dot, one or more
# characters. Any character counts, line breaks included, hence the DOTALL flag (?s).
STRICT_EMAIL_PATTERN = r"(?s)^.+@.+\..+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing


def _checked(raw: Column, parsed: Column, what: str, strict: bool) -> Column:
    """With ``strict``, fail the job on text that is present but does not parse."""
    if not strict:
        return parsed
    message = F.concat(F.lit(f"unparsable {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_timestamp(c: ColumnOrName, *formats: str, strict: bool = False) -> Column:
    """Text to timestamp (session time zone), trying each layout in turn; NULL if none fits
    (or, with ``strict``, a job failure naming the text)."""
    layouts = formats or (TIMESTAMP_TEXT,)
    parsed = [F.try_to_timestamp(_col(c), F.lit(layout)) for layout in layouts]
    value = parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
    return _checked(_col(c), value, "timestamp", strict)


def parse_date(c: ColumnOrName, layout: str = DATE_TEXT, strict: bool = False) -> Column:
    """Text to date in one layout; impossible dates and other text give NULL (or, with
    ``strict``, a job failure)."""
    return _checked(_col(c), F.try_to_date(_col(c), layout), "date", strict)


def parse_int_lenient(c: ColumnOrName, strict: bool = False) -> Column:
    """Text to int: surrounding spaces ignored, decimals cut toward zero, bad text NULL (or,
    with ``strict``, a job failure).

    Only plain decimal text counts, without exponents or type letters. Goes through double so
    that '131.5' gives 131 rather than NULL.
    """
    text = F.trim(_col(c))
    plain = F.when(text.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)\z"), text)
    return _checked(_col(c), plain.try_cast("double").try_cast("int"), "integer", strict)


# ---------------------------------------------------------------- durations and ratios


def elapsed_seconds(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Seconds from ``start`` to ``end``; each end is cut to whole seconds first."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def negative_to_zero(x: Column) -> Column:
    """Clamp negatives to 0.0 and keep NULL as NULL."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double"))


def positive_or_zero(x: Column) -> Column:
    """Keep positive values, else 0.0; NULL also becomes 0.0."""
    return F.when(x > 0, x.cast("double")).otherwise(F.lit(0.0))


def guarded_ratio(numerator: Column, denominator: Column, when_invalid: float | None) -> Column:
    """numerator / denominator.

    With ``when_invalid`` None the result is NULL for a zero or NULL divisor (``try_divide``).
    Otherwise a NULL or non-positive divisor gives ``when_invalid``, and a NULL numerator
    over a valid divisor stays NULL.
    """
    if when_invalid is None:
        return F.try_divide(numerator, denominator)
    return F.when(denominator.isNull() | (denominator <= 0), F.lit(float(when_invalid))).otherwise(
        numerator / denominator
    )


def band(value: Column, thresholds: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label ``value`` by the first threshold it reaches (``>=``); NULL falls to ``otherwise``."""
    expr = None
    for bound, label in thresholds:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


# ---------------------------------------------------------------- calendar


def utc_day(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC in every job)."""
    return F.to_date(_col(ts))


def first_day_of_month(c: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def first_instant_of_month(c: ColumnOrName) -> Column:
    """First instant (00:00:00) of the month, as a timestamp."""
    return F.date_trunc("month", _col(c).cast("timestamp"))


# ---------------------------------------------------------------- text


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(_col(c))


def strict_email(c: ColumnOrName) -> Column:
    """True when the value is non-empty and matches ``STRICT_EMAIL_PATTERN``."""
    v = _col(c)
    return v.isNotNull() & (v != "") & v.rlike(STRICT_EMAIL_PATTERN)


def contains_at_sign(c: ColumnOrName) -> Column:
    """True when the value is non-empty and contains '@' anywhere."""
    v = _col(c)
    return v.isNotNull() & (v != "") & v.contains("@")
