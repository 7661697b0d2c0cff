"""Column expressions that turn raw CRM text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of an ISO calendar date: 4, 2 and 2 ASCII digits. \A and \z anchor the
# whole text; a plain $ would also accept a trailing newline.
ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Exact layout of a point in time: an ISO date, one space and hh:mm:ss on a 24-hour clock.
ISO_TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Plain decimal text: optional sign, ASCII digits, at most one decimal point and at
# least one digit. Exponents, separators, currency signs and NaN do not match.
DECIMAL_SHAPE = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col(c))


def parse_iso_date(c: str | Column) -> Column:
    """Trimmed text as a date when it is exactly yyyy-MM-dd and a real calendar day."""
    t = trim_spaces(c)
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_utc_timestamp(c: str | Column) -> Column:
    """Trimmed text as an instant when it is exactly yyyy-MM-dd HH:mm:ss and a real time.

    The text is UTC whatever the session's time zone, so the instant is built from whole seconds.
    """
    t = trim_spaces(c)
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hours, minutes, seconds = (F.substring(t, at, 2).cast("int") for at in (12, 15, 18))
    return F.when(t.rlike(ISO_TIMESTAMP_SHAPE), F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + hours * 3600 + minutes * 60 + seconds))


def is_blank(c: str | Column) -> Column:
    """True for an empty or all-space text; NULL stays NULL."""
    return trim_spaces(c) == F.lit("")


def parse_amount(c: str | Column) -> Column:
    """Decimal text rounded half away from zero to 2 places; NULL when malformed or
    when the rounded value does not fit DECIMAL(12,2) (absolute value 10^10 or more)."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("decimal(12,2)"))


def id_digits(c: str | Column) -> Column:
    """All ASCII digits of the text, in order; '' when it has none, NULL for NULL."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def significant_digits(tx_id: str | Column) -> Column:
    """The id's digits without leading zeros: '' for zero or no digits, NULL for NULL."""
    return F.ltrim(id_digits(tx_id), F.lit("0"))


def id_number_order(tx_id: str | Column) -> list[Column]:
    """Sort keys that order ids by the whole number formed by their digits.

    The number may have any size, so it is compared by the count of its significant
    digits first, then by value: as a bigint when it has at most 18 digits (the usual
    case, a cheap fixed-width comparison) and as digit text beyond that. Ids without
    digits, and NULL ids, come after all others. Combined with a final tie-break on
    the id itself the order is total.
    """
    digits = id_digits(tx_id)
    significant = significant_digits(tx_id)
    width = F.coalesce(F.length(significant), F.lit(0))
    no_number = F.when(F.length(digits) > 0, F.lit(0)).otherwise(F.lit(1))
    return [
        no_number,
        width,
        F.when(width <= 18, F.concat(F.lit("0"), F.coalesce(significant, F.lit(""))).cast("bigint")),
        F.when(width > 18, significant),
    ]


def id_number_exceeds_bigint(tx_id: str | Column) -> Column:
    """True when the digits of the id form a number above 9223372036854775807."""
    significant = significant_digits(trim_spaces(tx_id))
    n = F.length(significant)
    return (n > 19) | ((n == 19) & (significant > F.lit("9223372036854775807")))
