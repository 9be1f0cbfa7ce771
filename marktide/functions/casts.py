"""Casts from raw text that give NULL instead of failing.

Spark's own ``try_cast`` is more lenient than the feed's documented formats
(it reads hexadecimal floats, ``inf``, one-digit hours and bare times), so each
cast is guarded by a regular expression of the accepted shape. Both the guard
and the cast run inside the JVM, within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, surrounding white space allowed.
LONG_SHAPE = r"^\s*[+-]?[0-9]+\s*\z"

# Decimal or exponent notation with an optional trailing d or f, or NaN and
# Infinity in any case; optional sign; surrounding white space allowed.
DOUBLE_SHAPE = r"(?i)^\s*[+-]?(nan|infinity|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?)\s*\z"

# YYYY, YYYY-MM or YYYY-MM-DD (one-digit month and day allowed), optionally a
# space or T and HH:MM, HH:MM:SS or HH:MM:SS.fraction, then an optional zone
# Z or +HH:MM / -HH:MM; surrounding white space allowed.
TIMESTAMP_SHAPE = (
    r"^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?\s*\z"
)

# Patterns end in \z (end of input): Java's $ also matches before a final
# line break, which would let "12\n" pass as a number.

# ISO calendar date, one-digit month or day accepted.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Eight-digit yyyyMMdd date.
COMPACT_DATE_SHAPE = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Text to bigint; decimals, exponents, separators and overflow give NULL."""
    c = _col(c)
    return F.when(c.rlike(LONG_SHAPE), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Text to double; NaN and Infinity are numbers, anything else off-shape is NULL."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_SHAPE), c.try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """Text to timestamp; a zone converts to UTC, no zone is read in the session zone (UTC)."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp"))


def parse_bar_date(c: Column | str) -> Column:
    """ISO bar date such as 2024-01-05 or 2024-1-5; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def parse_compact_date(c: Column | str) -> Column:
    """yyyyMMdd date such as 20240105; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(COMPACT_DATE_SHAPE), F.try_to_date(c, "yyyyMMdd"))
