"""Strict, non-throwing parsers for text fields.

All parsers return null instead of failing the job, so cleansing steps can
route bad rows to a quarantine.  They are pure Spark expressions and do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: $ would also match before a final line break.
# yyyy-MM-dd HH:mm:ss with two-digit fields and nothing around it.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number with at most a leading minus sign.
WHOLE_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding ASCII spaces only (tabs and other characters stay)."""
    return F.trim(_col(c))


def utc_datetime_millis(c: Column | str) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` UTC time, else null.

    The text must be exactly that layout and a real calendar time, so
    30 February, hour 24, unpadded fields, a ``T`` separator or a trailing
    zone all give null.
    """
    c = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
    )
    return F.when(c.rlike(DATETIME_PATTERN), F.unix_millis(ts))


def decimal_double(c: Column | str) -> Column:
    """Double of a decimal number (NaN accepted) after trimming spaces, else null."""
    s = strip_spaces(c)
    return (
        F.when(F.lower(s) == F.lit("nan"), F.lit(float("nan")))
        .when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    )


def whole_long(c: Column | str) -> Column:
    """64-bit integer of a whole number written without sign other than '-', else null."""
    s = strip_spaces(c)
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("bigint"))
