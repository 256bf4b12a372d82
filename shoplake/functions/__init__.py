"""Scalar column functions shared by every job.

All of them are compositions of Spark's built-in expressions, so they stay
inside whole-stage code generation and never call back into Python. Time
arithmetic is done on epoch numbers, which keeps results independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600
MS_PER_DAY = MS_PER_SECOND * SECONDS_PER_DAY

# Text that reads as an integer: optional sign, digits, optional fraction.
LENIENT_INT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
# Text that is only a fraction, such as '.5' or '-.', which reads as 0.
FRACTION_ONLY_PATTERN = r"^\s*[+-]?\.\d*\s*$"
# A strict CSV integer: optional sign and digits, nothing else.
STRICT_INT_PATTERN = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ms: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond value, dropping milliseconds toward zero."""
    return F.call_function("div", _col(ms), F.lit(MS_PER_SECOND))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Instant ``ms / 1000`` seconds after the epoch, milliseconds truncated toward zero."""
    return F.timestamp_seconds(epoch_seconds(ms))


def epoch_seconds_to_date(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-second value (floor division by a day)."""
    s = _col(seconds)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of the instant ``ms / 1000`` seconds (milliseconds truncated)."""
    return epoch_seconds_to_date(epoch_seconds(ms))


def epoch_ms_to_hour(ms: Column | str) -> Column:
    """Start of the UTC clock hour holding the instant ``ms / 1000`` seconds."""
    s = epoch_seconds(ms)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(date)).cast("date")


def lenient_int(text: Column | str) -> Column:
    """Read text as a 32-bit integer the way a non-ANSI cast does.

    Surrounding white space is ignored, ``[sign]digits[.digits]`` gives the
    integer part, ``[sign].digits`` gives 0, and anything else, including an
    out-of-range number, gives NULL.
    """
    c = _col(text)
    return F.when(c.rlike(FRACTION_ONLY_PATTERN), F.lit(0)).otherwise(
        F.regexp_extract(c, LENIENT_INT_PATTERN, 1).try_cast("int")
    )


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """Read text as an integer only when it is an optional sign and digits in range."""
    c = _col(text)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast(type_name))


def narrow_count(count: Column | str) -> Column:
    """Narrow a 64-bit count to a 32-bit integer, failing instead of wrapping."""
    c = _col(count)
    return F.when(
        c > F.lit(2_147_483_647), F.raise_error(F.lit("count exceeds the 32-bit range of the fact table"))
    ).otherwise(c.cast("int"))
