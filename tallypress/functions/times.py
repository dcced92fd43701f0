"""Arithmetic on ``TIMESTAMP_NTZ`` values that represent UTC.

``unix_timestamp``, ``timestampdiff``, ``date_trunc`` and ``date_format`` convert these values via
the session time zone, causing offset or DST errors. These expressions are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR = 60, 3600
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(timestamp: Column | str) -> Column:
    elapsed = (F.col(timestamp) if isinstance(timestamp, str) else timestamp) - F.expr(
        _EPOCH
    )
    return F.call_function("div", elapsed, F.expr(_MICROSECOND))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return floor_div(epoch_micros(timestamp), MICROS_PER_SECOND)


def from_epoch_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def from_epoch_seconds(seconds: Column) -> Column:
    return F.expr(_EPOCH) + seconds.cast("interval second")


def floor_time(timestamp: Column | str, seconds: int = 1) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``seconds``."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - F.pmod(micros, seconds * MICROS_PER_SECOND))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))
