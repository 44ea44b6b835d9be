"""Timestamp arithmetic in UTC. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.numeric import Operand, as_column
from driftline.settings import DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_to_multiple(number: Operand, step: Operand) -> Column:
    """Round the integer ``number`` down to the nearest multiple of ``step``."""
    number = as_column(number)
    return number - F.pmod(number, as_column(step))


def floor_micros(ts: Operand, interval_micros: Operand) -> Column:
    """Floor ``ts`` to a multiple of ``interval_micros`` and return it as microseconds since the Unix epoch."""
    return floor_to_multiple(F.unix_micros(ts), interval_micros)


def floor_time(ts: Operand, interval_micros: Operand) -> Column:
    """Floor ``ts`` to a multiple of ``interval_micros`` and return it as a timestamp."""
    return F.timestamp_micros(floor_micros(ts, interval_micros))


def shift_time(ts: Operand, offset_micros: Operand) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + as_column(offset_micros))


def micros_between(start: Operand, end: Operand) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(ts: Operand) -> Column:
    return F.date_from_unix_date((floor_micros(ts, DAY) / DAY).cast("int"))


def from_utc_clock(clock_time: Operand) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a timestamp."""
    return F.timestamp_seconds(
        (as_column(clock_time) - F.expr(_EPOCH)).cast("decimal(18, 6)")
    )


def to_utc_clock(ts: Operand) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH))
