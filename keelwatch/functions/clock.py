"""Arithmetic on ``timestamp_ntz`` columns that does not depend on the session's time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert to a zoned timestamp, which
shifts times that fall into a daylight-saving gap. This module uses interval arithmetic instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, rpad, sequence, trunc, when

from keelwatch.config import Period
from keelwatch.functions import Operand, sql

MICROS_PER_SECOND = 1_000_000
HOUR_S = 3600
DAY_S = 86_400


def _timestamp_sql(dt: datetime) -> str:
    return f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'"


def _interval_sql(seconds: float) -> str:
    return f"INTERVAL '{seconds:.6f}' SECOND"


_EPOCH = _timestamp_sql(datetime(1970, 1, 1))
_MIN_TIMESTAMP = _timestamp_sql(datetime.min)
_MICROSECOND = _interval_sql(1 / MICROS_PER_SECOND)


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(_timestamp_sql(dt))


def add_seconds_sql(ts: str, seconds: float) -> str:
    """Return SQL that adds ``seconds`` to the timestamp."""
    return f"({sql(ts)} + {_interval_sql(seconds)})"


def within_period(ts: str, period: Period) -> Column:
    """Check whether the timestamp is within the period, inclusive of both bounds."""
    return expr(
        f"{sql(ts)} BETWEEN {_timestamp_sql(period.start)} AND {_timestamp_sql(period.end)}"
    )


def micros_between(start_ts: str, end_ts: str) -> Column:
    """Return the exact number of microseconds from ``start_ts`` to ``end_ts``."""
    return expr(f"({sql(end_ts)} - {sql(start_ts)}) DIV {_MICROSECOND}")


def seconds_between(start_ts: str, end_ts: str) -> Column:
    """Return the seconds from ``start_ts`` to ``end_ts``, including the fractional part."""
    return micros_between(start_ts, end_ts) / MICROS_PER_SECOND


def epoch_micros(ts: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, ts)


def from_epoch_micros(micros: Operand) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * {sql(micros)}")


def time_slot(ts: str, width_s: float) -> Column:
    """Return the index of the slot (a time bucket of ``width_s`` seconds) containing the timestamp.

    Slots are counted from 0001-01-01, so indices are never negative, and they align with
    midnight for any width that evenly divides a day.
    """
    return expr(_slot(ts, width_s))


def _slot(ts: str, width_s: float) -> str:
    return f"({sql(ts)} - {_MIN_TIMESTAMP}) DIV {_interval_sql(width_s)}"


def slots_spanned(start_ts: str, end_ts: str, width_s: float) -> Column:
    """Return an array of the slot indices covering ``start_ts`` through ``end_ts``."""
    return sequence(time_slot(start_ts, width_s), time_slot(end_ts, width_s))


def slot_start(slot: str, width_s: float) -> Column:
    """Return the start timestamp of a slot from :func:`time_slot`."""
    return expr(f"{_MIN_TIMESTAMP} + {_interval_sql(width_s)} * {sql(slot)}")


def hour_start(ts: str) -> Column:
    """Truncate the timestamp to the hour."""
    return slot_start(_slot(ts, HOUR_S), HOUR_S)


def truncate_to_second(ts: str) -> Column:
    """Truncate the timestamp to the second."""
    return slot_start(_slot(ts, 1), 1)


def day_of(ts: str) -> Column:
    """Return the date of the timestamp."""
    return expr(f"CAST({ts} AS DATE)")


def month_of(ts: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(ts), "month")


def time_text(ts: str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, adding six decimals only if it has fractional seconds."""
    text = expr(f"CAST({ts} AS STRING)")
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)
