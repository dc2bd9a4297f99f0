"""Epoch-based time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    least,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_millis,
    weekday,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Milliseconds and microseconds per second.
MILLIS = 1_000
MICROS = 1_000_000


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def window_index(timestamp: Column | str, window_secs: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), window_secs * MICROS)


def window_start(timestamp: Column | str, window_secs: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(window_secs * MICROS)))


def add_seconds(timestamp: Column | str, secs: Column | int) -> Column:
    """Add ``secs`` seconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + lit(secs).cast("bigint") * MICROS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def trusted_event_ms(event_ms: Column | str, arrived_at: Column | str) -> Column:
    """Return the device's event time in epoch ms, falling back to arrival time if null or later."""
    return least(event_ms, unix_millis(arrived_at))
