"""Time conversions: epoch milliseconds to instants, and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise import config

# Epoch milliseconds that a timestamp, which counts microseconds in 64 bits, can hold.
MAX_EPOCH_MS = (2**63 - 1) // 1000
MIN_EPOCH_MS = -MAX_EPOCH_MS


def ms_to_instant(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp with millisecond precision."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def epoch_us(ms: Column) -> Column:
    """Epoch milliseconds as microseconds.  Times that no timestamp can hold become the first or last that one can, so
    they are still before or after all others."""
    return F.least(F.greatest(ms, F.lit(MIN_EPOCH_MS)), F.lit(MAX_EPOCH_MS)) * 1000


def ms_to_whole_second(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second."""
    return F.date_trunc("second", ms_to_instant(ms))


def utc_wall_clock(ts: Column) -> Column:
    """An instant as UTC wall-clock time (a timestamp_ntz), counted from the epoch, so a
    repeated hour in the session's own zone does not matter."""
    seconds = (F.unix_micros(ts).cast("decimal(19,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def local_wall_clock(ts: Column, zone: str = config.DISPLAY_ZONE) -> Column:
    """An instant as the wall-clock time of ``zone`` (a timestamp_ntz).

    Independent of the session time zone.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def local_text(ts: Column, pattern: str, zone: str = config.DISPLAY_ZONE) -> Column:
    """An instant formatted in ``zone``, e.g. pattern ``HH:mm``."""
    return F.date_format(local_wall_clock(ts, zone), pattern)


def truncate_to_minute(ts: Column) -> Column:
    """Start of the UTC minute of an instant, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def truncate_to_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.to_date(utc_wall_clock(ts))
