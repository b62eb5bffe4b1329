"""Time helpers on Spark columns.

Everything here is a plain Column expression built from `pyspark.sql.functions`,
so it stays inside whole-stage code generation and works on batch and streaming
DataFrames alike. Times are `TimestampType` in a UTC session; durations are
milliseconds as `long`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_HOUR_MS = 30 * 60 * 1000
HOUR_MS = 60 * 60 * 1000
DAY_MS = 24 * HOUR_MS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_millis(ts: str | Column) -> Column:
    """Milliseconds since the epoch (sub-millisecond digits are dropped)."""
    return F.unix_millis(col(ts))


def from_millis(ms: str | Column) -> Column:
    return F.timestamp_millis(col(ms))


def truncate_ms(ts: str | Column) -> Column:
    """Truncate a timestamp to whole milliseconds (floor, also before 1970)."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def diff_ms(later: str | Column, earlier: str | Column) -> Column:
    """`later - earlier` in milliseconds, as long."""
    return to_millis(later) - to_millis(earlier)


def floor_to(ts: str | Column, width_ms: int) -> Column:
    """Floor a timestamp to a multiple of `width_ms` since the epoch (clock aligned)."""
    ms = to_millis(ts)
    return from_millis(ms - F.pmod(ms, F.lit(width_ms)))


def utc_literal(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone
    (`text` like `2024-03-06 00:00:00`)."""
    return F.lit(text + "Z").cast("timestamp")


def utc_wall_clock(ts: str | Column) -> Column:
    """Shift a timestamp so that formatting it in the session time zone shows its
    UTC wall-clock time."""
    return F.to_utc_timestamp(col(ts), F.current_timezone())


def ntz_as_utc(ts: str | Column) -> Column:
    """A `timestamp_ntz` read as a UTC time, whatever the session time zone."""
    text = F.concat(F.date_format(col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("Z"))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss.SSSSSSX")


def ts_text_ms(ts: str | Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss.f` in UTC with the milliseconds written without
    trailing zeros but with at least one digit (00:00:00.0, 00:00:00.25,
    00:00:00.001)."""
    # A timestamp cast to text already prints the fraction without trailing
    # zeros and drops the dot when it is zero; only that case needs ".0".
    text = utc_wall_clock(truncate_ms(ts)).cast("string")
    return F.when(F.instr(text, ".") > 0, text).otherwise(F.concat(text, F.lit(".0")))
