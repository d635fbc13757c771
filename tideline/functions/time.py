"""Time attributes: epoch numbers to instants, epoch-aligned windows, local days.

All window bounds are computed from the epoch in integer milliseconds, so
they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ms(c: str | Column) -> Column:
    return col(c).cast("long") * F.lit(1000)


def instant_to_ms(c: str | Column) -> Column:
    """A timestamp column as epoch milliseconds (sub-ms digits dropped)."""
    return F.floor(F.unix_micros(col(c)) / F.lit(1000)).cast("long")


def ms_to_instant(c: str | Column) -> Column:
    return F.timestamp_millis(col(c))


def floor_to(c: str | Column, size: int) -> Column:
    """The largest multiple of ``size`` not above c, in exact integer arithmetic."""
    x = col(c)
    return (x - F.pmod(x, F.lit(size))).cast("long")


def window_start_ms(t_ms: str | Column, size_ms: int) -> Column:
    return floor_to(t_ms, size_ms)


def with_window(df, t_ms: str | Column, size_ms: int, start: str = "window_start", end: str = "window_end"):
    """Tumbling window [start, start + size) of an epoch-ms column, aligned to the epoch."""
    s = window_start_ms(t_ms, size_ms)
    return df.withColumn("_ws_ms", s).withColumn(start, F.timestamp_millis(F.col("_ws_ms"))) \
        .withColumn(end, F.timestamp_millis(F.col("_ws_ms") + F.lit(size_ms))).drop("_ws_ms")


def local_day(ts_seconds: str | Column, offset_hours: int = 8) -> Column:
    """Calendar date (yyyy-MM-dd) of epoch seconds at a fixed UTC offset."""
    days = F.floor((col(ts_seconds) + F.lit(offset_hours * 3600)) / F.lit(86400)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


def format_local(ts: str | Column, offset: str = "+08:00", fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant rendered as wall-clock text at a fixed UTC offset (UTC session)."""
    return F.date_format(F.from_utc_timestamp(col(ts), offset), fmt)
