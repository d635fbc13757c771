"""Watermarks, lateness and late-data side outputs computed exactly in batch.

The watermark a row meets on arrival is the largest event time among rows
that arrived before it (by arrival offset), minus the allowed delay and one
millisecond.  That is an exclusive running maximum over the whole log in
arrival order, computed with bucketed prefixes rather than one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import floor_to
from tideline.operators.sequence import rolling


def with_watermark_at_arrival(df: DataFrame, t: str = "ts", arrival: str = "seq", delay: int = 0,
                              name: str = "wm") -> DataFrame:
    """Add ``wm``: max ``t`` over earlier arrivals - ``delay`` - 1 (null for the first row)."""
    run = rolling(df, [], [arrival], [("_maxt", "max", F.col(t))], inclusive=False)
    return run.withColumn(name, F.col("_maxt") - F.lit(delay + 1)).drop("_maxt")


def late_rows_at_arrival(df: DataFrame, t: str = "ts", arrival: str = "seq", delay: int = 0) -> DataFrame:
    """Rows already behind the watermark when they arrived (``t <= wm``)."""
    w = with_watermark_at_arrival(df, t, arrival, delay)
    return w.where(F.col("wm").isNotNull() & (F.col(t) <= F.col("wm")))


def classify_window_lateness(df: DataFrame, t: str, size: int, grace: int, arrival: str = "seq",
                             delay: int = 0) -> DataFrame:
    """Label each row ``on_time``, ``grace`` or ``dropped`` for its tumbling window.

    A window fires when the watermark reaches ``end - 1`` and refires for each
    row arriving within the grace period; later rows are dropped.
    """
    w = with_watermark_at_arrival(df, t, arrival, delay)
    w = w.withColumn("_ws", floor_to(t, size)).withColumn("_end1", F.col("_ws") + F.lit(size - 1))
    wm = F.col("wm")
    label = (F.when(wm.isNull() | (wm < F.col("_end1")), "on_time")
              .when(wm < F.col("_end1") + F.lit(grace), "grace")
              .otherwise("dropped"))
    return w.withColumn("lateness", label).drop("_end1")
