"""Time windows: tumbling, sliding, cumulating and session windows.

Sliding and cumulating windows pre-aggregate rows into slots (the gcd of
size and slide, or the cumulate step) before a slot is copied into the
windows that contain it, so each input row is read once and only the much
smaller slot table is expanded.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import floor_to
from tideline.plans.ordered import bucket_of, choose_width, running, with_bucket
from tideline.session import rows_per_bucket

# (output name, kind, expression); kinds: count, sum, min, max
AggSpec = tuple[str, str, Column]

# Sliding windows of a key that are put together in one place.
STRETCH = 256


def _partial(kind: str, e: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}[kind](e)


def _merge(kind: str, p: Column) -> Column:
    return {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}[kind](p)


def tumble(df: DataFrame, keys: Sequence[str], t_ms: Column, size_ms: int,
           aggs: Sequence[AggSpec]) -> DataFrame:
    """Per key and fixed window [start, start + size): one row per non-empty window."""
    start = floor_to(t_ms, size_ms)
    out = df.groupBy(*keys, start.alias("_ws")).agg(*[_partial(k, e).alias(n) for n, k, e in aggs])
    return _bounds(out, size_ms)


def _bounds(df: DataFrame, size_ms: int, start="window_start", end="window_end") -> DataFrame:
    return (df.withColumn(start, F.timestamp_millis(F.col("_ws")))
              .withColumn(end, F.timestamp_millis(F.col("_ws") + F.lit(size_ms))).drop("_ws"))


def slide(df: DataFrame, keys: Sequence[str], t_ms: Column, size_ms: int, slide_ms: int,
          aggs: Sequence[AggSpec]) -> DataFrame:
    """Per key, windows [s, s + size) for every s divisible by ``slide``.

    The size need not be a multiple of the slide.
    """
    g = gcd(size_ms, slide_ms)
    slots = df.groupBy(*keys, floor_to(t_ms, g).alias("_slot")).agg(
        *[_partial(k, e).alias(n) for n, k, e in aggs])
    # window starts s with s <= slot and slot + g <= s + size
    lo = F.col("_slot") + F.lit(g - size_ms)
    first = lo + F.pmod(-lo, F.lit(slide_ms))
    last = floor_to(F.col("_slot"), slide_ms)
    # Windows are put together by key and stretch of time.  A slot travels once, or twice where its windows lie
    # in two stretches, and is copied into them only there; a busy key is still many stretches.
    stretch_ms = slide_ms * STRETCH
    begin = F.col("_stretch") * F.lit(stretch_ms)
    steps = F.sequence(bucket_of(first, stretch_ms), bucket_of(last, stretch_ms))
    # as many tasks as the windows need, which the size of the slots does not tell
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() * -(-size_ms // slide_ms) // rows_per_bucket(df.sparkSession))
    dealt = slots.withColumn("_stretch", F.explode(steps)).repartition(tasks, *keys, "_stretch")
    expanded = dealt.withColumn("_ws", F.explode(F.sequence(
        F.greatest(first, begin), F.least(last, begin + F.lit(stretch_ms - slide_ms)), F.lit(slide_ms).cast("long"))))
    out = expanded.groupBy(*keys, "_stretch", "_ws").agg(*[_merge(k, F.col(n)).alias(n) for n, k, _ in aggs]).drop("_stretch")
    return _bounds(out, size_ms)


def cumulate(df: DataFrame, keys: Sequence[str], t_ms: Column, step_ms: int, max_ms: int,
             aggs: Sequence[AggSpec]) -> DataFrame:
    """Windows that grow by ``step`` from each epoch-aligned period start up to ``max``."""
    slots = df.groupBy(*keys, floor_to(t_ms, step_ms).alias("_slot")).agg(
        *[_partial(k, e).alias(n) for n, k, e in aggs])
    period = floor_to(F.col("_slot"), max_ms)
    ends = F.sequence(F.col("_slot") + F.lit(step_ms), period + F.lit(max_ms), F.lit(step_ms).cast("long"))
    expanded = slots.withColumn("_ws", period).withColumn("_we", F.explode(ends))
    out = expanded.groupBy(*keys, "_ws", "_we").agg(*[_merge(k, F.col(n)).alias(n) for n, k, _ in aggs])
    return (out.withColumn("window_start", F.timestamp_millis("_ws"))
               .withColumn("window_end", F.timestamp_millis("_we")).drop("_ws", "_we"))


def session_ids(df: DataFrame, keys: Sequence[str], t: str, gap: int, tiebreak: str,
                width: int | None = None) -> DataFrame:
    """Add ``_sess``: the time of the first row of the row's session, where a row
    more than ``gap`` after the previous row of its key starts a new session.

    Two bucketed running passes instead of one sort per key, so a hot key is
    split across tasks.
    """
    if width is None:
        width = choose_width(df, t)
    b = with_bucket(df, t, width)
    order = [F.col(t), F.col(tiebreak)]
    prev = running(b, keys, order, [("_prev_t", "max", F.col(t))], inclusive=False)
    starts = prev.withColumn("_start", F.when(F.col("_prev_t").isNull() | (F.col(t) - F.col("_prev_t") > gap),
                                              F.col(t)))
    sess = running(starts, keys, order, [("_sess", "max", F.col("_start"))])
    return sess.drop("_prev_t", "_start", "_bk")


def sessions(df: DataFrame, keys: Sequence[str], t: str, gap: int, tiebreak: str,
             aggs: Sequence[AggSpec], width: int | None = None) -> DataFrame:
    """Per key, runs of rows whose successive times differ by at most ``gap``.

    Returns one row per session with ``session_first`` and ``session_last``
    (times of its first and last row) and the aggregates.
    """
    sess = session_ids(df, keys, t, gap, tiebreak, width)
    out = sess.groupBy(*keys, "_sess").agg(F.max(t).alias("session_last"),
                                          *[_partial(k, e).alias(n) for n, k, e in aggs])
    return out.withColumnRenamed("_sess", "session_first")
