"""Per-key operators over rows in arrival or event-time order.

Rolling aggregates, count windows, OVER frames and changelogs.  All of them
are built on :mod:`tideline.plans.ordered`, so a key's rows are processed in
bounded buckets rather than in one task per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.plans.ordered import (BUCKET, adjacent, choose_width, join_on, running, with_bucket, with_ordinal,
                                    with_time_halo)
from tideline.session import rows_per_bucket


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def bucketed(df: DataFrame, lead: str, width: int | None = None, minimum: int = 1) -> DataFrame:
    """Add the scan bucket of the leading order column."""
    return with_bucket(df, lead, width, minimum=minimum)


def rolling(df: DataFrame, keys: Sequence[str], order: Sequence[str], specs, width: int | None = None,
            inclusive: bool = True) -> DataFrame:
    """Running aggregates after every row (see :func:`tideline.plans.ordered.running`)."""
    b = bucketed(df, order[0], width)
    return running(b, keys, _cols(order), specs, inclusive=inclusive).drop(BUCKET)


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rn",
            width: int | None = None) -> DataFrame:
    """1-based position of each row within its key."""
    b = bucketed(df, order[0], width)
    return with_ordinal(b, keys, _cols(order), name=name).drop(BUCKET)


def beside(df: DataFrame, keys: Sequence[str], order: Sequence[str], offset: int, cols: Sequence[str], prefix: str,
           how: str = "left", width: int | None = None) -> DataFrame:
    """Columns of the previous or next row of the key (see :func:`tideline.plans.ordered.adjacent`)."""
    return adjacent(bucketed(df, order[0], width), keys, order, offset, cols, prefix, how).drop(BUCKET)


def count_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                 aggs: Sequence[Column], rn: str = "rn") -> DataFrame:
    """Tumbling count windows: blocks of ``size`` rows; an incomplete last block is dropped."""
    numbered = df if rn in df.columns else ordinal(df, keys, order, rn)
    block = F.floor((F.col(rn) - 1) / F.lit(size)).cast("long").alias("block_no")
    out = numbered.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_cnt"), *aggs)
    return out.where(F.col("_cnt") == size).drop("_cnt")


def count_slides(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int, step: int,
                 aggs: dict[str, Column], full: bool = False, rn: str = "rn") -> DataFrame:
    """Sliding count windows, one row per window at its last row.

    Positions rise by one per row, so a bucket of ``rows_per_bucket``
    positions holds that many rows of one key.

    With ``full=False`` a window ends at every row n divisible by ``step`` and
    holds the last min(size, n) rows.  With ``full=True`` windows end at
    n >= size with (n - size) divisible by ``step`` and always hold ``size``
    rows.  Positions are consecutive, so the window is a range frame over the
    position; ``cnt`` is its row count.
    """
    numbered = df if rn in df.columns else ordinal(df, keys, order, rn)
    framed = frame_range(numbered, keys, rn, size - 1, {"cnt": F.count(F.lit(1)), **aggs},
                         rows_per_bucket(df.sparkSession))
    r = F.col(rn)
    ends = ((r >= size) & (F.pmod(r - size, F.lit(step)) == 0)) if full else (F.pmod(r, F.lit(step)) == 0)
    return framed.where(ends)


def frame_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], preceding: int,
               aggs: dict[str, Column], rn: str = "rn") -> DataFrame:
    """ROWS BETWEEN ``preceding`` PRECEDING AND CURRENT ROW, one value per row, as a
    range frame over the row's consecutive position within its key."""
    numbered = df if rn in df.columns else ordinal(df, keys, order, rn)
    return frame_range(numbered, keys, rn, preceding, aggs, rows_per_bucket(df.sparkSession))


def frame_range(df: DataFrame, keys: Sequence[str] | str, t: str, reach: int, aggs: dict[str, Column],
                width: int | None = None) -> DataFrame:
    """RANGE BETWEEN ``reach`` PRECEDING AND CURRENT ROW over the integer column ``t``.

    Evaluated per (key, bucket of ``t``) with the previous bucket's tail copied
    in as context, so the frame never needs a whole key in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if width is None:
        width = choose_width(df, t, minimum=reach + 1)
    h = with_time_halo(df, t, width, reach)
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(t)).rangeBetween(-reach, 0)
    out = h
    for name, e in aggs.items():
        out = out.withColumn(name, e.over(w))
    return out.where(~F.col("_halo")).drop("_halo", BUCKET)


def range_cumulative(df: DataFrame, key: str, t: str, value: Column, name: str,
                     width: int | None = None) -> DataFrame:
    """Running sum by time where rows with equal time share one value."""
    per_t = df.groupBy(key, t).agg(F.sum(value).alias("_v"))
    cum = rolling(per_t, [key], [t], [(name, "sum", F.col("_v"))], width).drop("_v")
    return join_on(df, cum, [key, t])


def changelog(df: DataFrame, key: str, order: Sequence[str], value: Column, name: str,
              width: int | None = None) -> DataFrame:
    """A running sum as a changelog: ``+I`` for a key's first row, then a
    ``-U`` (old value) and ``+U`` (new value) pair for every row that changes it.
    """
    specs = [(name, "sum", value), ("_nn", "count", value), ("_first", "first", F.col(order[-1]))]
    run = rolling(df, [key], order, specs, width)
    prev = (F.when(value.isNull(), F.col(name))
             .when(F.col("_nn") > 1, F.col(name) - value))
    first = F.col("_first") == F.col(order[-1])
    changed = ~prev.eqNullSafe(F.col(name))
    ops = (F.when(first, F.array(F.struct(F.lit("+I").alias("op"), F.col(name).alias("v"))))
            .when(changed, F.array(F.struct(F.lit("-U").alias("op"), prev.alias("v")),
                                   F.struct(F.lit("+U").alias("op"), F.col(name).alias("v"))))
            .otherwise(F.array()))
    out = run.withColumn("_ch", F.explode(ops))
    return out.select(*df.columns, F.col("_ch.op").alias("op"), F.col("_ch.v").alias(name))
