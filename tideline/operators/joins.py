"""Stream-style joins expressed as equi-joins with a time bucket in the key.

Adding a bucket of event time to the join key keeps the join an equi-join
(hash or sort-merge) and bounds how many rows of one hot key meet, without
capping any pair that satisfies the condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import floor_to


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], t: str, size: int) -> DataFrame:
    """Inner join of rows sharing the keys and the same tumbling window of ``t``.

    Both sides must name their time column ``t``; the output has ``window_start``
    (in the unit of ``t``) and the left side's columns plus the right side's
    non-key, non-time columns.
    """
    lw = left.withColumn("window_start", floor_to(t, size)).drop(t)
    rw = right.withColumn("window_start", floor_to(t, size)).drop(t)
    return lw.join(rw, [*keys, "window_start"])


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], lt: str, rt: str,
                  lower: int, upper: int, lower_inclusive: bool = True, upper_inclusive: bool = True) -> DataFrame:
    """Inner join on the keys with ``left.lt + lower <= right.rt <= left.lt + upper``.

    Right rows are bucketed by ``rt`` with width ``upper - lower + 1``; each
    left row is copied into the (at most two) buckets its interval touches.
    """
    width = upper - lower + 1
    rb = right.withColumn("_tb", floor_to(rt, width))
    first = floor_to(F.col(lt) + F.lit(lower), width)
    last = floor_to(F.col(lt) + F.lit(upper), width)
    lb = left.withColumn("_tb", F.explode(F.sequence(first, last, F.lit(width).cast("long"))))
    gap = F.col(rt) - F.col(lt)
    lo_ok = gap >= lower if lower_inclusive else gap > lower
    hi_ok = gap <= upper if upper_inclusive else gap < upper
    return lb.join(rb, [*keys, "_tb"]).where(lo_ok & hi_ok).drop("_tb")
