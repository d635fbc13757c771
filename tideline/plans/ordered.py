"""Order-dependent computations that stay parallel when one key is hot.

A window such as ``Window.partitionBy("id").orderBy("seq")`` sends every row
of a key to one task.  When one sensor, user or item holds a large share of a
log, that task holds that share of the whole table.  The functions here split
each key's ordered rows into *buckets* of the leading order column (a range of
``seq`` or of event time) and combine two parallel pieces:

* a small table with one row per (key, bucket) holding partial results, whose
  running prefix over buckets is cheap because it has few rows per key, and
* a window over (key, bucket) that finishes the work inside one bucket.

Bucket width is chosen from the data so that a bucket holds a bounded number
of rows, so no task ever holds more than one bucket of one key.
Results do not depend on the width; tests run with tiny buckets to prove it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import rows_per_bucket

BUCKET = "_bk"


# Parts into which an order column is cut by rank to see where its rows are dense.
PARTS = 64

_WIDTHS: dict[tuple, tuple[int, list[int]]] = {}


def choose_width(df: DataFrame, col: str, target_rows: int | None = None, minimum: int = 1) -> int:
    """Bucket width (in units of ``col``) giving at most about ``target_rows`` rows per bucket.

    The column's quantiles show its densest stretch, and the width is set by that
    stretch, so a few far-off values do not widen the buckets that hold all other
    rows.  Rows with equal values stay together.  One small aggregate job; only
    the quantiles reach the driver.  They are remembered per (plan, column) for
    the session, since several passes of one job bucket the same rows; a stale
    value after the data changes only affects bucket sizes, never results.
    """
    if target_rows is None:
        target_rows = rows_per_bucket(df.sparkSession)
    key = (df.sparkSession.sparkContext.applicationId, df._jdf.queryExecution().analyzed().semanticHash(), col)
    if key not in _WIDTHS:
        if len(_WIDTHS) > 512:
            _WIDTHS.clear()
        n, edges = df.agg(F.count(col), F.percentile_approx(col, [i / PARTS for i in range(PARTS + 1)], 10_000)).first()
        _WIDTHS[key] = (int(n), [int(e) for e in edges or ()])
    n, edges = _WIDTHS[key]
    if not n:
        return max(1, minimum)
    if n <= target_rows:
        return max(minimum, edges[-1] - edges[0] + 1)
    densest = min((b - a for a, b in zip(edges, edges[1:]) if b > a), default=1)
    return max(minimum, int(densest * PARTS * target_rows / n), 1)


def bucket_of(col: str | Column, width: int) -> Column:
    """floor(col / width) in exact integer arithmetic."""
    c = F.col(col) if isinstance(col, str) else col
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")


def with_bucket(df: DataFrame, col: str, width: int | None = None, name: str = BUCKET,
                minimum: int = 1) -> DataFrame:
    if width is None:
        width = choose_width(df, col, minimum=minimum)
    return df.withColumn(name, bucket_of(col, max(width, minimum)))


def _keyed(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named columns, null-safe, keeping the left copies."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{c}" for c in cols])


def _placed(df: DataFrame, keys: Sequence[str], bucket: str) -> tuple[DataFrame, list[str], str]:
    """``df`` with non-null copies of its keys and bucket, and the names of these.

    Joining and windowing on the same plain columns lets one shuffle of the rows
    serve both; null-safe comparisons would need another.
    """
    made = {}
    for i, k in enumerate(keys):
        kind = df.schema[k].dataType
        value, default = (F.col(k), F.lit(0).cast(kind)) if isinstance(kind, T.NumericType) else (F.col(k).cast("string"), F.lit(""))
        made[f"_k{i}"] = F.coalesce(value, default)
        if df.schema[k].nullable:
            made[f"_n{i}"] = F.col(k).isNull()
    return df.withColumns({**made, "_kb": F.coalesce(F.col(bucket).cast("long"), F.lit(-(1 << 63)))}), list(made), "_kb"


def with_ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 bucket: str = BUCKET, name: str = "rn") -> DataFrame:
    """1-based position of each row within its key, in ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a key.
    """
    columns = df.columns
    df, at, place = _placed(df, keys, bucket)
    counts = df.groupBy(*at, place).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*at).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(*at, place, F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_base"))
    inner = Window.partitionBy(*at, place).orderBy(*order)
    joined = df.join(base, [*at, place])
    return joined.select(*[c for c in columns if c != name], (F.col("_base") + F.row_number().over(inner)).alias(name))


# ---------------------------------------------------------------------------
# Running aggregates

def _partial(kind: str, e: Column, order: Sequence[Column]) -> Column:
    if kind == "sum":
        return F.sum(e)
    if kind == "count":
        return F.count(e)
    if kind == "min":
        return F.min(e)
    if kind == "max":
        return F.max(e)
    if kind == "first":
        # a single ordering column keeps the buffer fixed-width, so it hash-aggregates
        return F.min_by(e, order[0] if len(order) == 1 else F.struct(*order))
    if kind == "set":
        return F.collect_set(e)
    raise ValueError(kind)


def _prefix(kind: str, p: Column, w) -> Column:
    if kind == "sum":
        return F.sum(p).over(w)
    if kind == "count":
        return F.coalesce(F.sum(p).over(w), F.lit(0))
    if kind == "min":
        return F.min(p).over(w)
    if kind == "max":
        return F.max(p).over(w)
    if kind == "first":
        return F.first(p).over(w)
    if kind == "set":
        return F.array_distinct(F.flatten(F.collect_list(p).over(w)))
    raise ValueError(kind)


def _inner(kind: str, e: Column, w) -> Column:
    if kind == "sum":
        return F.sum(e).over(w)
    if kind == "count":
        return F.count(e).over(w)
    if kind == "min":
        return F.min(e).over(w)
    if kind == "max":
        return F.max(e).over(w)
    if kind == "set":
        return F.collect_set(e).over(w)
    raise ValueError(kind)


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "sum":
        return F.when(before.isNull(), inside).when(inside.isNull(), before).otherwise(before + inside)
    if kind == "count":
        return before + inside
    if kind == "min":
        return F.least(before, inside)
    if kind == "max":
        return F.greatest(before, inside)
    if kind == "set":
        return F.array_union(F.coalesce(before, F.array()), F.coalesce(inside, F.array()))
    raise ValueError(kind)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            specs: Sequence[tuple[str, str, Column]], bucket: str = BUCKET,
            inclusive: bool = True) -> DataFrame:
    """Running aggregates per key in ``order``, one value per row.

    ``specs`` holds ``(output name, kind, expression)`` with kind one of
    sum, count, min, max, first (value at the key's first row) and set
    (distinct values).  Nulls are ignored as in SQL aggregates; min and max
    accept structs, which gives min_by and max_by with explicit tie-breaks.
    With ``inclusive=False`` a row sees only the rows before it.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    columns = df.columns
    df, at, place = _placed(df, keys, bucket)
    parts = [_partial(kind, e, order).alias(f"_p_{name}") for name, kind, e in specs if kind != "set"]
    small = df.groupBy(*at, place).agg(F.count(F.lit(1)).alias("_rows"), *parts)
    for name, kind, e in specs:
        if kind == "set":
            # only the values first seen in each bucket, so the running union over
            # buckets never holds more than the key's distinct values
            firsts = df.where(e.isNotNull()).groupBy(*at, e.alias("_v")).agg(F.min(place).alias(place))
            news = firsts.groupBy(*at, place).agg(F.collect_list("_v").alias(f"_p_{name}"))
            small = small.join(news, [*at, place], "left")
    before_w = Window.partitionBy(*at).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    upto_w = Window.partitionBy(*at).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    prefix = small.select(*at, place, *[_prefix(kind, F.col(f"_p_{name}"), upto_w if kind == "first" else before_w)
                                        .alias(f"_b_{name}") for name, kind, _ in specs])
    end = 0 if inclusive else -1
    in_w = Window.partitionBy(*at, place).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    # the value inside the bucket is a column of its own, so that its window is computed once
    inside = df.join(prefix, [*at, place]).withColumns(
        {f"_i_{name}": _inner(kind, e, in_w) for name, kind, e in specs if kind != "first"})
    return inside.select(*[c for c in columns if c not in {name for name, _, _ in specs}], *[
        (F.col(f"_b_{name}") if kind == "first" else _combine(kind, F.col(f"_b_{name}"), F.col(f"_i_{name}"))).alias(name)
        for name, kind, _ in specs])


def adjacent(df: DataFrame, keys: Sequence[str], order: Sequence[str], offset: int, cols: Sequence[str],
             prefix: str, how: str = "left", bucket: str = BUCKET) -> DataFrame:
    """Attach columns of the previous (``offset=-1``) or next (``1``) row of the same key in ``order``.

    The row is looked up inside the bucket; only the last row on that side takes it from
    the table of bucket edges, which has one row per key and bucket.  ``how="inner"`` leaves out
    rows that have no such row.
    """
    columns = df.columns
    df, at, place = _placed(df, keys, bucket)
    edge, shifted = (F.min_by, F.lead) if offset > 0 else (F.max_by, F.lag)
    if len(order) == 1:  # one numeric order column: buffers of fixed width, so it hash-aggregates
        found = [edge(c, order[0]).alias(c) for c in cols]
        edges = df.groupBy(*at, place).agg(*found).select(*at, place, F.struct(*cols).alias("_edge"))
    else:
        edges = df.groupBy(*at, place).agg(edge(F.struct(*cols), F.struct(*order)).alias("_edge"))
    beyond = edges.select(*at, place, shifted("_edge").over(Window.partitionBy(*at).orderBy(place)).alias("_beyond"))
    inside = shifted(F.struct(*cols)).over(Window.partitionBy(*at, place).orderBy(*order))
    out = df.join(beyond, [*at, place]).withColumn("_beside", F.coalesce(inside, "_beyond"))
    if how == "inner":
        out = out.where("_beside is not null")
    return out.select(*columns, *[F.col("_beside")[c].alias(prefix + c) for c in cols])


def with_time_halo(df: DataFrame, time_col: str, width: int, reach: int, bucket: str = BUCKET,
                   halo: str = "_halo") -> DataFrame:
    """Bucket rows by time and copy each row lying within ``reach`` of its
    bucket's end into the next bucket, flagged as a halo row.

    A frame looking back up to ``reach`` can then be evaluated inside one
    bucket; halo rows only serve as context and are dropped afterwards.
    """
    width = max(width, reach + 1)
    b = bucket_of(time_col, width)
    base = df.withColumn(bucket, b).withColumn(halo, F.lit(False))
    near_end = (F.col(bucket) + 1) * F.lit(width) - F.col(time_col) <= F.lit(reach)
    copies = base.where(near_end).withColumn(bucket, F.col(bucket) + 1).withColumn(halo, F.lit(True))
    return base.unionByName(copies)


def with_time_context(df: DataFrame, time_col: str, width: int, before: int, after: int,
                      bucket: str = BUCKET, role: str = "_role") -> DataFrame:
    """Bucket rows by time and copy context rows into neighbouring buckets.

    Every row appears once in its own bucket (``role`` = ``own``).  Rows within
    ``before`` of the next bucket's start are copied there as ``before`` context;
    rows within ``after`` of their bucket's start are copied into the previous
    bucket as ``after`` context.  ``width`` must be at least both reaches, so a
    row has at most three copies.
    """
    width = max(width, before, after, 1)
    own = df.withColumn(bucket, bucket_of(time_col, width)).withColumn(role, F.lit("own"))
    start = F.col(bucket) * F.lit(width)
    pre = own.where(start + F.lit(width) - F.col(time_col) <= F.lit(before)) \
        .withColumn(bucket, F.col(bucket) + 1).withColumn(role, F.lit("before"))
    post = own.where(F.col(time_col) - start < F.lit(after)) \
        .withColumn(bucket, F.col(bucket) - 1).withColumn(role, F.lit("after"))
    return own.unionByName(pre).unionByName(post)


def sum_or_null(e: Column) -> Column:
    """sum() of a nullable integer as a 64-bit value, null when all are null."""
    return F.sum(e.cast("long"))
