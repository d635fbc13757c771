"""Water-level sensor jobs over each sensor's rows in arrival (``seq``) order.

Every job reads the stored sensor log and returns a DataFrame; the SQL
constants state the same results for DuckDB and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tideline.operators.sequence import (beside, bucketed, changelog, count_blocks, count_slides, ordinal,
                                         rolling)
from tideline.plans.ordered import BUCKET, running
from tideline.sources.tables import read_table

ARRIVAL = ["seq"]


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum of each sensor's levels after every reading; first_ts is its first row's ts."""
    r = readings(spark, tables_dir)
    out = rolling(r, ["id"], ARRIVAL, [("vc_sum", "sum", F.col("vc").cast("long")),
                                       ("first_ts", "first", F.col("ts"))])
    return out.select("seq", "id", "first_ts", "vc_sum")


ROLLING_SUM_SQL = """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
       sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_sum
FROM sensor_readings
"""


def rolling_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running minimum and maximum level per sensor."""
    r = readings(spark, tables_dir)
    out = rolling(r, ["id"], ARRIVAL, [("vc_min", "min", F.col("vc")), ("vc_max", "max", F.col("vc")),
                                       ("first_ts", "first", F.col("ts"))])
    return out.select("seq", "id", "first_ts", "vc_min", "vc_max")


ROLLING_MIN_MAX_SQL = """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
       min(vc) OVER w AS vc_min, max(vc) OVER w AS vc_max
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def rolling_min_by_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which reading so far holds the lowest and the highest level (earliest on ties)."""
    r = readings(spark, tables_dir)
    has = F.col("vc").isNotNull()
    low = F.when(has, F.struct(F.col("vc"), F.col("seq"), F.col("ts")))
    high = F.when(has, F.struct(F.col("vc"), (-F.col("seq")).alias("nseq"), F.col("ts")))
    out = rolling(r, ["id"], ARRIVAL, [("_lo", "min", low), ("_hi", "max", high)])
    return out.select("seq", "id", F.col("_lo.seq").alias("min_seq"), F.col("_lo.ts").alias("min_ts"),
                      (-F.col("_hi.nseq")).alias("max_seq"), F.col("_hi.ts").alias("max_ts"))


ROLLING_MIN_BY_MAX_BY_SQL = """
WITH s AS (
  SELECT seq, id,
         min(CASE WHEN vc IS NOT NULL THEN struct_pack(vc := vc, seq := seq, ts := ts) END) OVER w AS lo,
         max(CASE WHEN vc IS NOT NULL THEN struct_pack(vc := vc, nseq := -seq, ts := ts) END) OVER w AS hi
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, id, lo.seq AS min_seq, lo.ts AS min_ts, -hi.nseq AS max_seq, hi.ts AS max_ts FROM s
"""


def rolling_reduce_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold of each sensor's readings: the newest row carrying the highest level so far."""
    r = readings(spark, tables_dir)
    out = rolling(r, ["id"], ARRIVAL, [("vc_max", "max", F.col("vc"))])
    return out.select("seq", "id", "ts", "vc_max")


ROLLING_REDUCE_MAX_SQL = """
SELECT seq, id, ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_max
FROM sensor_readings
"""


def global_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total over all sensors in arrival order (bucketed prefix, no single-task window)."""
    r = readings(spark, tables_dir)
    out = rolling(r, [], ARRIVAL, [("total", "sum", F.col("vc").cast("long"))])
    return out.select("seq", F.coalesce(F.col("total"), F.lit(0).cast("long")).alias("total"))


GLOBAL_RUNNING_TOTAL_SQL = """
SELECT seq, coalesce(sum(vc::BIGINT) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS total
FROM sensor_readings
"""


def rolling_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean level per sensor; nulls count toward neither sum nor count."""
    r = readings(spark, tables_dir)
    out = rolling(r, ["id"], ARRIVAL, [("_s", "sum", F.col("vc").cast("long")), ("_n", "count", F.col("vc"))])
    return out.select("seq", "id", (F.col("_s") / F.when(F.col("_n") > 0, F.col("_n"))).cast("double").alias("vc_avg"))


ROLLING_AVG_SQL = """
SELECT seq, id,
       avg(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_avg
FROM sensor_readings
"""


def rolling_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct levels each sensor has reported so far, ascending."""
    r = readings(spark, tables_dir)
    out = rolling(r, ["id"], ARRIVAL, [("seen", "set", F.col("vc"))])
    return out.select("seq", "id", F.array_sort(F.col("seen")).alias("seen"))


ROLLING_DISTINCT_VALUES_SQL = """
SELECT seq, id,
       coalesce(list_sort(list_distinct(list(vc) OVER (PARTITION BY id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))), []) AS seen
FROM sensor_readings
"""


def aggregate_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor running sum as +I / -U / +U changelog rows."""
    r = readings(spark, tables_dir).select("seq", "id", "vc")
    out = changelog(r, "id", ARRIVAL, F.col("vc").cast("long"), "sumvc")
    return out.select("seq", "op", "id", "sumvc")


AGGREGATE_CHANGELOG_SQL = """
WITH s AS (
  SELECT seq, id, vc,
         sum(vc::BIGINT) OVER w AS cur,
         sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, '+I' AS op, id, cur AS sumvc FROM s WHERE rn = 1
UNION ALL SELECT seq, '-U', id, prev FROM s WHERE rn > 1 AND cur IS DISTINCT FROM prev
UNION ALL SELECT seq, '+U', id, cur FROM s WHERE rn > 1 AND cur IS DISTINCT FROM prev
"""


def _tops(rows: DataFrame, order: WindowSpec, n: int, start: Column | None = None) -> DataFrame:
    """Adds ``_tops``, the ``n`` highest levels up to each row, continuing from the array ``start``.

    The highest level is a running maximum.  Each row passes on the smaller of its level and the
    maximum before it, and the running maximum of what is passed on is the next highest level.
    """
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_left", F.col("vc"))
    for i in range(n):
        before = F.max("_left").over(earlier)
        rows = rows.withColumn("_before", before if start is None else F.greatest(before, F.get(start, F.lit(i))))
        both = F.col("_left").isNotNull() & F.col("_before").isNotNull()
        rows = rows.withColumns({f"_top{i}": F.greatest("_left", "_before"),
                                 "_left": F.when(both, F.least("_left", "_before"))})
    tops = [f"_top{i}" for i in range(n)]
    return rows.withColumn("_tops", F.array_compact(F.array(*tops))).drop("_left", "_before", *tops)


def running_top3_levels(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """After every reading, the sensor's three highest levels so far (repeats kept).

    Each bucket's own top-n form a small table, whose running values tell every bucket what the
    earlier ones hold; the rows of a bucket continue from there.
    """
    r = bucketed(readings(spark, tables_dir).select("seq", "id", "vc"), "seq")
    best = r.withColumn("_r", F.row_number().over(Window.partitionBy("id", BUCKET).orderBy(F.desc("vc")))).where(F.col("_r") <= n)
    ends = _tops(best, Window.partitionBy("id").orderBy(BUCKET, "_r"), n).groupBy("id", BUCKET).agg(
        F.max_by("_tops", "_r").alias("_tops"))
    carry = ends.select("id", BUCKET, F.lag("_tops").over(Window.partitionBy("id").orderBy(BUCKET)).alias("_carry"))
    rows = _tops(r.join(carry, ["id", BUCKET]), Window.partitionBy("id", BUCKET).orderBy("seq"), n, F.col("_carry"))
    return rows.select("seq", "id", F.col("_tops").alias("top3"))


RUNNING_TOP3_LEVELS_SQL = """
SELECT seq, id,
       coalesce(list_slice(list_sort(list_filter(list(vc) OVER (PARTITION BY id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL), 'DESC'), 1, 3), []) AS top3
FROM sensor_readings
"""


def consecutive_high_readings(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """Alert when a reading and the sensor's previous reading are both above ``threshold``."""
    r = readings(spark, tables_dir).select("seq", "id", "vc")
    pairs = beside(r, ["id"], ARRIVAL, -1, ["vc"], "prev_", how="inner")
    out = pairs.where((F.col("vc") > threshold) & (F.col("prev_vc") > threshold))
    return out.select("seq", "id", "prev_vc", "vc")


CONSECUTIVE_HIGH_READINGS_SQL = """
SELECT seq, id, prev_vc, vc FROM (
  SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings)
WHERE rn > 1 AND vc > 10 AND prev_vc > 10
"""


# ---------------------------------------------------------------------------
# Count windows

def count_window_max(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """Per sensor, the highest level in each full block of ``size`` readings by arrival."""
    r = readings(spark, tables_dir)
    out = count_blocks(r, ["id"], ARRIVAL, size, [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                                                   F.max("vc").alias("vc_max")])
    return out.select("id", "block_no", "first_seq", "last_seq", "vc_max")


COUNT_WINDOW_MAX_SQL = """
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 3 AS block_no FROM sensor_readings)
SELECT id, block_no, min(seq) AS first_seq, max(seq) AS last_seq, max(vc) AS vc_max
FROM n GROUP BY id, block_no HAVING count(*) = 3
"""


def count_window_slide_sum(spark: SparkSession, tables_dir: str, size: int = 5, step: int = 3) -> DataFrame:
    """Per sensor, every ``step``-th reading emits the total of its last ``size`` readings."""
    r = readings(spark, tables_dir)
    out = count_slides(r, ["id"], ARRIVAL, size, step, {"vc_sum": F.sum(F.col("vc").cast("long"))})
    return out.select("id", F.col("seq").alias("end_seq"), "cnt", "vc_sum")


COUNT_WINDOW_SLIDE_SUM_SQL = """
WITH n AS (
  SELECT id, seq, row_number() OVER w AS rn, count(*) OVER f AS cnt, sum(vc::BIGINT) OVER f AS vc_sum
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq), f AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT id, seq AS end_seq, cnt, vc_sum FROM n WHERE rn % 3 = 0
"""


def count_window_slide_full(spark: SparkSession, tables_dir: str, size: int = 3, step: int = 2) -> DataFrame:
    """Per sensor, windows of ``size`` readings every ``step`` readings, only when full."""
    r = readings(spark, tables_dir)
    out = count_slides(r, ["id"], ARRIVAL, size, step, {"vc_sum": F.sum(F.col("vc").cast("long"))}, full=True)
    return out.select("id", F.col("seq").alias("end_seq"), "vc_sum")


COUNT_WINDOW_SLIDE_FULL_SQL = """
WITH n AS (
  SELECT id, seq, row_number() OVER w AS rn, sum(vc::BIGINT) OVER f AS vc_sum
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq), f AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT id, seq AS end_seq, vc_sum FROM n WHERE rn >= 3 AND (rn - 3) % 2 = 0
"""


def count_window_all_skip(spark: SparkSession, tables_dir: str, size: int = 3, step: int = 4) -> DataFrame:
    """Over all sensors, every ``step``-th reading emits the last ``size``; some rows fall in no window."""
    r = readings(spark, tables_dir)
    out = count_slides(r, [], ARRIVAL, size, step, {"vc_sum": F.sum(F.col("vc").cast("long"))})
    return out.select(F.col("seq").alias("end_seq"), "vc_sum")


COUNT_WINDOW_ALL_SKIP_SQL = """
WITH n AS (
  SELECT seq, row_number() OVER (ORDER BY seq) AS rn,
         sum(vc::BIGINT) OVER (ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS vc_sum
  FROM sensor_readings)
SELECT seq AS end_seq, vc_sum FROM n WHERE rn % 4 = 0
"""


def count_window_top3(spark: SparkSession, tables_dir: str, size: int = 5, n: int = 3) -> DataFrame:
    """Over all sensors, the ``n`` highest readings in each full block of ``size`` arrivals."""
    r = ordinal(readings(spark, tables_dir).select("seq", "id", "vc"), [], ARRIVAL)
    blocks = r.withColumn("block_no", F.floor((F.col("rn") - 1) / size).cast("long"))
    full = blocks.groupBy("block_no").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") == size).select("block_no")
    w = Window.partitionBy("block_no").orderBy(F.col("vc").desc(), F.col("seq"))
    ranked = blocks.where(F.col("vc").isNotNull()).withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= n)
    out = ranked.join(full, "block_no", "left_semi")
    return out.select("block_no", F.col("rk").cast("int"), "seq", "id", "vc")


COUNT_WINDOW_TOP3_SQL = """
WITH n AS (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 5 AS block_no FROM sensor_readings),
full_blocks AS (SELECT block_no FROM n GROUP BY block_no HAVING count(*) = 5),
r AS (SELECT block_no, seq, id, vc, row_number() OVER (PARTITION BY block_no ORDER BY vc DESC, seq) AS rk
      FROM n WHERE vc IS NOT NULL AND block_no IN (SELECT block_no FROM full_blocks))
SELECT block_no, rk::INTEGER AS rk, seq, id, vc FROM r WHERE rk <= 3
"""
