"""Water-level sensor jobs over event-time and processing-time windows and OVER frames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.time import floor_to, instant_to_ms
from tideline.operators.sequence import frame_range, frame_rows, ordinal, range_cumulative, rolling
from tideline.operators.windows import cumulate, sessions, slide, tumble
from tideline.sources.tables import read_table

EVENT = ["ts", "seq"]


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def _vc_aggs(with_max: bool = False):
    aggs = [("cnt", "count", F.lit(1)), ("vc_sum", "sum", F.col("vc").cast("long"))]
    if with_max:
        aggs.append(("vc_max", "max", F.col("vc")))
    return aggs


def tumbling_window_sum(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per sensor, count, total and maximum level in fixed five-second windows."""
    out = tumble(readings(spark, tables_dir), ["id"], F.col("ts"), size_ms, _vc_aggs(True))
    return out.select("id", "window_start", "window_end", "cnt", "vc_sum", "vc_max")


TUMBLING_WINDOW_SUM_SQL = """
SELECT id, make_timestamp((ts - ts % 5000) * 1000) AS window_start, make_timestamp((ts - ts % 5000 + 5000) * 1000) AS window_end,
       count(*) AS cnt, sum(vc::BIGINT) AS vc_sum, max(vc) AS vc_max
FROM sensor_readings GROUP BY ALL
"""


def sliding_window_sum(spark: SparkSession, tables_dir: str, size_ms: int = 10000, slide_ms: int = 5000) -> DataFrame:
    """Per sensor, totals in ten-second windows starting every five seconds."""
    out = slide(readings(spark, tables_dir), ["id"], F.col("ts"), size_ms, slide_ms, _vc_aggs())
    return out.select("id", "window_start", "window_end", "cnt", "vc_sum")


SLIDING_WINDOW_SUM_SQL = """
WITH w AS (SELECT id, vc, unnest([ts - ts % 5000, ts - ts % 5000 - 5000]) AS ws FROM sensor_readings)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS cnt, sum(vc::BIGINT) AS vc_sum
FROM w GROUP BY ALL
"""


def session_window_sum(spark: SparkSession, tables_dir: str, gap_ms: int = 3000) -> DataFrame:
    """Per sensor, bursts separated by more than ``gap_ms`` of silence, with totals."""
    out = sessions(readings(spark, tables_dir), ["id"], "ts", gap_ms, "seq", _vc_aggs())
    return out.select("id", F.timestamp_millis("session_first").alias("session_start"),
                      F.timestamp_millis(F.col("session_last") + gap_ms).alias("session_end"), "cnt", "vc_sum")


SESSION_WINDOW_SUM_SQL = """
WITH p AS (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_ts FROM sensor_readings),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 3000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY ts, seq) AS sid FROM p)
SELECT id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 3000) * 1000) AS session_end,
       count(*) AS cnt, sum(vc::BIGINT) AS vc_sum
FROM s GROUP BY id, sid
"""


def cumulate_window_sum(spark: SparkSession, tables_dir: str, step_ms: int = 2000, max_ms: int = 6000) -> DataFrame:
    """Per sensor, windows growing in two-second steps up to six seconds, then restarting."""
    out = cumulate(readings(spark, tables_dir), ["id"], F.col("ts"), step_ms, max_ms, _vc_aggs())
    return out.select("id", "window_start", "window_end", "cnt", "vc_sum")


CUMULATE_WINDOW_SUM_SQL = """
SELECT id, make_timestamp(p * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*) AS cnt, sum(vc::BIGINT) AS vc_sum
FROM (SELECT id, vc, ts, ts - ts % 6000 AS p,
             unnest([ts - ts % 6000 + 2000, ts - ts % 6000 + 4000, ts - ts % 6000 + 6000]) AS we
      FROM sensor_readings)
WHERE we > ts GROUP BY ALL
"""


def _arrival_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("_pt", instant_to_ms("ingest_ts"))


def processing_time_window_sum(spark: SparkSession, tables_dir: str, size_ms: int = 10000) -> DataFrame:
    """Per sensor, totals in ten-second windows of arrival time (``ingest_ts``)."""
    out = tumble(_arrival_ms(readings(spark, tables_dir)), ["id"], F.col("_pt"), size_ms, _vc_aggs())
    return out.select("id", "window_start", "window_end", "cnt", "vc_sum")


PROCESSING_TIME_WINDOW_SUM_SQL = """
WITH r AS (SELECT *, epoch_us(ingest_ts) // 1000 AS pt FROM sensor_readings)
SELECT id, make_timestamp((pt - pt % 10000) * 1000) AS window_start, make_timestamp((pt - pt % 10000 + 10000) * 1000) AS window_end,
       count(*) AS cnt, sum(vc::BIGINT) AS vc_sum
FROM r GROUP BY ALL
"""


def levels_in_order(rows: Column, start: Column, end: Column) -> dict[str, Column]:
    """How many readings a window has, and their levels in order, nulls and repeats kept."""
    return {"cnt": F.size(rows).cast("long"), "levels": F.transform(rows, lambda r: r["vc"])}


def window_process(spark: SparkSession, tables_dir: str, size_ms: int = 10000,
                   function: Callable[[Column, Column, Column], dict[str, Column]] = levels_in_order) -> DataFrame:
    """Per sensor and ten-second arrival window, what ``function`` makes of all its readings at once.

    It gets the window's rows as an array of (seq, vc, ts) in seq order, and the window's start and
    end, and returns named columns.  They can be built from array functions or call a UDF.
    """
    r = _arrival_ms(readings(spark, tables_dir))
    out = r.groupBy("id", floor_to("_pt", size_ms).alias("_ws")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "vc", "ts"))).alias("_rows"))
    bounds = out.select("id", F.timestamp_millis("_ws").alias("window_start"),
                        F.timestamp_millis(F.col("_ws") + size_ms).alias("window_end"), "_rows")
    made = function(F.col("_rows"), F.col("window_start"), F.col("window_end"))
    return bounds.select("id", "window_start", "window_end", *[c.alias(name) for name, c in made.items()])


WINDOW_PROCESS_SQL = """
WITH r AS (SELECT *, epoch_us(ingest_ts) // 1000 AS pt FROM sensor_readings)
SELECT id, make_timestamp((pt - pt % 10000) * 1000) AS window_start, make_timestamp((pt - pt % 10000 + 10000) * 1000) AS window_end,
       count(*) AS cnt, list(vc ORDER BY seq) AS levels
FROM r GROUP BY ALL
"""


def window_reduce_last(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per sensor and five-second window: the last reading by (ts, seq) carrying the window's total."""
    r = readings(spark, tables_dir)
    ws = floor_to("ts", size_ms)
    out = r.groupBy("id", ws.alias("_ws")).agg(
        F.max(F.struct("ts", "seq")).alias("_last"), F.sum(F.col("vc").cast("long")).alias("vc_sum"),
        F.max("vc").alias("vc_max"))
    return out.select("id", F.timestamp_millis("_ws").alias("window_start"), F.col("_last.seq").alias("last_seq"),
                      F.col("_last.ts").alias("last_ts"), "vc_sum", "vc_max")


WINDOW_REDUCE_LAST_SQL = """
SELECT id, make_timestamp((ts - ts % 5000) * 1000) AS window_start, arg_max(seq, (ts, seq)) AS last_seq,
       max(ts) AS last_ts, sum(vc::BIGINT) AS vc_sum, max(vc) AS vc_max
FROM sensor_readings GROUP BY id, ts - ts % 5000
"""


def window_grouping_sets(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """In each five-second window, per-sensor totals plus one all-sensor total row."""
    r = readings(spark, tables_dir).withColumn("_ws", floor_to("ts", size_ms))
    out = r.groupingSets([["_ws", "id"], ["_ws"]], "_ws", "id").agg(
        F.grouping("id").alias("_g"), F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return out.select(F.timestamp_millis("_ws").alias("window_start"),
                      F.timestamp_millis(F.col("_ws") + size_ms).alias("window_end"), "id",
                      (F.col("_g") == 1).alias("is_total"), "cnt", "vc_sum")


WINDOW_GROUPING_SETS_SQL = """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       id, grouping(id) = 1 AS is_total, count(*) AS cnt, sum(vc::BIGINT) AS vc_sum
FROM (SELECT *, ts - ts % 5000 AS ws FROM sensor_readings)
GROUP BY GROUPING SETS ((ws, id), (ws))
"""


# ---------------------------------------------------------------------------
# OVER frames in event-time order

def over_cumulative_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, cumulative level in (ts, seq) order; equal ts still differ by seq."""
    out = rolling(readings(spark, tables_dir), ["id"], EVENT, [("vc_cum", "sum", F.col("vc").cast("long"))])
    return out.select("seq", "id", "ts", "vc_cum")


OVER_CUMULATIVE_SUM_SQL = """
SELECT seq, id, ts, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_cum
FROM sensor_readings
"""


def over_last3_sum(spark: SparkSession, tables_dir: str, preceding: int = 2) -> DataFrame:
    """Per sensor, the sum of each reading and the ``preceding`` readings before it by (ts, seq)."""
    r = readings(spark, tables_dir).select("seq", "id", "ts", "vc")
    out = frame_rows(r, ["id"], EVENT, preceding, {"vc_sum3": F.sum(F.col("vc").cast("long"))})
    return out.select("seq", "id", "ts", "vc_sum3")


OVER_LAST3_SUM_SQL = """
SELECT seq, id, ts, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS vc_sum3
FROM sensor_readings
"""


def over_range_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, cumulative level by event time; readings with equal ts share one value."""
    r = readings(spark, tables_dir).select("seq", "id", "ts", "vc")
    out = range_cumulative(r, "id", "ts", F.col("vc").cast("long"), "vc_cum")
    return out.select("seq", "id", "ts", "vc_cum")


OVER_RANGE_CUMULATIVE_SQL = """
SELECT seq, id, ts, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_cum
FROM sensor_readings
"""


def over_range_2s_sum(spark: SparkSession, tables_dir: str, reach_ms: int = 2000) -> DataFrame:
    """Per sensor, the total level over [ts - 2 s, ts], ties included."""
    r = readings(spark, tables_dir).select("seq", "id", "ts", "vc")
    out = frame_range(r, "id", "ts", reach_ms, {"vc_2s": F.sum(F.col("vc").cast("long"))})
    return out.select("seq", "id", "ts", "vc_2s")


OVER_RANGE_2S_SUM_SQL = """
SELECT seq, id, ts, sum(vc::BIGINT) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW) AS vc_2s
FROM sensor_readings
"""


def over_named_window(spark: SparkSession, tables_dir: str, reach_ms: int = 2000) -> DataFrame:
    """Per sensor, sum and maximum level over one shared two-second frame."""
    r = readings(spark, tables_dir).select("seq", "id", "ts", "vc")
    out = frame_range(r, "id", "ts", reach_ms, {"vc_sum": F.sum(F.col("vc").cast("long")), "vc_max": F.max("vc")})
    return out.select("seq", "id", "ts", "vc_sum", "vc_max")


OVER_NAMED_WINDOW_SQL = """
SELECT seq, id, ts, sum(vc::BIGINT) OVER w AS vc_sum, max(vc) OVER w AS vc_max
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------------------
# Whole-log aggregates per sensor

def top2_levels_per_sensor(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Per sensor, its ``n`` highest levels with ranks, repeats counted.

    A rank filter over ``row_number`` is planned as a group limit, so each
    task keeps only its top ``n`` per sensor before the shuffle.
    """
    r = readings(spark, tables_dir).where(F.col("vc").isNotNull())
    w = Window.partitionBy("id").orderBy(F.col("vc").desc())
    out = r.select("id", "vc", F.row_number().over(w).alias("rk")).where(F.col("rk") <= n)
    return out.select("id", F.col("rk").cast("int"), "vc")


TOP2_LEVELS_PER_SENSOR_SQL = """
SELECT id, rk::INTEGER AS rk, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rk FROM sensor_readings WHERE vc IS NOT NULL)
WHERE rk <= 2
"""


def sensor_mean_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the mean of its non-null levels and how many there were."""
    r = readings(spark, tables_dir)
    return r.groupBy("id").agg(F.count("vc").alias("n"), F.avg("vc").alias("vc_avg"))


SENSOR_MEAN_LEVEL_SQL = """
SELECT id, count(vc) AS n, avg(vc) AS vc_avg FROM sensor_readings GROUP BY id
"""


def sensor_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the sum of its non-null levels (null when it has none)."""
    r = readings(spark, tables_dir)
    return r.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("sumvc"))


SENSOR_SUMS_SQL = """
SELECT id, sum(vc::BIGINT) AS sumvc FROM sensor_readings GROUP BY id
"""
