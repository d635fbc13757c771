"""Event-pattern and late-data jobs over the water-level sensor log.

Stages used throughout: A is a high reading (vc > 50), B a low reading
(vc < 10) and C a mid-level reading (20 <= vc <= 30); a null level matches
no stage.  Each sensor's rows are taken in (ts, seq) order, however late
they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import patterns as P
from tideline.operators.lateness import classify_window_lateness, late_rows_at_arrival, with_watermark_at_arrival
from tideline.sources.tables import read_table

HIGH, LOW = 50, 10


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings").select("id", "ts", "vc", "seq")


def stages(high: int = HIGH, low: int = LOW) -> dict[str, Column]:
    vc = F.col("vc")
    return {"A": vc > high, "B": vc < low, "C": vc.between(20, 30)}


def sensor_events(spark: SparkSession, tables_dir: str, **extra: Column) -> P.Events:
    return P.Events(readings(spark, tables_dir), ["id"], "ts", "seq", **{**stages(), **extra})


def pattern_conditions(spark: SparkSession, tables_dir: str, condition: Column | None = None) -> DataFrame:
    """Readings that meet one combined condition; by default ``(vc > 50 and id = 'ws_hot_01') or (20 <= vc <= 30)``."""
    vc = F.col("vc")
    default = ((vc > HIGH) & (F.col("id") == "ws_hot_01")) | vc.between(20, 30)
    ev = sensor_events(spark, tables_dir, M=default if condition is None else condition)
    return P.single(ev, "M").select("seq", "id", "ts", "vc")


PATTERN_CONDITIONS_SQL = """
SELECT seq, id, ts, vc FROM sensor_readings WHERE (vc > 50 AND id = 'ws_hot_01') OR (vc BETWEEN 20 AND 30)
"""

_ORDERED = """WITH o AS (SELECT id, ts, vc, seq, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS rn,
  coalesce(vc > 50, false) AS a, coalesce(vc < 10, false) AS b, coalesce(vc BETWEEN 20 AND 30, false) AS c
  FROM sensor_readings)"""


def pattern_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A high reading immediately followed by a low reading of the same sensor."""
    out = P.next_is(sensor_events(spark, tables_dir), "A", "B")
    return out.select("id", F.col("seq").alias("a_seq"), F.col("n_seq").alias("b_seq"))


PATTERN_NEXT_SQL = _ORDERED + """
SELECT x.id, x.seq AS a_seq, y.seq AS b_seq FROM o x JOIN o y ON x.id = y.id AND y.rn = x.rn + 1 WHERE x.a AND y.b
"""


def pattern_not_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High readings whose next reading exists and is not low."""
    out = P.next_is(sensor_events(spark, tables_dir), "A", "B", negate=True)
    return out.select("id", F.col("seq").alias("a_seq"))


PATTERN_NOT_NEXT_SQL = _ORDERED + """
SELECT x.id, x.seq AS a_seq FROM o x JOIN o y ON x.id = y.id AND y.rn = x.rn + 1 WHERE x.a AND NOT y.b
"""


def pattern_followed_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each high reading paired with the first later low reading."""
    out = P.followed_by(sensor_events(spark, tables_dir), "A", "B")
    return out.select("id", F.col("seq").alias("a_seq"), F.col("b_s").alias("b_seq"))


PATTERN_FOLLOWED_BY_SQL = _ORDERED + """
SELECT id, a_seq, b_seq FROM (
  SELECT x.id, x.seq AS a_seq, y.seq AS b_seq, row_number() OVER (PARTITION BY x.id, x.rn ORDER BY y.rn) AS k
  FROM o x JOIN o y ON x.id = y.id AND y.rn > x.rn WHERE x.a AND y.b) WHERE k = 1
"""


def pattern_followed_by_any(spark: SparkSession, tables_dir: str, within_ms: int = 2000) -> DataFrame:
    """Each high reading with every later low reading less than two seconds after it."""
    out = P.followed_by_any(sensor_events(spark, tables_dir), "A", "B", within_ms)
    return out.select("id", F.col("seq").alias("a_seq"), F.col("b_s").alias("b_seq"))


PATTERN_FOLLOWED_BY_ANY_SQL = _ORDERED + """
SELECT x.id, x.seq AS a_seq, y.seq AS b_seq FROM o x JOIN o y ON x.id = y.id AND y.rn > x.rn
WHERE x.a AND y.b AND y.ts - x.ts < 2000
"""


def pattern_not_followed_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A high reading, then the first later mid-level reading, with no low reading between."""
    out = P.not_followed_by(sensor_events(spark, tables_dir), "A", "B", "C")
    return out.select("id", F.col("seq").alias("a_seq"), F.col("c_s").alias("c_seq"))


PATTERN_NOT_FOLLOWED_BY_SQL = _ORDERED + """,
fc AS (SELECT id, a_seq, c_seq, c_rn, a_rn FROM (
  SELECT x.id, x.seq AS a_seq, y.seq AS c_seq, y.rn AS c_rn, x.rn AS a_rn,
         row_number() OVER (PARTITION BY x.id, x.rn ORDER BY y.rn) AS k
  FROM o x JOIN o y ON x.id = y.id AND y.rn > x.rn WHERE x.a AND y.c) WHERE k = 1)
SELECT id, a_seq, c_seq FROM fc
WHERE NOT EXISTS (SELECT 1 FROM o z WHERE z.id = fc.id AND z.b AND z.rn > fc.a_rn AND z.rn < fc.c_rn)
"""


def pattern_times(spark: SparkSession, tables_dir: str, count: int = 2) -> DataFrame:
    """``count`` high readings in succession; other readings may lie between.  Columns a1_seq, a2_seq, ..."""
    out = P.successive(sensor_events(spark, tables_dir), "A", count)
    return out.select("id", *[F.col("seq_all")[i].alias(f"a{i + 1}_seq") for i in range(count)])


PATTERN_TIMES_SQL = """
SELECT id, seq AS a1_seq, a2_seq FROM (
  SELECT id, seq, lead(seq) OVER (PARTITION BY id ORDER BY ts, seq) AS a2_seq FROM sensor_readings WHERE vc > 50)
WHERE a2_seq IS NOT NULL
"""


def pattern_times_range(spark: SparkSession, tables_dir: str, n: int = 2, m: int = 4) -> DataFrame:
    """Runs of ``n`` to ``m`` successive high readings of a sensor (other readings may lie
    between): every start and every length, with the run's seqs in order."""
    out = P.times(sensor_events(spark, tables_dir), "A", n, m)
    return out.select("id", "seqs", "n")


PATTERN_TIMES_RANGE_SQL = """
WITH a AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS rn FROM sensor_readings WHERE vc > 50),
s AS (SELECT x.id, x.rn, l.len, y.seq, y.rn AS yrn
      FROM a x CROSS JOIN (SELECT unnest([2, 3, 4]) AS len) l
      JOIN a y ON y.id = x.id AND y.rn BETWEEN x.rn AND x.rn + l.len - 1)
SELECT id, list(seq ORDER BY yrn) AS seqs, len::INTEGER AS n FROM s GROUP BY id, rn, len HAVING count(*) = len
"""


def pattern_consecutive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two high readings adjacent in the sensor's event-time order."""
    out = P.adjacent_pairs(sensor_events(spark, tables_dir), "A")
    return out.select("id", F.col("seq").alias("a1_seq"), F.col("n_seq").alias("a2_seq"))


PATTERN_CONSECUTIVE_SQL = _ORDERED + """
SELECT x.id, x.seq AS a1_seq, y.seq AS a2_seq FROM o x JOIN o y ON x.id = y.id AND y.rn = x.rn + 1 WHERE x.a AND y.a
"""


def pattern_combinations(spark: SparkSession, tables_dir: str, within_ms: int = 2000) -> DataFrame:
    """Every ordered pair of high readings of a sensor less than two seconds apart."""
    out = P.combinations(sensor_events(spark, tables_dir), "A", within_ms)
    return out.select("id", F.col("seq").alias("a1_seq"), F.col("_s2").alias("a2_seq"))


PATTERN_COMBINATIONS_SQL = _ORDERED + """
SELECT x.id, x.seq AS a1_seq, y.seq AS a2_seq FROM o x JOIN o y ON x.id = y.id AND y.rn > x.rn
WHERE x.a AND y.a AND y.ts - x.ts < 2000
"""


def pattern_one_or_more_until(spark: SparkSession, tables_dir: str, within_ms: int = 2000) -> DataFrame:
    """Runs of two or more high readings, stopped by a low reading, spanning less than two seconds."""
    out = P.runs_until(sensor_events(spark, tables_dir), "A", "B", within_ms)
    return out.select("id", F.col("seq").alias("first_seq"), F.col("_s2").alias("last_seq"), "n")


PATTERN_ONE_OR_MORE_UNTIL_SQL = _ORDERED + """,
s AS (SELECT *, sum(b::INT) OVER (PARTITION BY id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seg FROM o),
a AS (SELECT *, coalesce(seg, 0) AS sg, row_number() OVER (PARTITION BY id ORDER BY rn) AS arn FROM s WHERE a)
SELECT x.id, x.seq AS first_seq, y.seq AS last_seq, (y.arn - x.arn + 1)::INTEGER AS n
FROM a x JOIN a y ON x.id = y.id AND x.sg = y.sg AND y.arn > x.arn WHERE y.ts - x.ts < 2000
"""


def pattern_greedy(spark: SparkSession, tables_dir: str, at_least: int = 2) -> DataFrame:
    """For each high reading, the longest run of high readings from it up to the next low reading
    (at least two), with that low reading: a greedy repetition followed by the next stage."""
    out = P.greedy(sensor_events(spark, tables_dir), "A", "B", at_least)
    return out.select("id", F.col("seq").alias("first_seq"), F.col("last_a.s").alias("last_seq"), "n",
                      F.col("closer.s").alias("b_seq"))


PATTERN_GREEDY_SQL = _ORDERED + """,
s AS (SELECT *, coalesce(sum(b::INT) OVER (PARTITION BY id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM o),
g AS (SELECT id, seg, max(CASE WHEN b THEN seq END) AS b_seq, arg_max(CASE WHEN a THEN seq END, CASE WHEN a THEN rn END) AS last_seq
      FROM s GROUP BY id, seg),
a AS (SELECT id, seg, seq, count(*) OVER (PARTITION BY id, seg ORDER BY rn DESC) AS n FROM s WHERE a)
SELECT a.id, a.seq AS first_seq, g.last_seq, a.n::INTEGER AS n, g.b_seq
FROM a JOIN g USING (id, seg) WHERE g.b_seq IS NOT NULL AND a.n >= 2
"""


def pattern_optional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each low reading alone, and also with an immediately preceding high reading."""
    out = P.optional_then(sensor_events(spark, tables_dir), "A", "B")
    return out.select("id", F.col("a_s").alias("a_seq"), F.col("b_s").alias("b_seq"))


PATTERN_OPTIONAL_SQL = _ORDERED + """
SELECT id, NULL::BIGINT AS a_seq, seq AS b_seq FROM o WHERE b
UNION ALL
SELECT y.id, x.seq, y.seq FROM o x JOIN o y ON x.id = y.id AND y.rn = x.rn + 1 WHERE x.a AND y.b
"""


def pattern_group(spark: SparkSession, tables_dir: str, repeats: int = 2) -> DataFrame:
    """A high-then-low pair repeated in succession.  Columns a1_seq, b1_seq, a2_seq, b2_seq, ..."""
    out = P.group_times(sensor_events(spark, tables_dir), "A", "B", repeats)
    return out.select("id", *[F.col(c)[i].alias(f"{stage}{i + 1}_seq") for i in range(repeats)
                              for stage, c in (("a", "seq_all"), ("b", "b_s_all"))])


PATTERN_GROUP_SQL = _ORDERED + """,
g AS (SELECT x.id, x.seq AS a_seq, y.seq AS b_seq, row_number() OVER (PARTITION BY x.id ORDER BY x.rn) AS grn
      FROM o x JOIN o y ON x.id = y.id AND y.rn = x.rn + 1 WHERE x.a AND y.b)
SELECT g1.id, g1.a_seq AS a1_seq, g1.b_seq AS b1_seq, g2.a_seq AS a2_seq, g2.b_seq AS b2_seq
FROM g g1 JOIN g g2 ON g1.id = g2.id AND g2.grn = g1.grn + 1
"""


def pattern_within_timeouts(spark: SparkSession, tables_dir: str, within_ms: int = 2000) -> DataFrame:
    """A high reading immediately followed by a low one within two seconds (``matched``), and
    partial matches whose time ran out (``timeout``); a wrong next row breaks the match."""
    out = P.next_within(sensor_events(spark, tables_dir), "A", "B", within_ms)
    return out.select("id", F.col("seq").alias("a_seq"),
                      F.when(F.col("status") == "matched", F.col("b_s")).alias("b_seq"), "status")


def timed_out(matches: DataFrame) -> DataFrame:
    """The side output of partial matches that ran out of time."""
    return matches.where(F.col("status") == "timeout")


PATTERN_WITHIN_TIMEOUTS_SQL = _ORDERED + """
SELECT x.id, x.seq AS a_seq, CASE WHEN y.ts - x.ts < 2000 THEN y.seq END AS b_seq,
       CASE WHEN y.rn IS NULL OR y.ts - x.ts >= 2000 THEN 'timeout' ELSE 'matched' END AS status
FROM o x LEFT JOIN o y ON x.id = y.id AND y.rn = x.rn + 1
WHERE x.a AND (y.rn IS NULL OR y.ts - x.ts >= 2000 OR y.b)
"""


def pattern_skip_past_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One or more high readings then a low reading, matches never overlapping."""
    out = P.skip_past_last(sensor_events(spark, tables_dir), "A", "B")
    return out.select("id", F.col("first_a.s").alias("first_a_seq"), F.col("last_a.s").alias("last_a_seq"),
                      F.col("closer.s").alias("b_seq"), F.col("n_a").cast("int").alias("n_a"))


PATTERN_SKIP_PAST_LAST_SQL = _ORDERED + """,
s AS (SELECT *, coalesce(sum(b::INT) OVER (PARTITION BY id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM o)
SELECT id, arg_min(CASE WHEN a THEN seq END, CASE WHEN a THEN rn END) AS first_a_seq,
       arg_max(CASE WHEN a THEN seq END, CASE WHEN a THEN rn END) AS last_a_seq,
       max(CASE WHEN b THEN seq END) AS b_seq, count(CASE WHEN a THEN 1 END)::INTEGER AS n_a
FROM s GROUP BY id, seg HAVING max(CASE WHEN b THEN seq END) IS NOT NULL AND count(CASE WHEN a THEN 1 END) >= 1
"""


def pattern_skip_to_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One or more high readings then a low reading: one match per starting reading, overlaps kept."""
    out = P.skip_to_next(sensor_events(spark, tables_dir), "A", "B")
    return out.select("id", F.col("seq").alias("first_a_seq"), F.col("last_a.s").alias("last_a_seq"),
                      F.col("closer.s").alias("b_seq"), F.col("n_a").cast("int").alias("n_a"))


PATTERN_SKIP_TO_NEXT_SQL = _ORDERED + """,
f AS (SELECT x.id, x.rn, x.seq, min(y.rn) AS brn FROM o x JOIN o y ON x.id = y.id AND y.rn > x.rn AND y.b WHERE x.a GROUP BY ALL)
SELECT id, seq AS first_a_seq, last_value(seq) OVER w AS last_a_seq, (SELECT o.seq FROM o WHERE o.id = f.id AND o.rn = brn) AS b_seq,
       count(*) OVER w::INTEGER AS n_a
FROM f WINDOW w AS (PARTITION BY id, brn ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


# ---------------------------------------------------------------------------
# Watermarks and late data

def lateness_audit(spark: SparkSession, tables_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Each reading's watermark at arrival and how far behind it the reading was."""
    w = with_watermark_at_arrival(readings(spark, tables_dir), "ts", "seq", delay_ms)
    behind = F.when(F.col("wm").isNotNull() & (F.col("ts") <= F.col("wm")), F.col("wm") - F.col("ts")).otherwise(0)
    return w.select("seq", "id", "ts", "wm", behind.cast("long").alias("behind_ms"))


LATENESS_AUDIT_SQL = """
WITH w AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm
           FROM sensor_readings)
SELECT seq, id, ts, wm, CASE WHEN wm IS NOT NULL AND ts <= wm THEN wm - ts ELSE 0 END AS behind_ms FROM w
"""


def _classified(spark, tables_dir, size_ms, grace_ms, delay_ms):
    return classify_window_lateness(readings(spark, tables_dir), "ts", size_ms, grace_ms, "seq", delay_ms)


def late_window_sums(spark: SparkSession, tables_dir: str, size_ms: int = 5000, grace_ms: int = 2000,
                     delay_ms: int = 3000) -> DataFrame:
    """Five-second totals over all sensors: on-time firing plus one refiring per straggler in grace."""
    c = _classified(spark, tables_dir, size_ms, grace_ms, delay_ms).where(F.col("lateness") != "dropped")
    out = c.groupBy("_ws").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum"),
        (F.max((F.col("lateness") == "on_time").cast("long"))
         + F.sum((F.col("lateness") == "grace").cast("long"))).alias("firings"))
    return out.select(F.timestamp_millis("_ws").alias("window_start"),
                      F.timestamp_millis(F.col("_ws") + size_ms).alias("window_end"), "cnt", "vc_sum", "firings")


_LATE_BASE = """WITH w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm,
                  ts - ts % 5000 AS ws FROM sensor_readings),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 4999 THEN 'on_time' WHEN wm < ws + 4999 + 2000 THEN 'grace'
                     ELSE 'dropped' END AS lateness FROM w)"""

LATE_WINDOW_SUMS_SQL = _LATE_BASE + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS cnt, sum(vc::BIGINT) AS vc_sum,
       max((lateness = 'on_time')::BIGINT) + sum((lateness = 'grace')::BIGINT) AS firings
FROM c WHERE lateness <> 'dropped' GROUP BY ws
"""


def late_rows(spark: SparkSession, tables_dir: str, size_ms: int = 5000, grace_ms: int = 2000,
              delay_ms: int = 3000) -> DataFrame:
    """The late-data side output: readings whose window closed beyond the grace period."""
    c = _classified(spark, tables_dir, size_ms, grace_ms, delay_ms).where(F.col("lateness") == "dropped")
    return c.select("seq", "id", "ts", "vc", F.timestamp_millis("_ws").alias("window_start"))


LATE_ROWS_SQL = _LATE_BASE + """
SELECT seq, id, ts, vc, make_timestamp(ws * 1000) AS window_start FROM c WHERE lateness = 'dropped'
"""


def pattern_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings behind the watermark of ordered time (no delay); they are kept out of matching."""
    out = late_rows_at_arrival(readings(spark, tables_dir), "ts", "seq", 0)
    return out.select("seq", "id", "ts", "wm")


def on_time_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings not behind the ordered-time watermark: the input that pattern matching keeps."""
    r = readings(spark, tables_dir)
    w = with_watermark_at_arrival(r, "ts", "seq", 0)
    return w.where(F.col("wm").isNull() | (F.col("ts") > F.col("wm"))).drop("wm")


PATTERN_LATE_ROWS_SQL = """
WITH w AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
           FROM sensor_readings)
SELECT seq, id, ts, wm FROM w WHERE wm IS NOT NULL AND ts <= wm
"""
