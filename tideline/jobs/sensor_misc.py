"""Sensor jobs around settings, routing, table functions and keyed stores.

The key-value style jobs return the exact rows a store holds after the
write; the writers themselves live in :mod:`tideline.sources.sinks`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.scalars import id_parts, upper_or_null as upper_text
from tideline.operators.sequence import rolling
from tideline.plans.ordered import with_ordinal
from tideline.sources.tables import read_table


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "config_updates")


def latest_setting_before(data: DataFrame, settings: DataFrame, key: str, name: str,
                          arrival: str = "ingest_ts", tiebreak: str = "seq") -> DataFrame:
    """Left as-of lookup by arrival: each data row gets the value of the latest
    setting for its key that arrived strictly before it (ties: larger value wins,
    null lowest), or null.

    Both logs are merged per key in arrival order and a running maximum of
    (arrival, has value, value) is carried over the setting rows, so no side
    needs to fit in memory and a busy key is split into buckets.
    """
    d = data.withColumn("_at", F.unix_micros(arrival)).withColumn("_k", F.lit(0)) \
        .withColumn("_cfg", F.lit(None).cast("struct<a:bigint,h:boolean,v:string>"))
    s = settings.select(F.col(name).alias(key), F.unix_micros(arrival).alias("_at"), F.lit(1).alias("_k"),
                        F.struct(F.unix_micros(arrival).alias("a"), F.col("value").isNotNull().alias("h"),
                                 F.col("value").alias("v")).alias("_cfg"))
    for c in data.columns:
        if c not in s.columns:
            s = s.withColumn(c, F.lit(None).cast(data.schema[c].dataType))
    both = d.unionByName(s.select(*d.columns))
    run = rolling(both, [key], ["_at", "_k", tiebreak], [("_last", "max", F.col("_cfg"))])
    out = run.where(F.col("_k") == 0).withColumn("setting", F.col("_last.v"))
    return out.drop("_at", "_k", "_cfg", "_last")


def enrich_with_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading labelled with the latest setting broadcast for its sensor before it arrived."""
    r = readings(spark, tables_dir).select("seq", "id", "ts", "vc", "ingest_ts")
    out = latest_setting_before(r, configs(spark, tables_dir), "id", "name")
    return out.select("seq", "id", "ts", "vc", "setting")


ENRICH_WITH_CONFIG_SQL = """
SELECT r.seq, r.id, r.ts, r.vc,
       (SELECT c.value FROM config_updates c WHERE c.name = r.id AND c.ingest_ts < r.ingest_ts
        ORDER BY c.ingest_ts DESC, c.value DESC NULLS LAST LIMIT 1) AS setting
FROM sensor_readings r
"""


def upper_or_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings with each value upper-cased (full Unicode mapping), null written as ``NULL``."""
    c = configs(spark, tables_dir)
    return c.select("name", "ingest_ts", upper_text(F.col("value")).alias("value_upper"))


def _parts(ids: DataFrame, exclude: str, outer: bool) -> DataFrame:
    parts = F.when(~F.col("id").contains(exclude), id_parts(F.col("id")))
    fn = F.posexplode_outer if outer else F.posexplode
    ex = ids.select("id", fn(parts).alias("_pos", "part"))
    return ex.select("id", (F.col("_pos") + 1).cast("int").alias("position"), "part",
                     F.length("part").cast("int").alias("len"))


def sensor_id_parts(spark: SparkSession, tables_dir: str, exclude: str = "s3") -> DataFrame:
    """Lateral table function: each distinct id cut at '_' into (position, part, length);
    ids containing ``exclude`` yield nothing."""
    return _parts(readings(spark, tables_dir).select("id").distinct(), exclude, outer=False)


def sensor_id_parts_outer(spark: SparkSession, tables_dir: str, exclude: str = "s3") -> DataFrame:
    """As :func:`sensor_id_parts`, keeping ids that yield nothing as one row of nulls."""
    return _parts(readings(spark, tables_dir).select("id").distinct(), exclude, outer=True)


SENSOR_ID_PARTS_SQL = """
WITH s AS (SELECT id, string_split(id, '_') AS p FROM (SELECT DISTINCT id FROM sensor_readings) WHERE NOT contains(id, 's3')),
e AS (SELECT id, p, unnest(range(1, len(p) + 1)) AS position FROM s)
SELECT id, position::INTEGER AS position, p[position] AS part, length(p[position])::INTEGER AS len FROM e
"""

SENSOR_ID_PARTS_OUTER_SQL = SENSOR_ID_PARTS_SQL + """
UNION ALL SELECT DISTINCT id, NULL::INTEGER, NULL::VARCHAR, NULL::INTEGER FROM sensor_readings WHERE contains(id, 's3')
"""

def default_routes(main_id: str = "ws_hot_01", high: int = 30) -> list[tuple[str, Column]]:
    """The shared sensor to ``main``, high readings to ``high``, other readings with a level to ``rest``."""
    return [("main", F.col("id") == main_id), ("high", F.col("vc") > high), ("rest", F.col("vc").isNotNull())]


def route(df: DataFrame, routes: Sequence[tuple[str, Column]]) -> DataFrame:
    """Tag each row with the first route whose condition holds; rows matching none are dropped."""
    expr = None
    for name, cond in routes:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return df.withColumn("route", expr).where(F.col("route").isNotNull())


def route_readings(spark: SparkSession, tables_dir: str, routes: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Sensor rows split into a main output and side outputs by ordered conditions."""
    r = readings(spark, tables_dir).select("seq", "id", "ts", "vc")
    return route(r, default_routes() if routes is None else routes)


ROUTE_READINGS_SQL = """
SELECT seq, id, ts, vc, CASE WHEN id = 'ws_hot_01' THEN 'main' WHEN vc > 30 THEN 'high' ELSE 'rest' END AS route
FROM sensor_readings WHERE id = 'ws_hot_01' OR vc IS NOT NULL
"""


def latest_reading_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, its most recently arrived reading (highest seq)."""
    r = readings(spark, tables_dir)
    last = r.groupBy("id").agg(F.max_by("ts", "seq").alias("ts"), F.max_by("vc", "seq").alias("vc"),
                               F.max("seq").alias("seq"))
    return last


LATEST_READING_BY_ARRIVAL_SQL = """
SELECT id, arg_max(ts, seq) AS ts, arg_max({'v': vc}, seq).v AS vc, max(seq) AS seq FROM sensor_readings GROUP BY id
"""


def latest_reading_by_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the reading with the highest ts (then highest seq)."""
    r = readings(spark, tables_dir)
    last = r.groupBy("id").agg(F.max(F.struct("ts", "seq", "vc")).alias("_r"))
    return last.select("id", "_r.ts", "_r.vc", "_r.seq")


LATEST_READING_BY_EVENT_TIME_SQL = """
SELECT id, max(ts) AS ts, arg_max({'v': vc}, (ts, seq)).v AS vc, arg_max(seq, (ts, seq)) AS seq
FROM sensor_readings GROUP BY id
"""


def reading_history_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, every reading as (ts, vc, seq), newest arrival first."""
    return history_lists(readings(spark, tables_dir))


def history_lists(r: DataFrame) -> DataFrame:
    lists = r.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("seq", "ts", "vc")), asc=False).alias("_l"))
    return lists.select("id", F.transform("_l", lambda x: F.struct(x["ts"].alias("ts"), x["vc"].alias("vc"),
                                                                   x["seq"].alias("seq"))).alias("readings"))


READING_HISTORY_BY_ID_SQL = """
SELECT id, list({'ts': ts, 'vc': vc, 'seq': seq} ORDER BY seq DESC) AS readings FROM sensor_readings GROUP BY id
"""


def distinct_readings_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the set of distinct (ts, vc) pairs sorted by ts then vc (null first).

    Duplicates are removed by a partial aggregate before the per-sensor collection.
    """
    return distinct_sets(readings(spark, tables_dir).select("id", "ts", "vc").distinct())


def distinct_sets(pairs: DataFrame) -> DataFrame:
    sets = pairs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("ts", "vc"))).alias("readings"))
    return sets


DISTINCT_READINGS_BY_ID_SQL = """
SELECT id, list({'ts': ts, 'vc': vc} ORDER BY ts, vc NULLS FIRST) AS readings
FROM (SELECT DISTINCT id, ts, vc FROM sensor_readings) GROUP BY id
"""


def level_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct readings that have a level."""
    return readings(spark, tables_dir).where(F.col("vc").isNotNull()).select("id", "ts", "vc").distinct()


def rank_levels(m: DataFrame, time_width_ms: int = 3600 * 1000) -> DataFrame:
    """Distinct readings with their place by level: place 1 is the highest, ties by id (binary order) then ts.

    A place is the number of readings at higher levels, plus those of earlier ids at
    the same level, plus the position among the id's readings at that level, which is
    counted in buckets of time.  Only the table of distinct levels meets in one task.
    """
    def before(w) -> Column:
        return F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    per_id = m.groupBy("vc", "id").agg(F.count("*").alias("n"))
    levels = per_id.groupBy("vc").agg(F.sum("n").alias("n")).select("vc", before(Window.orderBy(F.desc("vc"))).alias("higher"))
    ids = per_id.select("vc", "id", before(Window.partitionBy("vc").orderBy("id")).alias("earlier"))
    timed = m.withColumn("_bk", F.floor(F.col("ts") / F.lit(time_width_ms)))
    at = with_ordinal(timed, ["vc", "id"], ["ts"], "_bk", "at")
    return at.join(ids, ["vc", "id"]).join(levels, "vc") \
        .select("id", "ts", "vc", (F.col("higher") + F.col("earlier") + F.col("at")).alias("place"))


def level_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_levels(level_members(spark, tables_dir))


LEVEL_RANKING_SQL = """
SELECT id, ts, vc, row_number() OVER (ORDER BY vc DESC, id, ts) AS place
FROM (SELECT DISTINCT id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL)
"""


def sensor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, its last arrived reading, its number of readings and its newest setting.

    Of settings that arrived together the largest value wins, null being the lowest.
    """
    now = readings(spark, tables_dir).groupBy("id").agg(
        F.max("seq").alias("seq"), F.max_by("ts", "seq").alias("ts"), F.max_by("vc", "seq").alias("vc"),
        F.count(F.lit(1)).alias("readings"))
    newest = configs(spark, tables_dir).groupBy(F.col("name").alias("id")).agg(
        F.max(F.struct("ingest_ts", "value"))["value"].alias("setting"))
    return now.join(newest, "id", "left")


SENSOR_STATUS_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ingest_ts DESC, value DESC NULLS LAST) AS rn FROM config_updates),
r AS (SELECT id, max(seq) AS seq, arg_max(ts, seq) AS ts, arg_max({'v': vc}, seq).v AS vc, count(*) AS readings
      FROM sensor_readings GROUP BY id)
SELECT r.*, c.value AS setting FROM r LEFT JOIN c ON c.name = r.id AND c.rn = 1
"""
