"""Jobs that deliver results to stores: keyed upserts, side outputs, quarantines,
key-value stores and restartable streams.

Each function runs the corresponding job end to end and returns what was
stored.  Outputs go to the folders or clients given by the caller, or to new
folders under the session's shared folder; the matching functions in the other
job modules compute the same rows without writing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.jobs import ads, sensor_misc, sensor_patterns, shop, telemetry
from tideline.plans.ordered import join_on
from tideline.session import fresh_dir
from tideline.sources.kv import ClientFactory, read_entries, write_entries
from tideline.sources.sinks import append_batch, append_version, read_latest, read_newest
from tideline.sources.tables import read_stream


def save(df: DataFrame, path: str | None, label: str) -> DataFrame:
    """Write to a new folder and read it back."""
    path = path or fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hot_items_to_table(spark: SparkSession, tables_dir: str, out_path: str | None = None, n: int = 3) -> DataFrame:
    """Hot items upserted into a table keyed by (w_end, rk): each run appends a version and
    a window's ranks are read from its newest version, so a rerun replaces them."""
    out_path = out_path or fresh_dir(spark, "hot-items")
    append_version(shop.hot_items(spark, tables_dir, n), out_path)
    return read_latest(spark, out_path, ["w_end"]).select("w_start", "w_end", "item_id", "item_count", "rk")


def ingest_app_events(spark: SparkSession, tables_dir: str, valid_path: str | None = None,
                      quarantine_path: str | None = None, checkpoint: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw telemetry log into a typed table and a quarantine of invalid records; the typed rows.

    Both outputs of a micro-batch are appended with its batch id and a
    version; a replayed batch writes a newer version that replaces it when
    read (:func:`read_ingested`), so stops and restarts lose nothing and
    duplicate nothing.
    """
    valid_path = valid_path or fresh_dir(spark, "app-events")
    quarantine_path = quarantine_path or fresh_dir(spark, "app-events-quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = telemetry.parse_app_events(batch).persist()
        version = append_version(telemetry.valid_app_events(parsed).withColumn("batch_id", F.lit(batch_id)),
                                 valid_path)
        append_version(telemetry.quarantined_app_events(parsed).withColumn("batch_id", F.lit(batch_id)),
                       quarantine_path, version)
        parsed.unpersist()

    stream = read_stream(spark, tables_dir, "app_events", files_per_trigger)
    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint or fresh_dir(spark, "app-events-checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_ingested(spark, valid_path).drop("batch_id")


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """An ingest output with each micro-batch taken from its newest version."""
    return read_latest(spark, path, ["batch_id"])


def count_clicks_stream(stream: DataFrame, counts_path: str, blacklist_path: str, checkpoint: str, limit: int = 100) -> None:
    """Number the clicks of each user, ad and local day up to ``limit``; the click that reaches it is blacklisted.

    A micro-batch goes on from the highest numbers stored by earlier ones, so counts continue when the
    stream is started again with the same folders.  Only the days that a batch touches are read.
    """
    spark = stream.sparkSession
    stored = "user_id long, ad_id long, seq long, clicks long, alert boolean, day string, _batch long, _attempt string, _day string"
    append_batch(spark.createDataFrame([], "seq long, _day string"), counts_path, -1, ["_day"])  # makes the folder

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = ads.click_counts(batch, limit).persist()
        days = [r.day for r in new.select("day").distinct().collect()]
        earlier = spark.read.schema(stored).parquet(counts_path).where(F.col("_day").isin(days) & (F.col("_batch") < batch_id)) \
            .groupBy("user_id", "ad_id", "day").agg(F.max("clicks").alias("_so_far"))
        number = F.col("clicks") + F.coalesce("_so_far", F.lit(0))
        counted = join_on(new, earlier, ["user_id", "ad_id", "day"], "left").withColumn("clicks", number) \
            .where(F.col("clicks") <= limit).withColumn("alert", F.col("clicks") == limit).drop("_so_far")
        append_batch(counted.withColumn("_day", F.col("day")), counts_path, batch_id, ["_day"])
        append_batch(ads.blacklist(counted), blacklist_path, batch_id)
        new.unpersist()

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def ad_click_blacklist_outputs(spark: SparkSession, tables_dir: str, counts_path: str | None = None, blacklist_path: str | None = None,
                               limit: int = 100, checkpoint: str | None = None) -> DataFrame:
    """The click log streamed into click counts and a separate blacklist; the counts.

    With the folders of an earlier run, only clicks that are new since then are read and counted on.
    """
    counts_path, blacklist_path = counts_path or fresh_dir(spark, "click-counts"), blacklist_path or fresh_dir(spark, "blacklist")
    count_clicks_stream(read_stream(spark, tables_dir, "ad_clicks"), counts_path, blacklist_path,
                        checkpoint or fresh_dir(spark, "click-counts-checkpoint"), limit)
    return read_newest(spark, counts_path, ["day", "seq"]).select("user_id", "ad_id", "day", "seq", "clicks", "alert")


def route_outputs(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                  routes: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Each route of the sensor log written as its own output folder (``route=<name>``); all routed rows."""
    out_path = out_path or fresh_dir(spark, "routes")
    routed = sensor_misc.route_readings(spark, tables_dir, routes)
    routed.write.mode("errorifexists").partitionBy("route").parquet(out_path)
    return spark.read.schema(routed.schema).parquet(out_path).select(*routed.columns)


def late_window_outputs(spark: SparkSession, tables_dir: str, sums_path: str | None = None,
                        late_path: str | None = None) -> DataFrame:
    """Window totals with their late-data side output written next to them; the totals."""
    save(sensor_patterns.late_rows(spark, tables_dir), late_path, "late-rows")
    return save(sensor_patterns.late_window_sums(spark, tables_dir), sums_path, "window-sums")


def pattern_timeout_outputs(spark: SparkSession, tables_dir: str, matched_path: str | None = None,
                            timeout_path: str | None = None) -> DataFrame:
    """Full matches and timed-out partial matches as two outputs; the rows of both."""
    m = sensor_patterns.pattern_within_timeouts(spark, tables_dir).persist()
    both = save(m.where(F.col("status") == "matched"), matched_path, "matches").union(
        save(sensor_patterns.timed_out(m), timeout_path, "timeouts"))
    m.unpersist()
    return both


def pattern_late_outputs(spark: SparkSession, tables_dir: str, late_path: str | None = None,
                         on_time_path: str | None = None) -> DataFrame:
    """Late readings in their side output, apart from the readings kept for matching; the late ones."""
    save(sensor_patterns.on_time_readings(spark, tables_dir), on_time_path, "on-time-readings")
    return save(sensor_patterns.pattern_late_rows(spark, tables_dir), late_path, "late-readings")


# ---------------------------------------------------------------------------
# Structures of a key-value store

Store = str | ClientFactory | None


def deliver(rows: DataFrame, name: Column, field: Column, value: Column, store: Store, label: str) -> DataFrame:
    """Write one entry per row, and return the entries of the store, or those sent if it is a networked one."""
    entries = rows.select(name.alias("name"), field.cast("string").alias("field"), value.cast("string").alias("value"))
    store = store or fresh_dir(rows.sparkSession, label)
    write_entries(entries, store)
    return read_entries(rows.sparkSession, store) if isinstance(store, str) else entries


def as_json(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def latest_readings_to_store(spark: SparkSession, tables_dir: str, store: Store = None) -> DataFrame:
    """Each sensor's most recently arrived reading as a string under the sensor's id; a rerun sets it again."""
    latest = sensor_misc.latest_reading_by_arrival(spark, tables_dir)
    kept = deliver(latest, F.col("id"), F.lit(""), as_json("ts", "vc", "seq"), store, "latest-readings")
    return kept.select(F.col("name").alias("id"), F.from_json("value", "ts long, vc int, seq long").alias("r")).select("id", "r.*")


def reading_history_to_store(spark: SparkSession, tables_dir: str, store: Store = None) -> DataFrame:
    """Each sensor's readings as one list per sensor, in places given by their arrival offsets."""
    rows = sensor_misc.readings(spark, tables_dir)
    kept = deliver(rows, F.col("id"), F.col("seq"), as_json("ts", "vc"), store, "reading-lists")
    return sensor_misc.history_lists(kept.select(
        F.col("name").alias("id"), F.col("field").cast("long").alias("seq"),
        F.from_json("value", "ts long, vc int").alias("r")).select("id", "seq", "r.*"))


def distinct_readings_to_store(spark: SparkSession, tables_dir: str, store: Store = None) -> DataFrame:
    """Each sensor's distinct (ts, vc) readings as one set per sensor."""
    rows = sensor_misc.readings(spark, tables_dir).select("id", "ts", "vc").distinct()
    kept = deliver(rows, F.col("id"), as_json("ts", "vc"), F.lit(None), store, "reading-sets")
    return sensor_misc.distinct_sets(kept.select(
        F.col("name").alias("id"), F.from_json("field", "ts long, vc int").alias("r")).select("id", "r.*"))


def level_ranking_to_store(spark: SparkSession, tables_dir: str, store: Store = None, name: str = "levels") -> DataFrame:
    """All distinct readings as members of one sorted set scored by level; the members with their places."""
    rows = sensor_misc.level_members(spark, tables_dir)
    kept = deliver(rows, F.lit(name), as_json("id", "ts", "vc"), F.col("vc"), store, "levels")
    return sensor_misc.rank_levels(kept.select(F.from_json("field", "id string, ts long, vc int").alias("r")).select("r.*"))


def sensor_status_to_store(spark: SparkSession, tables_dir: str, store: Store = None, name: str = "sensors") -> DataFrame:
    """The state of every sensor in one shared hash: the field is the sensor's id."""
    state = ["seq", "ts", "vc", "readings", "setting"]
    kept = deliver(sensor_misc.sensor_status(spark, tables_dir), F.lit(name), F.col("id"), as_json(*state), store, "sensors")
    return kept.select(F.col("field").alias("id"), F.from_json(
        "value", "seq long, ts long, vc int, readings long, setting string").alias("r")).select("id", "r.*")
