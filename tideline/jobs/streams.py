"""Jobs that run as Structured Streaming queries or write to external sinks.

Each streaming job reads the stored log as a stream of its files, runs to
the end of the available data (``availableNow``) with a checkpoint in the
shared folder, and returns its output read back; rerunning with the same
checkpoint resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.jobs.shop import hourly_page_view_counts, page_view_rows, top_n_per_window
from tideline.jobs.telemetry import replay_upsert_log, upsert_records
from tideline.operators.lateness import with_watermark_at_arrival
from tideline.operators.sequence import ordinal
from tideline.plans.ordered import join_on
from tideline.session import fresh_dir, rows_per_bucket
from tideline.sources.replay import replay, write_history
from tideline.sources.sinks import (append_batch, append_version, json_records, publish, read_csv_folder, read_latest,
                                    read_below, read_newest, read_topic, write_csv_folder)
from tideline.sources.tables import read_stream, read_table
from tideline.streaming.operators import divert_late_rows_stream, use_rocksdb_state
from tideline.streaming.processors import LEVEL_ALERT_SCHEMA, LevelAlertProcessor


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------------------
# Exactly-once relay

def relay(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Copy a stream into a parquet folder exactly once.

    The file sink commits each micro-batch in its own log next to the data
    and the source offsets in the checkpoint, so a restart resumes after the
    last committed batch and readers see only committed files.
    """
    _run(stream.writeStream.format("parquet").option("path", out_path), checkpoint)


def exactly_once_relay(spark: SparkSession, tables_dir: str, restarts: int = 1) -> DataFrame:
    """The sensor log copied by a restartable stream; every seq appears exactly once."""
    out, ck = fresh_dir(spark, "relay"), fresh_dir(spark, "relay-checkpoint")
    for _ in range(1 + restarts):
        relay(read_stream(spark, tables_dir, "sensor_readings", files_per_trigger=1)
              .select("seq", "id", "ts", "vc"), out, ck)
    return spark.read.parquet(out).select("seq", "id", "ts", "vc")


EXACTLY_ONCE_RELAY_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"


# ---------------------------------------------------------------------------
# One definition for live and stored data

def hourly_page_views_job(df: DataFrame, out_path: str, checkpoint: str | None = None,
                          hours: tuple[int, int] | None = None) -> None:
    """Hourly page views into a table keyed by hour, from a stream or stored history.

    The same transformation serves both.  Every write appends a version and
    each hour is read from its newest version.  No watermark is set: late rows
    still update their hour.  A batch rerun can name its range of ``hours`` (epoch
    seconds, the end excluded): exactly these are replaced, and those without page views go.
    """
    counts = hourly_page_view_counts(df)

    def write(batch: DataFrame, _batch_id: int | None = None) -> None:
        append_version(batch, out_path)

    if df.isStreaming:
        _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    elif hours is None:
        write(counts)
    else:
        start = F.timestamp_seconds(F.col("id") * 3600)
        every = df.sparkSession.range(hours[0] // 3600, -(-hours[1] // 3600)).select(
            start.alias("window_start"), (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"), F.lit(0).cast("long").alias("pv"))
        write(every.unionByName(counts).groupBy("window_start", "window_end").agg(F.sum("pv").alias("pv")).join(
            every.select("window_start"), "window_start", "left_semi"))


def read_hourly_page_views(spark: SparkSession, out_path: str) -> DataFrame:
    return read_latest(spark, out_path, ["window_start"]).select("window_start", "window_end", "pv").where("pv > 0")


def hourly_page_views_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page views computed by the streaming form of the job over the whole stored log.

    The batch form (``hourly_page_views_job`` on a stored frame) gives the
    same rows; tests check both.
    """
    out, ck = fresh_dir(spark, "hourly-pv"), fresh_dir(spark, "hourly-pv-checkpoint")
    hourly_page_views_job(read_stream(spark, tables_dir, "behaviors"), out, ck)
    return read_hourly_page_views(spark, out)


# ---------------------------------------------------------------------------
# Trending items on a stream

def hot_items_stream(stream: DataFrame, counts_path: str, top_path: str, checkpoint: str, n: int = 3,
                     watermark: str | None = None) -> None:
    """Every five minutes, the top ``n`` items of the past hour, maintained by a stream.

    The stream's state is one count per item and five minutes.  Each micro-batch stores the counts that
    changed, laid out by day, and ranks only the windows they are in anew, from the stored counts of
    those days.  A ``watermark`` bounds the state; without one every late row still updates its windows.
    """
    pv = page_view_rows(stream).withColumn("_et", F.timestamp_seconds("ts"))
    if watermark:
        pv = pv.withWatermark("_et", watermark)
    counts = pv.groupBy(F.window("_et", "5 minutes").alias("_w"), "item_id").agg(F.count(F.lit(1)).alias("item_count"))
    slot, day = F.unix_seconds("_w.start") / 300, F.col("slot") / 288
    ends = F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + 12)).alias("end")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(slot.cast("long").alias("slot"), "item_id", "item_count") \
            .withColumn("day", F.floor(day).cast("int")).persist()
        append_batch(changed.repartition("day", "item_id"), counts_path, batch_id, ["day"])
        touched = changed.select(ends).distinct()
        # a changed window holds slots up to an hour away, which may lie in the day before or after
        days = sorted({r.day + d for r in changed.select("day").distinct().collect() for d in (-1, 0, 1)})
        among = F.col("day").isin(days)
        # Counts are shuffled by item and copied into their windows only there, in as many tasks as the copies need.
        # An item has one count per slot, however often it is viewed.
        copies = spark.read.parquet(counts_path).where(among).count() * 12
        tasks = max(spark.sparkContext.defaultParallelism, copies // rows_per_bucket(spark))
        near = read_newest(spark, counts_path, ["item_id", "slot"], among, near=["item_id"], tasks=tasks)
        windows = near.select("item_id", "item_count", ends).join(F.broadcast(touched), "end", "left_semi") \
            .groupBy("end", "item_id").agg(F.sum("item_count").alias("item_count")) \
            .select(F.timestamp_seconds(F.col("end") * 300 - 3600).alias("window_start"),
                    F.timestamp_seconds(F.col("end") * 300).alias("window_end"), "item_id", "item_count")
        append_batch(top_n_per_window(windows, n), top_path, batch_id)
        changed.unpersist()

    with use_rocksdb_state(stream.sparkSession):
        _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_hot_items(spark: SparkSession, top_path: str) -> DataFrame:
    """The current ranking: each window end's newest top items."""
    return read_newest(spark, top_path, ["w_end"]).select("w_start", "w_end", "item_id", "item_count", "rk")


def live_hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table that the streamed page views leave: the top three items of every window."""
    counts, top, ck = (fresh_dir(spark, f"hot-items-{n}") for n in ("counts", "top", "checkpoint"))
    hot_items_stream(read_stream(spark, tables_dir, "behaviors"), counts, top, ck)
    return read_hot_items(spark, top)


# ---------------------------------------------------------------------------
# Upsert log of per-sensor sums

def sensor_sum_log(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Publish each sensor's running sum as an upsert log: a record whenever its sum changes.

    Records carry a JSON key ``{"id"}`` and a JSON value ``{"id", "sumvc"}``;
    every micro-batch appends its records, and a replayed batch's newer copy replaces it.
    """
    sums = stream.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("sumvc"))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(upsert_records(batch, ["id"]), log_path, batch_id)

    _run(sums.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def sensor_sum_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the published per-sensor sum log, replayed keeping the last record per key."""
    log, ck = fresh_dir(spark, "sum-log"), fresh_dir(spark, "sum-log-checkpoint")
    sensor_sum_log(read_stream(spark, tables_dir, "sensor_readings"), log, ck)
    return replay_upsert_log(read_topic(spark, log), "id string", "id string, sumvc long", "batch_id")


def open_orders_upserts(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Publish orders waiting for payment as an upsert log: a record while open, a null value once paid.

    Only the first create time and whether a pay was seen are kept per order, so arrival order and
    repeated rows do not matter.  Deleting an order that was paid before it was published does nothing.
    """
    kind = F.col("event_type")
    orders = stream.groupBy("order_id").agg(F.min(F.when(kind == "create", F.col("ts"))).alias("created_ts"),
                                            F.max(kind == "pay").alias("paid")).where("created_ts is not null")

    def write(batch: DataFrame, batch_id: int) -> None:
        record = F.to_json(F.struct("order_id", "created_ts"))
        publish(batch.select(F.to_json(F.struct("order_id")).alias("key"), F.when(~F.col("paid"), record).alias("value")),
                log_path, batch_id)

    _run(orders.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def open_orders_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders still waiting for payment: the published log replayed to its current state."""
    log, ck = fresh_dir(spark, "open-orders"), fresh_dir(spark, "open-orders-checkpoint")
    open_orders_upserts(read_stream(spark, tables_dir, "order_events"), log, ck)
    return replay_upsert_log(read_topic(spark, log), "order_id long", "order_id long, created_ts long", "batch_id")


OPEN_ORDERS_LOG_SQL = """
SELECT order_id, min(ts) FILTER (event_type = 'create') AS created_ts FROM order_events GROUP BY order_id
HAVING count(*) FILTER (event_type = 'create') > 0 AND count(*) FILTER (event_type = 'pay') = 0
"""


# ---------------------------------------------------------------------------
# Exports

def sensor_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written as a folder of headerless CSV files and read back with the declared schema."""
    out = fresh_dir(spark, "sensor-csv")
    write_csv_folder(read_table(spark, tables_dir, "sensor_readings").select("id", "ts", "vc"), out)
    return read_csv_folder(spark, out, "id string, ts bigint, vc int")


SENSOR_CSV_EXPORT_SQL = "SELECT id, ts, vc FROM sensor_readings"


def sensor_json_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every reading published as a record keyed by sensor id with a JSON value; the records as sent."""
    records = json_records(read_table(spark, tables_dir, "sensor_readings"), "id", ["id", "ts", "vc"])
    target = target or fresh_dir(spark, "sensor-topic")
    publish(records, target)
    if target.startswith("kafka://"):
        return records
    return read_topic(spark, target).select("key", "value")


# ---------------------------------------------------------------------------
# User-written per-key logic with state and timers

# Sensor id and time of the row that closes a stored log, so that the watermark passes all real readings.
END_OF_LOG, END_OF_TIME = "", 4_102_444_800_000


def _level_alerts(rows: DataFrame, delay_ms: int) -> DataFrame:
    """Totals and alerts of a stream of on-time readings, by :class:`LevelAlertProcessor`."""
    # one millisecond more than rows can be late, as a row right at the watermark would be dropped
    timed = rows.select("id", "ts", "seq", "vc").withColumn("et", F.timestamp_millis("ts")) \
        .withWatermark("et", f"{delay_ms + 1} milliseconds")
    return timed.groupBy("id").transformWithStateInPandas(LevelAlertProcessor(), LEVEL_ALERT_SCHEMA, "append", "EventTime")


def _with_late(spark: SparkSession, out: str, late: DataFrame) -> DataFrame:
    apart = late.select("id", F.lit("late").alias("kind"), "seq", "ts", F.col("vc").cast("long").alias("value"))
    return spark.read.schema(LEVEL_ALERT_SCHEMA).parquet(out).where(F.col("id") != END_OF_LOG).union(apart)


def _end_of_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(END_OF_LOG, END_OF_TIME, -1, None)], "id string, ts long, seq long, vc int")


def level_alerts(readings: DataFrame, delay_ms: int = 3000) -> DataFrame:
    """Running totals and timer alerts of a finite stream of readings, late ones set apart.

    Rows are (id, kind, seq, ts, value).  A reading more than ``delay_ms`` behind the
    largest time that arrived before it is late: it is returned as kind ``late`` with
    its level.  Every other reading gives a ``total``, and alarms give ``alert`` rows
    (see :class:`LevelAlertProcessor`).
    """
    spark = readings.sparkSession
    on_time, late, marks, first, second, out = (fresh_dir(spark, f"level-alerts-{n}") for n in
                                                ("on-time", "late", "marks", "divert-checkpoint", "checkpoint", "out"))
    divert_late_rows_stream(readings.select("id", "ts", "seq", "vc"), on_time, late, marks, first, delay=delay_ms)
    stored = spark.read.parquet(on_time)
    append_version(_end_of_log(spark).withColumn("batch_id", F.lit(-1)), on_time)
    with use_rocksdb_state(spark):
        alerts = _level_alerts(spark.readStream.schema(stored.schema).parquet(on_time), delay_ms)
        _run(alerts.writeStream.format("parquet").option("path", out), second)
    return _with_late(spark, out, spark.read.parquet(late))


def stored_level_alerts(readings: DataFrame, delay_ms: int = 3000, rows_per_batch: int | None = None) -> DataFrame:
    """As :func:`level_alerts` for a stored log, however large its sensors are.

    Late readings are told apart in one pass over the table.  The others are played back in
    the order of arrival, ``rows_per_batch`` at a time, so a task holds a sensor's readings of one batch
    and those that the watermark has not passed yet, never its whole log.
    """
    spark = readings.sparkSession
    history, out, checkpoint = (fresh_dir(spark, f"level-alerts-{n}") for n in ("history", "out", "checkpoint"))
    marked = with_watermark_at_arrival(readings.select("id", "ts", "seq", "vc"), delay=delay_ms)
    late = F.coalesce(F.col("ts") <= F.col("wm"), F.lit(False))
    on_time = ordinal(marked.where(~late).drop("wm"), [], ["seq"], "position")
    end = _end_of_log(spark).withColumn("position", F.lit(readings.count() + 1).cast("long"))
    write_history(on_time.unionByName(end), history, rows_per_batch or rows_per_bucket(spark))
    with use_rocksdb_state(spark):
        query = _level_alerts(replay(spark, history, "id string, ts long, seq long, vc int"), delay_ms).writeStream \
            .format("parquet").option("path", out).option("checkpointLocation", checkpoint).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return _with_late(spark, out, marked.where(late))


def keyed_process_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor totals, timer alerts and late readings of the stored sensor log, by logic with state and timers."""
    return stored_level_alerts(read_table(spark, tables_dir, "sensor_readings"))


def running_history_stream(stream: DataFrame, history_path: str, sizes_path: str, checkpoint: str) -> None:
    """Store every reading with its position in its sensor's history, in order of arrival.

    What a sensor has reported after its reading ``k`` are its rows with position <= ``k``.  The length
    of each history is stored with every micro-batch, and the next one goes on from there, also after a restart.
    """
    spark = stream.sparkSession
    append_batch(spark.createDataFrame([], "id string, n long"), sizes_path, -1)  # makes the folder

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_below(batch.sparkSession, sizes_path, batch_id).groupBy("id").agg(F.max("n").alias("_so_far"))
        new = ordinal(batch.select("seq", "id", "ts", "vc"), ["id"], ["seq"], "position")
        placed = join_on(new, earlier, ["id"], "left").withColumn(
            "position", F.col("position") + F.coalesce("_so_far", F.lit(0))).drop("_so_far").persist()
        append_batch(placed, history_path, batch_id)
        append_batch(placed.groupBy("id").agg(F.max("position").alias("n")), sizes_path, batch_id)
        placed.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return read_newest(spark, history_path, ["id", "seq"]).select("seq", "id", "position", "ts", "vc")


def running_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its position in its sensor's history, kept by a restartable stream."""
    history, sizes, ck = (fresh_dir(spark, f"history-{n}") for n in ("readings", "sizes", "checkpoint"))
    running_history_stream(read_stream(spark, tables_dir, "sensor_readings"), history, sizes, ck)
    return read_history(spark, history)


RUNNING_HISTORY_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS position, ts, vc FROM sensor_readings
"""
