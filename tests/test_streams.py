"""Streaming and sink jobs: stream equals batch, exact round trips, restarts."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tideline.jobs import shop, streams
from tideline.session import fresh_dir
from tideline.sources.tables import SCHEMAS, read_stream, read_table

from .compare import assert_same, rows_of_duck, rows_of_spark
from .conftest import duck


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_exactly_once_relay(spark, tables):
    got = rows_of_spark(streams.exactly_once_relay(spark, tables, restarts=2))
    assert_same(got, rows_of_duck(duck(tables), streams.EXACTLY_ONCE_RELAY_SQL))


def test_hourly_page_views_stream_equals_batch(spark, tables):
    expected = rows_of_duck(duck(tables), shop.HOURLY_PAGE_VIEWS_SQL)
    assert_same(rows_of_spark(streams.hourly_page_views_backfill(spark, tables)), expected)
    out = fresh_dir(spark, "hourly-batch")
    streams.hourly_page_views_job(read_table(spark, tables, "behaviors"), out)
    assert_same(rows_of_spark(streams.read_hourly_page_views(spark, out)), expected)


def test_hourly_page_views_rerun_replaces_hours(spark, sf001):
    out = fresh_dir(spark, "hourly-rerun")
    b = read_table(spark, sf001, "behaviors")
    streams.hourly_page_views_job(b, out)
    first_day = b.where(F.col("ts") < 1741046400)          # 2025-03-04 00:00 UTC
    streams.hourly_page_views_job(first_day, out)           # rerun one day: same rows, no duplicates
    assert_same(rows_of_spark(streams.read_hourly_page_views(spark, out)),
                rows_of_duck(duck(sf001), shop.HOURLY_PAGE_VIEWS_SQL))


def test_hourly_page_views_rerun_empties_hours(spark):
    out, hour = fresh_dir(spark, "hourly-empty"), 1_741_046_400
    views = spark.createDataFrame([(1, 1, None, "pv", hour + 3600 * h) for h in (0, 1, 1, 2)], SCHEMAS["behaviors"])
    streams.hourly_page_views_job(views, out)
    # a rerun over the first two hours, after the rows of the second were withdrawn
    streams.hourly_page_views_job(views.where(F.col("ts") != hour + 3600), out, hours=(hour, hour + 7200))
    found = streams.read_hourly_page_views(spark, out).select(F.unix_seconds("window_start"), "pv")
    assert sorted(rows_of_spark(found)) == [(hour, 1), (hour + 7200, 1)]


def test_sensor_sum_upsert_log(spark, tables):
    got = rows_of_spark(streams.sensor_sum_upsert(spark, tables))
    assert_same(got, rows_of_duck(duck(tables), "SELECT id, sum(vc::BIGINT) FROM sensor_readings GROUP BY id"))


def test_sensor_csv_round_trip(spark, tables):
    got = rows_of_spark(streams.sensor_csv_export(spark, tables))
    assert_same(got, rows_of_duck(duck(tables), streams.SENSOR_CSV_EXPORT_SQL))


def test_sensor_json_export(spark, tables):
    recs = streams.sensor_json_export(spark, tables).collect()
    decoded = [(r.key, *[json.loads(r.value)[k] for k in ("id", "ts", "vc")]) for r in recs]
    assert all(set(json.loads(r.value)) == {"id", "ts", "vc"} for r in recs)
    assert_same(decoded, rows_of_duck(duck(tables), "SELECT id, id, ts, vc FROM sensor_readings"))


def test_keyed_process_covers_every_reading(spark, sf001):
    out = streams.keyed_process_alerts(spark, sf001)
    readings = read_table(spark, sf001, "sensor_readings")
    assert_same(rows_of_spark(out.where("kind <> 'alert'").select("seq")), rows_of_spark(readings.select("seq")))
    assert out.where("kind = 'late'").count() > 0


@pytest.mark.parametrize("files", [1, 4])
def test_level_alerts_do_not_depend_on_batches(spark, files):
    # (ts, level): made up so that alarms go off between readings, are cancelled at the last moment, and pend at the end
    readings = [(0, 50), (1000, 20), (5001, 5), (6000, 40), (11_000, 10), (12_000, None), (13_000, 31), (2000, 7), (30_000, 90), (28_000, 3)]
    start, folder = 1_700_000_000_000, fresh_dir(spark, "readings")
    schema = "id string, ts long, seq long, vc int"
    size = -(-len(readings) // files)
    for i in range(files):
        part = [("a", start + ts, seq, vc) for seq, (ts, vc) in enumerate(readings) if seq // size == i]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
    out = streams.level_alerts(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder))
    got = sorted((r.kind, r.ts - start, r.value) for r in out.where("kind <> 'total'").collect())
    assert got == [("alert", 5000, 70), ("alert", 18_000, 156), ("alert", 35_000, 249), ("late", 2000, 7)]


@pytest.mark.parametrize("rows_per_batch", [500, 4000, None])
def test_stored_level_alerts_equal_live_ones(spark, rows_per_batch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    live = rows_of_spark(streams.level_alerts(read_stream(spark, tables, "sensor_readings")))
    stored = streams.stored_level_alerts(read_table(spark, tables, "sensor_readings"), rows_per_batch=rows_per_batch)
    assert_same(rows_of_spark(stored), live)


def test_running_history_goes_on_after_restarts(spark, odd):
    log, history, sizes, ck = (fresh_dir(spark, n) for n in ("readings", "history", "sizes", "history-checkpoint"))
    readings = read_table(spark, odd, "sensor_readings")
    middle, = readings.approxQuantile("seq", [0.5], 0)
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        readings.where(part).coalesce(1).write.mode("append").parquet(log)
        for _ in range(2):
            streams.running_history_stream(spark.readStream.schema(readings.schema).parquet(log), history, sizes, ck)
    assert_same(rows_of_spark(streams.read_history(spark, history)), rows_of_duck(duck(odd), streams.RUNNING_HISTORY_SQL))


def test_hot_items_stream_equals_batch(spark, sf001):
    counts, top, ck = (fresh_dir(spark, n) for n in ("hot-counts", "hot-top", "hot-checkpoint"))
    streams.hot_items_stream(read_stream(spark, sf001, "behaviors", files_per_trigger=1), counts, top, ck)
    got = rows_of_spark(streams.read_hot_items(spark, top))
    assert_same(got, rows_of_duck(duck(sf001), shop.HOT_ITEMS_SQL))
