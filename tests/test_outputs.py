"""Jobs that write to stores: idempotent reruns, side outputs, quarantine, key-value stores."""

import os

import pytest
from pyspark.sql import functions as F

from tideline.jobs import ads, orders, outputs, sensor_misc, shop
from tideline.session import fresh_dir
from tideline.sources.kv import read_entries
from tideline.sources.sinks import latest_rows, read_newest, read_topic
from tideline.sources.tables import read_table

from .compare import assert_same, rows_of_duck, rows_of_spark
from .conftest import duck


def test_hot_items_upsert_rerun_keeps_one_row_per_key(spark, sf001):
    out = fresh_dir(spark, "hot-items")
    outputs.hot_items_to_table(spark, sf001, out)
    t = outputs.hot_items_to_table(spark, sf001, out)
    assert t.groupBy("w_end", "rk").count().where("count > 1").count() == 0
    assert_same(rows_of_spark(t), rows_of_duck(duck(sf001), shop.HOT_ITEMS_SQL))


def test_blacklist_side_output(spark, sf001):
    c, b = fresh_dir(spark, "counts"), fresh_dir(spark, "blacklist")
    outputs.ad_click_blacklist_outputs(spark, sf001, c, b, limit=20)
    counts, black = spark.read.parquet(c), spark.read.parquet(b)
    assert black.count() == counts.where("alert").count() > 0
    assert counts.groupBy("user_id", "ad_id", "day").agg(F.max("clicks").alias("m")).where("m > 20").count() == 0


def test_click_counts_continue_across_restarts(spark, odd):
    """The log arrives in three parts, the job is started again for each, and nothing is counted twice or afresh."""
    log, counts, black, ck = (fresh_dir(spark, n) for n in ("clicks", "counts", "blacklist", "clicks-checkpoint"))
    clicks = read_table(spark, odd, "ad_clicks").where("seq is not null")
    first, second = clicks.approxQuantile("seq", [0.3, 0.6], 0)
    for part in (F.col("seq") <= first, (F.col("seq") > first) & (F.col("seq") <= second), F.col("seq") > second):
        clicks.where(part).coalesce(1).write.mode("append").parquet(log)
        for _ in range(2):
            outputs.count_clicks_stream(spark.readStream.schema(clicks.schema).parquet(log), counts, black, ck, limit=3)
    got = read_newest(spark, counts, ["day", "seq"]).select("user_id", "ad_id", "day", "seq", "clicks", "alert")
    assert_same(rows_of_spark(got), rows_of_spark(ads.click_counts(clicks, 3)))
    assert_same(rows_of_spark(read_newest(spark, black, ["seq"])), rows_of_spark(ads.blacklist(got)))


def test_routes_are_separate_outputs(spark, odd):
    out = fresh_dir(spark, "routes")
    outputs.route_outputs(spark, odd, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=high", "route=main", "route=rest"]
    total = spark.read.parquet(out).count()
    assert total == sensor_misc.route_readings(spark, odd).count()


STORED = [
    (outputs.latest_readings_to_store, sensor_misc.LATEST_READING_BY_ARRIVAL_SQL),
    (outputs.reading_history_to_store, sensor_misc.READING_HISTORY_BY_ID_SQL),
    (outputs.distinct_readings_to_store, sensor_misc.DISTINCT_READINGS_BY_ID_SQL),
    (outputs.level_ranking_to_store, sensor_misc.LEVEL_RANKING_SQL),
    (outputs.sensor_status_to_store, sensor_misc.SENSOR_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", STORED, ids=[c[0].__name__ for c in STORED])
def test_structures_hold_each_entry_once_after_a_rerun(spark, odd, job, sql):
    store = fresh_dir(spark, "store")
    job(spark, odd, store)
    assert_same(rows_of_spark(job(spark, odd, store)), rows_of_duck(duck(odd), sql))
    entries = read_entries(spark, store)
    assert entries.count() == entries.select("name", "field").distinct().count() > 0


def test_exceptions_are_keyless_records_in_the_partition_the_caller_chose(spark, odd):
    topic = fresh_dir(spark, "exceptions")
    orders.settlement_exceptions(spark, odd, topic, F.when(F.col("reason") == "no_receipt", 0).otherwise(1))
    records = read_topic(spark, topic)
    assert records.where("key is not null").count() == 0
    assert {(r.partition, "no_receipt" in r.value) for r in records.collect()} == {(0, True), (1, False)}


def test_latest_rows_whatever_the_order_of_loads(spark):
    old, new = [("a", 1, "x"), ("b", 5, None)], [("a", 3, "y"), ("a", 2, "z"), (None, 1, "n")]
    frame = lambda rows: spark.createDataFrame(rows, "id string, ts long, value string")
    loads = [latest_rows(frame(rows), ["id"], ["ts"]) for rows in (new, old, old)]
    stored = loads[0].union(loads[1]).union(loads[2])
    assert set(map(tuple, latest_rows(stored, ["id"], ["ts"]).collect())) == {("a", 3, "y"), ("b", 5, None), (None, 1, "n")}
