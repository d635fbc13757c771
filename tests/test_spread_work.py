"""Large groups are dealt over several tasks; all rows are made up for the test."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tideline.jobs import shop, streams
from tideline.operators.windows import slide
from tideline.session import ROWS_PER_BUCKET_CONF, fresh_dir
from tideline.sources.sinks import append_version, read_latest

from .compare import assert_same, rows_of_duck, rows_of_spark


@pytest.fixture
def small_tasks(spark):
    before = {k: spark.conf.get(k, None) for k in (ROWS_PER_BUCKET_CONF, "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set(ROWS_PER_BUCKET_CONF, "20")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def shop_log(spark, tmp_path):
    """One user buys 40 items on a day, the others three each, and all of them view what they buy."""
    bought = [(0, n, 0) for n in range(40)] + [(u, (u * 7 + n) % 40, u * 1000) for u in range(1, 12) for n in range(3)]
    rows = [(u, i, 1, kind, 1_740_960_000 + t + i * 60) for u, i, t in bought for kind in ("pv", "buy")]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long") \
        .write.parquet(f"{tmp_path}/behaviors.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW behaviors AS SELECT * FROM read_parquet('{tmp_path}/behaviors.parquet/*.parquet')")
    return str(tmp_path), con


def test_large_baskets_are_cut_into_parts(spark, small_tasks, shop_log):
    tables, con = shop_log
    assert_same(rows_of_spark(shop.bought_together(spark, tables, part=7)), rows_of_duck(con, shop.BOUGHT_TOGETHER_SQL))


def test_windows_are_put_together_where_their_slots_are(spark, small_tasks, shop_log, monkeypatch):
    monkeypatch.setattr("tideline.operators.windows.STRETCH", 5)
    tables, con = shop_log
    assert_same(rows_of_spark(shop.hot_items(spark, tables)), rows_of_duck(con, shop.HOT_ITEMS_SQL))
    sliding = slide(shop.behaviors(spark, tables), ["item_id"], F.col("ts") * 1000, 3_600_000, 300_000, [("n", "count", F.lit(1))])
    plan = sliding._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")  # the copies made for the windows are not shuffled


def test_rows_of_a_large_key_are_not_gathered(spark, small_tasks):
    path = fresh_dir(spark, "versions")
    rows = spark.range(200).select(F.lit("large").alias("name"), "id").repartition(4)
    for first in (0, 100):
        append_version(rows.withColumn("id", F.col("id") + first).union(spark.createDataFrame([("small", first)], "name string, id long")), path)
    got = read_latest(spark, path, ["name"])
    assert_same(rows_of_spark(got), [("large", n) for n in range(100, 300)] + [("small", 100)])
    assert got.where("name = 'large'").select(F.spark_partition_id()).distinct().count() > 1


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture(params=[1, 8])
def tasks(spark, request):
    """With one task nobody has more than an even share; with eight, every user of a small log does."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


def odd_log(spark, rows):
    folder = fresh_dir(spark, "odd-log")
    spark.createDataFrame(rows, "user_id long, item_id long, behavior string, ts long").withColumn("category_id", F.lit(1)) \
        .write.parquet(f"{folder}/behaviors.parquet")
    return folder


ODD_ROWS = [(None, 1, "pv", 7200), (None, 1, "pv", 7260), (5, None, "pv", 7200), (5, 2, None, 7260), (5, 3, "pv", 9061),
            (6, 3, "buy", 7200), (6, 3, "pv", None), (7, 4, "pv", 7200), (7, 4, "pv", 7200)]


def test_streamed_counts_are_copied_into_windows_after_the_shuffle(spark, small_tasks, shop_log, monkeypatch):
    plans = []

    def ranked(windows, n):
        plans.append(windows._jdf.queryExecution().executedPlan().toString())
        return shop.top_n_per_window(windows, n)

    monkeypatch.setattr(streams, "top_n_per_window", ranked)
    tables, con = shop_log
    assert_same(rows_of_spark(streams.live_hot_items(spark, tables)), rows_of_duck(con, shop.HOT_ITEMS_SQL))
    assert plans and all(p.index("Generate") < p.index("Exchange hashpartitioning") for p in plans)


def test_streamed_hot_items_with_missing_and_repeated_values(spark):
    log = odd_log(spark, ODD_ROWS)
    found = rows_of_spark(streams.live_hot_items(spark, log))
    assert_same(found, rows_of_spark(shop.hot_items(spark, log)))
    assert {r[2] for r in found} == {None, 1, 3, 4}
