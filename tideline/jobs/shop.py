"""Shop clickstream jobs: page views, unique visitors, trending items, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.scalars import seeded_unit_random
from tideline.functions.time import floor_to, seconds_to_ms
from tideline.operators.sequence import rolling
from tideline.operators.windows import slide, tumble
from tideline.plans.ordered import join_on
from tideline.session import rows_per_bucket
from tideline.sources.tables import read_table

HOUR_MS = 3600 * 1000


def behaviors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "behaviors")


def page_view_rows(df: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv``; other spellings are not page views."""
    return df.where(F.col("behavior") == F.lit("pv"))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of page-view rows, duplicates included."""
    return page_view_rows(behaviors(spark, tables_dir)).agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM behaviors WHERE behavior = 'pv'"


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct users with at least one page view."""
    return page_view_rows(behaviors(spark, tables_dir)).agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM behaviors WHERE behavior = 'pv'"


def hourly_page_view_counts(df: DataFrame) -> DataFrame:
    """Page views per epoch-aligned event-time hour; works on a batch or a streaming frame."""
    pv = page_view_rows(df)
    return tumble(pv, [], seconds_to_ms("ts"), HOUR_MS, [("pv", "count", F.lit(1))]) \
        .select("window_start", "window_end", "pv")


def hourly_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per event-time hour, however late the rows arrived."""
    return hourly_page_view_counts(behaviors(spark, tables_dir))


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv
FROM behaviors WHERE behavior = 'pv' GROUP BY ALL
"""


def hourly_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per event-time hour.

    Distinct (hour, user) pairs are formed first (a partial aggregate that
    removes repeats before the shuffle), then counted per hour.
    """
    pv = page_view_rows(behaviors(spark, tables_dir))
    pairs = pv.select((F.col("ts") - F.pmod("ts", F.lit(3600))).alias("_ws"), "user_id").distinct()
    out = pairs.groupBy("_ws").agg(F.count(F.lit(1)).alias("uv"))
    return out.select(F.timestamp_seconds("_ws").alias("window_start"),
                      F.timestamp_seconds(F.col("_ws") + 3600).alias("window_end"), "uv")


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM behaviors WHERE behavior = 'pv' GROUP BY ALL
"""


def hourly_unique_visitors_approx(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct page-viewing users per hour with a HyperLogLog sketch.

    Each hour keeps one sketch of 2**lg_k registers (tens of kilobytes),
    merged across tasks; the relative standard error is about
    1.04 / sqrt(2**lg_k), 0.4% for the default, and the estimate does not
    depend on row order or duplicates.
    """
    pv = page_view_rows(behaviors(spark, tables_dir))
    ws = (F.col("ts") - F.pmod("ts", F.lit(3600))).alias("_ws")
    out = pv.groupBy(ws).agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("uv_approx"))
    return out.select(F.timestamp_seconds("_ws").alias("window_start"),
                      F.timestamp_seconds(F.col("_ws") + 3600).alias("window_end"),
                      F.greatest(F.col("uv_approx"), F.lit(1)).cast("long").alias("uv_approx"))


def item_window_counts(df: DataFrame, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Page views per item in sliding windows (slot pre-aggregation, then expansion)."""
    pv = page_view_rows(df)
    return slide(pv, ["item_id"], seconds_to_ms("ts"), size_s * 1000, slide_s * 1000,
                 [("item_count", "count", F.lit(1))])


def top_n_per_window(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of every window; ties go to the smaller item id.

    The rank filter is planned as a group limit, so each task forwards at most
    ``n`` rows per window to the final ranking.
    """
    w = Window.partitionBy("window_end").orderBy(F.col("item_count").desc(), F.col("item_id"))
    ranked = counts.withColumn("rk", F.row_number().over(w).cast("long")).where(F.col("rk") <= n)
    return ranked.select(F.col("window_start").alias("w_start"), F.col("window_end").alias("w_end"),
                         "item_id", "item_count", "rk")


def hot_items(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Every five minutes, the three most viewed items of the past hour.

    Items that cannot be among a window's top ``n`` are left out before the rest is sorted.
    """
    rows = behaviors(spark, tables_dir)
    counts = item_window_counts(rows).join(F.broadcast(sure_counts(rows, n)), "window_start", "left")
    return top_n_per_window(counts.where("sure is null or item_count >= sure").drop("sure"), n)


def sure_counts(df: DataFrame, n: int, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Per sliding window, a number of views that at least ``n`` of its items reach.

    It is the highest number that ``n`` items reach within a single slot of the window: one row
    per window, from the numbers of items with equal counts.
    """
    slots = page_view_rows(df).groupBy("item_id", floor_to(seconds_to_ms("ts"), slide_s * 1000).alias("slot")).agg(F.count(F.lit(1)).alias("views"))
    alike = slots.groupBy("slot", "views").agg(F.count(F.lit(1)).alias("items"))
    reached = F.sum("items").over(Window.partitionBy("slot").orderBy(F.desc("views")))
    sure = alike.withColumn("reached", reached).where(F.col("reached") >= n).groupBy("slot").agg(F.max("views").alias("sure"))
    starts = F.sequence(F.col("slot") - (size_s - slide_s) * 1000, F.col("slot"), F.lit(slide_s * 1000).cast("long"))
    return sure.select(F.explode(starts).alias("start"), "sure").groupBy("start").agg(F.max("sure").alias("sure")) \
        .select(F.timestamp_millis("start").alias("window_start"), "sure")


HOT_ITEMS_SQL = """
WITH w AS (SELECT item_id, unnest(generate_series(ts - ts % 300 - 3300, ts - ts % 300, 300)) AS ws
           FROM behaviors WHERE behavior = 'pv'),
c AS (SELECT ws, item_id, count(*) AS item_count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY item_count DESC, item_id) AS rk FROM c)
SELECT make_timestamp(ws * 1000000) AS w_start, make_timestamp((ws + 3600) * 1000000) AS w_end, item_id, item_count, rk
FROM r WHERE rk <= 3
"""


def running_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each visitor, the number of distinct visitors first seen at or before its first page view.

    The per-second counts of new visitors form a small table (bounded by the
    log's time span in seconds); its running total is joined back to users.
    """
    pv = page_view_rows(behaviors(spark, tables_dir))
    first = pv.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
    per_second = first.groupBy("first_ts").agg(F.count(F.lit(1)).alias("_new"))
    cum = rolling(per_second, [], ["first_ts"], [("uv", "sum", F.col("_new"))]).select("first_ts", "uv")
    return join_on(first, cum, ["first_ts"]).select("user_id", "first_ts", "uv")


RUNNING_UNIQUE_VISITORS_SQL = """
WITH f AS (SELECT user_id, min(ts) AS first_ts FROM behaviors WHERE behavior = 'pv' GROUP BY user_id)
SELECT user_id, first_ts, count(*) OVER (ORDER BY first_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv FROM f
"""


def seeded_user_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 20250303) -> DataFrame:
    """Each distinct user with a repeatable number in [0, 1) from its id; keep those below ``fraction``."""
    users = behaviors(spark, tables_dir).select("user_id").distinct()
    r = users.withColumn("r", seeded_unit_random(F.col("user_id"), seed))
    return r.where(F.col("r") < fraction)


def catalog_table_sample(spark: SparkSession, tables_dir: str, n: int = 10,
                         catalog: str = "spark_catalog", database: str = "shop") -> DataFrame:
    """Register the behaviour log under ``catalog.database.behaviors`` and read any ``n`` rows by that name."""
    from tideline.sources.catalog import register_table

    name = register_table(spark, catalog, database, "behaviors", tables_dir)
    return spark.table(name).limit(n)



def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the visitors first seen on each UTC+8 day, how many view a page again on each later day."""
    day = F.floor((F.col("ts") + 8 * 3600) / F.lit(86400)).cast("int")
    seen = page_view_rows(behaviors(spark, tables_dir)).select("user_id", day.alias("day")).distinct()
    first = seen.groupBy("user_id").agg(F.min("day").alias("cohort"))
    counts = seen.join(first, "user_id").groupBy("cohort", (F.col("day") - F.col("cohort")).alias("day_no")) \
        .agg(F.count(F.lit(1)).alias("users"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        F.date_format(F.date_from_unix_date("cohort"), "yyyy-MM-dd").alias("cohort_day"), "day_no", "cohort_size", "users")


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, (ts + 28800) // 86400 AS day FROM behaviors WHERE behavior = 'pv'),
f AS (SELECT user_id, min(day) AS cohort FROM d GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(DATE '1970-01-01' + cohort::INTEGER, '%Y-%m-%d') AS cohort_day, (day - cohort)::INTEGER AS day_no,
       cohort_size, count(*) AS users
FROM d JOIN f USING (user_id) JOIN s USING (cohort) GROUP BY cohort, day - cohort, cohort_size
"""


def item_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewed item, the users who viewed it, then put it in the cart, then bought it; ties count as in order."""
    rows, key = behaviors(spark, tables_dir), ["user_id", "item_id"]
    step = page_view_rows(rows).groupBy(*key).agg(F.min("ts").alias("reached"))
    counts = step.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"))
    for behavior, name in (("cart", "carters"), ("buy", "buyers")):
        step = rows.where(F.col("behavior") == behavior).select(*key, "ts").join(step, key) \
            .where("ts >= reached").groupBy(*key).agg(F.min("ts").alias("reached"))
        counts = counts.join(step.groupBy("item_id").agg(F.count(F.lit(1)).alias(name)), "item_id", "left")
    return counts.select("item_id", "viewers", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("carters", "buyers")))


ITEM_CONVERSION_FUNNEL_SQL = """
WITH v AS (SELECT user_id, item_id, min(ts) AS t FROM behaviors WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, item_id, min(ts) AS t FROM behaviors b JOIN v USING (user_id, item_id)
      WHERE behavior = 'cart' AND ts >= t GROUP BY ALL),
o AS (SELECT user_id, item_id, min(ts) AS t FROM behaviors b JOIN c USING (user_id, item_id)
      WHERE behavior = 'buy' AND ts >= t GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(c.t) AS carters, count(o.t) AS buyers
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN o USING (user_id, item_id) GROUP BY item_id
"""


def bought_together(spark: SparkSession, tables_dir: str, n: int = 3, part: int = 500) -> DataFrame:
    """Per item, the ``n`` other items that most users bought with it on the same UTC+8 day.

    A basket is the set of items of one user and day.  Each pair is formed once, smaller item
    first, and counted before it is turned round, so pairs never travel one by one.  A large basket
    is cut into parts of about ``part`` items, and every two parts meet in a place of their own.
    """
    day, basket = F.floor((F.col("ts") + 8 * 3600) / F.lit(86400)).alias("day"), ["user_id", "day"]
    items = behaviors(spark, tables_dir).where(F.col("behavior") == "buy").select("user_id", day, "item_id").distinct()
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("n"))
    # as many tasks as the pairs need, which the size of the baskets does not tell
    tasks = max(spark.sparkContext.defaultParallelism, int((sizes.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0) // rows_per_bucket(spark)))
    large = sizes.where(F.col("n") > part).select(*basket, F.ceil(F.col("n") / part).alias("parts"))
    cut = items.join(large, basket, "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.xxhash64("item_id"), "parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    one = cut.select(*basket, "item_id", F.col("part").alias("a"), every.alias("b"))
    other = cut.select(*basket, F.col("item_id").alias("other_item_id"), every.alias("a"), F.col("part").alias("b"))
    place = [*basket, "a", "b"]
    pairs = one.repartition(tasks, *place).join(other.repartition(tasks, *place), place).where("item_id < other_item_id") \
        .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("baskets"))
    sides = F.array(F.struct("item_id", "other_item_id"),
                    F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    both = pairs.select(F.inline(sides), "baskets")
    ranked = both.withColumn("rk", F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("baskets"), "other_item_id")))
    return ranked.where(F.col("rk") <= n).select("item_id", "rk", "other_item_id", "baskets")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, (ts + 28800) // 86400 AS day, item_id FROM behaviors WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS baskets
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id <> y.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, other_item_id) AS rk FROM p)
SELECT item_id, rk::INTEGER AS rk, other_item_id, baskets FROM r WHERE rk <= 3
"""
