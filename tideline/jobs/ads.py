"""Ad network jobs: clicks per city and ad, hourly regional subtotals, click-fraud blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.time import local_day
from tideline.sources.tables import read_table


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_clicks")


def ad_clicks_by_city(spark: SparkSession, tables_dir: str, region: str = "city") -> DataFrame:
    """Clicks per region (city by default, compared exactly as stored) and ad."""
    return clicks(spark, tables_dir).groupBy(region, "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


AD_CLICKS_BY_CITY_SQL = "SELECT city, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL"


def click_counts(df: DataFrame, limit: int = 100, offset_hours: int = 8) -> DataFrame:
    """Per user, ad and local day: each click numbered in arrival order up to ``limit``.

    Click ``limit`` carries the alert; later clicks give no row.  The rank
    filter is planned as a group limit, so a bot clicking one ad all day is
    cut to ``limit`` rows per task before the shuffle.
    """
    day = df.withColumn("day", local_day("ts", offset_hours))
    w = Window.partitionBy("user_id", "ad_id", "day").orderBy("seq")
    numbered = day.withColumn("clicks", F.row_number().over(w).cast("long")).where(F.col("clicks") <= limit)
    return numbered.select("user_id", "ad_id", "day", "seq", "clicks", (F.col("clicks") == limit).alias("alert"))


def ad_click_blacklist(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Click counts per user, ad and UTC+8 day, flagging the ``limit``-th click."""
    return click_counts(clicks(spark, tables_dir), limit)


def blacklist(counts: DataFrame) -> DataFrame:
    """The alert side output: one row per (user, ad, day) that reached the limit."""
    return counts.where("alert").select("user_id", "ad_id", "day", "seq")


AD_CLICK_BLACKLIST_SQL = """
WITH n AS (SELECT user_id, ad_id, strftime(make_timestamp((ts + 28800) * 1000000), '%Y-%m-%d') AS day, seq,
                  row_number() OVER (PARTITION BY user_id, ad_id, strftime(make_timestamp((ts + 28800) * 1000000), '%Y-%m-%d') ORDER BY seq) AS clicks
           FROM ad_clicks)
SELECT user_id, ad_id, day, seq, clicks, clicks = 100 AS alert FROM n WHERE clicks <= 100
"""


def _hourly(df: DataFrame) -> DataFrame:
    return df.withColumn("_ws", F.col("ts") - F.pmod("ts", F.lit(3600)))


def _levels(df: DataFrame, sets: list[list[str]], names: dict[tuple[int, int], str]) -> DataFrame:
    out = _hourly(df).groupingSets(sets, "_ws", "province", "city").agg(
        F.grouping("province").alias("_gp"), F.grouping("city").alias("_gc"),
        F.count(F.lit(1)).alias("clicks"))
    level = None
    for (gp, gc), name in names.items():
        cond = (F.col("_gp") == gp) & (F.col("_gc") == gc)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return out.select(F.timestamp_seconds("_ws").alias("window_start"), level.alias("level"),
                      "province", "city", "clicks")


def window_rollup_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly clicks per (province, city), per province, and overall."""
    sets = [["_ws", "province", "city"], ["_ws", "province"], ["_ws"]]
    return _levels(clicks(spark, tables_dir), sets, {(0, 0): "city", (0, 1): "province", (1, 1): "all"})


WINDOW_ROLLUP_BY_REGION_SQL = """
SELECT make_timestamp(ws * 1000000) AS window_start,
       CASE WHEN grouping(province) = 0 AND grouping(city) = 0 THEN 'city'
            WHEN grouping(province) = 0 THEN 'province' ELSE 'all' END AS level,
       province, city, count(*) AS clicks
FROM (SELECT *, ts - ts % 3600 AS ws FROM ad_clicks)
GROUP BY GROUPING SETS ((ws, province, city), (ws, province), (ws))
"""


def window_cube_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly clicks with every subtotal over province and city."""
    sets = [["_ws", "province", "city"], ["_ws", "province"], ["_ws", "city"], ["_ws"]]
    return _levels(clicks(spark, tables_dir), sets,
                   {(0, 0): "city", (0, 1): "province", (1, 0): "city_only", (1, 1): "all"})


WINDOW_CUBE_BY_REGION_SQL = """
SELECT make_timestamp(ws * 1000000) AS window_start,
       CASE WHEN grouping(province) = 0 AND grouping(city) = 0 THEN 'city'
            WHEN grouping(province) = 0 THEN 'province'
            WHEN grouping(city) = 0 THEN 'city_only' ELSE 'all' END AS level,
       province, city, count(*) AS clicks
FROM (SELECT *, ts - ts % 3600 AS ws FROM ad_clicks)
GROUP BY GROUPING SETS ((ws, province, city), (ws, province), (ws, city), (ws))
"""
