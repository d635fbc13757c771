"""The seeded per-user random number: in [0, 1), repeatable, close to uniform."""

import os

from pyspark.sql import functions as F

from tideline.functions.scalars import seeded_unit_random
from tideline.jobs import shop


def test_seeded_sample_is_repeatable_and_near_uniform(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = {r.user_id: r.r for r in shop.seeded_user_sample(spark, tables).collect()}
    b = {r.user_id: r.r for r in shop.seeded_user_sample(spark, tables).repartition(5).collect()}
    assert a == b and a
    assert all(0 <= v < 0.1 for v in a.values())
    users = shop.behaviors(spark, tables).select("user_id").distinct().count()
    assert abs(len(a) / users - 0.1) < 0.02


def test_seeded_random_spreads_over_unit_interval(spark):
    r = spark.range(200000).select(seeded_unit_random(F.col("id"), 7).alias("r"))
    stats = r.agg(F.min("r"), F.max("r"), F.avg("r"), F.count(F.when(F.col("r") < 0.25, 1))).first()
    assert 0 <= stats[0] and stats[1] < 1
    assert abs(stats[2] - 0.5) < 0.01 and abs(stats[3] / 200000 - 0.25) < 0.01
