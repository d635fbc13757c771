"""Settings, routing, table-function and keyed-store jobs against their SQL statements."""

import os

import pytest
from pyspark.sql import functions as F

from tideline.jobs import sensor_misc as J
from tideline.session import ROWS_PER_BUCKET_CONF

from .compare import assert_same, rows_of_duck, rows_of_spark
from .conftest import duck

CASES = [
    (J.enrich_with_config, J.ENRICH_WITH_CONFIG_SQL),
    (J.sensor_id_parts, J.SENSOR_ID_PARTS_SQL),
    (J.sensor_id_parts_outer, J.SENSOR_ID_PARTS_OUTER_SQL),
    (J.route_readings, J.ROUTE_READINGS_SQL),
    (J.latest_reading_by_arrival, J.LATEST_READING_BY_ARRIVAL_SQL),
    (J.latest_reading_by_event_time, J.LATEST_READING_BY_EVENT_TIME_SQL),
    (J.reading_history_by_id, J.READING_HISTORY_BY_ID_SQL),
    (J.distinct_readings_by_id, J.DISTINCT_READINGS_BY_ID_SQL),
    (J.level_ranking, J.LEVEL_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    spark.conf.set(ROWS_PER_BUCKET_CONF, "997")
    try:
        got = rows_of_spark(job(spark, tables))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert_same(got, rows_of_duck(duck(tables), sql))


def test_upper_or_null_full_case_mapping(spark):
    df = spark.createDataFrame([("a", "straße-ǆ"), ("b", None), ("c", "zone-3/tank-12")], "name string, value string")
    from tideline.functions.scalars import upper_or_null
    got = [r[0] for r in df.select(upper_or_null(F.col("value"))).collect()]
    assert got == ["STRASSE-Ǆ", "NULL", "ZONE-3/TANK-12"]


def test_upper_or_null_job_is_idempotent(spark, odd):
    out = J.upper_or_null(spark, odd)
    again = out.select(F.when(F.col("value_upper") != "NULL", F.upper("value_upper")).otherwise("NULL").alias("v"),
                       "value_upper")
    assert again.where(F.col("v") != F.col("value_upper")).count() == 0
    assert out.count() == spark.read.parquet(os.path.join(odd, "config_updates.parquet")).count()
