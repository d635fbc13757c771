"""Event-time sensor jobs against their SQL statements, with tiny scan buckets."""

import os

import pytest
from pyspark.sql import functions as F

from tideline.jobs import sensor_windows as J
from tideline.session import ROWS_PER_BUCKET_CONF

from .compare import assert_same, rows_of_duck, rows_of_spark
from .conftest import duck

CASES = [
    (J.tumbling_window_sum, J.TUMBLING_WINDOW_SUM_SQL),
    (J.sliding_window_sum, J.SLIDING_WINDOW_SUM_SQL),
    (J.session_window_sum, J.SESSION_WINDOW_SUM_SQL),
    (J.cumulate_window_sum, J.CUMULATE_WINDOW_SUM_SQL),
    (J.processing_time_window_sum, J.PROCESSING_TIME_WINDOW_SUM_SQL),
    (J.window_process, J.WINDOW_PROCESS_SQL),
    (J.window_reduce_last, J.WINDOW_REDUCE_LAST_SQL),
    (J.window_grouping_sets, J.WINDOW_GROUPING_SETS_SQL),
    (J.over_cumulative_sum, J.OVER_CUMULATIVE_SUM_SQL),
    (J.over_last3_sum, J.OVER_LAST3_SUM_SQL),
    (J.over_range_cumulative, J.OVER_RANGE_CUMULATIVE_SQL),
    (J.over_range_2s_sum, J.OVER_RANGE_2S_SUM_SQL),
    (J.over_named_window, J.OVER_NAMED_WINDOW_SQL),
    (J.top2_levels_per_sensor, J.TOP2_LEVELS_PER_SENSOR_SQL),
    (J.sensor_mean_level, J.SENSOR_MEAN_LEVEL_SQL),
    (J.sensor_sums, J.SENSOR_SUMS_SQL),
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


def test_callers_function_sees_whole_windows(spark, sf001):
    """A window's largest rise from one reading to the next, its length and its first reading."""
    def rises(rows, start, end):
        steps = F.zip_with(F.slice(rows, 2, F.size(rows)), rows, lambda later, r: later["vc"] - r["vc"])
        return {"rise": F.array_max(steps), "seconds": F.unix_seconds(end) - F.unix_seconds(start), "first": rows[0]["seq"]}

    got = rows_of_spark(J.window_process(spark, sf001, 20000, rises))
    assert_same(got, rows_of_duck(duck(sf001), """
        WITH r AS (SELECT *, epoch_us(ingest_ts) // 20000000 AS w FROM sensor_readings),
        d AS (SELECT *, vc - lag(vc) OVER (PARTITION BY id, w ORDER BY seq) AS rise FROM r)
        SELECT id, make_timestamp(w * 20000000) AS window_start, make_timestamp((w + 1) * 20000000) AS window_end,
               max(rise) AS rise, 20 AS seconds, min(seq) AS first FROM d GROUP BY id, w"""))
