"""Arrival-order sensor jobs against their SQL statements, with tiny scan buckets
so that every key spans many buckets."""

import pytest

from tideline.jobs import sensor_rolling as J
from tideline.session import ROWS_PER_BUCKET_CONF

from .compare import assert_same, rows_of_duck, rows_of_spark
from .conftest import duck

CASES = [
    (J.rolling_sum, J.ROLLING_SUM_SQL),
    (J.rolling_min_max, J.ROLLING_MIN_MAX_SQL),
    (J.rolling_min_by_max_by, J.ROLLING_MIN_BY_MAX_BY_SQL),
    (J.rolling_reduce_max, J.ROLLING_REDUCE_MAX_SQL),
    (J.global_running_total, J.GLOBAL_RUNNING_TOTAL_SQL),
    (J.rolling_avg, J.ROLLING_AVG_SQL),
    (J.rolling_distinct_values, J.ROLLING_DISTINCT_VALUES_SQL),
    (J.aggregate_changelog, J.AGGREGATE_CHANGELOG_SQL),
    (J.running_top3_levels, J.RUNNING_TOP3_LEVELS_SQL),
    (J.consecutive_high_readings, J.CONSECUTIVE_HIGH_READINGS_SQL),
    (J.count_window_max, J.COUNT_WINDOW_MAX_SQL),
    (J.count_window_slide_sum, J.COUNT_WINDOW_SLIDE_SUM_SQL),
    (J.count_window_slide_full, J.COUNT_WINDOW_SLIDE_FULL_SQL),
    (J.count_window_all_skip, J.COUNT_WINDOW_ALL_SKIP_SQL),
    (J.count_window_top3, J.COUNT_WINDOW_TOP3_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    spark.conf.set(ROWS_PER_BUCKET_CONF, "997")
    try:
        got = rows_of_spark(job(spark, tables))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert_same(got, rows_of_duck(duck(tables), sql))
