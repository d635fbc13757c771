"""Event-pattern and late-data jobs against their SQL statements, with tiny scan buckets."""

import os

import pytest

from tideline.jobs import sensor_patterns as J
from tideline.session import ROWS_PER_BUCKET_CONF

from .compare import assert_same, rows_of_duck, rows_of_spark
from .conftest import duck

CASES = [
    (J.pattern_conditions, J.PATTERN_CONDITIONS_SQL),
    (J.pattern_next, J.PATTERN_NEXT_SQL),
    (J.pattern_not_next, J.PATTERN_NOT_NEXT_SQL),
    (J.pattern_followed_by, J.PATTERN_FOLLOWED_BY_SQL),
    (J.pattern_followed_by_any, J.PATTERN_FOLLOWED_BY_ANY_SQL),
    (J.pattern_not_followed_by, J.PATTERN_NOT_FOLLOWED_BY_SQL),
    (J.pattern_times, J.PATTERN_TIMES_SQL),
    (J.pattern_times_range, J.PATTERN_TIMES_RANGE_SQL),
    (J.pattern_consecutive, J.PATTERN_CONSECUTIVE_SQL),
    (J.pattern_combinations, J.PATTERN_COMBINATIONS_SQL),
    (J.pattern_one_or_more_until, J.PATTERN_ONE_OR_MORE_UNTIL_SQL),
    (J.pattern_greedy, J.PATTERN_GREEDY_SQL),
    (J.pattern_optional, J.PATTERN_OPTIONAL_SQL),
    (J.pattern_group, J.PATTERN_GROUP_SQL),
    (J.pattern_within_timeouts, J.PATTERN_WITHIN_TIMEOUTS_SQL),
    (J.pattern_skip_past_last, J.PATTERN_SKIP_PAST_LAST_SQL),
    (J.lateness_audit, J.LATENESS_AUDIT_SQL),
    (J.late_window_sums, J.LATE_WINDOW_SUMS_SQL),
    (J.late_rows, J.LATE_ROWS_SQL),
    (J.pattern_late_rows, J.PATTERN_LATE_ROWS_SQL),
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
