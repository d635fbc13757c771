"""The approximate hourly visitor count stays within 2% of the exact count in every hour."""

import os

from tideline.jobs import shop


def test_hourly_unique_visitors_approx_error(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = {r.window_start: r.uv for r in shop.hourly_unique_visitors(spark, tables).collect()}
    approx = shop.hourly_unique_visitors_approx(spark, tables).collect()
    assert {r.window_start for r in approx} == set(exact)
    for r in approx:
        assert r.uv_approx >= 1
        assert abs(r.uv_approx - exact[r.window_start]) <= 0.02 * exact[r.window_start]
