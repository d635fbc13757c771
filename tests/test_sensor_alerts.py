"""Timer alerts against plain single-machine state machines written from their definitions."""

import os

import duckdb
import pytest

from tideline.jobs import sensor_alerts as J
from tideline.session import ROWS_PER_BUCKET_CONF

from .compare import assert_same, rows_of_spark


def delayed_by_definition(rows, delay, high=30, low=10):
    """rows: (id, clock, seq, vc) with vc not null. Alerts as (id, due, arm_seq)."""
    out = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        alerts = []  # dicts: due, arm, cancelled
        for _, c, s, v in rs:
            if v > high:
                due = c + delay
                same = [a for a in alerts if a["due"] == due and not a["cancelled"]]
                if not same:
                    alerts.append({"due": due, "arm": s, "cancelled": False})
            elif v <= low:
                pending = [a for a in alerts if not a["cancelled"] and a["due"] >= c]
                if pending:
                    pending[-1]["cancelled"] = True
        out += [(key, a["due"], a["arm"]) for a in alerts if not a["cancelled"]]
    return out


def rise_by_definition(rows, hold):
    out = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        state, due, arm, prev = "idle", None, None, None
        for _, c, s, v in rs:
            if state == "armed" and c > due:
                out.append((key, due, arm))
                state = "idle"
            if state == "idle":
                state, due, arm = "armed", c + hold, s
            elif prev is not None and v < prev:
                state = "idle"
            prev = v
        if state == "armed":
            out.append((key, due, arm))
    return out


def _rows(tables, clock_sql):
    con = duckdb.connect()
    return con.execute(f"SELECT id, {clock_sql}, seq, vc FROM read_parquet('{tables}/sensor_readings.parquet') "
                       "WHERE vc IS NOT NULL").fetchall()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_delayed_alert(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    spark.conf.set(ROWS_PER_BUCKET_CONF, "997")
    try:
        got = rows_of_spark(J.delayed_alert(spark, tables))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert_same(got, delayed_by_definition(_rows(tables, "ts"), 5000))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_delayed_alert_processing_time(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = rows_of_spark(J.delayed_alert_processing_time(spark, tables).selectExpr(
        "id", "unix_micros(alert_time)", "arm_seq"))
    assert_same(got, delayed_by_definition(_rows(tables, "epoch_us(ingest_ts)"), 10_000_000))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sustained_rise(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    spark.conf.set(ROWS_PER_BUCKET_CONF, "997")
    try:
        got = rows_of_spark(J.sustained_rise(spark, tables))
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert_same(got, rise_by_definition(_rows(tables, "ts"), 5000))


def test_delayed_alert_edge_cases(spark, tmp_path):
    from tideline.operators.alerts import delayed_alerts
    rows = [  # id, ts, seq, vc
        ("s", 0, 1, 40), ("s", 100, 2, 40), ("s", 200, 3, 5), ("s", 300, 4, 5),   # two arms, both cancelled
        ("s", 10000, 5, 40), ("s", 10000, 6, 40), ("s", 15000, 7, 5),           # merged arm, cancel exactly at due
        ("s", 20000, 8, 40), ("s", 25001, 9, 5),                                # cancel too late: fires
        ("s", 30000, 10, 40), ("s", 30000, 11, 5), ("s", 30000, 12, 40),        # cancel then re-arm same due
        ("t", 0, 13, None), ("t", 1, 14, 31),
    ]
    df = spark.createDataFrame(rows, "id string, ts long, seq long, vc int")
    got = sorted(tuple(r) for r in delayed_alerts(df, "id", "ts", "seq", 5000).collect())
    assert got == [("s", 25000, 8), ("s", 35000, 12), ("t", 5001, 14)]


@pytest.mark.parametrize("width", [5001, 7919, 60000])
def test_delayed_alert_any_bucket_width(spark, sf001, width):
    from tideline.operators.alerts import delayed_alerts
    r = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    got = rows_of_spark(delayed_alerts(r, "id", "ts", "seq", 5000, width=width))
    assert_same(got, delayed_by_definition(_rows(sf001, "ts"), 5000))


@pytest.mark.parametrize("width", [5001, 7919, 60000])
def test_sustained_rise_any_bucket_width(spark, sf001, width):
    from tideline.operators.alerts import sustained_rises
    r = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    got = rows_of_spark(sustained_rises(r, "id", "ts", "seq", 5000, width=width))
    assert_same(got, rise_by_definition(_rows(sf001, "ts"), 5000))


def test_sustained_rise_without_drops_falls_back(spark):
    from tideline.operators.alerts import sustained_rises
    # made-up readings: a level that never drops, 1 s apart, so every bucket's idle guess is wrong
    rows = [("s", i * 1000, i, i) for i in range(40)]
    df = spark.createDataFrame(rows, "id string, ts long, seq long, vc int")
    got = sorted(tuple(r) for r in sustained_rises(df, "id", "ts", "seq", 5000, width=5001).collect())
    expected = sorted(rise_by_definition([(r[0], r[1], r[2], r[3]) for r in rows], 5000))
    assert got == expected
