"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tideline.session import build_session

TABLES = ["behaviors", "ad_clicks", "logins", "order_events", "receipts", "sensor_readings",
          "config_updates", "app_events", "upsert_log", "text_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tideline-test-")
    s = build_session("local[8]", "tideline-tests", 8, {
        "spark.checkpoint.dir": scratch,
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
