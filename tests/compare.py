"""Compare a Spark result with an oracle as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd

EPOCH = dt.datetime(1970, 1, 1)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert(None) if v.tzinfo else v
        return int((v - pd.Timestamp(0)) // pd.Timedelta(microseconds=1))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - EPOCH) / dt.timedelta(microseconds=1))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is pd.NA:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows: list[tuple], oracle_rows: list[tuple], limit: int = 5) -> None:
    a, b = Counter(spark_rows), Counter(oracle_rows)
    if a == b:
        return
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    raise AssertionError(f"{len(spark_rows)} vs {len(oracle_rows)} rows; "
                         f"only in result: {only_a}; only in oracle: {only_b}")
