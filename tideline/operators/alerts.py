"""Timer-driven alerts per key: delayed alerts with cancellation and sustained rises.

These are sequential state machines, scanned in order by a pandas function
per group of rows.  Delayed alerts only look ``delay`` back and ahead, so
each (key, time bucket) is scanned with that much context from its
neighbours.  Sustained rises can carry state arbitrarily far, so a key's
timeline is cut only at *reset points*: a row arriving more than the hold
time after the previous row finds every earlier timer fired.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.windows import session_ids
from tideline.plans.ordered import BUCKET, choose_width, with_time_context
from tideline.session import shared_dir

ALERT_SCHEMA = "id string, alert_ts long, arm_seq long"


def _alerts(key: str, fired: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame({"id": pd.Series([key] * len(fired), dtype=object),
                         "alert_ts": pd.Series([f[0] for f in fired], dtype="int64"),
                         "arm_seq": pd.Series([f[1] for f in fired], dtype="int64")})


def _delayed_scan(delay: int, high: int, low: int):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_clock", "seq"], kind="stable")
        key = pdf["id"].iloc[0]
        pending: deque[tuple[int, int, bool]] = deque()   # (due, arm_seq, owned), dues rising
        fired: list[tuple[int, int]] = []
        for c, s, v, own in zip(pdf["_clock"].tolist(), pdf["seq"].tolist(), pdf["vc"].tolist(),
                                (pdf["_role"] == "own").tolist()):
            while pending and pending[0][0] < c:
                due, arm, owned = pending.popleft()
                if owned:
                    fired.append((due, arm))
            if v > high:
                due = c + delay
                if not (pending and pending[-1][0] == due):
                    pending.append((due, s, own))
            elif v <= low and pending:
                pending.pop()
        fired.extend((due, arm) for due, arm, owned in pending if owned)
        return _alerts(key, fired)
    return scan


def delayed_alerts(df: DataFrame, key: str, clock: str, tiebreak: str, delay: int, high: int = 30,
                   low: int = 10, width: int | None = None) -> DataFrame:
    """A reading above ``high`` arms an alert due ``delay`` later (arms with the same
    due merge); a reading at or below ``low`` cancels the most recently armed alert
    still pending at its time.  Alerts not cancelled fire at their due time.

    ``clock`` is an integer time column that never decreases in (``clock``,
    ``tiebreak``) order: event time, or arrival time for processing-time
    alerts.  Rows with a null level are ignored.

    Exact per (key, time bucket): cancels pop the newest pending alert, so the
    pending alerts at a bucket's start depend only on rows in the ``delay``
    before it, and an alert's fate only on rows up to its due time.  Each
    bucket is scanned with those rows as context and reports the alerts
    armed inside it, so a busy key is spread over many tasks.
    """
    rows = df.where(F.col("vc").isNotNull()).select(F.col(key).alias("id"), F.col(clock).alias("_clock"),
                                                    F.col(tiebreak).alias("seq"), "vc")
    if width is None:
        width = choose_width(rows, "_clock", minimum=delay + 1)
    ctx = with_time_context(rows, "_clock", width, delay, delay + 1)
    return ctx.groupBy("id", BUCKET).applyInPandas(_delayed_scan(delay, high, low), ALERT_SCHEMA)


IDLE = (False, 0, 0, False, None)   # armed, due, arm_seq, armed by an own row, previous level


def _rise_run(rows, hold: int, state: tuple = IDLE):
    """The sustained-rise machine over (clock, seq, level, own) rows from ``state``.

    Returns the fired alerts as (due, arm_seq, armed by an own row) and the final state.
    """
    armed, due, arm_seq, arm_own, prev = state
    fired = []
    for c, s, v, own in rows:
        if armed and c > due:
            fired.append((due, arm_seq, arm_own))
            armed = False
        if not armed:
            armed, due, arm_seq, arm_own = True, c + hold, s, own
        elif prev is not None and v < prev:
            armed = False
        prev = v
    return fired, (armed, due, arm_seq, arm_own, prev)


def _rows(pdf: pd.DataFrame, own: bool) -> list[tuple]:
    return list(zip(pdf["_clock"].tolist(), pdf["seq"].tolist(), pdf["vc"].tolist(), [own] * len(pdf)))


def _rise_scan(hold: int):
    """Whole-segment scan: every row owned, pending alert fires at the end."""
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_clock", "seq"], kind="stable")
        fired, state = _rise_run(_rows(pdf, True), hold)
        if state[0]:
            fired.append((state[1], state[2], True))
        return _alerts(pdf["id"].iloc[0], [(due, arm) for due, arm, _ in fired])
    return scan


RISE_SCHEMA = "id string, kind string, alert_ts long, arm_seq long, armed boolean, due long, state_seq long, prev long"


def _rise_bucket_scan(hold: int):
    """One (key, bucket): the previous bucket's rows as context from an idle start, the
    bucket's own rows, then rows up to ``hold`` later to settle its last pending alert.

    Reports alerts armed by own rows, the state entering the own rows (only when
    the previous bucket has rows) and the state leaving them.
    """
    def state_row(key, kind, st):
        armed = bool(st[0])
        return (key, kind, None, None, armed, st[1] if armed else None, st[2] if armed else None, st[4])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_clock", "seq"], kind="stable")
        key = pdf["id"].iloc[0]
        before, own, after = (pdf[pdf["_role"] == r] for r in ("before", "own", "after"))
        out = []
        if not own.empty:
            _, entry = _rise_run(_rows(before, False), hold)
            entry = (entry[0], entry[1], entry[2], False, entry[4])
            fired_own, leave = _rise_run(_rows(own, True), hold, entry)
            fired_after, final = _rise_run(_rows(after, False), hold, leave)
            fired = [(due, arm) for due, arm, mine in fired_own + fired_after if mine]
            if final[0] and final[3]:
                fired.append((final[1], final[2]))   # nothing later can cancel it: it fires
            out = [(key, "alert", due, arm, None, None, None, None) for due, arm in fired]
            if not before.empty:
                out.append(state_row(key, "entry", entry))
            out.append(state_row(key, "exit", leave))
        frame = pd.DataFrame(out, columns=["id", "kind", "alert_ts", "arm_seq", "armed", "due", "state_seq", "prev"])
        for c in ("alert_ts", "arm_seq", "due", "state_seq", "prev"):
            frame[c] = frame[c].astype("Int64")
        frame["armed"] = frame["armed"].astype("boolean")
        frame["id"] = frame["id"].astype(object)
        frame["kind"] = frame["kind"].astype(object)
        return frame

    return scan


def sustained_rises(df: DataFrame, key: str, clock: str, tiebreak: str, hold: int,
                    width: int | None = None) -> DataFrame:
    """Alert when a key's level does not drop for ``hold`` time units.

    The first row arms a timer; a strict drop disarms it, equal or higher
    levels do not; after an alert or a disarm the next row arms again.

    Each (key, time bucket) is scanned in parallel, starting from an idle
    machine at the previous bucket's first row; a drop resets the machine,
    so the guess agrees with the true state almost at once.  Every bucket's
    entry state is checked against the previous bucket's exit state, which by
    induction proves the result; keys with a failed check are recomputed by
    scanning their gap-free segments whole.
    """
    spark = df.sparkSession
    shared_dir(spark)
    rows = df.where(F.col("vc").isNotNull()).select(F.col(key).alias("id"), F.col(clock).alias("_clock"),
                                                    F.col(tiebreak).alias("seq"), "vc")
    if width is None:
        width = choose_width(rows, "_clock", minimum=hold + 1)
    width = max(width, hold + 1)
    ctx = with_time_context(rows, "_clock", width, width, hold + 1)
    bucket_scan = _rise_bucket_scan(hold)

    def scan_bucket(group_key, pdf):
        return _with_bucket(bucket_scan(pdf), group_key[1])

    scanned = ctx.groupBy("id", BUCKET).applyInPandas(scan_bucket, RISE_SCHEMA + f", {BUCKET} long")
    scanned = scanned.checkpoint(eager=True)      # small: alerts and two state rows per bucket
    state_cols = ["armed", "due", "state_seq", "prev"]
    entry = scanned.where(F.col("kind") == "entry").select("id", BUCKET, *state_cols)
    leave = scanned.where(F.col("kind") == "exit").select(
        "id", (F.col(BUCKET) + 1).alias(BUCKET), *[F.col(c).alias(f"x_{c}") for c in state_cols])
    same = None
    for c in state_cols:
        e = F.col(c).eqNullSafe(F.col(f"x_{c}"))
        same = e if same is None else same & e
    bad = entry.join(leave, ["id", BUCKET]).where(~same).select("id").distinct()
    alerts = scanned.where(F.col("kind") == "alert").select("id", "alert_ts", "arm_seq")
    good = alerts.join(bad, "id", "left_anti")
    redo_rows = rows.join(bad, "id", "left_semi")
    seg = session_ids(redo_rows, ["id"], "_clock", hold, "seq")
    redo = seg.select("id", "_sess", "_clock", "seq", "vc").groupBy("id", "_sess").applyInPandas(
        _rise_scan(hold), ALERT_SCHEMA)
    return good.unionByName(redo)


def _with_bucket(frame: pd.DataFrame, bucket) -> pd.DataFrame:
    frame[BUCKET] = pd.Series([int(bucket)] * len(frame), dtype="int64")
    return frame


def brute_force(rows: Sequence[tuple], scan) -> pd.DataFrame:
    """Run a scan over plain rows (id, clock, seq, vc) on one machine; for tests and small inputs."""
    pdf = pd.DataFrame(rows, columns=["id", "_clock", "seq", "vc"])
    return pd.concat([scan(g) for _, g in pdf.groupby("id")], ignore_index=True) if len(pdf) else pdf
