"""Order and payment jobs: timeouts, reconciliation, stream joins and a merged feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.joins import interval_join, window_join
from tideline.operators.sequence import rolling
from tideline.operators.windows import sessions
from tideline.plans.ordered import join_on
from tideline.session import fresh_dir
from tideline.sources.sinks import json_records, publish, read_topic
from tideline.sources.tables import read_table


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipts")


def pays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_events(spark, tables_dir).where(F.col("event_type") == "pay")


def order_timeouts_session(spark: SparkSession, tables_dir: str, gap_s: int = 1800) -> DataFrame:
    """Orders paid after a 30-minute gap, or paid with no create, by activity sessions.

    Each order's rows are cut into sessions (a row within ``gap_s`` of the
    previous joins its session).  A one-row pay session is a timeout when the
    order has an earlier one-row create session, otherwise a missing create.
    """
    ev = order_events(spark, tables_dir)
    s = sessions(ev, ["order_id"], "ts", gap_s, "seq",
                 [("cnt", "count", F.lit(1)), ("pays", "sum", (F.col("event_type") == "pay").cast("int"))])
    single = s.where(F.col("cnt") == 1)
    creates = single.where(F.col("pays") == 0).groupBy("order_id").agg(
        F.min("session_first").alias("_first_create"))
    pay_sessions = single.where(F.col("pays") == 1)
    out = join_on(pay_sessions, creates, ["order_id"], "left")
    reason = F.when(F.col("_first_create") < F.col("session_first"), "timeout").otherwise("no_create")
    return out.select("order_id", F.col("session_first").alias("pay_ts"), reason.alias("reason"))


ORDER_TIMEOUTS_SESSION_SQL = """
WITH p AS (SELECT *, lag(ts) OVER (PARTITION BY order_id ORDER BY ts, seq) AS prev_ts FROM order_events),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY order_id ORDER BY ts, seq) AS sid FROM p),
g AS (SELECT order_id, sid, min(ts) AS ts, count(*) AS cnt, max(event_type) AS kind FROM s GROUP BY order_id, sid),
one AS (SELECT * FROM g WHERE cnt = 1)
SELECT a.order_id, a.ts AS pay_ts,
       CASE WHEN EXISTS (SELECT 1 FROM one c WHERE c.order_id = a.order_id AND c.kind = 'create' AND c.ts < a.ts)
            THEN 'timeout' ELSE 'no_create' END AS reason
FROM one a WHERE a.kind = 'pay'
"""


def order_timeouts_pattern(spark: SparkSession, tables_dir: str, within_s: int = 1800) -> DataFrame:
    """Each distinct pay matched to the order's latest create at or before it.

    No create gives ``no_create``; a create ``within_s`` or more before gives
    ``timeout``; a pay in time gives nothing.  An as-of lookup done as a
    running maximum of create times per order.
    """
    ev = order_events(spark, tables_dir).select("order_id", "event_type", "ts").distinct()
    ev = ev.withColumn("_k", F.when(F.col("event_type") == "create", 0).otherwise(1))
    run = rolling(ev, ["order_id"], ["ts", "_k"],
                  [("_create", "max", F.when(F.col("event_type") == "create", F.col("ts")))])
    p = run.where(F.col("event_type") == "pay")
    reason = (F.when(F.col("_create").isNull(), "no_create")
               .when(F.col("ts") - F.col("_create") >= within_s, "timeout"))
    return p.select("order_id", F.col("ts").alias("pay_ts"), reason.alias("reason")).where(F.col("reason").isNotNull())


ORDER_TIMEOUTS_PATTERN_SQL = """
WITH d AS (SELECT DISTINCT order_id, event_type, ts FROM order_events),
p AS (SELECT order_id, ts FROM d WHERE event_type = 'pay'),
m AS (SELECT p.order_id, p.ts, (SELECT max(c.ts) FROM d c WHERE c.order_id = p.order_id AND c.event_type = 'create' AND c.ts <= p.ts) AS c_ts FROM p)
SELECT order_id, ts AS pay_ts, CASE WHEN c_ts IS NULL THEN 'no_create' ELSE 'timeout' END AS reason
FROM m WHERE c_ts IS NULL OR ts - c_ts >= 1800
"""


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders matched to provider receipts by transaction id, with no time limit.

    Both sides are reduced to one row per transaction before the join, so
    re-delivered rows add nothing and the join moves one row per id.
    """
    valid = F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    p = pays(spark, tables_dir).where(valid).groupBy("tx_id").agg(
        F.min("order_id").alias("order_id"), F.min("ts").alias("pay_ts"))
    r = receipts(spark, tables_dir).where(valid).groupBy("tx_id").agg(
        F.min("ts").alias("receipt_ts"), F.min_by("pay_channel", F.struct("ts", "seq")).alias("pay_channel"))
    return p.join(r, "tx_id").select("tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel")


PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT tx_id, min(order_id) AS order_id, min(ts) AS pay_ts FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, min(ts) AS receipt_ts, arg_min(pay_channel, (ts, seq)) AS pay_channel FROM receipts
      WHERE tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id)
SELECT tx_id, order_id, pay_ts, receipt_ts, pay_channel FROM p JOIN r USING (tx_id)
"""


def unsettled(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments without a receipt and receipts without a payment, as (reason, order_id, tx_id, ts).

    A null or empty transaction id matches nothing; such rows stay out of the joins, where
    they would all meet in one task.
    """
    paid = pays.groupBy("order_id", "tx_id").agg(F.min("ts").alias("ts"))
    received = receipts.groupBy("tx_id").agg(F.min("ts").alias("ts"))
    usable = F.coalesce(F.col("tx_id") != "", F.lit(False))

    def unmatched(rows: DataFrame, others: DataFrame) -> DataFrame:
        return rows.where(usable).join(others.where(usable).select("tx_id"), "tx_id", "left_anti") \
            .unionByName(rows.where(~usable))

    return unmatched(paid, received).select(F.lit("no_receipt").alias("reason"), "order_id", "tx_id", "ts").union(
        unmatched(received, paid).select(F.lit("no_payment"), F.lit(None).cast("long"), "tx_id", "ts"))


def settlement_exceptions(spark: SparkSession, tables_dir: str, target: str | None = None,
                          partition: Column | None = None) -> DataFrame:
    """Unsettled payments and receipts, published as JSON records without a key; the records' rows.

    ``target`` is a topic or a folder standing in for one (see :func:`tideline.sources.sinks.publish`);
    ``partition`` computes each record's topic partition from its columns.
    """
    rows = unsettled(pays(spark, tables_dir), receipts(spark, tables_dir))
    target = target or fresh_dir(spark, "settlement-exceptions")
    publish(json_records(rows, None, rows.columns, partition), target)
    if target.startswith("kafka://"):
        return rows
    fields = "reason string, order_id long, tx_id string, ts long"
    return read_topic(spark, target).select(F.from_json("value", fields).alias("row")).select("row.*")


SETTLEMENT_EXCEPTIONS_SQL = """
WITH p AS (SELECT * FROM order_events WHERE event_type = 'pay')
SELECT 'no_receipt' AS reason, order_id, tx_id, min(ts) AS ts FROM p
WHERE tx_id IS NULL OR tx_id = '' OR tx_id NOT IN (SELECT tx_id FROM receipts WHERE tx_id IS NOT NULL) GROUP BY order_id, tx_id
UNION ALL
SELECT 'no_payment', NULL, tx_id, min(ts) FROM receipts
WHERE tx_id IS NULL OR tx_id = '' OR tx_id NOT IN (SELECT tx_id FROM p WHERE tx_id IS NOT NULL) GROUP BY tx_id
"""


def window_join_payments(spark: SparkSession, tables_dir: str, size_s: int = 5) -> DataFrame:
    """Pays paired with receipts of the same transaction in the same five-second window."""
    p = pays(spark, tables_dir).where(F.col("tx_id").isNotNull())
    r = receipts(spark, tables_dir)
    out = window_join(p.select("tx_id", "order_id", "ts", F.col("seq").alias("pay_seq")),
                      r.select("tx_id", "ts", F.col("seq").alias("receipt_seq")), ["tx_id"], "ts", size_s)
    return out.select("pay_seq", "receipt_seq", "tx_id", "order_id",
                      F.timestamp_seconds("window_start").alias("window_start"))


WINDOW_JOIN_PAYMENTS_SQL = """
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, p.order_id, make_timestamp((p.ts - p.ts % 5) * 1000000) AS window_start
FROM order_events p JOIN receipts r ON p.tx_id = r.tx_id AND p.ts - p.ts % 5 = r.ts - r.ts % 5
WHERE p.event_type = 'pay'
"""


def interval_join_payments(spark: SparkSession, tables_dir: str, lower_s: int = -5, upper_s: int = 5,
                           lower_inclusive: bool = True, upper_inclusive: bool = True) -> DataFrame:
    """Pays paired with receipts of the same transaction stamped within [-5 s, +5 s] of the pay."""
    p = pays(spark, tables_dir).where(F.col("tx_id").isNotNull())
    r = receipts(spark, tables_dir)
    out = interval_join(p.select("tx_id", "order_id", F.col("ts").alias("pay_ts"), F.col("seq").alias("pay_seq")),
                        r.select("tx_id", F.col("ts").alias("receipt_ts"), F.col("seq").alias("receipt_seq")),
                        ["tx_id"], "pay_ts", "receipt_ts", lower_s, upper_s, lower_inclusive, upper_inclusive)
    return out.select("pay_seq", "receipt_seq", "tx_id", "order_id", "pay_ts", "receipt_ts")


INTERVAL_JOIN_PAYMENTS_SQL = """
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, p.order_id, p.ts AS pay_ts, r.ts AS receipt_ts
FROM order_events p JOIN receipts r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 5 AND p.ts + 5
WHERE p.event_type = 'pay'
"""


def payment_activity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pays and receipts, two differently shaped logs, converted to one row type and merged."""
    p = pays(spark, tables_dir).select(F.lit("pay").alias("source"), "seq", "tx_id", "ts", "order_id",
                                       F.lit(None).cast("string").alias("pay_channel"))
    r = receipts(spark, tables_dir).select(F.lit("receipt").alias("source"), "seq", "tx_id", "ts",
                                           F.lit(None).cast("long").alias("order_id"), "pay_channel")
    return p.unionByName(r)


PAYMENT_ACTIVITY_FEED_SQL = """
SELECT 'pay' AS source, seq, tx_id, ts, order_id, NULL::VARCHAR AS pay_channel FROM order_events WHERE event_type = 'pay'
UNION ALL
SELECT 'receipt', seq, tx_id, ts, NULL::BIGINT, pay_channel FROM receipts
"""
