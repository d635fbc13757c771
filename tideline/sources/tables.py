"""Declared schemas of the event logs and a typed reader for each.

Schemas are fixed before a job runs; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # shop clickstream; ts in epoch seconds
    "behaviors": _schema(("user_id", L), ("item_id", L), ("category_id", I), ("behavior", S), ("ts", L)),
    # ad click log; ts in epoch seconds, seq is the arrival offset
    "ad_clicks": _schema(("user_id", L), ("ad_id", L), ("province", S), ("city", S), ("ts", L), ("seq", L)),
    # sign-in attempts; event_type is success or fail
    "logins": _schema(("user_id", L), ("ip", S), ("event_type", S), ("ts", L), ("seq", L)),
    # order lifecycle; event_type is create or pay
    "order_events": _schema(("order_id", L), ("event_type", S), ("tx_id", S), ("ts", L), ("seq", L)),
    # payment provider confirmations
    "receipts": _schema(("tx_id", S), ("pay_channel", S), ("ts", L), ("seq", L)),
    # water-level sensors; ts in epoch ms, ingest_ts is the arrival time
    "sensor_readings": _schema(("id", S), ("ts", L), ("vc", I), ("seq", L), ("ingest_ts", TS)),
    # settings broadcast to sensors
    "config_updates": _schema(("name", S), ("value", S), ("ingest_ts", TS)),
    # raw JSON app telemetry
    "app_events": _schema(("seq", L), ("value", S)),
    # keyed changelog with JSON key and value; a null value deletes the key
    "upsert_log": _schema(("log_offset", L), ("key", S), ("value", S)),
    # free text lines
    "text_lines": _schema(("line_no", L), ("value", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored event log with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read the same log as a stream of its files (replay of stored history).

    A log is one file or a folder of files.  It is named by a pattern, since Spark takes
    a stream's plain path for a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))
