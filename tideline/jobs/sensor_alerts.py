"""Timer alerts over the sensor log: delayed alerts (event and processing time) and sustained rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.alerts import delayed_alerts, sustained_rises
from tideline.sources.tables import read_table


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def delayed_alert(spark: SparkSession, tables_dir: str, delay_ms: int = 5000, high: int = 30,
                  low: int = 10) -> DataFrame:
    """Alert five seconds of event time after a reading above 30 unless a reading of 10 or less cancels it."""
    return delayed_alerts(readings(spark, tables_dir), "id", "ts", "seq", delay_ms, high, low)


def delayed_alert_processing_time(spark: SparkSession, tables_dir: str, delay_s: int = 10, high: int = 30,
                                  low: int = 10) -> DataFrame:
    """As :func:`delayed_alert` on the arrival clock (``ingest_ts``) with a ten-second delay."""
    r = readings(spark, tables_dir).withColumn("_pt", F.unix_micros("ingest_ts"))
    out = delayed_alerts(r, "id", "_pt", "seq", delay_s * 1_000_000, high, low)
    return out.select("id", F.timestamp_micros("alert_ts").alias("alert_time"), "arm_seq")


def sustained_rise(spark: SparkSession, tables_dir: str, hold_ms: int = 5000) -> DataFrame:
    """Alert when a sensor's level does not drop for five seconds of event time."""
    return sustained_rises(readings(spark, tables_dir), "id", "ts", "seq", hold_ms)
