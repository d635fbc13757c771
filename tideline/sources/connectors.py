"""Stream and file connectors: text lines, sockets, Kafka topics and raw log lines.

Each reader returns a DataFrame with a declared schema; the streaming forms
feed the same operators as stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Lines of a file or folder as ``value``; a stream picks up new files as they land."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded lines from a TCP socket (for demos; it offers no replay after a failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               committed_only: bool = False, stream: bool = True) -> DataFrame:
    """Record keys and values of a Kafka topic as strings, with partition and offset.

    ``starting`` is ``earliest``, ``latest`` or a JSON of per-partition
    offsets; the query checkpoint, not a consumer group, records progress.
    ``committed_only`` reads only records of committed transactions.
    """
    src = spark.readStream if stream else spark.read
    reader = (src.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
              .option("startingOffsets", starting))
    if committed_only:
        reader = reader.option("kafka.isolation.level", "read_committed")
    return reader.load().select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                                "topic", "partition", "offset", "timestamp")


def decode_json_values(records: DataFrame, schema: T.StructType | str, col: str = "value") -> DataFrame:
    """A topic of JSON values as a typed append-only table (undecodable values become nulls)."""
    return records.select(F.from_json(F.col(col), schema).alias("_r")).select("_r.*")


def parse_records(lines: DataFrame, schema: T.StructType | str, sep: str = ",", col: str = "value",
                  fail_fast: bool = True) -> DataFrame:
    """Raw delimited log lines to typed rows.

    With ``fail_fast`` a malformed line stops the job; otherwise it becomes a
    row of nulls that a caller can route to a quarantine.
    """
    opts = {"sep": sep, "mode": "FAILFAST" if fail_fast else "PERMISSIVE"}
    return lines.select(F.from_csv(F.col(col), schema if isinstance(schema, str) else schema.simpleString()
                                   .removeprefix("struct<").removesuffix(">").replace(":", " "), opts)
                        .alias("_r")).select("_r.*")


APP_BEHAVIORS = ["install", "remove", "download", "upgrade"]  # behaviours an app event can carry


def generate_app_events(spark: SparkSession, rows: int, channels: list[str], seed: int = 7,
                        start_ms: int = 0, step_ms: int = 1, users: int = 1000) -> DataFrame:
    """A distributed table of synthetic app events: user 1..``users``, a behaviour and a channel
    picked by seeded hashes of the row id, one event every ``step_ms``.

    Each row is computed from its id alone, so any partition can be rebuilt
    after a lost executor.
    """
    ids = spark.range(rows)

    def h(salt: str):
        return F.abs(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")))

    def pick(values: list[str], salt: str):
        return F.element_at(F.array(*[F.lit(x) for x in values]), (h(salt) % len(values) + 1).cast("int"))

    return ids.select((h("user") % users + 1).cast("int").alias("user_id"), pick(APP_BEHAVIORS, "behavior").alias("behavior"),
                      pick(channels, "channel").alias("channels"),
                      (F.lit(start_ms) + F.col("id") * step_ms).alias("timestamp"))
