"""Writers: versioned keyed tables, CSV folders, message topics and JDBC tables.

Writers only add data; nothing already stored is deleted.  A rerun or a
replayed micro-batch writes a newer version, and readers keep the latest
version of each key, so results are replaced logically and never duplicated.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import rows_per_bucket

def next_version(spark, path: str) -> int:
    """One more than the highest version stored in a table folder; 1 for a new one."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 1
    return (stored.agg(F.max("_version")).first()[0] or 0) + 1


def append_version(df: DataFrame, path: str, version: int | None = None,
                   partition_cols: Sequence[str] = ()) -> int:
    """Append ``df`` to a table folder as one new version (a rising number); returns it.

    Together with :func:`read_latest` this is a keyed upsert that never
    deletes: the newest version of a key replaces older ones when read.
    ``partition_cols`` lay the folder out so that reads of a few keys prune.
    A table has one writer at a time.
    """
    v = next_version(df.sparkSession, path) if version is None else version
    writer = df.withColumn("_version", F.lit(v).cast("long")).write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return v


def read_latest(spark, path: str, key_cols: Sequence[str], among: Column | None = None) -> DataFrame:
    """The rows of the newest version of every key in a versioned table folder.

    ``among`` limits the keys; on partition columns it keeps other folders unread.
    Keys with very many rows are few, so their newest versions are looked up in a small
    table, and their rows stay spread over the tasks that read them.
    """
    t = spark.read.parquet(path)
    t = t if among is None else t.where(among)
    newest = t.groupBy(*key_cols).agg(F.max("_version").alias("_version"))
    rows, most = t.count(), rows_per_bucket(spark)
    large = [] if rows <= most else t.groupBy(*key_cols).agg(F.max("_version").alias("_version"), F.count(F.lit(1)).alias("_rows")) \
        .where(F.col("_rows") > most).collect()
    if not large:
        return t.join(newest, [*key_cols, "_version"]).drop("_version")
    few = spark.createDataFrame([r[:-1] for r in large], newest.schema)
    found = t.join(F.broadcast(few), [*key_cols, "_version"])
    if sum(r["_rows"] for r in large) < rows:
        rest = t.join(F.broadcast(few.select(*key_cols)), [*key_cols], "left_anti")
        found = found.unionByName(rest.join(newest, [*key_cols, "_version"]))
    return found.drop("_version")


# Keep spaces around a value, and quote so that commas, quotes and line breaks in it survive.
CSV = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def write_csv_folder(df: DataFrame, path: str) -> None:
    """A folder of headerless comma-separated files; a null is an empty field, an empty text is quoted."""
    df.write.mode("errorifexists").options(**CSV, nullValue="", emptyValue='""').csv(path)


def read_csv_folder(spark, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headerless CSV folder with a declared schema; each file is read by one task, since values may span lines."""
    # any mark that no value holds tells an empty field from a quoted empty text
    return spark.read.schema(schema).options(**CSV, mode="FAILFAST", multiLine="true", nullValue="\0").csv(path)


def json_records(df: DataFrame, key_col: str | None, value_cols: Sequence[str], partition: Column | None = None) -> DataFrame:
    """(key, value) records: the key as text or absent, the value as a JSON object with nulls kept.

    ``partition`` gives each record's topic partition; without it the topic chooses.
    """
    key = F.lit(None) if key_col is None else F.col(key_col)
    chosen = [] if partition is None else [partition.cast("int").alias("partition")]
    return df.select(key.cast("string").alias("key"),
                     F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"}).alias("value"), *chosen)


def publish(records: DataFrame, target: str, batch_id: int | None = None) -> None:
    """Send (key, value) records, with a ``partition`` if they have one, to a message topic.

    ``kafka://host:port/topic`` uses Spark's Kafka sink (at-least-once);
    any other target is a folder standing in for a topic: records are
    appended with the batch id and a version, and a reader keeps the newest
    version of each batch, so a replayed batch replaces its own records.
    """
    if target.startswith("kafka://"):
        servers, topic = target[len("kafka://"):].split("/", 1)
        (records.write.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    out = records.withColumn("batch_id", F.lit(-1 if batch_id is None else batch_id).cast("long")) \
        .withColumn("_version", F.lit(time.time_ns()).cast("long"))
    out.write.mode("append").json(target)


def read_topic(spark, target: str) -> DataFrame:
    """Records of a folder topic: the newest version of every batch, in batch order columns."""
    t = spark.read.schema("key string, value string, partition int, batch_id long, _version long").json(target)
    newest = t.groupBy("batch_id").agg(F.max("_version").alias("_version"))
    return t.join(newest, ["batch_id", "_version"]).drop("_version")


def latest_rows(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the one highest in ``order_cols``, then in the other columns."""
    others = [c for c in df.columns if c not in key_cols and c not in order_cols]
    return df.groupBy(*key_cols).agg(F.max(F.struct(*order_cols, *others)).alias("_r")) \
        .select(*[F.col(c) if c in key_cols else F.col(f"_r.{c}") for c in df.columns])


def write_jdbc_latest(df: DataFrame, url: str, table: str, key_cols: Sequence[str], order_cols: Sequence[str],
                      properties: dict[str, str] | None = None, batch_size: int = 200) -> None:
    """Load the latest row of each key into a database table, in batches.

    Loads only append.  :func:`read_jdbc_latest` takes the latest row of each key by ``order_cols``, so it
    doesn't matter whether a load was retried, or older rows were loaded after newer ones.
    """
    (latest_rows(df, key_cols, order_cols).write.mode("append").option("batchsize", batch_size)
         .jdbc(url, table, properties=properties or {}))


def read_jdbc_latest(spark, url: str, table: str, key_cols: Sequence[str], order_cols: Sequence[str],
                     properties: dict[str, str] | None = None) -> DataFrame:
    return latest_rows(spark.read.jdbc(url, table, properties=properties or {}), key_cols, order_cols)


def append_batch(df: DataFrame, path: str, batch_id: int, partition_cols: Sequence[str] = ()) -> None:
    """Append a micro-batch to a table folder whose keys are read from the newest batch that has them.

    A batch that is written again after a failure gets another attempt number, and readers keep one
    attempt, so nothing counts twice.  No clock is involved.
    """
    marked = df.withColumns({"_batch": F.lit(batch_id).cast("long"), "_attempt": F.lit(uuid.uuid4().hex)})
    marked.write.mode("append").partitionBy(*partition_cols).parquet(path)


def read_below(spark, path: str, batch_id: int) -> DataFrame:
    """What earlier batches stored; rows of a batch that was retried can be there more than once."""
    return spark.read.parquet(path).where(F.col("_batch") < batch_id).drop("_batch", "_attempt")


def read_newest(spark, path: str, key_cols: Sequence[str], among: Column | None = None, near: Sequence[str] = (),
                tasks: int | None = None) -> DataFrame:
    """The rows that each key had in the newest batch holding it; ``among`` limits the keys.

    ``near`` names some of the key columns: rows that are equal in these come to one task,
    so that later steps by these columns need no shuffle of their own.  ``tasks`` says how many
    tasks there are, for steps that make many rows of one.
    """
    t = spark.read.parquet(path)
    t = t if among is None else t.where(among)
    if near:
        t = t.repartition(*near) if tasks is None else t.repartition(tasks, *near)
    written = F.struct("_batch", "_attempt")
    newest = t.withColumn("_newest", F.max(written).over(Window.partitionBy(*key_cols)))
    return newest.where(F.col("_newest") == written).drop("_newest", "_batch", "_attempt")
