"""Live jobs: the same result as their SQL statement, however the logs are cut into batches and runs."""

import os

import pytest
from pyspark.sql import functions as F
from tideline.session import fresh_dir
from tideline.sources.replay import replay, write_history
from tideline.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def in_parts(spark, tables, name, parts, part):
    """Two functions: write half of a table's parts, one file each, and read the folder as a stream, a file at a time."""
    rows, folder = read_table(spark, tables, name).withColumn("part", part).persist(), fresh_dir(spark, name)

    def add(run):
        for n in range(parts * run // 2, parts * (run + 1) // 2):
            rows.where(F.col("part") == n).drop("part").coalesce(1).write.mode("append").parquet(folder)

    return add, lambda: spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def dealt(parts, *columns):
    return F.pmod(F.xxhash64(*columns), F.lit(parts))


def test_replay_resumes_at_the_next_range(spark):
    history, out, ck = (fresh_dir(spark, n) for n in ("history", "out", "checkpoint"))
    write_history(spark.range(1, 96).withColumnRenamed("id", "position"), history, rows_per_range=10, files=3)
    ranges = []
    for _ in range(4):  # every run delivers what it can until it is stopped
        query = replay(spark, history, "position long").writeStream.foreachBatch(
            lambda batch, n: (ranges.append([r.position for r in batch.collect()]), batch.write.mode("append").parquet(out))) \
            .option("checkpointLocation", ck).trigger(availableNow=True).start()
        query.awaitTermination()
    query = replay(spark, history, "position long").writeStream.foreachBatch(
        lambda batch, n: ranges.append([r.position for r in batch.collect()])).option("checkpointLocation", ck).start()
    query.processAllAvailable()
    query.stop()
    assert [sorted(r) for r in ranges if r] == [list(range(n + 1, min(n + 11, 96))) for n in range(0, 95, 10)]
