"""A streaming source that plays stored history back, one range of positions after the other.

History is a folder written by :func:`write_history`.  The source delivers one range in each
micro-batch, with a task for every file of the range.  Its offsets are numbers of ranges, so a stream
that stops resumes at the next range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a path or URI."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))


def write_history(rows: DataFrame, path: str, rows_per_range: int, files: int = 4, position: str = "position") -> None:
    """Store rows numbered from 1 in ranges of positions, each in up to ``files`` files."""
    place = F.floor((F.col(position) - 1) / rows_per_range)
    rows.withColumn("range", place).repartition("range", F.floor((F.col(position) - 1) % rows_per_range * files / rows_per_range)) \
        .sortWithinPartitions("range", position).write.partitionBy("range").parquet(path)


class HistoryReader(DataSourceStreamReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, to_arrow_schema(schema)
        self.done = 0

    def _ranges(self) -> int:
        files, path = _open(self.path)
        folders = files.get_file_info(fs.FileSelector(path))
        return 1 + max((int(f.base_name.removeprefix("range=")) for f in folders if f.base_name.startswith("range=")), default=-1)

    def initialOffset(self) -> dict:
        return {"range": 0}

    def latestOffset(self) -> dict:
        """The range after the last one planned; after a restart Spark first plans the last batch again."""
        self.done = min(self.done + 1, self._ranges())
        return {"range": self.done}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        self.done = end["range"]
        files, path = _open(self.path)
        found = []
        for n in range(start["range"], end["range"]):
            listed = files.get_file_info(fs.FileSelector(f"{path}/range={n}", allow_not_found=True))
            found += [InputPartition(f.path) for f in listed if f.base_name.endswith(".parquet")]
        return found

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, _ = _open(self.path)
        with files.open_input_file(partition.value) as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=self.schema.names):
                yield batch.select(self.schema.names).cast(self.schema)


class HistorySource(DataSource):
    """``readStream.format("history").schema(...).load(path)``"""

    @classmethod
    def name(cls) -> str:
        return "history"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return HistoryReader(self.options["path"], schema)


def replay(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored history as a stream."""
    spark.dataSource.register(HistorySource)
    return spark.readStream.format("history").schema(schema).load(path)
