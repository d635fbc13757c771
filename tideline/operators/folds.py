"""Running results of any associative fold that a caller supplies, one after every row.

Each key's rows are cut into buckets of the order column.  A first pass sums up every
bucket, a small table carries these summaries from bucket to bucket, and a second pass goes
through the rows of each bucket, starting from what came before it.  A busy key is thus
spread over many tasks.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tideline.plans.ordered import BUCKET, with_bucket


class Fold(ABC):
    """A fold over the rows of a key, in order.

    ``join`` must be associative: ``join(join(a, b), c)`` equals ``join(a, join(b, c))``.
    It need not be commutative.  Summaries are pickled and must not be changed in place.
    """

    output: str
    """Names and types of the result columns, as in ``longest bigint``."""

    @abstractmethod
    def of(self, *values: Any) -> Any:
        """The summary of a single row, or None if the row counts for nothing."""

    @abstractmethod
    def join(self, before: Any, after: Any) -> Any:
        """The summary of two successive stretches of rows."""

    @abstractmethod
    def result(self, summary: Any | None) -> tuple:
        """The result columns for a summary; None stands for no rows that count."""


def _joined(fold: Fold, before: Any | None, after: Any | None) -> Any | None:
    return after if before is None else before if after is None else fold.join(before, after)


def _summarise(batches: Iterator[pa.RecordBatch], fold: Fold, at: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One summary per key and bucket, which are the first ``at`` columns of rows in order."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for place, same in groupby(rows(), key=lambda row: row[:at]):
        summary = None
        for row in same:
            summary = _joined(fold, summary, fold.of(*row[at:]))
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*place, pickle.dumps(summary)), schema)],
                                         schema=schema)


def _carry(batches: Iterator[pa.RecordBatch], fold: Fold) -> Iterator[pa.RecordBatch]:
    """Replace each bucket's summary by that of all earlier buckets of its key."""
    key, before = None, None
    for batch in batches:
        earlier = []
        for *place, part in zip(*(c.to_pylist() for c in batch.columns)):
            if place[:-1] != key:
                key, before = place[:-1], None
            earlier.append(pickle.dumps(before))
            before = _joined(fold, before, pickle.loads(part))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(earlier, pa.binary())], schema=batch.schema)


def _scan(batches: Iterator[pa.RecordBatch], fold: Fold, at: int, made: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Append the results after every row.  The summary of what came before stands ahead of each bucket's rows."""
    summary = None
    for batch in batches:
        rows, results = [], []
        for i, (before, *values) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:at]))):
            if before is not None:
                summary = pickle.loads(before)
            else:
                summary = _joined(fold, summary, fold.of(*values))
                rows.append(i)
                results.append(fold.result(summary))
        kept = batch.select(batch.schema.names[at:]).take(pa.array(rows, pa.int32()))
        columns = zip(*results) if results else ([] for _ in made)
        yield pa.RecordBatch.from_arrays([*kept.columns, *[pa.array(c, f.type) for c, f in zip(columns, made)]],
                                         names=[*kept.schema.names, *made.names])


def running_fold(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], fold: Fold,
                 width: int | None = None) -> DataFrame:
    """All rows with the fold's results over ``columns`` from the key's first row up to this one.

    The first column of ``order`` is a whole number; ``order`` should leave no ties.
    ``width`` is the width of a bucket; by default it follows from the data.
    """
    result = T._parse_datatype_string(fold.output)
    at = [f"_key{i}" for i in range(len(keys))] + [BUCKET]
    values = [f"_value{i}" for i in range(len(columns))]
    spread = with_bucket(rows, order[0], width).select(
        *[F.col(k).alias(a) for k, a in zip(keys, at)], BUCKET, *[F.col(c).alias(v) for c, v in zip(columns, values)], *rows.columns)
    summary = T.StructType([*[spread.schema[a] for a in at], T.StructField("_before", T.BinaryType())])
    parts = spread.select(*at, *values, *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)]).repartition(*at) \
        .sortWithinPartitions(*at, *[f"_order{i}" for i in range(len(order))]).select(*at, *values) \
        .mapInArrow(partial(_summarise, fold=fold, at=len(at), schema=to_arrow_schema(summary)), summary)
    near = parts.repartition(*at[:-1]) if keys else parts.coalesce(1)
    before = near.sortWithinPartitions(*at).mapInArrow(partial(_carry, fold=fold), summary)
    # summaries travel with the rows instead of being joined, so that each bucket stays whole and in order
    both = spread.unionByName(before, allowMissingColumns=True).repartition(*at) \
        .sortWithinPartitions(*at, F.col("_before").isNull(), *order)
    return both.select("_before", *values, *rows.columns).mapInArrow(
        partial(_scan, fold=fold, at=1 + len(values), made=to_arrow_schema(result)), T.StructType([*rows.schema, *result]))
