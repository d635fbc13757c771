"""Aggregates and table functions that callers write in Python.

An aggregate keeps an accumulator per group.  Every task builds accumulators for the rows it
happens to read and sends only these on; they are merged in two steps, one accumulator at a
time.  So no task sees all rows of a group, however large the group is.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Groups whose accumulators a task holds while it reads rows; beyond it, it sends them on and starts anew.
GROUPS_HELD = 100_000
# Tasks that merge one group's accumulators before the last one does.
MERGERS = 64
ROWS_OUT = 10_000


class Aggregate(ABC):
    """An aggregate function over one or more columns.

    The result must not depend on the order in which values are added, nor on how
    accumulators are merged.  Accumulators are pickled; keep them small.
    """

    output: str
    """Names and types of the result columns, as in ``median double``."""

    @abstractmethod
    def start(self) -> Any:
        """The accumulator of no rows."""

    @abstractmethod
    def add(self, accumulator: Any, *values: Any) -> Any:
        """The accumulator after one more row; it may be changed in place."""

    @abstractmethod
    def merge(self, accumulator: Any, other: Any) -> Any:
        """The accumulator of both parts' rows."""

    @abstractmethod
    def finish(self, accumulator: Any) -> Iterable[tuple]:
        """The result rows of a group: one for a plain aggregate, any number for a table aggregate."""


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _accumulate(batches: Iterator[pa.RecordBatch], aggregate: Aggregate, keys: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    merger, held = TaskContext.get().partitionId() % MERGERS, {}

    def sent() -> pa.RecordBatch:
        return _batch([(*key, merger, pickle.dumps(a)) for key, a in held.items()], schema)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            key = row[:keys]
            held[key] = aggregate.add(held[key] if key in held else aggregate.start(), *row[keys:])
        if len(held) > GROUPS_HELD:
            yield sent()
            held.clear()
    yield sent()


def _merge(batches: Iterator[pa.RecordBatch], aggregate: Aggregate, keys: int, last: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring accumulators of one group; the last merger also finishes them."""
    def parts() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    out: list[tuple] = []
    for key, same in groupby(parts(), key=lambda row: row[:keys]):
        whole = None
        for row in same:
            part = pickle.loads(row[-1])
            whole = part if whole is None else aggregate.merge(whole, part)
        out += [(*key, *row) for row in aggregate.finish(whole)] if last else [(*key, 0, pickle.dumps(whole))]
        if len(out) >= ROWS_OUT:
            yield _batch(out, schema)
            out = []
    yield _batch(out, schema)


def aggregate_by(rows: DataFrame, keys: Sequence[str], columns: Sequence[str | Column], aggregate: Aggregate) -> DataFrame:
    """Apply a caller's aggregate to ``columns`` per group of ``keys``: the keys and its output columns.

    Nulls are passed to the aggregate like other values; equal keys include null ones.
    Without keys all rows are one group; no rows give no groups.
    """
    schema = T.StructType([rows.schema[k] for k in keys])
    parts = T.StructType([*schema, T.StructField("_merger", T.IntegerType()), T.StructField("_part", T.BinaryType())])
    result = T.StructType([*schema, *T._parse_datatype_string(aggregate.output)])
    values = [(F.col(c) if isinstance(c, str) else c).alias(f"_value{i}") for i, c in enumerate(columns)]
    made = rows.select(*keys, *values).mapInArrow(
        partial(_accumulate, aggregate=aggregate, keys=len(keys), schema=to_arrow_schema(parts)), parts)
    for by, last, out in (([*keys, "_merger"], False, parts), (keys, True, result)):
        near = made.repartition(*by).sortWithinPartitions(*by) if by else made.coalesce(1)
        made = near.mapInArrow(partial(_merge, aggregate=aggregate, keys=len(keys), last=last, schema=to_arrow_schema(out)), out)
    return made


def apply_table_function(rows: DataFrame, function: Callable[..., Iterable[tuple]], arguments: Sequence[str | Column],
                         output: str, keep_empty: bool = False) -> DataFrame:
    """Join each row with the rows that a caller's function makes of its arguments.

    ``output`` declares the new columns, as in ``word string, cnt int``.  With
    ``keep_empty``, a row for which the function yields nothing stays, with nulls.
    """
    nothing = (None,) * len(T._parse_datatype_string(output))

    class Function:
        def eval(self, *values):
            empty = True
            for row in function(*values):
                empty = False
                yield row
            if empty and keep_empty:
                yield nothing

    made = F.udtf(Function, returnType=output, useArrow=True)
    return rows.lateralJoin(made(*[(F.col(a) if isinstance(a, str) else a).outer() for a in arguments]))
