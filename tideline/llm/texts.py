"""Word definitions, and columns computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes of UTF-8 that belong to a word: digits, letters and everything outside ASCII.
_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_FOLD = bytes(b if (b := c + 32 * (65 <= c <= 90)) in _WORD_BYTES else 32 for c in range(256))

# Rows whose texts are held as Python objects at one time.
ROWS_AT_ONCE = 256


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or b"").split()


def _append(batches: Iterator[pa.RecordBatch], text: str, make: Callable[[], Callable], names: list[str],
            schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows_of = make()
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            rows = rows_of(part.column(text).cast(pa.large_binary()).to_pylist())
            made = {n: pa.array(col, schema.field(n).type) for n, col in zip(names, zip(*rows, strict=True), strict=True)}
            yield pa.RecordBatch.from_arrays(
                [made[f.name] if f.name in made else part.column(f.name) for f in schema], names=schema.names)


def with_text_columns(frame: DataFrame, text: str, make: Callable[[], Callable[[list[bytes | None]], Iterable[tuple]]],
                      fields: str) -> DataFrame:
    """Add columns computed from a text column, leaving all other columns untouched.

    `make` runs once per task and returns a function from a list of UTF-8 texts to
    one tuple per text.  `fields` declares the new columns as DDL; columns of the
    same names that the frame already has are replaced.
    """
    new = T._parse_datatype_string(fields)
    kept = frame.drop(*new.names) if text not in new.names else frame
    schema = T.StructType([f for f in kept.schema if f.name not in new.names] + list(new))
    arrow = to_arrow_schema(schema)
    return kept.mapInArrow(partial(_append, text=text, make=make, names=new.names, schema=arrow), schema)


def set_aside(frame: DataFrame, *needed: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The needed columns, with all others packed into one, and a function that unpacks them again.

    Operators in between can add columns of any name; unpacking drops these and gives back the
    columns of `frame` in their order.
    """
    others = [c for c in frame.columns if c not in needed]
    packed = F.struct(F.lit(True).alias("_"), *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(others)]).alias("_others")
    columns = [F.col(f"_others._{others.index(c)}").alias(c) if c in others else F.col(f"`{c}`") for c in frame.columns]
    return frame.select(*[F.col(f"`{c}`") for c in needed], packed), lambda made: made.select(*columns)


def _count_presence(batches: Iterator[pa.RecordBatch], vocabulary: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    found: dict[bytes, int] = {}
    n = 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            for text in batch.column(0).slice(start, ROWS_AT_ONCE).cast(pa.large_binary()).to_pylist():
                n += 1
                for w in vocabulary.intersection(plain_words(text)):
                    found[w] = found.get(w, 0) + 1
    yield pa.RecordBatch.from_arrays([pa.array([b"", *found], pa.binary()), pa.array([n, *found.values()], pa.int64())],
                                     names=["word", "n"])


def document_frequency(frame: DataFrame, text: str, vocabulary: Iterable[bytes]) -> dict[bytes, int]:
    """In how many texts each word of a given vocabulary occurs; the empty word counts all texts.

    All texts are read.  The result has at most one entry per vocabulary word.
    """
    counts = frame.select(text).mapInArrow(partial(_count_presence, vocabulary=frozenset(vocabulary)), "word binary, n bigint")
    return {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
