"""Packing documents into training sequences that all hold the same mixture of sources.

Every source is a queue of tokens.  Deficit round-robin fills one window after the other:
a queue earns its share of each window, and what cannot be paid in whole tokens is its
deficit, which the next window pays.  So after any number of windows every queue has had
its share to within one token.  Documents are cut where a queue's turn ends.

A queue's place in the round is plain arithmetic on the number of its tokens that come
before.  Each task counts these for its own documents, and running sums over the tasks
carry queues and deficits from one task to the next.  Documents are never shuffled, and no
task or driver walks through the windows.

Sources too small for pieces of LEAST_PIECE tokens share one queue.  A queue that runs out
leaves its part of the window to the others.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm.storage import stored
from tideline.llm.texts import ROWS_AT_ONCE
from tideline.operators.sequence import rolling

TOKENIZER = "word_bpe_49k.json"
WINDOW = 2048
# A queue gets at least this many tokens of a window, so that no document is cut to shreds.
LEAST_PIECE = 64
WORDS_KEPT = 2_000_000
WEIGHT_UNITS = 1 << 40


class Phase(NamedTuple):
    """Windows in which all queues keep their shares."""

    first: int          # number of the first window
    size: int           # tokens in each window
    before: list[int]   # tokens of each queue in earlier windows
    edges: list[int]    # running sum of the shares, from 0 to their total

    def served(self, queue: int, windows: int) -> int:
        """Tokens that a queue gives to so many windows of this phase."""
        return self.slot(queue + 1, 0, windows) - self.slot(queue, 0, windows)

    def slot(self, queue: int, since: int, until: int) -> int:
        """Tokens that all queues before this one give to a range of windows."""
        low, total = self.edges[queue] * self.size, self.edges[-1]
        return low * until // total - low * since // total


def _one_window(left: list[int], weights: list[int], room: int) -> list[int]:
    """What each queue gives to a window in which at least one of them runs out."""
    given = [0] * len(left)
    while room:
        waiting = {q: weights[q] for q in range(len(left)) if left[q] > given[q] and weights[q]} \
            or {q: left[q] for q in range(len(left)) if left[q] > given[q]}
        total = sum(waiting.values())
        last = [q for q in waiting if (left[q] - given[q] - 1) * total < waiting[q] * room]
        if last:
            for q in last:
                given[q] += (part := min(left[q] - given[q], room))
                room -= part
        else:
            edges = [e * room // total for e in accumulate(waiting.values(), initial=0)]
            for q, a, b in zip(waiting, edges, edges[1:]):
                given[q] += b - a
            room = 0
    return given


def schedule(tokens: list[int], weights: list[int], window: int) -> list[Phase]:
    """The phases in which queues of known length are used up; there are few for each queue.

    A queue of weight 0 has its turn when all others are empty.
    """
    phases, before, first = [], [0] * len(tokens), 0
    while left_over := sum(tokens) - sum(before):
        left = [t - b for t, b in zip(tokens, before)]
        shares = [w if n else 0 for w, n in zip(weights, left)]
        total = sum(shares)
        n = min((n - 1) * total // (s * window) for s, n in zip(shares, left) if s) if total else 0
        if n:
            phase = Phase(first, window, before, list(accumulate(shares, initial=0)))
        else:
            n, room = 1, min(window, left_over)
            phase = Phase(first, room, before, list(accumulate(_one_window(left, weights, room), initial=0)))
        phases.append(phase)
        before = [b + phase.served(q, n) for q, b in enumerate(before)]
        first += n
    return phases


def _cutter(phases: list[Phase], queue: int, window: int) -> Callable[[int, int], Iterator[tuple[int, int, int, int]]]:
    """A function that cuts tokens [start, end) of a queue into (start, length, sequence, offset).

    The last window may be short; it becomes sequences whose lengths are powers of two.
    """
    starts = [p.before[queue] for p in phases]

    def cut(start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        while start < end:
            phase = phases[bisect_right(starts, start) - 1]
            at, share = start - phase.before[queue], phase.edges[queue + 1] - phase.edges[queue]
            i = at * phase.edges[-1] // (share * phase.size)
            while phase.served(queue, i) > at:
                i -= 1
            while phase.served(queue, i + 1) <= at:
                i += 1
            turn = phase.served(queue, i)
            length = min(end - start, phase.served(queue, i + 1) - at)
            sequence, offset, size = phase.first + i, phase.slot(queue, i, i + 1) + at - turn, phase.size
            while size < window:
                power = 1 << (size.bit_length() - 1)
                if offset < power:
                    length = min(length, power - offset)
                    break
                sequence, offset, size = sequence + 1, offset - power, size - power
            yield start, length, sequence, offset
            start += length

    return cut


class WordIds(dict):
    """Token ids of words as little-endian numbers of 32 bits, worked out when first asked for.

    White space always parts tokens, and so does the change from a letter to a full stop or
    comma, so words can be encoded one by one and remembered.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha():
            found = self[word[:-1]] + self[word[-1]]
        elif not (word.isascii() and word.isalpha()):
            found = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif word.islower():  # nothing to normalise or to part
            found = self._packed([token.id for token in self.model.tokenize(word)])
        else:
            found = self[word.lower()]
        self[word] = found
        return found

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str) -> bytes:
        if len(self) > WORDS_KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


# One for all tasks of a worker.
_word_ids = cache(WordIds)


def _tokenise(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    words, last = _word_ids(tokenizer), struct.pack("<I", end)
    part, before = TaskContext.get().partitionId(), {}
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(i, ROWS_AT_ONCE)
            ids = [words.of_text(text or "") + last for text in rows.column("text").to_pylist()]
            places = []
            for source, made in zip(rows.column("source").to_pylist(), ids):
                places.append(before.get(source, 0))
                before[source] = places[-1] + len(made) // 4
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("source"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(places, pa.int64()), pa.array([len(m) // 4 for m in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "source", "part", "before", "tokens", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], phases: list[Phase], window: int) -> Iterator[pa.RecordBatch]:
    cutters = [_cutter(phases, q, window) for q in range(len(phases[0].before))] if phases else []
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(i, ROWS_AT_ONCE)
            which, places, pieces = [], [], []
            for row, (queue, at, ids) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("queue", "at", "ids")))):
                for start, length, sequence, offset in cutters[queue](at, at + len(ids) // 4):
                    which.append(row)
                    places.append((start - at, length, sequence, offset))
                    pieces.append(ids[4 * (start - at):4 * (start - at + length)])
            start, length, sequence, offset = np.array(places, "int64").reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(which, pa.int32())), pa.array(start), pa.array(length),
                 pa.array(pieces, pa.binary()), rows.column("tokens").take(pa.array(which, pa.int32())),
                 pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def _queues(sizes: DataFrame, weights: dict[str | None, float] | None, window: int) -> tuple[list, list[int], list[int]]:
    """Sources with a queue of their own, then tokens and weight of each queue; the first queue is the common one."""
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    if weights is None:
        large = totals.where(F.col("tokens") * window >= LEAST_PIECE * total)
        own = [(r.source, r.tokens, r.tokens) for r in large.collect()]
        common = total - sum(tokens for _, tokens, _ in own)
    else:
        named = totals.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "name string, weight double")
        found = totals.join(named, F.col("source").eqNullSafe(F.col("name"))).collect()
        every = sum(r.weight for r in found) or 1.0
        own = [(r.source, r.tokens, round(r.weight / every * WEIGHT_UNITS)) for r in found]
        common = 0
    own.sort(key=lambda q: (-q[2], q[0] or ""))
    least = LEAST_PIECE * (sum(w for _, _, w in own) + common)
    while own and (own[-1][2] * window < least or 0 < common * window < least):
        common += own.pop()[2]
    return ([s for s, _, _ in own], [total - sum(t for _, t, _ in own)] + [t for _, t, _ in own],
            [common] + [w for _, _, w in own])


def pack_documents(docs: DataFrame, weights: dict[str | None, float] | None = None, window: int = WINDOW, end: int = 1,
                   tokenizer: str | None = None, doc_id: str = "doc_id", source: str = "source",
                   text: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of `window` tokens, nothing padded.

    Columns: doc_id, start (tokens of the document before the piece), length, ids (binary,
    little-endian numbers of 32 bits), doc_tokens, sequence_id and offset.  Every token is in
    exactly one piece.  A document's tokens are those of its text and the id `end`; a null text
    is empty, a null source is a source.  The last tokens, too few for a window, become
    sequences whose lengths are powers of two.  An empty table gives no rows.

    `weights` are the sources' target shares of each window; without them each window mirrors
    the corpus.  A source without a weight comes last.  `tokenizer` is the path of a file for
    the tokenizers library; the default is TOKENIZER in the folder TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        model = f.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    tokens = stored(rows.mapInArrow(
        partial(_tokenise, tokenizer=model, end=end),
        f"doc_id {kind}, source string, part int, before bigint, tokens bigint, ids binary"), "tokens")
    sizes = stored(tokens.groupBy("part", "source").agg(F.sum("tokens").alias("tokens")), "queue-sizes")
    own, lengths, shares = _queues(sizes, weights, window)
    queue = F.lit(0)
    for number, name in enumerate(own, 1):
        queue = F.when(F.col("source").eqNullSafe(F.lit(name)), number).otherwise(queue)
    placed = rolling(sizes.withColumn("queue", queue), ["queue"], ["part", "source"],
                     [("earlier", "sum", F.col("tokens"))], inclusive=False)
    placed = stored(placed.select(F.col("part").alias("_part"), F.col("source").alias("_source"), "queue",
                                  F.coalesce("earlier", F.lit(0)).alias("earlier")), "queue-places")
    found = tokens.join(placed, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
    return found.select("doc_id", "queue", (F.col("earlier") + F.col("before")).alias("at"), "tokens", "ids").mapInArrow(
        partial(_cut, phases=schedule(lengths, shares, window), window=window),
        f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ids (binary) of every packed sequence; each holds at most one window."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document went, with a checksum of each piece."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
