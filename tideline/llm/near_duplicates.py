"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

Two 64-bit fingerprints are linked when they differ in at most two bits.  A fingerprint
is cut into three segments.  Two errors leave, in one of the three cyclic pairs of
segments, the first segment intact and at most one error in the second.  The binary
Golay code of length 23 is perfect: every word lies within three bits of exactly one
codeword, so words one bit apart share a codeword as soon as one side also decodes all
words one bit away from its own.  That gives one key to store and up to six to look up
per pair of segments; equal keys are joined and the true bit distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.llm.storage import stored
from tideline.llm.texts import spaced_words, with_text_columns

SHINGLE = 3
# (lowest bit, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011
# Fingerprints stored under one key up to which they are compared one by one.
FEW = 32

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text as a signed 64-bit number.

    A bit is set if it is set in more than half of the XXH64 hashes (seed 42) of the
    text's word shingles, repeats included.  A-Z count as lower case; words are split
    at ASCII white space.  A text of fewer words is one shingle; without words: 0.
    """
    words = spaced_words((text or b"").lower())
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    seen = np.zeros(2048, np.int64)
    for start in range(0, n, 1 << 16):
        octets = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        seen += np.bincount((octets + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def _fingerprinter(shingle):
    return lambda texts: [(fingerprint(t, shingle),) for t in texts]


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Add the column fingerprint (bigint)."""
    return with_text_columns(docs, text, partial(_fingerprinter, shingle), "fingerprint bigint")


@cache
def golay_decoder() -> np.ndarray:
    """For each 23-bit word, the number of the one codeword within three bits of it."""
    codewords = np.zeros(1, np.int32)
    for i in range(12):
        codewords = np.concatenate([codewords, codewords ^ (GOLAY_GENERATOR << i)])
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int32)
    nearest = np.full(1 << 23, -1, np.int16)
    for e in errors:
        nearest[codewords ^ e] = np.arange(4096, dtype=np.int16)
    return nearest


def fuzzy_keys(prints: np.ndarray, nearby: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) arrays: the keys under which fingerprints are stored or, with nearby, looked up."""
    nearest, values, rows, keys = golay_decoder(), prints.astype(np.uint64), [], []
    for i, (low, width) in enumerate(SEGMENTS):
        intact = (values >> np.uint64(low)) & np.uint64((1 << width) - 1)
        low2, width2 = SEGMENTS[(i + 1) % len(SEGMENTS)]
        other = ((values >> np.uint64(low2)) & np.uint64((1 << width2) - 1)).astype(np.int64)
        flips = np.array([0, *(1 << b for b in range(width2 * nearby))])
        codes = np.sort(nearest[other[:, None] ^ flips], axis=1)
        new = np.concatenate([np.ones((len(codes), 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
        at = np.nonzero(new)
        rows.append(at[0])
        keys.append((intact[at[0]].astype(np.int64) << 14) | (codes[at].astype(np.int64) << 2) | i)
    return np.concatenate(rows), np.concatenate(keys)


def _emit_keys(batches: Iterator[pa.RecordBatch], nearby: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        rows, keys = fuzzy_keys(prints, nearby)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], names=["key", "fingerprint"])


def _keys(prints: DataFrame, nearby: bool) -> DataFrame:
    return prints.select("fingerprint").mapInArrow(partial(_emit_keys, nearby=nearby), "key bigint, fingerprint bigint")


def fingerprint_links(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Edges (a, b) that connect distinct fingerprints exactly as the links of at most `most_bits` bits do.

    Under a key that holds more than FEW fingerprints, comparing all pairs would grow
    with the square of the group.  Those fingerprints meet at the words up to one bit
    away from them instead: two fingerprints two bits apart have such a word in common,
    and no word has more than 65 of them around it.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("the keys find fingerprints up to two bits apart")
    shelf = stored(_keys(prints, nearby=False), "keys")
    full = stored(shelf.groupBy("key").count().where(F.col("count") > FEW).select("key"), "full-keys")
    wanted = stored(_keys(prints, nearby=True), "keys")
    few = shelf.join(full, "key", "left_anti").select(F.col("key").alias("_key"), F.col("fingerprint").alias("b"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b")))
    pairs = wanted.join(few, (F.col("key") == F.col("_key")) & apart.between(1, most_bits)) \
        .select(F.col("fingerprint").alias("a"), "b")
    crowded = wanted.join(full, "key", "left_semi").select("fingerprint").distinct()
    # where fingerprints up to most_bits apart meet: at themselves, at the bit between them, or at a word between them
    bits = "transform(sequence(0, 63), i -> named_struct('at', {}, 'bit', {}))"
    meet = {0: "array(named_struct('at', fingerprint, 'bit', 0))",
            1: bits.format("least(fingerprint, fingerprint ^ shiftleft(1L, i))", "i")}
    meet[2] = f"concat({meet[0]}, {bits.format('fingerprint ^ shiftleft(1L, i)', '0')})"
    around = crowded.withColumn("word", F.explode(F.expr(meet[most_bits]))).groupBy("word") \
        .agg(F.array_sort(F.collect_list("fingerprint")).alias("near")).where(F.size("near") > 1)
    return pairs.union(around.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, 64)).alias("b")))


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                          most_bits: int = 2, keep_text: bool = True) -> DataFrame:
    """Add fingerprint, component_id and first to every document.

    Documents belong to one component when a chain of fingerprints, each at most
    `most_bits` bits from the next, connects them.  component_id is the smallest id in
    it (null if no document in it has one); first is true for exactly one row of each
    component.  Texts without words share the fingerprint 0 and are linked like any
    other.  Existing columns of these names are replaced.  Without keep_text the text
    column is left out, which saves writing it.
    """
    marked = with_fingerprints(docs.drop("component_id", "first", "_row"), text, shingle)
    marked = stored((marked if keep_text else marked.drop(text)).withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    least = [F.min("_id").alias("_id"), F.min("_lead").alias("_lead")]
    prints = stored(marked.select("fingerprint", F.col(doc_id).alias("_id"), F.col("_row").alias("_lead"))
                    .groupBy("fingerprint").agg(*least), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, most_bits)).withColumnRenamed("node", "fingerprint")
    linked = stored(prints.join(roots, "fingerprint"), "linked")
    groups = stored(linked.groupBy("root").agg(*least), "groups")
    led = stored(linked.select("fingerprint", "root").join(groups, "root").drop("root"), "linked").select(
        "fingerprint", F.struct("_id", "_lead").alias("led"))
    own = F.coalesce("led", F.struct("_id", "_lead"))
    leads = stored(prints.join(led, "fingerprint", "left").select("fingerprint", own.alias("_led")), "leads")
    return marked.join(leads, "fingerprint") \
        .withColumns({"component_id": F.col("_led._id"), "first": F.col("_led._lead") == F.col("_row")}).drop("_led", "_row")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs, keep_text=False).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
