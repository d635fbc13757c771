"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of WINDOW consecutive words.  A window is
contained in a document only if all its words are, so one word is a sufficient prefix
once words are ordered by rarity: its rarest.  Documents are joined to windows on that
word alone.  The word's offset in the window gives the only possible start, which has
to leave room for the whole window; the window is then verified word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.llm.texts import document_frequency, plain_words, with_text_columns

WINDOW = 13
# Words of benchmark text matched in one pass over the documents; a larger benchmark takes more passes.
WORDS_PER_PASS = 500_000

# Number of words covered by the spans found, which overlap when several passes found them.
COVERED = """
aggregate(array_sort(_spans), struct(0L as total, 0L as reach),
          (a, s) -> struct(a.total + greatest(0L, s.stop - greatest(s.start, a.reach)) as total,
                           greatest(a.reach, s.stop) as reach),
          a -> a.total)"""


def _blocks(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' words, in blocks of about `most` words."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        words = plain_words((row[1] or "").encode())
        if words:
            block.append((row[0], words))
            size += len(words)
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def window_index(block: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int], window: int) -> dict:
    """rarest word -> (its offset, window length) -> window -> ids of the items that hold it."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item, words in block:
        n = min(window, len(words))
        for s in range(len(words) - n + 1):
            part = words[s:s + n]
            offset = min(range(n), key=lambda i: (counts.get(part[i], 0), part[i], i))
            index[part[offset]][offset, n][b" ".join(part)].add(item)
    return {w: {k: {p: frozenset(i) for p, i in v.items()} for k, v in by.items()} for w, by in index.items()}


def find_windows(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set]:
    """Spans of the words that lie in an indexed window (merged, in order), and the items concerned."""
    spans, items = [], set()
    if not index.keys().isdisjoint(words):
        for i, w in enumerate(words):
            for (offset, n), windows in index.get(w, {}).items():
                start = i - offset
                if start >= 0 and start + n <= len(words) and (found := windows.get(b" ".join(words[start:start + n]))):
                    spans.append((start, start + n))
                    items |= found
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged, items


def _matcher(shared):
    index = shared.value

    def rows(texts):
        for text in texts:
            words = plain_words(text)
            spans, items = find_windows(words, index)
            yield len(words), [{"start": a, "stop": b} for a, b in spans], sorted(i for i in items if i is not None)
    return rows


def contaminated_by(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """Add to each document how much of it stands in the benchmark items.

    n_words; n_hit: words inside any occurrence of a window; n_items and items: the
    items with occurring windows, sorted as strings; contaminated: n_hit is positive
    and at least one word in `one_in` of n_words.  Items of fewer than `window` words are one
    window; items and documents without words match nothing.  An item without an id
    still counts in n_hit.  Repeated items count once.

    The benchmark is read in blocks of WORDS_PER_PASS words, each matched against all
    documents in a pass of its own, so no task holds more than one block's index.
    """
    found = docs.withColumns({"_spans": F.expr("cast(array() as array<struct<start:bigint,stop:bigint>>)"),
                              "items": F.expr("cast(array() as array<string>)")})
    for i, block in enumerate(_blocks(items, item_id, item_text, WORDS_PER_PASS)):
        if i:
            found = stored(found, "contamination")
        counts = document_frequency(docs, text, {w for _, words in block for w in words}) if block else {}
        shared = docs.sparkSession.sparkContext.broadcast(window_index(block, counts, window))
        found = with_text_columns(found, text, partial(_matcher, shared),
                                  "n_words bigint, _more array<struct<start:bigint,stop:bigint>>, _items array<string>") \
            .withColumns({"_spans": F.concat("_spans", "_more"), "items": F.array_union("items", "_items")}) \
            .drop("_more", "_items")
    return found.withColumns({
        "n_hit": F.expr(COVERED),
        "items": F.array_sort("items"),
        "n_items": F.size("items").cast("bigint"),
    }).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).drop("_spans")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contaminated_by(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")
