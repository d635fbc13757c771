"""From raw documents to a training mix: five stages, each over all that the one before kept.

Quality rules drop junk; near-duplicate groups keep one document; documents that hold
benchmark passages go; private data is taken out of the texts; and sources are mixed to
their target weights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import decontamination, mixing, near_duplicates, private_data, quality
from tideline.llm.storage import stored
from tideline.llm.texts import set_aside


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts, and texts under 50 words, don't."""
    texts, restored = set_aside(docs, "text", "lang")
    return restored(quality.judge_quality(texts).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first, of each group whose fingerprints link; texts without words are alike."""
    texts, restored = set_aside(docs, "doc_id", "text")
    return restored(near_duplicates.group_near_duplicates(texts, shingle=3, most_bits=2).where("first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items; an empty benchmark drops none."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    texts, restored = set_aside(docs, "text")
    return restored(decontamination.contaminated_by(texts, items).where("not contaminated"))


def remove_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with private data taken out of the texts and n_chars counted again."""
    return private_data.sanitise(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, in random order."""
    return mixing.mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("private data", remove_private_data),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
