"""Mixing sources to target weights by Poisson replication.

A source whose share of the corpus should be w gets the mean repetition rate
w * total / size.  Each document draws its number of copies from a Poisson distribution
with that mean: a hash of the document and a seed gives a uniform number, and the
distribution is inverted at it.  The copies are then shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.storage import stored

# Weights proportional to this power of a source's size: 1 keeps the corpus as it is, 0 makes sources equal.
FLATTENING = 0.7
# A mean is drawn as the sum of draws with means of at most this, whose probabilities stay within double range.
LARGEST_MEAN = 16.0


def uniform(*parts: Column) -> Column:
    """A repeatable number in [0, 1) from a hash of the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11)).cast("double") / F.lit(float(1 << 53))


def poisson_count(mean: str, seed: int, *key: str) -> Column:
    """A Poisson draw with the mean in a column, repeatable for equal keys; 0 for a mean of 0 or null."""
    draws = F.greatest(F.lit(1), F.ceil(F.col(mean) / LARGEST_MEAN)).cast("int")
    # the tail beyond 100 has a probability under 1e-40 at LARGEST_MEAN
    invert = lambda i: F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.struct(F.lit(0).alias("n"), F.exp(-F.col(mean) / draws).alias("p"), F.exp(-F.col(mean) / draws).alias("below")),
        lambda a, k: F.when(a["below"] > uniform(F.lit(seed), i, *map(F.col, key)), a).otherwise(F.struct(
            k.alias("n"), (a["p"] * F.col(mean) / draws / k).alias("p"),
            (a["below"] + a["p"] * F.col(mean) / draws / k).alias("below"))),
        lambda a: a["n"])
    total = F.aggregate(F.transform(F.sequence(F.lit(1), draws), invert), F.lit(0), lambda a, n: a + n)
    return F.when(F.col(mean) > 0, total).otherwise(0)


def repetition_rates(docs: DataFrame, source: str, text: str, weights: dict[str, float] | None = None) -> DataFrame:
    """(source, rate) of every source of the corpus, sizes counted in characters over all documents.

    Weights are scaled to sum to 1 over the sources that have text; sources without a weight get none.
    Without weights they follow the sources' sizes to the power FLATTENING.
    """
    sizes = docs.groupBy(source).agg(F.sum(F.length(text)).alias("size")).where("size > 0")
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(FLATTENING)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighed = sizes.join(given, F.col(source).eqNullSafe(F.col("name")))
    weighed = stored(weighed.select(F.col(source).alias("source"), "size", "weight"), "source-sizes")
    total = stored(sizes.agg(F.sum("size").alias("total")), "corpus-size").first()["total"] or 0
    weight = weighed.agg(F.sum("weight")).first()[0] or 1.0
    return stored(weighed.select("source", (F.col("weight") / weight * total / F.col("size")).alias("rate")), "rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 17, doc_id: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """Documents repeated so that each source has its target share of the characters, in random order.

    The columns are those of the input.  Documents of a source without a weight, and
    empty or null texts of sources without any text, are left out.  A null source is a
    source.  Copies of a row draw alike, since they have the same id and text.
    """
    rates = repetition_rates(docs, source, text, weights).select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    key = docs.join(rates, F.col(source).eqNullSafe(F.col("_source"))) \
        .withColumn("_key", F.xxhash64(F.col(doc_id), F.col(text)))
    copies = key.withColumn("_copies", poisson_count("_rate", seed, "_key")).where("_copies > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))) \
        .withColumn("_order", F.xxhash64(F.lit(seed), "_copy", "_key"))
    return copies.repartition("_order").sortWithinPartitions("_order").select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that large sources are toned down."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
