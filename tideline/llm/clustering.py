"""Clusters of vectors around centroids, exact to the last tie, without comparing every pair.

Each vector remembers its squared distance to every centroid and the round in which that
was worked out.  A centroid that has since moved by a total displacement d can have come
nearer by no more than d, the straight line between its old and its new place, which is
shorter than the sum of its steps.  Centroids that stay out of reach by this bound are left
out; the others are compared exactly.  The places of all centroids in all rounds are kept for it.

Components are whole numbers, so sums, distances and ties are exact and do not depend on
how the vectors are spread over tasks.  Only centroids and sums per cluster reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.storage import stored

# Components beyond this size are set to it; squared distances of up to 128 components then fit 53 bits.
LARGEST = 1 << 21
# Square roots are rounded; a bound must be passed by more than this part of it.
SLACK = 1e-9

STATE = "cluster int, distance bigint, compared int, known array<bigint>, known_in array<tinyint>"


def grid_vector(vector: str, size: int, scale: int) -> Column:
    """floor(scale * x) of each component x, or null unless all of `size` components are finite numbers."""
    sound = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-1.0 * LARGEST), F.least(F.lit(1.0 * LARGEST), x.cast("double") * scale))).cast("int")))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype="int32") * width, pa.array(values.ravel(), kind))


def _assign(batches: Iterator[pa.RecordBatch], history: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest centroid of the latest round, or bring an earlier one up to date."""
    now, centroids = len(history) - 1, history[-1]
    norms = (centroids * centroids).sum(axis=1)
    moved = np.stack([np.sqrt(((centroids - old) ** 2).sum(axis=1)) for old in history])
    every = np.arange(len(centroids))
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        x = _matrix(batch.column("vector"), n).astype("float64")
        own = (x * x).sum(axis=1)
        if now == 0:
            known, since = np.empty((n, len(every))), np.zeros((n, len(every)), "int8")
            check = np.ones((n, len(every)), bool)
        else:
            known = _matrix(batch.column("known"), n).astype("float64")
            since = _matrix(batch.column("known_in"), n).copy()
            old = batch.column("cluster").to_numpy()
            reach = ((x - centroids[old]) ** 2).sum(axis=1)
            known[np.arange(n), old], since[np.arange(n), old] = reach, now
            least = np.sqrt(known) - moved[since, every]
            check = (least <= np.sqrt(reach)[:, None] * (1 + SLACK) + SLACK) & (since < now)
        for c in every:
            rows = np.flatnonzero(check[:, c])
            known[rows, c] = own[rows] - 2 * (x[rows] @ centroids[c]) + norms[c]
            since[rows, c] = now
        exact = np.where(since == now, known, np.inf)
        nearest = exact.argmin(axis=1)
        made = {
            "cluster": pa.array(nearest, pa.int32()),
            "distance": pa.array(exact[np.arange(n), nearest].astype("int64")),
            "compared": pa.array((since == now).sum(axis=1), pa.int32()),
            "known": _lists(known.astype("int64"), pa.int64()),
            "known_in": _lists(since, pa.int8()),
        }
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), *made.values()],
                                         names=["id", "vector", *made])


def _sums(batches: Iterator[pa.RecordBatch], clusters: int, size: int) -> Iterator[pa.RecordBatch]:
    """One row per cluster and task: its vectors, their distances and their sum."""
    n, inertia, total = np.zeros(clusters, "int64"), np.zeros(clusters, "int64"), np.zeros((clusters, size), "int64")
    for batch in batches:
        cluster = batch.column("cluster").to_numpy()
        n += np.bincount(cluster, minlength=clusters)
        np.add.at(inertia, cluster, batch.column("distance").to_numpy())
        np.add.at(total, cluster, _matrix(batch.column("vector"), batch.num_rows).astype("int64"))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(clusters), pa.int32()), pa.array(n), pa.array(inertia),
                                      _lists(total, pa.int64())], names=["cluster", "n", "inertia", "total"])


def _clusters(assigned: DataFrame, clusters: int, size: int) -> list:
    """Number, inertia and component sums of each cluster, in order."""
    parts = assigned.select("cluster", "distance", "vector").mapInArrow(
        partial(_sums, clusters=clusters, size=size), "cluster int, n bigint, inertia bigint, total array<bigint>")
    added = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), F.array(
        *[F.sum(F.col("total")[i]) for i in range(size)]).alias("total"))
    return sorted(added.collect())


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, size: int = 64, scale: int = 64,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per sound vector: its id, cluster, squared distance, and what the cluster adds up to.

    Columns: vec_id, cluster, distance, compared (centroids that the last round had to work
    out for this vector), cluster_inertia, inertia and centroid (array of whole numbers).

    A vector is sound if it has `size` components, none null, infinite or NaN; others are left
    out.  Components become floor(scale * x), at most LARGEST in size.  The first centroids are
    the vectors whose hashed ids come first; with fewer vectors than `clusters` each is one.
    Every round assigns all vectors to the nearest centroid (of equally near ones the first)
    and moves each centroid to the rounded-down mean of its vectors; one without vectors stays.
    At most 127 rounds.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    grid = vectors.select(F.col(vec_id).alias("id"), grid_vector(vector, size, scale).alias("vector")).where("vector is not null")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = grid.orderBy(key, "vector").limit(clusters).collect()
    history = [np.array([r.vector for r in first], "float64").reshape(len(first), size)]
    kind = grid.schema["id"].dataType.simpleString()
    assigned, groups = grid, []
    for n in range(rounds + 1 if first else 0):
        assigned = stored(assigned.mapInArrow(partial(_assign, history=history), f"id {kind}, vector array<int>, {STATE}"),
                          "clusters")
        groups = _clusters(assigned, len(first), size)
        if n < rounds:
            history.append(np.array([[t // g.n for t in g.total] if g.n else old.tolist()
                                     for g, old in zip(groups, history[-1])], "float64"))
    inertia = sum(g.inertia for g in groups)
    found = spark.createDataFrame(
        [(g.cluster, g.inertia, inertia, [int(c) for c in centroid]) for g, centroid in zip(groups, history[-1])],
        "_cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    if not first:
        assigned = grid.selectExpr("id", "0 as cluster", "0L as distance", "0 as compared")
    return assigned.join(found, F.col("cluster") == F.col("_cluster")).select(
        F.col("id").alias(vec_id), "cluster", "distance", "compared", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with a checksum of the cluster's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
