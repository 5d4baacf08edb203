"""Clusters of integer vectors around centroids, with distances from lookup tables.

Components are integers, so a dimension has few different values. For each batch of vectors the
squared difference to every centroid is computed once for each dimension and value that occurs
there; a vector's distances are then sums of entries looked up in that table. All sums
are exact, so results don't depend on how the rows are spread.

Each round sends the centroids to the tasks and gets back one sum per cluster and
dimension. Only these reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import ship_package, stored

LARGEST = 1 << 27  # components from here on could exceed the exact range of a squared distance
ROWS = 4096  # vectors whose table is built at a time


def integer_vectors(df: DataFrame, vector: str, factor: int, width: int) -> DataFrame:
    """Replace ``vector`` by ``floor(factor * x)`` of its components, as 64-bit integers.

    Rows go whose vector is null, has another number of components than ``width``, or holds one that
    is null, not finite or as large as ``LARGEST`` after scaling.
    """
    usable = F.size(vector).eqNullSafe(width) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * factor) < LARGEST))
    return df.where(F.coalesce(usable, F.lit(False))).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the smaller number) and its squared distance."""
    width = vectors.shape[1]
    occurring, entry = np.unique(vectors * width + np.arange(width), return_inverse=True)
    value, dimension = np.divmod(occurring, width)
    table = (value[:, None] - centroids.T[dimension]) ** 2  # a row for each dimension and value, a column for each centroid
    entry = entry.reshape(vectors.shape)
    distance = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for d in range(width):
        distance += table[entry[:, d]]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(vectors)), best]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part["v"].flatten().to_numpy().reshape(part.num_rows, -1)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of their vectors' mean; those without vectors stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        sums, counts = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for _, vectors in _matrices(batches):
            cluster, _ = nearest(vectors, centroids)
            order = np.argsort(cluster, kind="stable")
            own, first, n = np.unique(cluster[order], return_index=True, return_counts=True)
            sums[own] += np.add.reduceat(vectors[order], first, axis=0)
            counts[own] += n
        yield pa.record_batch({"cluster": np.repeat(np.arange(k), width), "d": np.tile(np.arange(width), k), "s": sums.ravel(), "n": np.repeat(counts, width)})

    totals = rows.select("v").mapInArrow(add, "cluster long, d long, s long, n long").groupBy("cluster", "d").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    out = centroids.copy()
    for cluster, d, s, n in totals.where("n > 0").collect():  # at most one row per cluster and dimension
        out[cluster, d] = s // n
    return out


def cluster_vectors(df: DataFrame, clusters: int = 16, rounds: int = 3, seed: str = "1", key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every row of integer vectors.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:key``; there are fewer
    if there are fewer vectors. An empty table gives an empty result. Repeated rows
    count as often as they occur and may start several centroids; rows without a key are the last to start one.
    Vectors must have equal lengths (``integer_vectors``). Other columns are ignored.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = stored(df.select(F.col(key).alias("id"), F.col(vector).cast("array<long>").alias("v")), "vectors")
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(named.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r["v"] for r in first], dtype=np.int64)
    for _ in range(rounds if first else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _matrices(batches):
            cluster, distance = nearest(vectors, centroids)
            yield pa.record_batch({"id": part["id"], "cluster": cluster.astype(np.int32), "distance": distance})

    kind = rows.schema["id"].dataType.simpleString()
    placed = stored(rows.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["s"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(c, s, sum(inertia.values()), digests[c]) for c, s in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
