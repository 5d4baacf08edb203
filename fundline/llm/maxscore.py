"""Exact top-k search by inner product with MaxScore pruning.

Vectors are read as documents whose terms are their components. Each shard keeps, for
every term, its postings and the range of their weights, which bounds what the term can add
to a query's score. For each query the terms are ordered by how far their bound lies above
their least contribution. Once ``k`` hits are known, the terms at the end whose bounds
together cannot lift a vector over the k-th best score are non-essential: only the other
terms' postings are traversed for all vectors, and the rest is looked up for vectors that
can still compete. Shards give their best k per query; these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundline.llm.common import ship_package, stored

QUERY_BLOCK = 65_536  # queries that are sent to all tasks at once: 64 components of 8 bytes make 32 MB
SEED = 256  # vectors that are scored in full to get a first threshold


def quantised(df: DataFrame, vector: str, factor: int) -> DataFrame:
    """Replace ``vector`` by ``floor(factor * x)`` of its components; rows with a null or non-finite one go."""
    limit = F.lit(float("inf"))
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    floors = F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))
    return df.where(F.coalesce(usable, F.lit(False))).withColumn(vector, floors)


def _matrix(vectors: pa.Array, terms: int | None = None) -> np.ndarray:
    """Rows as integers; shorter vectors end in zeros, components beyond ``terms`` are left out."""
    sizes = np.diff(np.asarray(vectors.offsets))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if terms is None else terms
    out = np.zeros((len(sizes), width), dtype=np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = place < width
    out[np.repeat(np.arange(len(sizes)), sizes)[keep], place[keep]] = flat[keep]
    return out


def _exact_type(a: np.ndarray, b: np.ndarray):
    """The fastest number type that holds all inner products exactly."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def best_of_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray | None = None):
    """Yield ``(query's place, ids, scores)`` of the best ``k``; ``floor`` has scores that hits must reach."""
    kind = _exact_type(vectors, queries)
    postings = np.ascontiguousarray(vectors.T.astype(kind))  # one row per term
    q = queries.astype(kind)
    high, low = postings.max(axis=1), postings.min(axis=1)
    most, least = np.maximum(q * high, q * low), np.minimum(q * high, q * low)
    order = np.argsort(least - most, axis=1, kind="stable")  # widest range first
    # bound of all terms from place t on, for each query
    rest = np.cumsum(np.take_along_axis(most, order, 1)[:, ::-1].astype(np.float64), axis=1)[:, ::-1]
    seeds = q @ postings[:, :SEED]
    for i in range(len(q)):
        own = ids[:SEED] != query_ids[i]
        first = seeds[i][own]
        bar = np.partition(first, len(first) - k)[len(first) - k] if len(first) >= k else -np.inf
        if floor is not None:
            bar = max(bar, floor[i])
        alive = None
        terms, weights = order[i], q[i]
        if np.isfinite(bar):
            # non-essential: the terms that, with the average of what stands before, stay under the bar
            essential = min(len(terms), max(8, int(np.searchsorted(-rest[i], -float(bar) / 2))))
            head, tail = terms[:essential], terms[essential:]
            score = weights[head] @ postings[head]
            if len(tail):
                alive = np.flatnonzero(score + rest[i][essential] >= bar)
                score = score[alive] + weights[tail] @ postings[np.ix_(tail, alive)]
        else:
            score = weights @ postings
        found = ids if alive is None else ids[alive]
        hit = np.flatnonzero((score >= bar) & (found != query_ids[i]))
        hit = hit[np.lexsort((found[hit], -score[hit]))[:k]]
        yield i, found[hit], score[hit]


def top_k(df: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best rows of ``df`` by inner product.

    Vectors are arrays of integers; missing components count as 0, null vectors and null keys
    take no part. Rows with the query's own key are not its hits. Equal scores rank by the
    smaller key; a key that several rows have ranks once per row. Queries are sent to the
    shards in blocks of a fixed size, so neither the driver nor a task ever holds them all.
    """
    spark = df.sparkSession
    ship_package(spark)
    usable = F.col(key).isNotNull() & F.col(vector).isNotNull()
    rows = df.where(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
    asked = queries.where(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
    asked = stored(asked.dropDuplicates(["id"]), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = [_search(rows, asked.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == b), k) for b in range(max(blocks, 1))]
    hits = found[0] if len(found) == 1 else stored(found[0], "hits")
    for more in found[1:]:
        hits = hits.unionByName(stored(more, "hits"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, block: DataFrame, k: int) -> DataFrame:
    table = block.toArrow()
    query_ids = table["id"].to_numpy()
    queries = _matrix(table["v"].combine_chunks()) if len(query_ids) else np.zeros((0, 0), dtype=np.int64)
    sent = rows.sparkSession.sparkContext.broadcast((query_ids, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        bars = np.full(len(query_ids), -np.inf)
        for batch in batches:
            if not batch.num_rows or not len(query_ids):
                continue
            vectors = _matrix(batch["v"], queries.shape[1])
            for i, ids, scores in best_of_shard(batch["id"].to_numpy(), vectors, query_ids, queries, k, bars):
                if i in held:
                    ids, scores = (np.concatenate(x) for x in zip(held[i], (ids, scores), strict=True))
                    keep = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[keep], scores[keep]
                held[i] = ids, scores
                if len(scores) == k:
                    bars[i] = scores[-1]
        if held:
            places = np.concatenate([np.full(len(x[0]), i) for i, x in held.items()])
            ids, scores = (np.concatenate([x[j] for x in held.values()]).astype(np.int64) for j in (0, 1))
            yield pa.record_batch({"query_id": query_ids[places], "vec_id": ids, "score": scores})

    return rows.mapInArrow(search, "query_id long, vec_id long, score long")
