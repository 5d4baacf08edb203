"""Similarity join of documents on word shingles: which texts share three quarters of them.

Documents are sets of 5-word shingles (64-bit hashes); two sets link when
``intersection >= threshold * union``. Equal sets are joined first and stand for each other.
Sets are then treated by size:

* Small sets list every subset of the sizes that a link requires. Two small sets that have
  such a subset in common link, without looking at either again.
* Large sets are found through inverted lists. A list belongs to two shingles that follow
  each other among a set's ``SKETCH`` least hashes. Two linked sets have at most a quarter of
  their shingles apart, so some neighbours stay neighbours: always if the sets are no larger
  than the sketch, and otherwise but for a chance of about 1e-12. Lists keep passages
  that many documents quote from bringing all of these together.

The boundary is the largest size for which the subsets cost less than list entries and
comparison. Each list is compared with its leader first, and only sets that are still in different
groups then meet (``set_links``), so a group of n near copies gives about n links, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import ship_package, slices, stored
from fundline.llm.set_links import Likeness, equal_sets, linked_groups, set_reader, text_sets, with_components
from fundline.llm.words import mix

SKETCH = 50
SURELY = 16  # common sketch entries that two linked sets have but for a chance of 1e-11
COMPARISON = 16  # cost of comparing a set with a candidate, in list entries


def least_overlap(n: int, m: int) -> int:
    """Least intersection of sets of sizes n and m for a Jaccard similarity of 3/4."""
    return -(-3 * (n + m) // 7)


def subset_sizes(n: int) -> list[int]:
    """The intersections at which a set of size n can begin to link, over all partner sizes."""
    return sorted({c for m in range(-(-3 * n // 4), 4 * n // 3 + 1) if (c := least_overlap(n, m)) <= min(n, m)})


def size_boundary() -> int:
    """Largest set size for which listing subsets is the cheaper way."""
    n = 1
    while sum(comb(n + 1, c) for c in subset_sizes(n + 1)) <= n + COMPARISON:
        n += 1
    return n


SMALL = size_boundary()


def _sketches(df: DataFrame, k: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            sets = text_sets(batch["text"], k)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n": pa.array([len(s) for s in sets], type=pa.int64()),
                    "digest": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], type=pa.binary()),
                    "sketch": pa.array([s[:SKETCH].tobytes() for s in sets], type=pa.binary()),
                }
            )

    return df.mapInArrow(sketch, "id long, n long, digest binary, sketch binary")


def _subset_links(reps: DataFrame) -> DataFrame:
    """Links among small sets. In a list, whoever links with anyone links with the smallest set."""

    def subsets(batches):
        for batch in batches:
            rows = []
            for i, n, low in zip(*(batch[c].to_pylist() for c in ("id", "n", "sketch")), strict=True):
                s = np.frombuffer(low, dtype=np.uint64).tolist()
                rows += [(blake2b(np.array(x, dtype=np.uint64).tobytes(), digest_size=16).digest(), i, n, c) for c in subset_sizes(n) for x in combinations(s, c)]
            if rows:
                key, i, n, c = zip(*rows, strict=True)
                yield pa.record_batch({"key": pa.array(key, type=pa.binary()), "id": pa.array(i), "n": pa.array(n), "c": pa.array(c, type=pa.int64())})

    rows = reps.where(F.col("n").between(1, SMALL)).select("id", "n", "sketch").mapInArrow(subsets, "key binary, id long, n long, c long")
    first = rows.groupBy("key").agg(F.min(F.struct("n", "id")).alias("first"), F.count(F.lit(1)).alias("m")).where("m > 1")
    met = rows.join(first, "key").where((F.col("id") != F.col("first.id")) & (7 * F.col("c") >= 3 * (F.col("n") + F.col("first.n"))))
    return met.select(F.col("first.id").alias("a"), F.col("id").alias("b"))


def neighbour_keys(sketch: np.ndarray) -> np.ndarray:
    """The inverted lists of a set: one for each two entries that follow each other in its sketch."""
    return mix(sketch[:-1] * np.uint64(3) + sketch[1:]).view(np.int64)


def similar_documents(df: DataFrame, k: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    ``component_id`` is the smallest key that links lead to, the row's own included. Words are
    runs without ASCII white space, A-Z read as a-z; a text of fewer than ``k`` words has one
    shingle. Null texts and texts without words link with nothing. Rows with a null key keep
    their count and have a null component. Other columns are ignored, repeated rows stay.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    all_rows = stored(_sketches(rows, k), "sketches")
    equal = equal_sets(all_rows)
    links = stored(_subset_links(equal), "links")
    found = linked_groups(equal.where(4 * F.col("n") >= 3 * (SMALL + 1)), set_reader(rows, k), Likeness(3, 4, SURELY, neighbour_keys), links)
    return with_components(all_rows, equal, found).select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
