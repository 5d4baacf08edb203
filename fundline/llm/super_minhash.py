"""Near-duplicate groups of documents by SuperMinHash signatures.

A document is the set of its word shingles. Its signature has ``SLOTS`` slots. Each shingle
gives every slot a rank, and no two slots the same one: the ranks are a permutation drawn from the
shingle's hash. A slot keeps the shingle with the least rank (ties: least fraction). As one
shingle can't be first everywhere, slots agree less by chance than with independent hashes and
estimate the similarity with lower variance, most of all for short texts. The permutations are steps
of a random size around a prime number of slots; for any two slots they are as even as
permutations drawn from all. Ranks are handed out from 0 upwards, and a text is done when all its
slots are taken: after one or two steps for most texts.

``BANDS`` bands of ``ROWS`` slots name the lists in which documents meet; two that link miss each
other in all with a chance of about 1e-10. Candidates are confirmed on their whole sets and
grouped by union-find within tasks and label spreading across them (``set_links``).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import ship_package, slices, stored
from fundline.llm.set_links import Likeness, equal_sets, linked_groups, set_reader, with_components
from fundline.llm.words import mix, shingle_hashes, word_hashes

SLOTS = 97  # a prime number
ROWS, BANDS = 3, 32
SURELY = 48  # common slots that two linked sets have but for a chance of 1e-10, and far less for short texts

_EMPTY = np.uint64(2**64 - 1)
_FRACTION = np.uint64(2**56 - 1)


def signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of ``SLOTS`` numbers for each set; set i has the distinct hashes from ``at[i]`` to ``at[i + 1]``.

    The number holds the rank in its upper 8 bits and the fraction below. Empty sets keep the
    largest number everywhere.
    """
    out = np.full((len(at) - 1, SLOTS), _EMPTY)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    start = (hashes % np.uint64(SLOTS)).astype(np.int64)
    step = (mix(hashes) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        if not len(owner):
            break
        fraction = mix(hashes + np.uint64(rank * 0x9E3779B97F4A7C15 & 2**64 - 1)) & _FRACTION
        np.minimum.at(out.reshape(-1), owner * SLOTS + (start + rank * step) % SLOTS, np.uint64(rank << 56) | fraction)
        left = (out == _EMPTY).any(axis=1)[owner]  # later ranks can't win a slot that is taken
        owner, hashes, start, step = owner[left], hashes[left], start[left], step[left]
    return out


def slot_codes(found: np.ndarray) -> np.ndarray:
    """Signatures as 32-bit codes that differ between slots."""
    return (mix(found + np.arange(SLOTS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


def band_keys(codes: np.ndarray) -> np.ndarray:
    """The list of each band of a signature."""
    rows = codes[: ROWS * BANDS].reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key ^ (rows[:, i] << np.uint64(16)))
    return key.view(np.int64)


def _signed(df: DataFrame, k: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            grams, at = shingle_hashes(*word_hashes(batch["text"]), k)
            sets = [np.unique(grams[at[i] : at[i + 1]]) for i in range(len(at) - 1)]
            sizes = np.array([len(s) for s in sets])
            codes = slot_codes(signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n": pa.array(sizes, type=pa.int64()),
                    "digest": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], type=pa.binary()),
                    "sketch": pa.array([c.tobytes() for c in codes], type=pa.binary()),
                }
            )

    return df.mapInArrow(sign, "id long, n long, digest binary, sketch binary")


def near_copies(df: DataFrame, k: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row, linking sets with ``intersection >= 0.8 * union``.

    ``component_id`` is the smallest key that links lead to, the row's own included; ``kept`` marks
    the rows that have this key. Words are runs without ASCII white space, A-Z read as a-z; a
    text of fewer than ``k`` words has one shingle. Null texts and texts without words link with
    nothing and are kept. Rows with a null key have a null component and are kept. Repeated
    rows stay; an empty table gives an empty result. Other columns are ignored.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(_signed(rows, k), "signatures")
    equal = equal_sets(signed)
    found = linked_groups(equal, set_reader(rows, k), Likeness(4, 5, SURELY, band_keys, "uint32"))
    out = with_components(signed, equal, found)
    kept = F.coalesce(F.col("id") == F.col("component"), F.lit(True))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), kept.alias("kept"))
