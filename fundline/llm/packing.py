"""Pack documents into fixed windows by dynamic programming, in order and without loss.

The ids of the documents, one after the other, are cut into sequences of at most
``window`` ids. Candidate cuts are ends of documents, ends of sentences and, where a
sentence is long, points inside it; each kind has a penalty in padding ids. With C(j) the
least cost of all that lies before cut j::

    C(j) = penalty(j) + min over cuts i, j - window <= i < j, of C(i) + padding(j - i) + SEQUENCE

A sequence is padded to ``window``, unless its length is a power of two. So the minimum is
``window - j`` plus the least ``C(i) + i`` in a sliding window, which a monotone queue
holds, or one of the few C(j - 2^k).
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import ship_package, slices
from fundline.llm.tokens import encoder

DOCUMENT, SENTENCE, INSIDE = 0, 2, 24  # penalties of a cut, in ids of padding
SEQUENCE = 48  # of each further sequence, so that short ones don't pay
STEP = 64  # longest stretch without a candidate cut
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def padding(length: int, window: int) -> int:
    return 0 if length & (length - 1) == 0 else window - length


def choose_cuts(at: list[int], penalty: list[int], window: int) -> list[int]:
    """Positions of the cuts of least total cost; ``at`` ascends from 0 to the end, by ``window`` at most."""
    cost, back = [0] * len(at), [0] * len(at)
    queue: deque[int] = deque([0])  # candidates i with at[i] in reach, C(i) + at[i] ascending
    powers = [1 << k for k in range(window.bit_length() - 1, 2, -1) if 1 << k <= window]
    place = {0: 0}
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0]] < end - window:
            queue.popleft()
        i = queue[0]
        best = cost[i] + padding(end - at[i], window)
        for size in powers:
            k = place.get(end - size)
            if k is not None and cost[k] < best:
                best, i = cost[k], k
        cost[j], back[j] = best + penalty[j] + SEQUENCE, i
        place[end] = j
        value = cost[j] + end
        while queue and cost[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def candidate_cuts(ids: np.ndarray, ends: np.ndarray, stops: np.ndarray) -> tuple[list[int], list[int]]:
    """Where cuts may lie and what each costs: document ends, sentence ends, and every STEP ids between."""
    kind = np.full(len(ids) + 1, -1, dtype=np.int8)
    kind[::STEP] = INSIDE
    kind[1:][np.isin(ids, stops)] = SENTENCE
    kind[ends] = DOCUMENT
    kind[0] = kind[-1] = DOCUMENT
    at = np.flatnonzero(kind >= 0)
    return at.tolist(), kind[at].tolist()


class _Packer:
    """Packs a stream of documents; holds back what may still share a sequence with the next ones."""

    def __init__(self, window: int, stops: np.ndarray, first_sequence: int):
        self.window, self.stops, self.sequence = window, stops, first_sequence
        self.ids = np.zeros(0, dtype=np.uint32)
        self.docs: list[tuple[int | None, int, int, int]] = []  # id, ids of it packed before, ids held, all its ids

    def add(self, keys: list[int | None], ids: np.ndarray, offsets: np.ndarray, last: bool = False) -> Iterator[tuple]:
        sizes = np.diff(offsets).tolist()
        self.docs += [(k, 0, n, n) for k, n in zip(keys, sizes, strict=True) if n]
        self.ids = np.concatenate([self.ids, ids])
        if not len(self.ids):
            return
        ends = np.cumsum([d[2] for d in self.docs])
        cuts = choose_cuts(*candidate_cuts(self.ids, ends, self.stops), self.window)
        if not last:
            cuts.pop()
        begin, k, used = 0, 0, 0  # used: ids of document k that lie before begin
        for cut in cuts:
            offset = 0
            while begin < cut:
                key, start, held, total = self.docs[k]
                n = min(held - used, cut - begin)
                crc = zlib.crc32(self.ids[begin : begin + n].astype("<u4").tobytes())
                yield key, start + used, n, crc, total, self.sequence, offset
                begin, offset, used = begin + n, offset + n, used + n
                if used == held:
                    k, used = k + 1, 0
            self.sequence += 1
        self.ids = self.ids[begin:]
        self.docs = self.docs[k:]
        if used:
            key, start, held, total = self.docs[0]
            self.docs[0] = key, start + used, held - used, total


def pack_documents(
    df: DataFrame, definition: str, window: int = 2048, end: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it starts there, and where it lies in which sequence.

    Each partition's documents are packed in its order, so nothing is shuffled and a lost
    task gives the same rows again; ``sequence_id`` is unique over all partitions. Null and
    empty texts consist of the end id alone. Repeated rows are packed as often as they occur,
    an empty table gives no rows, and other columns are ignored.
    """
    spark = df.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(definition)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def rows(found: Iterator[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        return pa.record_batch({n: pa.array(c, type=pa.int64()) for n, c in zip(names, columns, strict=True)})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        e = encoder(sent.value)
        marks = [e.tokenizer.token_to_id(m + "</w>") for m in (".", "!", "?", "。", "...", "|")]
        packer = _Packer(window, np.array([m for m in marks if m is not None], dtype=np.uint32), TaskContext.get().partitionId() << 36)
        for batch in slices(batches, "text"):
            yield rows(packer.add(batch["doc_id"].to_pylist(), *e.encode(batch["text"], end)))
        yield rows(packer.add([], np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64), last=True))

    docs = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(pack, PIECE_SCHEMA)
