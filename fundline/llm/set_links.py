"""Groups of linked sets, found through lists of sets that may link.

Two sets link when their intersection holds a given share of their union. A caller supplies
inverted lists such that sets that link share a list, a small sketch of every set, and the
whole sets. Work and links grow with the number of list entries, not with the pairs in a list:

1. Every list names its smallest id as its leader. Each set is compared with the leaders of its
   lists, and components are found. That joins most of any group of near copies.
2. The sets that share a leader form one group, whatever their lists. Only groups that still hold
   several components are read again: sets of different components whose sketches agree enough
   are compared whole, in blocks of bounded size. A block returns one link for each component that is gained.

No link is lost: two sets that share a list also share its leader, and are either in one component
after the first step or compared in the second.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import partitions, slices, stored
from fundline.llm.components import connected_components
from fundline.llm.words import shingle_hashes, word_hashes
from fundline.operators.sizing import broadcast_if_small

BLOCK = 1024  # sets that are compared with as many others in one go; large ones count more
LARGE = 2000  # entries by which a set counts as one more


@dataclass(frozen=True)
class Likeness:
    """When two sets link: ``intersection >= part / whole * union``.

    ``surely`` is the number of common sketch entries that linked sets have at least, if they
    have that many; ``sketch_type`` is the type of those entries. ``keys`` names the lists that a set
    belongs to, from its sketch. Whole sets are unsigned 64-bit hashes.
    """

    part: int
    whole: int
    surely: int
    keys: Callable[[np.ndarray], np.ndarray]
    sketch_type: str = "uint64"

    def least(self, sizes: np.ndarray) -> np.ndarray:
        """Least intersection of two sets of ``sizes`` entries together."""
        return -(-self.part * sizes // (self.part + self.whole))

    def likely(self, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(self.least(sizes), self.surely)


def text_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, ascending."""
    grams, at = shingle_hashes(*word_hashes(texts), k)
    return [np.unique(grams[at[i] : at[i + 1]]) for i in range(len(at) - 1)]


def set_reader(rows: DataFrame, k: int) -> Callable[[DataFrame], DataFrame]:
    """A function that returns ``id, entries`` (the whole sets) for the ids of a table, from ``id, text``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            yield pa.record_batch({"id": batch["id"], "entries": pa.array([s.tobytes() for s in text_sets(batch["text"], k)], type=pa.binary())})

    # few sets are read again as a rule; sent to all tasks, their ids spare the texts a shuffle
    return lambda ids: rows.join(broadcast_if_small(ids), "id", "left_semi").mapInArrow(read, "id long, entries binary").dropDuplicates(["id"])


def equal_sets(rows: DataFrame) -> DataFrame:
    """``digest, id, n, sketch``: of all rows with equal sets the one with the smallest id.

    Rows without an id and empty sets are left out.
    """
    some = rows.where("n > 0 and id is not null")
    first = some.groupBy("digest").agg(F.min(F.struct("id", "n", "sketch")).alias("first"))
    return stored(first.select("digest", "first.*"), "equal-sets")


def with_components(rows: DataFrame, equal: DataFrame, found: DataFrame) -> DataFrame:
    """``id, n, component`` of every row; rows with an empty set are alone, those without an id have none."""
    groups = equal.select("digest", "id").join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    out = rows.select("id", "n", "digest").join(groups, "digest", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select("id", "n", F.when(F.col("id").isNotNull(), component).alias("component"))


def common_entries(a: bytes, b: bytes, kind: str) -> tuple[int, int]:
    """Size of the intersection of two sets without repeated entries, and their sizes together."""
    both = np.sort(np.concatenate([np.frombuffer(a, dtype=kind), np.frombuffer(b, dtype=kind)]))
    return int((both[1:] == both[:-1]).sum()), len(both)


def linked_pairs(pairs: DataFrame, entries: DataFrame, kind: str, least: Callable) -> DataFrame:
    """The rows of ``pairs`` (``a, b``) whose ``entries`` (``id, entries``) have enough in common."""
    left = entries.select(F.col("id").alias("a"), F.col("entries").alias("ea"))
    right = entries.select(F.col("id").alias("b"), F.col("entries").alias("eb"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ea"):
            found = np.array([common_entries(x.as_buffer(), y.as_buffer(), kind) for x, y in zip(batch["ea"], batch["eb"], strict=True)])
            yield batch.select(["a", "b"]).filter(pa.array(found[:, 0] >= least(found[:, 1])))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "ea", "eb").mapInArrow(check, "a long, b long")


def to_first(pairs: DataFrame) -> DataFrame:
    """Fewer links with the same components: each ``b`` to its smallest ``a``, and that one to the others."""
    stars = pairs.groupBy("b").agg(F.sort_array(F.collect_set("a")).alias("all")).withColumn("a", F.col("all")[0])
    others = stars.where("size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct()
    return stars.select("a", "b").union(others)


def _in_blocks(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """``key, id, label`` of groups (``key, id``) with several components, large ones as pairs of blocks.

    The sets in their leader's component are compared with the rest only. A large group of
    copies with a few strangers so costs little more than its length.
    """
    rows = groups.join(labels, "id").withColumn("w", 1 + F.col("n") / LARGE)
    sizes = rows.groupBy("key").agg(F.min_by("label", "id").alias("main"), F.sum("w").alias("m"), F.min("label").alias("l"), F.max("label").alias("h"))
    mixed = rows.join(sizes.where("l <> h").select("key", "main", "m"), "key")
    mixed = stored(mixed.withColumn("rest", F.col("label") != F.col("main")), "mixed-groups")
    small = mixed.where(F.col("m") <= 2 * BLOCK).select("key", "id", "label")
    large = mixed.where(F.col("m") > 2 * BLOCK)
    mains, rests = (F.ceil(F.sum(F.when(F.col("rest") == r, F.col("w"))) / BLOCK) for r in (False, True))
    large = large.join(large.groupBy("key").agg(mains.alias("mains"), rests.alias("rests")), "key")
    large = large.withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("rest"), F.col("rests")).otherwise(F.col("mains"))))

    def upto(n: str):
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    with_main = F.transform(upto("mains"), lambda i: F.xxhash64("key", F.lit("main"), i, "own"))
    with_rest = F.transform(F.filter(upto("rests"), lambda i: i != F.col("own")), lambda i: F.xxhash64("key", F.lit("rest"), F.least(i, "own"), F.greatest(i, "own")))
    as_main = F.transform(upto("rests"), lambda i: F.xxhash64("key", F.lit("main"), "own", i))
    keys = F.when(F.col("rest"), F.concat(with_main, with_rest)).otherwise(as_main)
    return small.union(large.select(F.explode(keys).alias("key"), "id", "label"))


def _per_group(rows: DataFrame, entries: DataFrame, kind: str, act: Callable, schema: str) -> DataFrame:
    """Apply ``act(table, sets)`` to the rows of each ``key`` that have several labels."""
    names = rows.columns
    rows = rows.join(entries, "id").select(*names, "entries")
    rows = rows.repartition(partitions(rows.sparkSession), "key").sortWithinPartitions("key")

    def results(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        if len(pc.unique(table["label"])) > 1:
            yield from act({c: table[c].to_numpy() for c in names}, [np.frombuffer(s, dtype=kind) for s in table["entries"].to_pylist()])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, "entries"):
            keys = batch["key"].to_numpy()
            ends = [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for begin, end in zip([0, *ends], ends, strict=False):
                if held and held[0]["key"][0].as_py() != keys[begin]:
                    yield from results(held)
                    held = []
                held.append(batch.slice(begin, end - begin))
        if held:
            yield from results(held)

    return rows.mapInArrow(apply, schema)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of a block's sets."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, count = np.unique(flat, return_inverse=True, return_counts=True)
    keep = count[code] > 1
    columns = np.cumsum(count > 1) - 1
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    if not keep.any():
        return common
    code, owner = columns[code[keep]], owner[keep]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    for at in range(0, int(columns[-1]) + 1, 2048):
        part = slice(*np.searchsorted(code, [at, at + 2048]))
        has = np.zeros((len(sets), 2048), dtype=np.float32)
        has[owner[part], code[part] - at] = 1
        common += has @ has.T
    return common


def _likely_members(likeness: Likeness) -> Callable:
    """Picks the rows that may link with one of another component."""

    def members(rows: dict, sketches: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes, labels = np.array([len(s) for s in sketches]), rows["label"]
        some = ((_common(sketches) >= likeness.likely(sizes[:, None] + sizes[None, :])) & (labels[:, None] != labels[None, :])).any(axis=1)
        if some.any():
            yield pa.record_batch({c: rows[c][some] for c in ("key", "id", "label")})

    return members


def _new_links(likeness: Likeness) -> Callable:
    """Finds one link for each component that a group of linked sets gains."""

    def links(rows: dict, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes, ids = np.array([len(s) for s in sets]), rows["id"]
        _, label = np.unique(rows["label"], return_inverse=True)
        linked = (_common(sets) >= likeness.least(sizes[:, None] + sizes[None, :])) & (label[:, None] != label[None, :])
        root = np.arange(label.max() + 1)

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        edges = []
        for i, j in zip(*np.nonzero(np.triu(linked)), strict=True):
            x, y = find(label[i]), find(label[j])
            if x != y:
                root[max(x, y)] = min(x, y)
                edges.append((ids[i], ids[j]))
        if edges:
            a, b = zip(*edges, strict=True)
            yield pa.record_batch({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})

    return links


def list_entries(equal: DataFrame, likeness: Likeness) -> DataFrame:
    """``key, id``: the lists that each set belongs to."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "sketch", 1_000_000):
            keys = [likeness.keys(np.frombuffer(s, dtype=likeness.sketch_type)) for s in batch["sketch"].to_pylist()]
            yield pa.record_batch({"key": np.concatenate(keys), "id": np.repeat(batch["id"].to_numpy(), [len(k) for k in keys])})

    return stored(equal.select("id", "sketch").mapInArrow(entries, "key long, id long"), "lists")


def linked_groups(equal: DataFrame, whole_sets: Callable[[DataFrame], DataFrame], likeness: Likeness, links: DataFrame | None = None) -> DataFrame:
    """``id, component`` (its smallest id) of every set that links with another.

    ``equal`` has ``id, n, sketch``; ``whole_sets`` returns ``id, entries`` for the ids of a table.
    ``links`` (``a, b``) are known already.
    """
    lists = list_entries(equal, likeness)
    sketches = equal.select("id", F.col("sketch").alias("entries"))
    leaders = lists.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a <> last").select("key", "a")
    pairs = stored(lists.join(leaders, "key").where("id <> a").select("a", F.col("id").alias("b")).distinct(), "leader-pairs")
    likely = stored(linked_pairs(pairs, sketches, likeness.sketch_type, likeness.likely), "likely-pairs")
    sets = stored(whole_sets(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()), "sets")
    first = to_first(stored(linked_pairs(likely, sets, "uint64", likeness.least), "leader-links"))
    edges = stored(first if links is None else first.union(links), "links")
    found = connected_components(edges)
    groups = pairs.select(F.col("a").alias("key"), F.col("b").alias("id")).union(pairs.select("a", "a").distinct())
    labels = equal.select("id", "n").join(found, "id", "left").select("id", "n", F.coalesce("component", "id").alias("label"))
    members = _per_group(_in_blocks(groups, labels), sketches, likeness.sketch_type, _likely_members(likeness), "key long, id long, label long")
    members = stored(members, "likely-members")
    sets = whole_sets(members.select("id").distinct())
    more = stored(_per_group(members, sets, "uint64", _new_links(likeness), "a long, b long"), "links")
    return found if more.isEmpty() else connected_components(edges.union(more))
