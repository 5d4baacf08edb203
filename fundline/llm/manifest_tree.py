"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows of a group are leaves in key order; pairs of neighbours are hashed until one digest is left,
and the groups' digests are hashed likewise into the root. The trees are built in tiers of blocks of
``BLOCK`` neighbours. A block keeps each level as one text of hexadecimal digests, so a parent is the
hash of 128 characters of it, and the siblings on the way up are the 64 characters beside a node's.
What the blocks of a tier come to is the next tier's leaves. No task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import stored
from fundline.operators.ordering import ordered_scan

LEVELS = 8
BLOCK = 1 << LEVELS
WIDTH = 64  # characters of a digest
_PATH = "array<struct<right: boolean, node: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values as text with their lengths in bytes before them; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _piece(level: str, start: Column, length: int) -> Column:
    return F.substring(F.col(level), start.cast("int") + 1, F.lit(length))


def _tier(nodes: DataFrame, *more: str) -> DataFrame:
    """Blocks of ``group, at, node``: ``group, block, alone, rows, level0 ... root``.

    ``alone`` tells that the group has one block, whose levels end at a single node. ``rows`` has
    each node's place, and the columns ``more``.
    """
    row = F.struct((F.col("at") % BLOCK).alias("place"), "node", *more)
    blocks = nodes.groupBy("group", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    blocks = blocks.withColumn("level0", F.array_join("rows.node", "").cast("binary"))
    several = nodes.where(F.col("at") == BLOCK).select(F.col("group").alias("_group"), "at")
    blocks = blocks.join(several, F.col("group").eqNullSafe(F.col("_group")), "left").withColumn("alone", F.col("at").isNull()).drop("_group", "at")
    for i in range(LEVELS):
        below = f"level{i}"
        pairs = F.sequence(F.lit(0), F.floor((F.octet_length(below) - 1) / (2 * WIDTH)).cast("int"))
        parents = F.array_join(F.transform(pairs, lambda p: F.sha2(_piece(below, p * 2 * WIDTH, 2 * WIDTH), 256)), "").cast("binary")
        blocks = blocks.withColumn(f"level{i + 1}", F.when(_hashed(i), parents).otherwise(F.col(below)))
    return stored(blocks, "manifest-tier")


def _hashed(level: int) -> Column:
    """Whether a block's nodes of this level have parents within the tier."""
    return ~F.col("alone") | (F.octet_length(f"level{level}") > WIDTH)


def _path_up(place: Column) -> Column:
    """The siblings of a node from its own level to the top of its block; without one, an empty text."""
    steps = []
    for i in range(LEVELS):
        own = F.shiftright(place, i)
        sibling = _piece(f"level{i}", own.bitwiseXOR(F.lit(1)) * WIDTH, WIDTH).cast("string")
        steps.append(F.when(_hashed(i), F.struct((own % 2 == 1).alias("right"), sibling.alias("node"))))
    return F.array_compact(F.array(*steps))


def _tree(nodes: DataFrame, *more: str) -> tuple[list[DataFrame], DataFrame]:
    """The tiers above ``group, at, node``, and ``group, root`` of every group."""
    tiers = [_tier(nodes, *more)]
    while not tiers[-1].where(~F.col("alone")).isEmpty():
        top = tiers[-1].select("group", F.col("block").alias("at"), F.col(f"level{LEVELS}").cast("string").alias("node"))
        tiers.append(_tier(top))
    return tiers, tiers[-1].select("group", F.col(f"level{LEVELS}").cast("string").alias("root"))


def _paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``group, row, path`` of every leaf; ``above`` has the path that goes on from each group's root."""
    above = above.select(F.col("group").alias("_group"), F.lit(0).cast("long").alias("_block"), "path")
    while True:
        tier = tiers.pop()
        same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block"))
        rows = F.transform("rows", lambda r: F.struct(r.alias("row"), _path_up(r["place"].cast("int")).alias("own")))
        out = tier.join(above, same).select("group", "block", "path", F.explode(rows).alias("r"))
        out = out.select("group", "block", F.col("r.row").alias("row"), F.concat("r.own", "path").alias("path"))
        if not tiers:
            return out.drop("block")
        above = out.select(F.col("group").alias("_group"), (F.col("block") * BLOCK + F.col("row.place")).alias("_block"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.when(s["right"], F.concat(s["node"], node)).otherwise(F.concat(node, s["node"])), 256))


def manifest(leaves: DataFrame, key: str, group: str, *checked: str) -> DataFrame:
    """``key, leaf, subroot, root, path`` of every row of ``leaves`` (``key, group, leaf``), and ``checked`` columns.

    Leaves are ordered by key, equal keys by leaf, null keys first; groups by their name, null first.
    An empty table gives an empty result. Repeated rows are leaves of their own.
    """
    named = leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("node"), *checked)
    placed = stored(ordered_scan(named, [F.col("key").asc_nulls_first(), F.col("node").asc()], ["group"], "at"), "manifest-leaves")
    tiers, subroots = _tree(placed, "key", *checked)
    tops = subroots.select(F.lit(0).alias("all"), F.col("group").alias("name"), F.col("root").alias("node"))
    tops = stored(ordered_scan(tops, [F.col("name").asc_nulls_first()], (), "at"), "manifest-groups")
    top_tiers, root = _tree(tops.withColumnRenamed("all", "group"), "name")
    none = root.select("group", F.array().cast(_PATH).alias("path"))
    groups = stored(_paths(top_tiers, none).select(F.col("row.name").alias("group"), F.col("row.node").alias("subroot"), "path"), "manifest-paths")
    rows = _paths(tiers, groups.select("group", "path")).join(groups.select(F.col("group").alias("_name"), "subroot"), F.col("group").eqNullSafe(F.col("_name")))
    rows = rows.crossJoin(F.broadcast(root.select("root")))  # a single row
    return rows.select(F.col("row.key").alias(key), F.col("row.node").alias("leaf"), "subroot", "root", "path", *[F.col(f"row.{c}").alias(c) for c in checked])


def document_manifest(docs: DataFrame, changed: Column) -> DataFrame:
    """Digests and proofs of documents, each checked with a copy whose length is one more where ``changed``.

    ``verified`` tells whether the checked leaf and the proof lead to the root. A null length can't be changed.
    """

    def digest(n_chars: Column) -> Column:
        return row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    more = F.col("n_chars").cast("decimal(38,0)") + 1
    other = F.when(F.coalesce(changed, F.lit(False)), digest(more)).otherwise(digest(F.col("n_chars")))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), other.alias("checked"))
    rows = manifest(leaves, "doc_id", "lang", "checked")
    rows = rows.withColumn("proof_sha256", F.sha2(F.array_join("path.node", ""), 256)).withColumn("folded_root", folded(F.col("checked"), F.col("path")))
    return rows.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
