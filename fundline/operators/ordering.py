"""Ordered scans without a single-task window: dense ordinals and running totals.

A window ordered over a whole table (or over one hot key) would run in one task. Here
the rows are range-partitioned on ``(*keys, *order)`` into blocks of similar size (a
hot key is split across several blocks) and sorted; a reliable checkpoint fixes each
row's block and its place there. The per-(block, key) counts and sums form a small table
whose prefix over earlier blocks is the offset of each block. This is the distributed form
of a prefix sum; nothing but the block table is gathered. Ordinals follow from places and
offsets, so the rows are shuffled once; running sums scan each block in a window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundline.operators.sizing import broadcast_if_small
from fundline.session import cut_lineage

BLOCK, PLACE = "_blk", "_place"


def _sort_keys(keys: Sequence[str], order: Sequence[Column]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys] + list(order)


def _blocks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], blocks: int | None) -> DataFrame:
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = _sort_keys(keys, order)
    # the id counts the rows of each partition upwards, with the partition's number above bit 33
    placed = df.repartitionByRange(n, *by).sortWithinPartitions(*by).withColumn(PLACE, F.monotonically_increasing_id())
    return cut_lineage(placed).withColumn(BLOCK, F.shiftright(PLACE, 33))


def ordered_scan(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    ordinal_col: str | None = "ordinal",
    sum_col: str | None = None,
    running_col: str = "running",
    blocks: int | None = None,
) -> DataFrame:
    """Add a 0-based dense ``ordinal_col`` and/or a running sum of ``sum_col`` per key.

    ``order`` must be a total order within each key (ties make the result arbitrary).
    The running sum skips nulls: a row whose value is null shows null while the total
    carries on past it.
    """
    blocked = _blocks(df, keys, order, blocks)
    local = blocked
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first")]
    if sum_col:
        upto = Window.partitionBy(BLOCK, *keys).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_lsum", F.sum(sum_col).over(upto))
        aggs.append(F.sum(sum_col).alias("_s"))
    per_block = blocked.groupBy(BLOCK, *keys).agg(*aggs)
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        BLOCK,
        *keys,
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_off_n"),
        *([F.sum("_s").over(earlier).alias("_off_s")] if sum_col else []),
    )
    offsets = broadcast_if_small(offsets.select(*[F.col(c).alias(f"_o_{c}") for c in (BLOCK, *keys)], *[c for c in offsets.columns if c.startswith("_off")]))
    same = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in (BLOCK, *keys)]  # a null key is a key
    joined = local.join(offsets, reduce(and_, same), "left")
    out = joined
    if ordinal_col:
        out = out.withColumn(ordinal_col, (F.col(PLACE) + F.col("_off_n")).cast("long"))
    if sum_col:
        total = F.col("_lsum") + F.coalesce(F.col("_off_s"), F.lit(0))
        out = out.withColumn(running_col, F.when(F.col(sum_col).isNotNull(), total))
    return out.drop(*[f"_o_{c}" for c in (BLOCK, *keys)], BLOCK, PLACE, "_lsum", "_off_n", "_off_s")


def sorted_with_ordinal(df: DataFrame, order: Sequence[Column], ordinal_col: str = "ordinal") -> DataFrame:
    """Dense 0-based ordinal in ``order``, rows returned in ordinal order."""
    return ordered_scan(df, order, (), ordinal_col).orderBy(ordinal_col)
