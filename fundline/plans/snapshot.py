"""Point-in-time holdings snapshot of every fund, and the rows aligned with it.

A fund's snapshot is chosen in three steps:

- ``d``: its latest ``position_date`` among rows whose issuer is not null and does not
  contain ``CASH`` (case-sensitive), so dates that hold only cash are skipped;
- ``t``: the latest ``position_time`` on ``d`` among all of its rows, cash included;
- ``o``: the highest ``official_yn`` at ``(d, t)`` ('Y' above 'N').

The choice is computed once for all funds on the table of distinct snapshot slots
(``fund, date, time, flag``), which a partial (map-side) aggregation shrinks to a tiny
fraction of the position rows; a fund holding a third of all rows therefore never
lands in one task. The chosen key table, one row per fund, is then broadcast after a
size check and joined back to the positions, so the position rows themselves are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundline.functions.columns import class_code_excluded
from fundline.operators.sizing import broadcast_if_small

SNAPSHOT_KEYS = ("fund", "position_date", "position_time", "official_yn")


def is_non_cash(issuer: str = "issuer"):
    """Issuer present and not containing ``CASH`` (null issuer counts as cash)."""
    c = F.col(issuer)
    return c.isNotNull() & ~c.contains("CASH")


def snapshot_keys(positions: DataFrame) -> DataFrame:
    """One row per fund: ``fund, position_date, position_time, official_yn`` of its snapshot."""
    slots = positions.groupBy(*SNAPSHOT_KEYS).agg(F.max(is_non_cash().cast("int")).alias("_non_cash"))
    by_fund = Window.partitionBy("fund")
    return (
        slots.withColumn("_d", F.max(F.when(F.col("_non_cash") == 1, F.col("position_date"))).over(by_fund))
        .filter(F.col("position_date") == F.col("_d"))
        .withColumn("_t", F.max("position_time").over(by_fund))
        .filter(F.col("position_time") == F.col("_t"))
        .withColumn("_o", F.max("official_yn").over(by_fund))
        .filter(F.col("official_yn") == F.col("_o"))
        .select(*SNAPSHOT_KEYS)
    )


def latest_snapshot(positions: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every position row of each fund's snapshot, duplicates kept, all columns."""
    keys = broadcast_if_small(snapshot_keys(positions)) if keys is None else keys
    return positions.join(keys, list(SNAPSHOT_KEYS), "inner").select(*positions.columns)


def holdings_filter(excluded_source: str = "CUSTODIAN"):
    """Keep-condition for holding rows (SQL three-valued logic: unknown drops the row).

    Drops cash lines, accrual-only lines of the excluded price source and excluded
    class codes.
    """
    not_cash = F.col("secid") != "CASH"
    accrual_only = (
        (F.coalesce(F.col("price_source"), F.lit("NONE")) == excluded_source)
        & (F.col("accrued_interest") != 0)
        & (F.col("mid_position") == 0)
    )
    return not_cash & ~accrual_only & ~class_code_excluded("class_main", "class_alt")


def filter_holdings(snapshot_rows: DataFrame, excluded_source: str = "CUSTODIAN") -> DataFrame:
    """Snapshot rows without cash, accrual-only custodian lines and excluded class codes."""
    return snapshot_rows.filter(holdings_filter(excluded_source))


def snapshot_cash_rows(cash_components: DataFrame, keys: DataFrame) -> DataFrame:
    """Cash component rows at each fund's snapshot date and time (flag not used)."""
    slot = keys.select("fund", "position_date", "position_time").distinct()
    return cash_components.join(slot, ["fund", "position_date", "position_time"], "inner").select(
        *cash_components.columns
    )


def snapshot_slots_union(positions: DataFrame, cash_components: DataFrame) -> DataFrame:
    """Every (fund, date, time) slot of holdings or cash rows once, with its source.

    ``source`` is ``both``, ``positions`` or ``cash``. Each side is reduced to distinct
    slots before the union (map-side), so nothing larger than the slot table shuffles.
    """
    slot = ["fund", "position_date", "position_time"]
    p = positions.select(*slot).distinct().withColumn("_p", F.lit(1))
    c = cash_components.select(*slot).distinct().withColumn("_c", F.lit(1))
    both = p.unionByName(c, allowMissingColumns=True)
    agg = both.groupBy(*slot).agg(F.max("_p").alias("_p"), F.max("_c").alias("_c"))
    source = (
        F.when(F.col("_p").isNotNull() & F.col("_c").isNotNull(), F.lit("both"))
        .when(F.col("_p").isNotNull(), F.lit("positions"))
        .otherwise(F.lit("cash"))
    )
    return agg.select(*slot, source.alias("source"))
