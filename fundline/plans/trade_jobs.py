"""Trade-blotter, join and run-log jobs over a folder of tables: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.functions.columns import signed_notional
from fundline.operators import audit
from fundline.operators.joins import JoinSpec, configured_join, join_keeping_right, join_suffixed
from fundline.operators.ordering import ordered_scan
from fundline.sources.tables import Tables


def trade_notionals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed notional of each trade line (null for zero or null quantity)."""
    tr = Tables(spark, tables_dir).trades
    return tr.select("trade_seq", signed_notional("qty", "price").cast("decimal(38,2)").alias("notional"))


def running_pnl(trades: DataFrame) -> DataFrame:
    """``daily_pnl`` and its running total in trade_seq order, per line."""
    lines = trades.select(
        "trade_seq", "qty", "price", "memo", signed_notional("qty", "price").cast("decimal(38,2)").alias("daily_pnl")
    )
    out = ordered_scan(lines, [F.col("trade_seq").asc()], (), None, "daily_pnl", "running_pnl")
    return out.select(
        "trade_seq", "qty", "price", "memo", "daily_pnl", F.col("running_pnl").cast("decimal(38,2)").alias("running_pnl")
    )


def trade_running_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed notional of each trade line and its running total in file order."""
    return running_pnl(Tables(spark, tables_dir).trades)


def _instrument_country_sides(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.instruments.select("country_code", "instrument_id", "issuer"), t.countries


def _country_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    left, right = _instrument_country_sides(spark, tables_dir)
    join = join_keeping_right if how in ("right", "outer") else configured_join
    out = join(left, right, [("country_code", "country_code")], how, null_safe=True)
    return out.select("country_code", "instrument_id", "issuer", "iso3", "country_name")


def instruments_countries_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments joined to countries on country code (null keys match), inner."""
    return _country_join(spark, tables_dir, "inner")


def instruments_countries_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same join keeping every instrument."""
    return _country_join(spark, tables_dir, "left")


def instruments_countries_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same join keeping every country."""
    return _country_join(spark, tables_dir, "right")


def instruments_countries_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same join keeping both sides."""
    return _country_join(spark, tables_dir, "outer")


def transactions_with_instrument_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions joined to instruments with clashing names suffixed by dataset."""
    t = Tables(spark, tables_dir)
    spec = JoinSpec(
        left="tx",
        right="inst",
        how="inner",
        keys=(("instrument_id", "instrument_id"),),
        columns=("id", "number", "issuer.inst", "isin", "sedol"),
    )
    return join_suffixed({"tx": t.fund_transactions, "inst": t.instruments}, spec)


def run_current_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every job run from its status events."""
    return audit.run_states(Tables(spark, tables_dir).run_log)


def newest_run_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest run of every job and logger, with its current status."""
    return audit.latest_run_per_job(run_current_states(spark, tables_dir))
