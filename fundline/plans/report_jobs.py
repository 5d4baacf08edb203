"""Fund-report jobs over a folder of tables: each takes ``(spark, tables_dir)``.

They compute every fund at once with ``as_of = 2026-06-30`` and the excluded price
source ``CUSTODIAN``; the underlying operators take both as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.functions.columns import (
    class_code_excluded,
    code_prefix,
    concat_names,
    day_month_year_label,
    first_non_null,
    strip_leading_zeros,
)
from fundline.operators.ordering import ordered_scan, sorted_with_ordinal
from fundline.operators.sizing import broadcast_if_small
from fundline.operators.windows import latest_per_key, share_of_total
from fundline.plans import portfolio as pf
from fundline.plans.snapshot import (
    filter_holdings,
    is_non_cash,
    latest_snapshot,
    snapshot_cash_rows,
    snapshot_keys,
    snapshot_slots_union,
)
from fundline.sources.tables import Tables

SNAPSHOT_ID = ["fund", "instrument_id", "position_date", "position_time", "official_yn"]


def _holdings(t: Tables) -> DataFrame:
    return filter_holdings(latest_snapshot(t.positions), pf.DEFAULT_EXCLUDED_SOURCE)


def portfolio_positions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest holdings of every fund with two cash lines and weights, in report order."""
    t = Tables(spark, tables_dir)
    return pf.portfolio_positions(
        t.positions, t.instruments, t.countries, t.instrument_classes, t.instrument_synonyms, t.cash_components
    )


def latest_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All position rows of each fund's snapshot."""
    return latest_snapshot(Tables(spark, tables_dir).positions)


def filtered_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot holdings without cash, accrual-only custodian lines and excluded classes."""
    return _holdings(Tables(spark, tables_dir))


def snapshot_cash_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investable and uninvestable cash of each fund at its snapshot."""
    t = Tables(spark, tables_dir)
    keys = broadcast_if_small(snapshot_keys(t.positions))
    return pf.cash_buckets(snapshot_cash_rows(t.cash_components, keys))


def snapshot_aligned_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash component rows at the date and time of each fund's snapshot."""
    t = Tables(spark, tables_dir)
    keys = broadcast_if_small(snapshot_keys(t.positions))
    return snapshot_cash_rows(t.cash_components, keys)


def fund_aum_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investment, cash and AUM of every fund at its snapshot."""
    t = Tables(spark, tables_dir)
    return pf.fund_aum(t.positions, t.instruments, t.countries, t.instrument_classes, t.cash_components, t.funds)


def fund_aum_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per fund with its AUM rows."""
    return pf.fund_aum_json(fund_aum_report(spark, tables_dir))


def dividend_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current income transactions of the trailing 720 days for every fund group."""
    t = Tables(spark, tables_dir)
    return pf.dividend_history(t.fund_transactions, t.funds, t.instruments)


def active_accounts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active top-level funds with legal-entity id and live A share-class ISIN."""
    t = Tables(spark, tables_dir)
    return pf.active_accounts(t.funds, t.share_classes)


def investment_by_fund_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market value of the snapshot holdings per fund and base currency."""
    t = Tables(spark, tables_dir)
    held = _holdings(t).join(t.funds.select("fund", "base_ccy"), "fund", "inner")
    return held.groupBy("fund", "base_ccy").agg(
        F.sum(first_non_null("mid_value", "offer_value", "bid_value")).cast("decimal(28,2)").alias("investment")
    )


def latest_non_cash_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest date on which each fund holds something other than cash."""
    p = Tables(spark, tables_dir).positions
    return p.filter(is_non_cash()).groupBy("fund").agg(F.max("position_date").alias("latest_date"))


def distinct_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct positions row once."""
    return Tables(spark, tables_dir).positions.distinct()


def holding_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot holding's share of its fund's total value, in percent."""
    held = _holdings(Tables(spark, tables_dir)).select(
        "fund", "instrument_id", first_non_null("mid_value", "offer_value", "bid_value").alias("market_value")
    )
    return share_of_total(held, ["fund"], "market_value", "weight", 3)


def running_fund_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative gross amount of each fund's transactions in id order."""
    tx = Tables(spark, tables_dir).fund_transactions.select("id", "fund", "gross_amount")
    out = ordered_scan(tx, [F.col("id").asc()], ["fund"], None, "gross_amount", "running_amount")
    return out.select("id", "fund", "gross_amount", F.col("running_amount").cast("decimal(38,2)").alias("running_amount"))


def instruments_by_country_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments ordered by country and issuer (nulls last), with their position."""
    inst = Tables(spark, tables_dir).instruments.select("instrument_id", "country_code", "issuer")
    order = [F.col("country_code").asc_nulls_last(), F.col("issuer").asc_nulls_last(), F.col("instrument_id").asc()]
    return sorted_with_ordinal(inst, order).select("ordinal", "instrument_id", "country_code", "issuer")


def snapshot_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot slot known from holdings or cash rows, once, with its source."""
    t = Tables(spark, tables_dir)
    return snapshot_slots_union(t.positions, t.cash_components)


def approx_instruments_per_fund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct instruments each fund has ever held, for capacity dashboards.

    Small counts must be exact, which a HyperLogLog sketch does not guarantee, so the
    count is taken in two partial aggregations: distinct (fund, instrument) pairs, then
    pairs per fund. Both combine map-side, so only distinct pairs are shuffled and a
    fund with many rows is not gathered into one task.
    """
    p = Tables(spark, tables_dir).positions.filter(F.col("instrument_id").isNotNull())
    pairs = p.select("fund", "instrument_id").distinct()
    return pairs.groupBy("fund").agg(F.count(F.lit(1)).cast("long").alias("instruments"))


def position_market_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market value of every position row: mid, else offer, else bid."""
    p = Tables(spark, tables_dir).positions
    return p.select(
        "fund", "instrument_id", "position_date", "position_time", "official_yn",
        first_non_null("mid_value", "offer_value", "bid_value").alias("market_value"),
    )


def instrument_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name of each instrument: issuer, a space, issue."""
    i = Tables(spark, tables_dir).instruments
    return i.select("instrument_id", concat_names("issuer", "issue").alias("stock_name"))


def instrument_sedols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SEDOL codes without leading zeros (all zeros: null)."""
    i = Tables(spark, tables_dir).instruments
    return i.select("instrument_id", strip_leading_zeros("sedol").alias("sedol"))


def class_code_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-code prefixes of holdings and whether they exclude the holding."""
    p = Tables(spark, tables_dir).positions.select("class_main", "class_alt").distinct()
    return p.select(
        "class_main",
        "class_alt",
        code_prefix("class_main").alias("m"),
        code_prefix("class_alt").alias("a"),
        class_code_excluded("class_main", "class_alt").alias("excluded"),
    )


def cash_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investable and uninvestable cash of every cash row, and their total."""
    return pf.cash_totals(Tables(spark, tables_dir).cash_components)


def snapshot_date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous day, dd-MON-yyyy label and yyyyMMdd stamp of each position date."""
    d = Tables(spark, tables_dir).positions.select("position_date").distinct()
    prev = F.date_sub("position_date", 1)
    return d.select(
        "position_date",
        prev.alias("prev_day"),
        day_month_year_label("position_date").alias("label"),
        F.date_format(prev, "yyyyMMdd").alias("stamp"),
    )


def holdings_with_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot holdings enriched with instrument and country attributes."""
    t = Tables(spark, tables_dir)
    joined = pf.join_instruments_countries(_holdings(t), t.instruments, t.countries)
    return joined.select(*SNAPSHOT_ID, F.col("inst_issuer").alias("issuer"), "issue", "currency", "iso3", "mid_value")


def holdings_with_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot holdings left-joined to live tickers (type and expiry tests in the match)."""
    t = Tables(spark, tables_dir)
    joined = _holdings(t).join(pf.live_tickers(t.instrument_synonyms, pf.DEFAULT_AS_OF), "instrument_id", "left")
    return joined.select(*SNAPSHOT_ID, "ticker")


def holdings_with_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot holdings with the sector class valid on the snapshot day (inner)."""
    t = Tables(spark, tables_dir)
    return pf.join_effective_dated(_holdings(t), t.instrument_classes).select(*SNAPSHOT_ID, "sector")


def group_member_transactions(spark: SparkSession, tables_dir: str, group_code: str = "GRP01") -> DataFrame:
    """Transactions of the funds that list ``group_code`` (each transaction once)."""
    t = Tables(spark, tables_dir)
    members = t.funds.filter(F.array_contains("group_codes", group_code)).select("fund")
    return t.fund_transactions.join(members, "fund", "left_semi").select("id", "fund")


def current_transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row with the highest id per applied id."""
    tx = Tables(spark, tables_dir).fund_transactions
    return latest_per_key(tx, ["applied_id"], [F.col("id").desc()])


def trailing_window_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of the trailing 720 days that have already traded."""
    tx = Tables(spark, tables_dir).fund_transactions
    return tx.filter(pf.trailing_window_filter(pf.DEFAULT_AS_OF)).select("id", "transaction_date", "trade_date")


def income_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income transactions that are not cancelled and have a non-zero amount."""
    tx = Tables(spark, tables_dir).fund_transactions
    return tx.filter(pf.income_filter()).select("id", "type", "status", "gross_amount")
