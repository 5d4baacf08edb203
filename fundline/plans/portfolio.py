"""Fund reports for all funds in one plan: positions with weights, cash buckets, AUM,
dividend history and active accounts.

Every report takes an explicit ``as_of`` instead of the wall clock, so reruns agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.functions.columns import concat_names, first_non_null, signed_sum, strip_leading_zeros
from fundline.operators.sizing import broadcast_if_small
from fundline.operators.windows import latest_per_key, share_of_total
from fundline.plans.snapshot import filter_holdings, latest_snapshot, snapshot_cash_rows, snapshot_keys

DEFAULT_AS_OF = dt.date(2026, 6, 30)
DEFAULT_EXCLUDED_SOURCE = "CUSTODIAN"

# Cash component terms of the two cash buckets, as signed sums.
INVESTABLE_PLUS = (
    "traded_capital_cash",
    "management_fees_capital",
    "short_term_investment",
    "term_deposits_short",
    "spot_fx",
    "closed_forward_fx_short",
    "collateral_received",
    "traded_income_cash",
)
INVESTABLE_MINUS = ("unsettled_capital_long", "estimated_distributions", "unsettled_income")
UNINVESTABLE_PLUS = (
    "unsettled_capital_long",
    "traded_margin_cash",
    "debentures",
    "loans",
    "term_deposits_long",
    "repos",
    "pending_cash",
    "contra_futures",
    "closed_forward_fx_long",
    "open_forward_fx",
    "unidentified",
    "accrued_int_securities",
    "accrued_int_cash",
    "collateral_paid",
    "unsettled_income",
)

CASH_INVESTABLE = "Cash(Investable)"
CASH_UNINVESTABLE = "Cash(Uninvestable)"
INCOME_TYPES = ("DV", "FD", "IN")
CANCELLED_STATUS = "XOP"


def _as_of(as_of) -> F.Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def investable_cash() -> F.Column:
    return signed_sum(INVESTABLE_PLUS, INVESTABLE_MINUS)


def uninvestable_cash() -> F.Column:
    return signed_sum(UNINVESTABLE_PLUS)


def cash_totals(cash_rows: DataFrame) -> DataFrame:
    """Investable, uninvestable and total cash of each cash row (nulls propagate)."""
    inv = investable_cash().cast("decimal(20,2)")
    uninv = uninvestable_cash().cast("decimal(20,2)")
    return cash_rows.select(
        "fund",
        "position_date",
        "position_time",
        inv.alias("investable"),
        uninv.alias("uninvestable"),
        (inv + uninv).cast("decimal(21,2)").alias("total"),
    )


def cash_buckets(cash_rows: DataFrame) -> DataFrame:
    """Two rows per snapshot cash row: bucket and amount (a null bucket stays)."""
    totals = cash_totals(cash_rows)
    return totals.unpivot(
        ["fund", "position_date", "position_time"],
        ["investable", "uninvestable"],
        "bucket",
        "amount",
    ).select(
        "fund",
        "position_date",
        "position_time",
        F.when(F.col("bucket") == "investable", F.lit(CASH_INVESTABLE))
        .otherwise(F.lit(CASH_UNINVESTABLE))
        .alias("bucket"),
        F.col("amount").cast("decimal(20,2)").alias("amount"),
    )


def sector_classes(instrument_classes: DataFrame) -> DataFrame:
    return instrument_classes.filter(F.col("scheme") == "SECTOR").select(
        "instrument_id", "sector", F.col("start_date").alias("_start"), F.col("end_date").alias("_end")
    )


def join_effective_dated(rows: DataFrame, classes: DataFrame, date_col: str = "position_date") -> DataFrame:
    """Attach the class rows valid on each row's date (inclusive ends; null end never matches)."""
    c = sector_classes(classes)
    cond = (
        (rows["instrument_id"] == c["instrument_id"])
        & (c["_start"] <= rows[date_col])
        & (rows[date_col] <= c["_end"])
    )
    return rows.join(c, cond, "inner").drop(c["instrument_id"]).drop("_start", "_end")


def live_tickers(instrument_synonyms: DataFrame, as_of) -> DataFrame:
    """Ticker synonyms whose end date is after ``as_of - 1 day`` (null end dates drop)."""
    return instrument_synonyms.filter(
        (F.col("synonym_type") == "TICKER") & (F.col("end_date") > F.date_sub(_as_of(as_of), 1))
    ).select("instrument_id", F.col("reference").alias("ticker"))


def join_instruments_countries(rows: DataFrame, instruments: DataFrame, countries: DataFrame) -> DataFrame:
    """Inner joins to the security master and to countries (a fixed, small table)."""
    inst = instruments.select(
        "instrument_id",
        F.col("issuer").alias("inst_issuer"),
        "issue",
        "currency",
        "country_code",
        "sedol",
        "isin",
        "ric",
    )
    ctry = F.broadcast(countries.select("country_code", "iso3"))
    return rows.join(inst, "instrument_id", "inner").join(ctry, "country_code", "inner")


def portfolio_positions(
    positions: DataFrame,
    instruments: DataFrame,
    countries: DataFrame,
    instrument_classes: DataFrame,
    instrument_synonyms: DataFrame,
    cash_components: DataFrame,
    as_of=DEFAULT_AS_OF,
    excluded_source: str = DEFAULT_EXCLUDED_SOURCE,
    ordered: bool = True,
) -> DataFrame:
    """Latest holdings of every fund plus two cash lines, with portfolio weights."""
    keys = broadcast_if_small(snapshot_keys(positions))
    held = filter_holdings(latest_snapshot(positions, keys), excluded_source)
    enriched = join_instruments_countries(held, instruments, countries)
    classified = join_effective_dated(enriched, instrument_classes)
    with_ticker = classified.join(live_tickers(instrument_synonyms, as_of), "instrument_id", "left")
    lines = with_ticker.select(
        "position_date",
        "fund",
        F.col("iso3").alias("country"),
        "sector",
        concat_names("inst_issuer", "issue").alias("stock_name"),
        "currency",
        strip_leading_zeros("sedol").alias("sedol"),
        "isin",
        "ticker",
        "ric",
        first_non_null("mid_value", "offer_value", "bid_value").cast("decimal(18,2)").alias("market_value"),
        F.col("mid_position").cast("decimal(18,4)").alias("holding"),
        F.col("price").cast("decimal(18,6)").alias("price"),
        F.col("exchange_rate").cast("decimal(18,6)").alias("exchange_rate"),
    )
    cash = cash_buckets(snapshot_cash_rows(cash_components, keys)).select(
        "position_date",
        "fund",
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("sector"),
        F.col("bucket").alias("stock_name"),
        F.lit(None).cast("string").alias("currency"),
        F.lit("Cash").alias("sedol"),
        F.lit("Cash").alias("isin"),
        F.lit("Cash").alias("ticker"),
        F.lit("Cash").alias("ric"),
        F.col("amount").cast("decimal(18,2)").alias("market_value"),
        F.lit(0).cast("decimal(18,4)").alias("holding"),
        F.lit(0).cast("decimal(18,6)").alias("price"),
        F.lit(0).cast("decimal(18,6)").alias("exchange_rate"),
    )
    distinct_lines = lines.unionByName(cash).distinct()
    weighted = share_of_total(distinct_lines, ["fund"], "market_value", "weight", 3).drop("exchange_rate")
    out = weighted.select(
        "position_date",
        "fund",
        "country",
        "sector",
        "stock_name",
        "currency",
        "sedol",
        "isin",
        "ticker",
        "ric",
        "market_value",
        "holding",
        "price",
        "weight",
    )
    return out.orderBy(*report_order()) if ordered else out


def report_order() -> list[F.Column]:
    """Fund, stock name (nulls last); ties by market value descending, then ISIN."""
    return [
        F.col("fund").asc_nulls_last(),
        F.col("stock_name").asc_nulls_last(),
        F.col("market_value").desc_nulls_last(),
        F.col("isin").asc_nulls_last(),
    ]


def holdings_investment(
    held: DataFrame, instruments: DataFrame, countries: DataFrame, instrument_classes: DataFrame
) -> DataFrame:
    """Investment value per fund: joined holdings, duplicates and multiple classes counted."""
    enriched = join_instruments_countries(held, instruments, countries)
    classified = join_effective_dated(enriched, instrument_classes)
    return classified.groupBy("fund").agg(
        F.sum(first_non_null("mid_value", "offer_value", "bid_value")).alias("investment")
    )


def fund_aum(
    positions: DataFrame,
    instruments: DataFrame,
    countries: DataFrame,
    instrument_classes: DataFrame,
    cash_components: DataFrame,
    funds: DataFrame,
    excluded_source: str = DEFAULT_EXCLUDED_SOURCE,
) -> DataFrame:
    """Investment, cash and AUM per fund at its snapshot (one row per snapshot cash row)."""
    keys = broadcast_if_small(snapshot_keys(positions))
    held = filter_holdings(latest_snapshot(positions, keys), excluded_source)
    investment = holdings_investment(held, instruments, countries, instrument_classes)
    cash = cash_totals(snapshot_cash_rows(cash_components, keys)).select(
        "fund", F.col("total").alias("cash")
    )
    base = funds.select("fund", "base_ccy")
    return (
        investment.join(base, "fund", "inner")
        .join(cash, "fund", "inner")
        .select(
            "fund",
            "base_ccy",
            F.col("investment").cast("decimal(28,2)").alias("investment"),
            F.col("cash").cast("decimal(28,2)").alias("cash"),
            (F.col("investment") + F.col("cash")).cast("decimal(28,2)").alias("aum"),
        )
    )


def fund_aum_json(aum: DataFrame) -> DataFrame:
    """One JSON array per fund, one object per AUM row in ascending (cash, investment)."""
    doc = F.struct("fund", "base_ccy", "investment", "cash", "aum")
    per_fund = aum.groupBy("fund").agg(
        F.sort_array(F.collect_list(F.struct(F.col("cash"), F.col("investment"), doc.alias("doc")))).alias("_docs")
    )
    return per_fund.select(
        "fund",
        F.to_json(F.transform("_docs", lambda e: e["doc"]), {"ignoreNullFields": "false"}).alias("doc"),
    )


def fund_group_members(funds: DataFrame) -> DataFrame:
    """(group_code, fund) for every group a fund lists."""
    return funds.select(F.explode("group_codes").alias("group_code"), "fund").distinct()


def trailing_window_filter(as_of, days: int = 720):
    a = _as_of(as_of)
    return (F.col("transaction_date") > F.date_sub(a, days)) & (F.col("trade_date") <= a)


def income_filter():
    return (
        F.col("type").isin(*INCOME_TYPES)
        & (F.col("status") != CANCELLED_STATUS)
        & (F.col("gross_amount") != 0)
    )


def dividend_history(
    fund_transactions: DataFrame, funds: DataFrame, instruments: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Current version of each income transaction of the trailing 720 days, per fund group.

    Dates and membership filter before the latest version is chosen, the income tests
    after it, so a cancelled latest version hides the transaction.
    """
    recent = fund_transactions.filter(trailing_window_filter(as_of))
    members = fund_group_members(funds)
    grouped = recent.join(members, "fund", "inner")
    current = latest_per_key(grouped, ["group_code", "applied_id"], [F.col("id").desc()])
    income = current.filter(income_filter())
    inst = instruments.select(
        "instrument_id", F.col("isin").alias("_isin"), strip_leading_zeros("sedol").alias("_sedol")
    )
    joined = income.join(inst, "instrument_id", "inner")
    return joined.select(
        "group_code",
        "fund",
        "number",
        "extract_time",
        "ticker",
        F.col("_sedol").alias("sedol"),
        F.col("_isin").alias("isin"),
        "issuer",
        F.lit("Paid").alias("status"),
        "shares",
        F.col("gross_amount").alias("net_amount"),
        F.col("unit_price").alias("rate"),
        "ex_date",
        F.col("settlement_date").alias("pay_date"),
        F.col("price_ccy").alias("instrument_ccy"),
        F.col("settlement_ccy").alias("dividend_ccy"),
        "exchange_rate",
        "id",
    )


def active_accounts(funds: DataFrame, share_classes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active top-level funds with their portfolio legal-entity id and live A-class ISIN.

    The entity list is filtered inside each fund row (no join); the share classes are
    left-joined, so a side without a match contributes one null.
    """
    active = funds.filter((F.col("status") == "ACTP") & (F.col("sub_fund_indicator") == "F"))
    portfolio = F.filter("entity_ids", lambda e: e["code_type"] == "PORTFOLIO")
    entities = active.select("fund", "name", F.explode_outer(portfolio).alias("_e")).select(
        "fund", "name", F.col("_e.lei").alias("lei")
    )
    live_a = share_classes.filter(
        (F.col("class_code") == "A") & (F.col("end_date") > F.date_sub(_as_of(as_of), 1))
    ).select("fund", "isin")
    return entities.join(live_a, "fund", "left").select("fund", "name", "lei", "isin")
