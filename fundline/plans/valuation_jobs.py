"""Valuations checked against feeds: prices of holdings, and assets of fund groups in one currency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.functions.columns import exact_amount
from fundline.operators.as_of import newest_up_to
from fundline.operators.sizing import broadcast_if_small
from fundline.plans import portfolio as pf
from fundline.plans.feed_jobs import rate_rows
from fundline.sources.delimited import typed_value
from fundline.sources.tables import Tables
from fundline.streaming.latest_prices import PLAIN_PRICE, price_candidates

REPORT_CURRENCY = "QDL"
RATE_TYPE = "decimal(20,10)"


def lines_with_feed_prices(positions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each valued line with the latest feed price up to its date; ``candidates`` are ranked prices of files.

    Prices are looked up once per security and date, so a security that most funds hold costs no more than another.
    """
    lines = positions.where(F.col("secid") != "CASH")
    prices = candidates.groupBy(F.col("inst_code").alias("secid"), F.col("best.price_date").alias("position_date")).agg(F.max("best").alias("best"))
    found = broadcast_if_small(newest_up_to(lines, prices, "secid", "position_date", "best"))
    price = F.col("best.close_price")
    return lines.join(found, ["secid", "position_date"], "left").select(
        "fund",
        "instrument_id",
        "secid",
        "position_date",
        "position_time",
        "official_yn",
        "price",
        price.alias("feed_price"),
        F.col("best.price_date").alias("feed_date"),
        F.date_diff("position_date", "best.price_date").alias("age_days"),
        F.try_divide(F.col("price").cast("double"), price.cast("double")).alias("ratio"),
    )


def holdings_against_feed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price of every holding in every snapshot beside the feeds' price for that day."""
    t = Tables(spark, tables_dir)
    return lines_with_feed_prices(t.positions, price_candidates(t.feed_files))


def latest_rates(rows: DataFrame, files: DataFrame, currency: str, as_of: dt.date) -> DataFrame:
    """``base_ccy, rate`` into ``currency``: of each currency the rate of the latest date up to ``as_of``.

    Ties go to the file modified last, then to the greater path and line. Rates keep ten decimal places; there are no inverse or cross rates.
    """
    day, _ = typed_value(F.col("rate_date"), "datetime")
    usable = (F.col("to_ccy") == currency) & (F.col("from_ccy") != currency) & F.col("rate").rlike(PLAIN_PRICE)
    dated = rows.where(usable).withColumn("day", day.cast("date")).where(F.col("day") <= F.lit(as_of)).join(files.select("path", "modified"), "path")
    best = dated.groupBy(F.col("from_ccy").alias("base_ccy")).agg(F.max(F.struct("day", "modified", "path", "line_no", "rate")).alias("best"))
    itself = rows.sparkSession.range(1).select(F.lit(currency).alias("base_ccy"), F.lit(1).cast(RATE_TYPE).alias("rate"))
    return best.select("base_ccy", F.col("best.rate").try_cast(RATE_TYPE).alias("rate")).union(itself)


def group_totals(aum: DataFrame, funds: DataFrame, rates: DataFrame) -> DataFrame:
    """Funds, funds without a value and total value of each group; a fund counts fully in all of its groups.

    A fund has a value if it has one line in ``aum``, with an amount and a rate for its currency.
    """
    single = aum.groupBy("fund").agg(F.count(F.lit(1)).alias("lines"), F.first("base_ccy").alias("base_ccy"), F.first("aum").alias("own")).where("lines = 1")
    values = single.join(rates, "base_ccy").select("fund", exact_amount(F.col("own"), F.col("rate"), "decimal(17,2)").alias("value"))
    members = pf.fund_group_members(funds).where(F.col("group_code").isNotNull()).join(values, "fund", "left")
    return members.groupBy("group_code").agg(
        F.count(F.lit(1)).alias("funds"), F.count_if(F.col("value").isNull()).alias("missing"), F.sum("value").cast("decimal(38,2)").alias("aum")
    )


def assets_of_fund_groups(spark: SparkSession, tables_dir: str, currency: str = REPORT_CURRENCY, as_of: dt.date = pf.DEFAULT_AS_OF) -> DataFrame:
    """Assets under management of every fund group in one currency, at the treasury's latest rates."""
    t = Tables(spark, tables_dir)
    aum = pf.fund_aum(t.positions, t.instruments, t.countries, t.instrument_classes, t.cash_components, t.funds)
    return group_totals(aum, t.funds, latest_rates(rate_rows(spark, tables_dir), t.feed_files, currency, as_of))
