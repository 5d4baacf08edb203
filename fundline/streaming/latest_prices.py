"""The latest price of every instrument while price files arrive in any order.

A price is ranked by its date, then by when its file was modified, then by the file's path. That
rank doesn't depend on arrival, so an older price that comes late never replaces a newer one, and any
arrival order, batch size or restart leads to the same prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundline.plans.feeds import LoadJob, run_load
from fundline.sources.delimited import typed_value
from fundline.streaming.keyed_store import KeyedStore

PLAIN_PRICE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
BEST_PRICE = "inst_code string, best struct<price_date: date, modified: timestamp_ntz, path: string, close_price: string, currency: string>"
COMPACT_EVERY = 20  # batches


def best_prices(rows: DataFrame) -> DataFrame:
    return rows.groupBy("inst_code").agg(F.max("best").alias("best"))


def price_candidates(files: DataFrame, job: LoadJob = LoadJob()) -> DataFrame:
    """The clean rows of price files whose date exists and whose price is a plain number, with their rank."""
    day, fits = typed_value(F.col("price_date"), "datetime")
    times = files.select("path", F.col("modified").cast("timestamp_ntz").alias("modified"))
    clean = run_load(files, job).delivered.where(day.isNotNull() & fits & F.col("close_price").rlike(PLAIN_PRICE)).join(times, "path")
    return clean.select("inst_code", F.struct(day.cast("date").alias("price_date"), "modified", "path", "close_price", "currency").alias("best"))


def price_store(root: str) -> KeyedStore:
    return KeyedStore(f"{root}/prices", best_prices)


def start_latest_prices(source: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the prices below ``root`` current from a stream of files (``path, modified, content``)."""
    store = price_store(root)

    def load(batch: DataFrame, batch_id: int) -> None:
        store.put(price_candidates(batch), batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            store.compact(batch.sparkSession, BEST_PRICE)

    writer = source.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(load)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """The prices stored below ``root``: ``inst_code, price_date, close_price, currency, path``."""
    rows = price_store(root).read(spark, BEST_PRICE)
    return rows.select("inst_code", "best.price_date", "best.close_price", "best.currency", "best.path")
