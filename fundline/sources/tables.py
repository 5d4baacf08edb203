"""Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUND_TABLES = (
    "positions",
    "instruments",
    "instrument_classes",
    "instrument_synonyms",
    "countries",
    "cash_components",
    "fund_transactions",
    "funds",
    "share_classes",
    "trades",
    "feed_files",
    "run_log",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).positions``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
