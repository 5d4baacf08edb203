"""Feed loads that leave a record: what each one delivers, reports, archives and logs.

Everything a load writes lies in one run folder: ``report`` (a row per failed check),
``delivered``, ``aside`` (flagged rows with their reasons), ``archive`` (the loaded files under
their archive names), ``failed`` and ``run_log``. Jobs return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.functions.columns import archive_name
from fundline.operators import quality
from fundline.operators.audit import RUN_LOG_SCHEMA
from fundline.plans.feed_jobs import price_text_rows, price_typed_read
from fundline.plans.feeds import LoadJob, run_load
from fundline.session import work_dir
from fundline.sinks.runlog import FAILURE, logged_run, new_run_id
from fundline.sources.delimited import DelimitedFormat, files_of_job
from fundline.sources.line_files import read_large_files
from fundline.sources.tables import Tables

PRICE_KEY = [quality.PrimaryKey(("inst_code",))]


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_files(files: DataFrame, out_root: str, job: LoadJob = LoadJob()) -> DataFrame:
    """Validate and load a job's files into ``out_root``; returns the delivered rows.

    Files are archived only after their rows were written. The run is logged as PROCESSING,
    then as SUCCESS, or as FAILURE with the error. At severity 3 a file with a violation is neither delivered
    nor archived, and once the others are, the load fails with its name.
    """
    with logged_run(files.sparkSession, f"{out_root}/run_log", job.job, "load"):
        result = run_load(files, job)
        result.report.write.parquet(f"{out_root}/report")
        quality.flagged_rows(result.flagged).write.parquet(f"{out_root}/aside")
        delivered = write_and_read(result.delivered, f"{out_root}/delivered")
        loaded = files_of_job(files, job.job)
        if job.severity == 3:
            aborted = write_and_read(quality.group_verdicts(result.flagged).where("aborted"), f"{out_root}/aborted")
            loaded = loaded.join(aborted.select("path"), "path", "left_anti")
        loaded.select("path", archive_name("path", "modified").alias("archive_name"), "content").write.parquet(f"{out_root}/archive")
        if job.severity == 3:
            quality.raise_if_aborted(aborted)
    return delivered


def loaded_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price load: clean rows of the price files, with the feed name first."""
    return load_files(Tables(spark, tables_dir).feed_files, work_dir(spark, "price_load"))


def _flagged_prices(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Flagged price rows, after their report was written."""
    rows = price_text_rows(spark, tables_dir).withColumn("original_index", F.col("line_no") - 1)
    flagged = quality.flag_violations(rows, PRICE_KEY, ("path",), "original_index")
    quality.violation_report(flagged).write.parquet(f"{out_root}/report")
    return flagged


def reported_price_rows(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Severity 1: the report is written, every row passes."""
    flagged = _flagged_prices(spark, tables_dir, out_root or work_dir(spark, "price_report"))
    return quality.apply_severity(flagged, 1).drop("original_index")


def quarantined_price_rows(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Severity 2: the report is written, flagged rows are kept aside, the others pass."""
    out_root = out_root or work_dir(spark, "price_quarantine")
    flagged = _flagged_prices(spark, tables_dir, out_root)
    quality.flagged_rows(flagged).write.parquet(f"{out_root}/aside")
    return quality.apply_severity(flagged, 2).drop("original_index")


def checked_price_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Severity 3: after the report, clean files are delivered whole and a failure is logged for each other file."""
    out_root = out_root or work_dir(spark, "price_abort")
    flagged = _flagged_prices(spark, tables_dir, out_root)
    quality.apply_severity(flagged, 3).drop("original_index").write.parquet(f"{out_root}/delivered")
    files = files_of_job(Tables(spark, tables_dir).feed_files, LoadJob().job).select("path")
    verdicts = files.join(quality.group_verdicts(flagged), "path", "left").select(
        "path",
        F.coalesce("report_rows", F.lit(0)).cast("long").alias("report_rows"),
        F.coalesce("aborted", F.lit(False)).alias("aborted"),
    )
    verdicts = write_and_read(verdicts, f"{out_root}/verdicts")
    message = F.concat(F.lit("validation failed: "), F.col("report_rows").cast("string"), F.lit(" violations in "), "path")
    values = (F.xxhash64(F.lit(new_run_id()), "path"), F.lit(LoadJob().job), F.lit("load"), F.lit("batch"), F.lit(FAILURE), message, F.current_timestamp())
    fields = spark.createDataFrame([], RUN_LOG_SCHEMA).schema.fields
    failures = verdicts.where("aborted").select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, fields, strict=True)])
    failures.write.parquet(f"{out_root}/run_log")
    return verdicts


def typed_price_rows(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Price rows with declared types; files that fail are written to ``failed`` with line and column."""
    read = price_typed_read(spark, tables_dir)
    read.failures.write.parquet(f"{out_root or work_dir(spark, 'price_typed')}/failed")
    return read.rows


LEDGER_FORMAT = DelimitedFormat(sep="|", header_line=2)
LEDGER_TYPES = {
    "id": "bigint",
    "applied_id": "bigint",
    "fund": "string",
    "instrument_id": "bigint",
    "number": "string",
    "type": "string",
    "status": "string",
    "issuer": "string",
    "trade_date": "date",
    "settlement_date": "date",
    "gross_amount": "decimal(18,2)",
    "unit_price": "decimal(18,6)",
    "settlement_ccy": "string",
}


def load_ledger_export(spark: SparkSession, path: str) -> DataFrame:
    """Transactions of a ledger export with their line numbers; the file may be far larger than a task can read."""
    rows = read_large_files(spark, path, LEDGER_FORMAT)
    return rows.select("line_no", *[F.col(c).cast(t) for c, t in LEDGER_TYPES.items()])
