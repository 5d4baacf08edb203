"""Streaming jobs over a folder of tables: each takes ``(spark, tables_dir)``.

The ``feed_files`` and ``run_log`` tables are read as streams of appended rows; each
job drains what has arrived (``availableNow``) into a fresh run folder under the
shared checkpoint folder and returns the final result read back from its sink.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.functions.columns import job_from_path
from fundline.session import work_dir
from fundline.sources.delimited import split_lines
from fundline.sources.tables import Tables
from fundline.streaming import ingest, latest_prices, run_status


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streamed_price_load(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Price load job run on the file stream; the clean rows of every batch."""
    out = ingest.IngestOutputs(work_dir(spark, "stream_ingest"))
    source = ingest.table_file_stream(spark, tables_dir, "feed_files", max_files_per_trigger)
    _drain(ingest.start_feed_ingest(source, out))
    return spark.read.parquet(out.clean).drop("batch")


def streamed_archive_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive path of every file the stream loaded."""
    out = ingest.IngestOutputs(work_dir(spark, "stream_archive"))
    source = ingest.table_file_stream(spark, tables_dir, "feed_files")
    job = ingest.LoadJob()
    query = source.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(
        lambda df, bid: _archive_batch(df, bid, out, job)
    ).trigger(availableNow=True).start()
    _drain(query)
    return spark.read.parquet(out.archived).drop("batch").select("path", "archive_path", "modified")


def _archive_batch(batch: DataFrame, batch_id: int, out, job) -> None:
    """Load price files by their job and all other files as text lines, then record the moves."""
    ingest.ingest_batch(batch, batch_id, out, job)
    others = batch.where(F.coalesce(job_from_path("path") != job.job, F.lit(True)))
    lines = others.select("path", F.posexplode(split_lines("content")).alias("line_no", "line"))
    lines.write.mode("overwrite").parquet(f"{out.root}/lines/batch={batch_id}")
    batch.select("path", ingest.archive_path().alias("archive_path"), "modified").write.mode("overwrite").parquet(
        f"{out.archived}/batch={batch_id}"
    )


def streamed_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arriving file: app, environment, job and data-record count; one stream for each file layout."""
    root = work_dir(spark, "stream_route")
    running = [ingest.start_routing(ingest.table_file_stream(spark, tables_dir, "feed_files"), layout, root) for layout in ingest.LAYOUTS]
    for query in running:
        _drain(query)
    routes = [spark.read.schema(ingest.ROUTE_SCHEMA).parquet(f"{root}/{layout}") for layout in ingest.LAYOUTS]
    return reduce(DataFrame.union, routes).select("path", "app", "env", "job", "records")


def streamed_run_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run states kept current from the stream of status events."""
    root = work_dir(spark, "stream_runs")
    events = ingest.table_file_stream(spark, tables_dir, "run_log")
    _drain(run_status.start_run_status(events, root))
    return run_status.current_run_states(spark, root)


def compacted_run_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run states of a log that arrived day by day, after the stored days were merged into one set."""
    root = work_dir(spark, "run_states")
    events = Tables(spark, tables_dir).run_log
    run_status.store_days(events, root)
    run_status.compact_run_states(spark, root)
    return run_status.current_run_states(spark, root)


def streamed_price_load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streamed_price_load(spark, tables_dir).select(
        "feed_name", "path", "line_no", "inst_code", "price_date", "close_price", "currency", "source", "volume"
    ).withColumn("line_no", F.col("line_no").cast("long"))


def streamed_latest_prices(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest price of every instrument after all price files have arrived."""
    root = work_dir(spark, "stream_prices")
    _drain(latest_prices.start_latest_prices(ingest.table_file_stream(spark, tables_dir, "feed_files", max_files_per_trigger), root))
    return latest_prices.latest_prices(spark, root)
