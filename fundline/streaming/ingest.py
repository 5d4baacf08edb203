"""The load job and file routing on Structured Streaming.

Sources are files as they arrive: either a landing folder (one row per file, read
whole) or a table of files that grows by appended Parquet parts. Each micro-batch
runs the batch operators of the load job; every output of a batch is written to its
own ``batch=<id>`` folder with overwrite, so a batch replayed after a restart replaces
its own output instead of adding to it (``foreachBatch`` is at-least-once). The
checkpoint records which files were consumed, so a restart neither loses nor repeats
a file.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundline.functions.columns import app_from_path, job_from_path, path_segment
from fundline.operators import quality
from fundline.plans.feeds import LoadJob, run_load
from fundline.sinks import fs
from fundline.sinks.runlog import FAILURE, PROCESSING, SUCCESS
from fundline.sources.delimited import split_lines

ARCHIVE_ROOT = "archive"


def landing_file_stream(spark: SparkSession, landing_root: str, name_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under a folder tree: ``path, modified, content`` (one row per file).

    Paths begin with the landing folder's own name (``landing/pricing/prod/x.csv``).
    ``name_glob`` keeps a stream to the files of its feed. Spark passes over files of zero bytes.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    above = fs.parent(spark, landing_root)
    return reader.load(landing_root).select(
        F.substr("path", F.lit(len(above) + 2)).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.col("content").cast("string").alias("content"),
    )


def table_file_stream(
    spark: SparkSession,
    folder: str,
    table: str = "feed_files",
    max_files_per_trigger: int | None = None,
    schema=None,
    glob: str | None = None,
) -> DataFrame:
    """Rows of a file table as they are appended: ``<table>*.parquet`` in ``folder``, each a file or a folder of part files."""
    if schema is None:
        schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{glob or f'{table}*.parquet'}")


def archive_path(path_col: str = "path", root: str = ARCHIVE_ROOT):
    """``root`` + the path after its first segment (landing/a/b.csv -> archive/a/b.csv)."""
    return F.concat(F.lit(root), F.regexp_extract(F.col(path_col), r"^[^/]*(/.*)$", 1))


@dataclass(frozen=True)
class IngestOutputs:
    """Folders a feed-ingest stream writes, one ``batch=<id>`` folder per micro-batch."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def report(self) -> str:
        return f"{self.root}/report"

    @property
    def archived(self) -> str:
        return f"{self.root}/archived"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def file_events(files: DataFrame, batch_id: int, status: str, message: str | None = None) -> DataFrame:
    """A run status event for each file; a file loaded again in a repeated batch keeps its run id."""
    return files.select(
        F.xxhash64("path", "modified", F.lit(batch_id)).alias("run_id"),
        F.col("path").alias("process_id"),
        F.lit("load").alias("logger"),
        F.lit("file_arrival").alias("trigger_type"),
        F.lit(status).alias("return_status"),
        F.lit(message).cast("string").alias("return_message"),
        F.current_timestamp().cast("timestamp_ntz").alias("update_timestamp"),
    )


def ingest_batch(batch: DataFrame, batch_id: int, out: IngestOutputs, job: LoadJob = LoadJob()) -> None:
    """Load one micro-batch of files: report, clean rows, archive records, run status.

    Every file is a run of its own, logged as PROCESSING and then as SUCCESS or FAILURE. The
    log is only added to, so it also shows attempts that failed. At severity 3 a file with a violation is a
    failed run: it is neither delivered nor archived, and the stream goes on.
    """
    files = batch.select("path", "modified", "content").persist()
    mine = files.filter(job_from_path("path") == job.job)
    stamp = f"batch={batch_id}"

    def log(status: str, message: str | None = None, of: DataFrame = mine) -> None:
        file_events(of, batch_id, status, message).write.mode("append").parquet(f"{out.run_log}/{stamp}")

    try:
        log(PROCESSING)
        result = run_load(files, job)
        result.report.write.mode("overwrite").parquet(f"{out.report}/{stamp}")
        result.delivered.write.mode("overwrite").parquet(f"{out.clean}/{stamp}")
        loaded = mine
        if job.severity == 3:
            aborted = quality.group_verdicts(result.flagged).where("aborted").select("path")
            loaded = mine.join(aborted, "path", "left_anti")
            log(FAILURE, "validation failed", mine.join(aborted, "path", "left_semi"))
        loaded.select("path", archive_path().alias("archive_path"), "modified").write.mode("overwrite").parquet(
            f"{out.archived}/{stamp}"
        )
        log(SUCCESS, None, loaded)
    except Exception as error:
        log(FAILURE, str(error))
        raise
    finally:
        files.unpersist()


def move_loaded(spark: SparkSession, out: IngestOutputs, batch_id: int, landing_root: str, archive_root: str) -> None:
    """Move the files of a committed batch to the archive, keeping their paths below the landing folder.

    Files that are gone were moved by an earlier attempt, so this can be repeated.
    """
    folder = f"{out.archived}/batch={batch_id}"
    if not fs.exists(spark, folder):
        return

    def move(row) -> None:
        below = row["path"].split("/", 1)[1]
        if fs.exists(spark, f"{landing_root}/{below}"):
            fs.rename(spark, f"{landing_root}/{below}", f"{archive_root}/{below}")

    with ThreadPoolExecutor(16) as pool:  # metadata calls only
        list(pool.map(move, spark.read.parquet(folder).select("path").toLocalIterator()))


def load_landing_folder(
    spark: SparkSession,
    landing_root: str,
    archive_root: str,
    out: IngestOutputs,
    job: LoadJob = LoadJob(),
    max_files_per_trigger: int | None = None,
) -> None:
    """Load the job's files that have arrived in a folder, and archive each after its batch has committed.

    A batch begins when the one before has committed, so it first moves that one's files; the last
    batch's files are moved at the end. A batch cut short still finds its files when it is repeated.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        move_loaded(spark, out, batch_id - 1, landing_root, archive_root)
        ingest_batch(batch, batch_id, out, job)

    source = landing_file_stream(spark, landing_root, f"{job.job}_*", max_files_per_trigger)
    writer = source.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(load)
    writer.trigger(availableNow=True).start().awaitTermination()
    committed = [int(n) for n in fs.list_names(spark, f"{out.checkpoint}/commits") if n.isdigit()]
    if committed:
        move_loaded(spark, out, max(committed), landing_root, archive_root)


def start_feed_ingest(source: DataFrame, out: IngestOutputs, job: LoadJob = LoadJob(), available_now: bool = True) -> StreamingQuery:
    """Start the load job on a file stream; ``availableNow`` drains what has arrived."""
    writer = source.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(
        lambda df, bid: ingest_batch(df, bid, out, job)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# jobs whose files share a layout; files of all other jobs are routed without a record count
LAYOUTS = {
    "header_line": ("eod_prices", "desk_codes"),
    "header_on_line_3": ("fx_rates",),
    "no_header": ("trade_blotter",),
    "json_records": ("holdings_api",),
    "other": (),
}
ROUTE_SCHEMA = "path string, app string, env string, records bigint, job string"


def route_records(source: DataFrame, layout: str) -> DataFrame:
    """App, env, job and data-record count of each arriving file of one layout."""
    job = job_from_path("path")
    lines = F.size(split_lines("content"))
    records = {
        "header_line": F.greatest(lines - 1, F.lit(0)),
        "header_on_line_3": F.greatest(lines - 3, F.lit(0)),
        "no_header": lines,
        "json_records": F.json_array_length(F.get_json_object("content", "$.data")),
        "other": F.lit(None),
    }[layout]
    known = [name for names in LAYOUTS.values() for name in names]
    mine = job.isin(*LAYOUTS[layout]) if LAYOUTS[layout] else F.coalesce(~job.isin(*known), F.lit(True))
    return source.where(mine).select(
        "path", app_from_path("path").alias("app"), path_segment("path", 3).alias("env"), records.cast("long").alias("records"), job.alias("job")
    )


def start_routing(source: DataFrame, layout: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Write the routed file records of one layout below ``root``, partitioned by job (each file once)."""
    writer = (
        route_records(source, layout)
        .writeStream.format("parquet")
        .option("path", f"{root}/{layout}")
        .option("checkpointLocation", f"{root}/_checkpoints/{layout}")
        .partitionBy("job")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
