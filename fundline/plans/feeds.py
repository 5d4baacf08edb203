"""Feed load and extract jobs on files held one per row (``path, modified, content``).

The load job for a price feed: parse the staged files, add the feed name, validate the
key per file, quarantine flagged rows and deliver the clean rows; the extract job:
read a source, join and rename, add constants and stage a delimited file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.operators import quality
from fundline.operators.shape import ConstantColumn, add_constant_columns
from fundline.sources.delimited import DelimitedFormat, files_of_job, read_delimited

PRICE_JOB = "eod_prices"
PRICE_FORMAT = DelimitedFormat(sep=",", header_line=0)
PRICE_COLUMNS = ("inst_code", "price_date", "close_price", "currency", "source", "volume")


@dataclass(frozen=True)
class LoadJob:
    """A feed load: which files, how they are laid out, the rules and the severity."""

    job: str = PRICE_JOB
    fmt: DelimitedFormat = PRICE_FORMAT
    columns: tuple[str, ...] | None = PRICE_COLUMNS
    rules: tuple = field(default_factory=lambda: (quality.PrimaryKey(("inst_code",)),))
    severity: int = 2
    feed_name_column: str = "feed_name"


@dataclass(frozen=True)
class LoadResult:
    """The flagged rows and what derives from them."""

    flagged: DataFrame
    report: DataFrame
    delivered: DataFrame


def parse_feed_rows(files: DataFrame, job: LoadJob) -> DataFrame:
    """Rows of the job's files with ``original_index = line_no - 1 - header_line``."""
    rows = read_delimited(files_of_job(files, job.job), job.fmt, job.columns)
    header = -1 if job.fmt.header_line is None else job.fmt.header_line
    return rows.withColumn("original_index", F.col("line_no") - F.lit(header + 1))


def run_load(files: DataFrame, job: LoadJob = LoadJob()) -> LoadResult:
    """Parse, add the feed name first, validate per file and apply the severity gate."""
    rows = parse_feed_rows(files, job)
    named = add_constant_columns(rows, [ConstantColumn(job.feed_name_column, job.job, "String", 0)])
    flagged = quality.flag_violations(named, list(job.rules), ("path",), "original_index")
    report = quality.violation_report(flagged)
    delivered = quality.apply_severity(flagged, job.severity).drop("original_index")
    return LoadResult(flagged, report, delivered)


def quality_summary(files: DataFrame, job: LoadJob = LoadJob()) -> DataFrame:
    """Per file of the job: data, duplicate, null, clean and report row counts."""
    from fundline.sources.delimited import data_line_count

    flagged = quality.flag_violations(parse_feed_rows(files, job), list(job.rules), ("path",), "original_index")
    v = F.col(quality.VIOLATIONS)
    per_file = flagged.groupBy("path").agg(
        F.count(F.when(F.exists(v, lambda x: x["rule"] == quality.RULE_DUPLICATE), 1)).alias("duplicate_rows"),
        F.count(F.when(F.exists(v, lambda x: x["rule"] == quality.RULE_NULL), 1)).alias("null_rows"),
        F.count(F.when(F.size(v) == 0, 1)).alias("clean_rows"),
        F.sum(F.size(v)).alias("report_rows"),
    )
    data_rows = files_of_job(files, job.job).select("path", data_line_count(job.fmt).alias("data_rows"))
    return data_rows.join(per_file, "path", "left").select(
        "path",
        "data_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("duplicate_rows", "null_rows", "clean_rows", "report_rows")],
    )
