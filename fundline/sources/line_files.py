"""Delimited files too large for one task: read in splits, with every line's number in its file.

A split knows at which byte it starts, but not how many lines come before it. So the lines are stored once with their split and
place, the lines of each split are counted, and the sums over earlier splits give the numbers. Only the small
table of splits is ordered; the lines are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundline.operators.sizing import broadcast_if_small
from fundline.session import work_dir
from fundline.sources.delimited import DelimitedFormat, agreed_header, parse_lines


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line`` of one text file or a folder of them; ``line_no`` counts from 0 in each file.

    Stored lines fix the splits: a second scan could divide the files otherwise when the cluster has changed its size.
    """
    source = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        source["file_path"].alias("path"), source["file_block_start"].alias("start"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")
    )
    folder = f"{work_dir(spark, 'numbered_lines')}/lines"
    lines.write.parquet(folder)
    stored = spark.read.schema(lines.schema).parquet(folder)
    splits = stored.groupBy("path", "start").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")
    offsets = broadcast_if_small(splits.select("path", "start", shift.alias("shift")))
    return stored.join(offsets, ["path", "start"]).select("path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_large_files(spark: SparkSession, path: str, fmt: DelimitedFormat, columns: Sequence[str] | None = None) -> DataFrame:
    """``path, line_no`` and text fields of every data line, named by the header unless ``columns`` are given."""
    lines = numbered_lines(spark, path)
    if columns is None:
        columns = agreed_header(lines.where(F.col("line_no") == fmt.header_line).select(F.col("line").alias("h")), fmt)
    return parse_lines(lines, fmt, columns)
