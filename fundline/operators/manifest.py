"""File manifests: (path, modified) listings matched, ranked and aged per feed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.functions.columns import job_from_path
from fundline.operators.ordering import ordered_scan
from fundline.operators.windows import latest_per_key

# Wildcards of a file-name pattern; each stands for one or more characters other than '/'.
NAME_WILDCARDS = ("[datetime]", "[env]")


def manifest(files: DataFrame) -> DataFrame:
    """``path, modified`` of a file listing (a table of files or ``binaryFile`` rows)."""
    return files.select("path", "modified")


def pattern_regex(pattern: str) -> str:
    """Java regex for a name pattern: wildcards become ``[^/]+``, the rest is literal."""
    wild = "|".join(re.escape(w) for w in NAME_WILDCARDS)
    parts = re.split(f"({wild})", pattern)
    out = []
    for part in parts:
        if part in NAME_WILDCARDS:
            out.append("[^/]+")
        elif part:
            out.append("\\Q" + part.replace("\\E", "\\E\\\\E\\Q") + "\\E")
    return "^" + "".join(out) + "$"


def match_files(listing: DataFrame, prefix: str, pattern: str | None = None, keyword: str | None = None) -> DataFrame:
    """Files under ``prefix`` whose path fits ``pattern`` and/or contains ``keyword``."""
    cond = F.col("path").startswith(prefix)
    if pattern is not None:
        cond = cond & F.col("path").rlike(pattern_regex(pattern))
    if keyword is not None:
        cond = cond & F.col("path").contains(keyword)
    return listing.filter(cond)


def with_job(listing: DataFrame) -> DataFrame:
    return listing.withColumn("job", job_from_path("path"))


def latest_per_job(listing: DataFrame) -> DataFrame:
    """Newest file of each feed job; ties go to the greater path."""
    return latest_per_key(with_job(listing), ["job"], [F.col("modified").desc(), F.col("path").desc()]).select(
        "job", "path", "modified"
    )


def beyond_newest(listing: DataFrame, keep: int = 180) -> DataFrame:
    """Files ranked after the newest ``keep`` of their job, with their 1-based rank.

    Nothing is deleted; the result is the list a clean-up would act on. Ranks come from
    an ordered scan, so a job with most of the files is not ranked in one task.
    """
    ranked = ordered_scan(
        with_job(listing), [F.col("modified").desc(), F.col("path").desc()], ["job"], "_ord"
    )
    return ranked.withColumn("rank", F.col("_ord") + 1).filter(F.col("rank") > keep).select(
        "job", "path", "modified", "rank"
    )
