"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.session import cut_lineage, ship_package, work_dir
from fundline.sources.tables import read_table

__all__ = ["cut_lineage", "partitions", "read_table", "ship_package", "slices", "stored", "text_or_empty", "work_dir"]


def text_or_empty(name: str = "text"):
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but column by column and compressed, so that later
    jobs read only the columns they use.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that Python, numpy and Arrow have freed back to the system.

    Python workers are reused from stage to stage, and would otherwise keep what their largest batch once took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def spans(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Begin and end of runs of texts that hold about ``size`` bytes each (one text at least)."""
    import numpy as np
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``size`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        for start, stop in spans(batch[column], size):
            yield batch.slice(start, stop - start)
        release_memory()
