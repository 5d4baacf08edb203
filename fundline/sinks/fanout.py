"""Delivery of one table to several targets in turn, and key-based updates of a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundline.operators.windows import latest_per_key
from fundline.session import work_dir
from fundline.sinks import fs

SUCCESS, FAILURE, SKIPPED = "SUCCESS", "FAILURE", "SKIPPED"
FANOUT_SCHEMA = "sink_order int, sink string, rows bigint, status string"


@dataclass(frozen=True)
class Sink:
    """A named target: ``write(df)`` delivers the rows (and may raise)."""

    name: str
    write: Callable[[DataFrame], None]


class FanoutFailed(RuntimeError):
    def __init__(self, report: DataFrame, error: Exception):
        super().__init__(f"delivery stopped: {error}")
        self.report = report
        self.error = error


def fan_out(spark: SparkSession, rows: DataFrame, sinks: Sequence[Sink], raise_on_failure: bool = True) -> DataFrame:
    """Write ``rows`` to each sink in order; the first failure stops the later ones.

    The input is computed once, into Parquet files below the shared checkpoint folder, and
    counted while it is written. Every target so receives the same rows, also when executors
    are lost in between. The files are removed after the last sink. Returns one row per sink
    with its row count and status (FAILURE for the failed sink, SKIPPED with 0 rows after it).
    """
    staged = f"{work_dir(spark, 'fanout-rows')}/rows"
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(staged)
    n = seen.get["n"]
    same = spark.read.schema(rows.schema).parquet(staged)
    report, error = [], None
    for i, sink in enumerate(sinks):
        if error is not None:
            report.append((i, sink.name, 0, SKIPPED))
            continue
        try:
            sink.write(same)
            report.append((i, sink.name, n, SUCCESS))
        except Exception as exc:
            error = exc
            report.append((i, sink.name, 0, FAILURE))
    fs.delete_own(spark, staged)
    out = spark.createDataFrame(report, FANOUT_SCHEMA)
    if error is not None and raise_on_failure:
        raise FanoutFailed(out, error)
    return out


def keyed_update(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    set_columns: dict[str, str],
    order_col: str,
) -> DataFrame:
    """Apply a change feed by key: the last change (highest ``order_col``) wins.

    ``set_columns`` maps target column -> change column. A value may become null (a
    match marker decides, not ``coalesce``). Change keys absent from the target add
    no row; target rows without changes are unchanged. Returns the new table.
    """
    last = latest_per_key(changes.filter(F.col(key).isNotNull()), [key], [F.col(order_col).desc()])
    incoming = last.select(
        F.col(key),
        F.lit(True).alias("_matched"),
        *[F.col(src).alias(f"_new_{dst}") for dst, src in set_columns.items()],
    )
    joined = target.join(incoming, key, "left")
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in set_columns else F.col(c)
            for c in target.columns
        ]
    )
