"""Run status logging: jobs append PROCESSING, then SUCCESS or FAILURE events.

Events go to an append-only Parquet folder in the run-log layout; the current state
of a run is derived from its events (see ``fundline.operators.audit``), so a log
write never updates a row in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fundline.operators.audit import RUN_LOG_SCHEMA

PROCESSING, SUCCESS, FAILURE = "PROCESSING", "SUCCESS", "FAILURE"


def new_run_id() -> int:
    return uuid.uuid4().int & ((1 << 62) - 1)


def log_status(
    spark: SparkSession,
    log_root: str,
    run_id: int,
    process_id: str,
    logger: str,
    trigger_type: str,
    status: str,
    message: str | None = None,
    ts: dt.datetime | None = None,
) -> None:
    """Append one status event (one row of run metadata)."""
    when = ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = [(run_id, process_id, logger, trigger_type, status, message, when)]
    spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_root)


@contextmanager
def logged_run(spark: SparkSession, log_root: str | None, process_id: str, logger: str, trigger_type: str = "batch"):
    """Log PROCESSING on entry and SUCCESS or FAILURE (with the error text) on exit."""
    if log_root is None:
        yield None
        return
    run_id = new_run_id()
    log_status(spark, log_root, run_id, process_id, logger, trigger_type, PROCESSING)
    try:
        yield run_id
    except Exception as exc:
        log_status(spark, log_root, run_id, process_id, logger, trigger_type, FAILURE, str(exc))
        raise
    log_status(spark, log_root, run_id, process_id, logger, trigger_type, SUCCESS)
