"""Run audit: the current state of every job run from append-only status events.

A run writes a ``PROCESSING`` event when it starts and usually one final ``SUCCESS``
or ``FAILURE`` event. The state of a run is its latest event; at equal times the
higher status wins (FAILURE > SUCCESS > PROCESSING), then the greater message (null
lowest). The aggregation is per ``run_id`` and combines map-side, so it works the
same on a table and on a stream of late, out-of-order events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundline.operators.windows import latest_per_key

# Status precedence at equal event times (higher wins); unknown statuses rank lowest.
STATUS_RANK = {"PROCESSING": 1, "SUCCESS": 2, "FAILURE": 3}
STATE_COLUMNS = (
    "run_id",
    "process_id",
    "logger",
    "trigger_type",
    "status",
    "message",
    "started_at",
    "updated_at",
    "events",
)


def status_rank(status: Column) -> Column:
    expr = F.lit(0)
    for name, rank in STATUS_RANK.items():
        expr = F.when(status == name, F.lit(rank)).otherwise(expr)
    return expr


def run_state_aggregates() -> list[Column]:
    """Aggregates of one run's events (usable in batch and streaming aggregations)."""
    latest = F.struct(
        F.col("update_timestamp").alias("ts"),
        status_rank(F.col("return_status")).alias("rank"),
        F.col("return_message").isNotNull().alias("has_msg"),
        F.col("return_message").alias("msg"),
        F.col("return_status").alias("status"),
        F.col("process_id").alias("process_id"),
        F.col("logger").alias("logger"),
        F.col("trigger_type").alias("trigger_type"),
    )
    return [
        F.max(latest).alias("_last"),
        F.min("update_timestamp").alias("started_at"),
        F.max("update_timestamp").alias("updated_at"),
        F.count(F.lit(1)).alias("events"),
    ]


def finish_state(agg: DataFrame) -> DataFrame:
    return agg.select(
        "run_id",
        F.col("_last.process_id").alias("process_id"),
        F.col("_last.logger").alias("logger"),
        F.col("_last.trigger_type").alias("trigger_type"),
        F.col("_last.status").alias("status"),
        F.col("_last.msg").alias("message"),
        F.col("started_at").cast("timestamp_ntz").alias("started_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
        F.col("events").cast("long").alias("events"),
    )


def merge_run_states(parts: DataFrame) -> DataFrame:
    """One row per run from aggregates of parts of its events, however they were parted."""
    return parts.groupBy("run_id").agg(
        F.max("_last").alias("_last"), F.min("started_at").alias("started_at"), F.max("updated_at").alias("updated_at"), F.sum("events").alias("events")
    )


def run_states(events: DataFrame) -> DataFrame:
    """One row per run_id with its current status, message and event span."""
    return finish_state(events.groupBy("run_id").agg(*run_state_aggregates()))


def latest_run_per_job(states: DataFrame) -> DataFrame:
    """Newest run of every (process_id, logger); ties go to the higher run_id."""
    latest = latest_per_key(
        states, ["process_id", "logger"], [F.col("started_at").desc(), F.col("run_id").desc()]
    )
    return latest.select("process_id", "logger", "run_id", "status", "started_at", "updated_at")


RUN_LOG_SCHEMA = (
    "run_id bigint, process_id string, logger string, trigger_type string, "
    "return_status string, return_message string, update_timestamp timestamp_ntz"
)
