"""Run states kept current from status events in any order.

Every batch of events stores what it says about the runs it touches; a reader merges the parts of each run. Compaction
keeps the number of parts small, so reading doesn't get slower with every batch, and the stream itself holds no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundline.operators import audit
from fundline.streaming.keyed_store import KeyedStore

RUN_PARTS = (
    "run_id bigint, _last struct<ts: timestamp_ntz, rank: int, has_msg: boolean, msg: string, status: string, process_id: string, logger: string, "
    "trigger_type: string>, started_at timestamp_ntz, updated_at timestamp_ntz, events bigint"
)
COMPACT_EVERY = 20  # batches


def run_store(root: str) -> KeyedStore:
    return KeyedStore(f"{root}/runs", audit.merge_run_states)


def parts_of_runs(events: DataFrame, *batch: str) -> DataFrame:
    """What events say about each run, apart for each value of the ``batch`` columns."""
    timed = events.withColumn("update_timestamp", F.col("update_timestamp").cast("timestamp_ntz"))
    return timed.groupBy(*batch, "run_id").agg(*audit.run_state_aggregates())


def start_run_status(events: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the run states below ``root`` current from a stream of status events."""
    store = run_store(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.put(parts_of_runs(batch), batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            store.compact(batch.sparkSession, RUN_PARTS)

    writer = events.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def store_days(events: DataFrame, root: str) -> None:
    """Store events that arrived day by day, one batch for each calendar day. Days already stored stay as they are."""
    day = F.date_diff(F.col("update_timestamp").cast("date"), F.lit("0001-01-01").cast("date"))
    run_store(root).put_backlog(parts_of_runs(events.withColumn("day", day), "day"), "day")


def compact_run_states(spark: SparkSession, root: str) -> None:
    """Merge everything stored into one row per run."""
    run_store(root).compact(spark, RUN_PARTS)


def current_run_states(spark: SparkSession, root: str) -> DataFrame:
    """The state of every run, from all batches stored so far."""
    return audit.finish_state(run_store(root).read(spark, RUN_PARTS))
