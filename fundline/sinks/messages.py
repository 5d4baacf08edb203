"""Message-batch delivery: envelopes sent to an external service by a caller's sender.

The sender is a picklable callable ``sender(batch_id, envelope) -> status`` run on
the executors, one call per envelope; ``batch_id`` is the idempotency key, so an
envelope resent after a task retry carries the same key. Replies are recorded before
the job checks them; any status other than ``SUCCESS`` then fails the job.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.session import ship_package

SUCCESS = "SUCCESS"
REPLY_SCHEMA = "batch_id long, messages long, status string"


class DeliveryFailed(RuntimeError):
    """Raised when a message batch got a reply other than SUCCESS."""


def always_success(batch_id: int, envelope: str) -> str:
    """A sender for dry runs: accepts every envelope."""
    return SUCCESS


def send_envelopes(envelopes: DataFrame, sender: Callable[[int, str], str]) -> DataFrame:
    """One reply row per envelope: batch_id, messages, status (Arrow batches, no row UDF)."""
    ship_package(envelopes.sparkSession)

    def send(batches):
        for pdf in batches:
            status = [str(sender(int(b), e)) for b, e in zip(pdf["batch_id"], pdf["envelope"])]
            yield pd.DataFrame(
                {"batch_id": pdf["batch_id"].astype("int64"), "messages": pdf["messages"].astype("int64"), "status": status}
            )

    return envelopes.select("batch_id", "messages", "envelope").mapInPandas(send, REPLY_SCHEMA)


def deliver_envelopes(envelopes: DataFrame, sender: Callable[[int, str], str], replies_path: str) -> DataFrame:
    """Send every envelope once, record the replies, then fail on any non-success."""
    replies = send_envelopes(envelopes, sender)
    replies.write.mode("overwrite").parquet(replies_path)
    recorded = envelopes.sparkSession.read.parquet(replies_path)
    bad = recorded.filter(F.col("status") != SUCCESS).select("batch_id", "status").limit(20).collect()
    if bad:
        raise DeliveryFailed("batches not accepted: " + ", ".join(f"{r[0]}={r[1]}" for r in bad))
    return recorded
