"""Join-side sizing: broadcast a derived table only after its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.session import cut_lineage

# A derived key table (one row per fund, per snapshot slot, per block ...) is
# broadcast only up to this many bytes; beyond it the join stays a shuffle join.
DEFAULT_BROADCAST_BYTES = 64 << 20


def table_bytes(df: DataFrame) -> int:
    """Measured size of a table's values, written out as JSON text."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Store a small derived table and mark it for broadcast when it is small.

    The table is written once to the shared checkpoint folder, so the size check and the join
    read the same rows, and nothing stays cached that later changes of the input could
    contradict. Above ``max_bytes`` it is returned unmarked and the planner picks the join.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if table_bytes(stored) <= max_bytes else stored
