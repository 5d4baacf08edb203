"""One row per key, kept current by many small batches.

Each batch stores its own rows apart, under its number; a batch that is repeated after a restart
finds them and stores nothing twice. Compaction merges what is stored into one set. A reader takes the newest
complete set and the batches after it, so it sees the same rows before, during and after a
compaction, and reading costs no more after many batches than after few.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundline.sinks import fs

COMPLETE = "_SUCCESS"  # Spark writes this file when all of a folder's parts are in place


@dataclass(frozen=True)
class KeyedStore:
    """Stored rows below ``root``; ``merge`` leaves one row per key, whatever the order and grouping."""

    root: str
    merge: Callable[[DataFrame], DataFrame]

    def _numbers(self, spark: SparkSession, kind: str) -> list[int]:
        return sorted(int(n) for n in fs.list_names(spark, f"{self.root}/{kind}") if n.isdigit())

    def _is_complete(self, spark: SparkSession, kind: str, number: int) -> bool:
        return fs.exists(spark, f"{self.root}/{kind}/{number}/{COMPLETE}")

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch, unless it is there already. Batches arrive in the order of their numbers."""
        folder = f"{self.root}/batches/{batch_id}"
        if not fs.exists(rows.sparkSession, f"{folder}/{COMPLETE}"):
            self.merge(rows).write.mode("overwrite").parquet(folder)

    def put_backlog(self, rows: DataFrame, batch: str) -> None:
        """Store many batches in one job, each apart from the others; column ``batch`` numbers them.

        A batch appears under its number only when it is whole. After a failure the same call stores what is missing.
        """
        spark = rows.sparkSession
        arrived = f"{self.root}/arrived/{uuid.uuid4().hex}"
        rows.hint("rebalance", batch).write.partitionBy(batch).parquet(arrived)

        def settle(name: str) -> None:
            number = name.removeprefix(f"{batch}=")
            if not number.isdigit() or self._is_complete(spark, "batches", int(number)):
                return
            if fs.exists(spark, f"{self.root}/batches/{number}"):  # a broken-off write of the same batch
                self.put(spark.read.parquet(f"{arrived}/{name}"), int(number))
            else:
                fs.touch(spark, f"{arrived}/{name}/{COMPLETE}")
                fs.rename(spark, f"{arrived}/{name}", f"{self.root}/batches/{number}")

        with ThreadPoolExecutor(16) as pool:
            list(pool.map(settle, fs.list_names(spark, arrived)))

    def _parts(self, spark: SparkSession) -> tuple[list[str], int]:
        """Folders that hold everything stored, and the number of the last batch in them."""
        newest = next((m for m in reversed(self._numbers(spark, "merged")) if self._is_complete(spark, "merged", m)), None)
        merged = [] if newest is None else [newest]
        later = [b for b in self._numbers(spark, "batches") if (newest is None or b > newest) and self._is_complete(spark, "batches", b)]
        return [f"{self.root}/merged/{m}" for m in merged] + [f"{self.root}/batches/{b}" for b in later], (later or merged or [-1])[-1]

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """One row per key; no rows before the first batch."""
        parts, _ = self._parts(spark)
        return self.merge(spark.read.schema(schema).parquet(*parts)) if parts else spark.createDataFrame([], schema)

    def compact(self, spark: SparkSession, schema: str) -> None:
        """Merge everything stored into one set, named after its last batch. Doing it again changes nothing."""
        parts, last = self._parts(spark)
        if len(parts) > 1:
            self.merge(spark.read.schema(schema).parquet(*parts)).write.mode("overwrite").parquet(f"{self.root}/merged/{last}")
