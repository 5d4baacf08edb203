"""The newest fact of a key up to a day, without joining dates to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_up_to(wanted: DataFrame, facts: DataFrame, key: str, day: str, value: str, same_day: bool = True) -> DataFrame:
    """One row ``key, day, value`` for each key and day of ``wanted`` that has a fact by then.

    ``facts`` has the same three columns. Wanted days and facts are put in one order and the newest fact is
    carried forward, so the work grows with their number and not with their pairs. Each key and day is asked once, however many
    rows of ``wanted`` share it. Without ``same_day`` only facts of earlier days count. Null keys and days find nothing.
    """
    asked = wanted.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    turn = 1 if same_day else -1  # facts have turn 0
    both = facts.select(key, day, value, F.lit(0).alias("_turn")).unionByName(asked.withColumn("_turn", F.lit(turn)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(day, "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    return carried.where((F.col("_turn") != 0) & F.col(value).isNotNull()).drop("_turn")
