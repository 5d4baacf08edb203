"""Connected components of an edge table, by label spreading with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` (its smallest id) of every id in ``edges`` (``a, b``).

    Each turn gives an id the least label among itself and its neighbours, then that label's
    own label, so chains halve. Labels are written to shared storage after each turn; only
    the number of changes reaches the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("l")).select(F.col("a").alias("id"), "l"), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("l").alias("m"))
        new = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("l").alias("was"), F.least("l", "m").alias("l"))
        jump = labels.select(F.col("id").alias("at"), F.col("l").alias("to"))
        new = new.join(jump, F.col("l") == F.col("at"), "left").select("id", "was", F.least("l", F.coalesce("to", "l")).alias("l"))
        new = stored(new, "labels")
        labels = new.select("id", "l")
        if new.where("l <> was").isEmpty():
            return labels.withColumnRenamed("l", "component")
