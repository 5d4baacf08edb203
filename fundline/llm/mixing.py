"""Mix sources to target weights by hash thresholds, without sorting the corpus.

Each document has a fixed 64-bit hash. A source's budget is met by the documents whose
hash lies below a threshold, found from histograms: sum the sizes by source and the hash's
first 16 bits, take the bucket in which the running sum crosses the budget, and split only
that bucket by the next 16 bits, down to single hashes. Thresholds of a smaller budget lie
below those of a larger one, so a mix that grows keeps what it had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundline.llm.common import stored
from fundline.operators.sizing import broadcast_if_small

BITS, LEVELS = 16, 4
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null counts as the empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of all sources: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). Sources in code point order,
    null last, weigh ``weights`` in turn and share ``share`` times all sizes. No target
    exceeds ``most`` times its source's size; the excess goes to the others by weight. That
    is the level L at which the sum of ``min(most * size, weight * L)`` meets the total:
    sources in order of ``most * size / weight`` are full up to the first that isn't.
    """
    n = len(weights)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % n + 1).cast("int"))
    s = sizes.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    upto = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    s = (
        s.withColumn("_full", F.coalesce(F.sum("_cap").over(upto), F.lit(0.0)))
        .withColumn("_left_w", F.sum("_w").over(whole) - F.coalesce(F.sum("_w").over(upto), F.lit(0.0)))
        .withColumn("_level", (F.sum("source_size").over(whole) * F.lit(float(share)) - F.col("_full")) / F.col("_left_w"))
    )
    # the first source that the level doesn't fill sets it for all that follow
    fits = F.when(F.col("_level") * F.col("_w") < F.col("_cap"), F.col("_level"))
    level = F.max(fits).over(whole)
    return s.select(
        "source", "source_size", F.least("_cap", F.coalesce(F.col("_w") * level, F.col("_cap"))).alias("target")
    )


def _digit(level: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - BITS * (level + 1)).bitwiseAND(F.lit((1 << BITS) - 1))


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """``_src, _below``: the documents with a hash below ``_below`` (text order) meet the budget.

    ``docs`` has ``_src, size, _hash``; ``budgets`` has ``_src, _budget`` with a budget under the source's size.
    """
    open_ = budgets.select("_src", "_budget", F.lit("").alias("_prefix"))
    for level in range(LEVELS):
        # one row per source: broadcast behind a size check, so that a large source isn't gathered in one task
        inside = docs.join(broadcast_if_small(open_.select("_src", "_budget", "_prefix")), "_src").where(F.substring("_key", 1, 4 * level) == F.col("_prefix"))
        histogram = inside.groupBy("_src", "_prefix", "_budget", _digit(level).alias("_digit")).agg(F.sum("size").alias("_sum"))
        upto = Window.partitionBy("_src").orderBy("_digit")
        histogram = histogram.withColumn("_upto", F.sum("_sum").over(upto)).where(F.col("_upto") > F.col("_budget"))
        first = histogram.groupBy("_src").agg(F.min_by(F.struct("_prefix", "_digit", "_sum", "_upto", "_budget"), "_digit").alias("_b"))
        open_ = first.select(
            "_src",
            (F.col("_b._budget") - (F.col("_b._upto") - F.col("_b._sum"))).alias("_budget"),
            F.concat("_b._prefix", F.lpad(F.lower(F.hex("_b._digit")), 4, "0")).alias("_prefix"),
            F.col("_b._sum").alias("_last"),
        )
    # the document on the boundary is taken if that comes nearer to the budget
    return open_.select("_src", F.col("_prefix").alias("_at"), (F.col("_budget") * 2 > F.col("_last")).alias("_with"))


def mix_sources(
    df: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often each document goes into the mix: ``key, size, source_size, target, copies, taken``.

    ``copies`` (0 to ``most``) times ``size`` is ``taken``. A source's taken words differ from
    its target by half of one document's size at most. Documents are taken by a hash of key
    and text, so reruns agree; rows that repeat both are taken together. Documents without
    words have size 0 and are taken with the others; a null source is a source. An empty
    table gives an empty result. Other columns are ignored, whatever their names.
    """
    docs, plan = _planned(df, weights, share, most, key, text, source)
    out = docs.join(plan, "_src").withColumn("copies", _copies(most))
    return out.select(F.col("_id").alias(key), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def draw_mix(
    df: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The rows of ``df`` as often as the mix takes them (see ``mix_sources``), with their own columns.

    Each row is decided where it lies, from the plan of its source; nothing is joined by key, so null and
    repeated keys are rows like others.
    """
    _, plan = _planned(df, weights, share, most, key, text, source)
    rows = _hashed(df, key, text, source, F.struct("*").alias("_row"))
    taken = rows.join(plan, "_src").withColumn("_n", _copies(most)).where("_n > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("_n")))).select("_row.*")


def _hashed(df: DataFrame, key: str, text: str, source: str, *more: Column) -> DataFrame:
    hashed = F.xxhash64(F.col(key), F.col(text))
    src = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    return df.select(*more, src.alias("_src"), hashed.alias("_hash"), F.lpad(F.lower(F.hex(hashed)), 16, "0").alias("_key"))


def _copies(most: int) -> Column:
    again = (F.col("_key") < F.col("_at")) | ((F.col("_key") == F.col("_at")) & F.col("_with"))
    return F.least(F.col("_rounds") + F.coalesce(again, F.lit(False)).cast("int"), F.lit(most)).cast("int")


def _planned(df: DataFrame, weights: Sequence[float], share: float, most: int, key: str, text: str, source: str) -> tuple[DataFrame, DataFrame]:
    """Sizes and hashes of all rows, and the plan of each source."""
    docs = _hashed(df, key, text, source, F.col(key).alias("_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    docs = stored(docs, "mixing")

    sizes = docs.groupBy("_src").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    targets = targets.withColumn("_src", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    size = F.greatest(F.col("source_size"), F.lit(1))
    targets = targets.withColumn("_rounds", F.floor(F.col("target") / size)).withColumn("_budget", F.col("target") - F.col("_rounds") * F.col("source_size"))
    targets = stored(targets, "mixing-targets")  # one row per source

    found = _thresholds(docs, targets.select("_src", "_budget"))
    return docs, broadcast_if_small(targets.join(found, "_src", "left").drop("source", "_budget"))
