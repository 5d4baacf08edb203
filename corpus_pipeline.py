"""Corpus pipeline: from raw documents to packed token sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; every result is
written as Parquet and read back as the next stage's documents. All but the last keep the
columns of ``documents``.

1. toxicity: toxic documents go; labels of the folder teach the scorer.
2. near_duplicates: of each group of near copies one document stays.
3. source_mix: sources are brought to their target weights; a document may occur twice.
4. packing: what is left becomes sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.llm.common import read_table, stored
from fundline.llm.jaccard_join import similar_documents
from fundline.llm.jobs import word_vocabulary
from fundline.llm.mixing import draw_mix
from fundline.llm.packing import pack_documents
from fundline.llm.toxicity import clean_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    return clean_rows(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group; documents without words stay.

    Rows are numbered for the purpose, so those with null or repeated ids are told apart.
    """
    row = "_" * max(len(c) + 1 for c in docs.columns)  # longer than any name
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents(rows, key=row)
    return rows.join(groups.where(F.col(row) != F.col("component_id")).select(row), row, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; documents that it leaves out go."""
    return draw_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 2048 tokens."""
    return pack_documents(docs, word_vocabulary(), window=2048, end=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
