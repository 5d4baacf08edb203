"""The training-data operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundline.llm.block_labeller import main_text
from fundline.llm.common import read_table
from fundline.llm.hidden_markov import score_texts
from fundline.llm.jaccard_join import similar_documents
from fundline.llm.lookup_clusters import cluster_vectors, integer_vectors
from fundline.llm.manifest_tree import document_manifest
from fundline.llm.maxscore import quantised, top_k
from fundline.llm.mixing import mix_sources
from fundline.llm.packing import pack_documents
from fundline.llm.records import token_record_digests, write_token_records
from fundline.llm.super_minhash import near_copies
from fundline.llm.tokens import read_definition
from fundline.llm.toxicity import toxicity

WORD_VOCABULARY = "word_bpe_49k.json"


def word_vocabulary(folder: str | None = None) -> str:
    """The word-level vocabulary's definition, from ``folder`` or $TOKENIZER_DIR."""
    return read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as framed token records and report each one as read back."""
    index = write_token_records(read_table(spark, tables_dir, "documents"), word_vocabulary(), end=2)
    return token_record_digests(index).withColumnRenamed("key", "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at 5 : 2 : 1 and 150% of the corpus takes."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, tables_dir, "documents"), word_vocabulary(), window=2048, end=1)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, in steps of 1/256."""
    vectors = quantised(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding", 256)
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document among all that share three quarters of their 5-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), k=5)


def held_out(folds: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(3))
    scores = toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    texts = main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"), held_out(5))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document among all that share four fifths of their 4-word shingles, and which one to keep."""
    return near_copies(read_table(spark, tables_dir, "documents"), k=4)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16 clusters of all usable vectors of 64 components, in steps of 1/64, after three rounds."""
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding", 64, width=64)
    return cluster_vectors(vectors, clusters=16, rounds=3, seed="1")


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle digests and proofs of all documents, by language; a seventh is checked with a wrong length."""
    seventh = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return document_manifest(read_table(spark, tables_dir, "documents"), changed=seventh)
