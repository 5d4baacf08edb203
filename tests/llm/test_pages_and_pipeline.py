"""The block labeller on pages it hasn't seen, and the corpus pipeline from end to end."""

import random

import pytest

from fundline.llm.block_labeller import SAMPLE, features, label, main_text, random_page, sample_texts, train

TEXTS = [f"This is sentence {i} of a made-up page, and it says little." for i in range(60)] + ["Home", "More", "Sign up"]


def test_labels_of_unseen_pages():
    weights, rng = train(TEXTS), random.Random(99)
    pages = [p for p in (random_page(TEXTS, rng) for _ in range(200)) if p[0]]
    found = label([features(blocks) for blocks, _ in pages], weights)
    right = [(odds > 0) == role for f, (_, roles) in zip(found, pages, strict=True) for odds, role in zip(f, roles, strict=True)]
    assert sum(right) >= 0.97 * len(right)


def test_main_text_of_odd_pages(spark):
    body = "<nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>Title</h1><p>Some text\n here.</p></article><footer>Legal</footer>"
    rows = [(1, "u", f"<html><body>{body}</body></html>", "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", f"<html><body>{body}</body></html>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = {r.page_id: r.text for r in main_text(pages).collect()}
    assert out == {1: "Title\n\nSome text here.", 2: "", 3: "", None: "Title\n\nSome text here."}


def test_sample_takes_whole_and_different_pages(spark):
    long = "<p>" + "word " * 6000
    rows = [(f"{long}<p>end {i}",) for i in range(5)] + [("<p>copy",)] * (2 * SAMPLE)
    texts = sample_texts(spark.createDataFrame(rows, "html string"))
    assert {t for t in texts if len(t) < 9} == {"copy", *(f"end {i}" for i in range(5))}


def test_pipeline_stages_keep_the_columns(spark, sf001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, sf001)
        after = docs.count()
        assert docs.columns == columns and 0 < after < before, name
        before = after


def test_pipeline_stages_tell_rows_without_own_ids_apart(spark, tmp_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(21)
    words = [f"{a}{b}{c}a" for a in "bcdfg" for b in "aeiou" for c in "lmnrt"]
    rows = [(i, " ".join(rng.choices(words, k=30)) + " idiot moron" * (i % 4 == 0), "s", 7) for i in range(800)]
    clean, bad = " ".join(rng.choices(words, k=40)), "bala cela idiot moron"
    odd = [(None, bad, "s", 7), (None, clean, "s", 7), (1, bad, None, 7), (1, clean + " end", None, 7), (2000, None, "s", None), (2001, "", "s", 7)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, copies int")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["toxicity"](spark, docs, tmp_dir)
    texts = [r.text for r in kept.where("doc_id is null or doc_id in (1, 2000, 2001)").collect()]
    assert kept.columns == docs.columns and sorted(texts, key=str) == sorted([rows[1][1], clean, clean + " end", None, ""], key=str)
    one = stages["near_duplicates"](spark, kept, tmp_dir)
    assert one.columns == docs.columns and one.count() == kept.count() - 1 and one.where("text like '%idiot%'").isEmpty()
    mixed = stages["source_mix"](spark, one, tmp_dir)
    counts = [r["count"] for r in mixed.groupBy("doc_id", "text").count().collect()]
    assert mixed.columns == docs.columns and max(counts) == 2 and mixed.exceptAll(one.unionAll(one)).isEmpty()
