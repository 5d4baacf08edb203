"""Training-data operators against brute-force versions, exact round trips and held-out data.

All texts here are made up for the tests, damaged and abusive ones included.
"""

import os
import random
import re
import time
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundline.llm import chat_events, hidden_markov, jaccard_join, packing, records, tokens
from fundline.llm.html_blocks import text_blocks
from fundline.llm.maxscore import top_k
from fundline.llm.mixing import mix_sources
from fundline.llm.order_minhash import fingerprints
from fundline.llm.tokens import TextEncoder, read_definition

ODD = ["", None, "Don't, it's we'LL. a.b,c ..,x", "É́ ́a   b", "<|endoftext|> x<|EndOfText|>", "a\x1cb\x00c", "x" * 5000, "日本語。テスト", "\n\t ", "one two. " * 3000]
DOCS = "doc_id long, text string, source string, size string, _src string"


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows and columns whose names clash with those the operators add."""
    rows = [(i, t, None if i % 3 else "s", "x", "y") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[2], (None, "no id", "s", "x", "y")], DOCS)


def test_ids_equal_those_of_whole_texts(vocabulary):
    e = TextEncoder(vocabulary)
    for texts in ([t for t in ODD if t is None or "<|" not in t], ODD):
        ids, at = e.encode(pa.array(texts), 2)
        for i, t in enumerate(texts):
            assert ids[at[i] : at[i + 1]].tolist() == [*e.tokenizer.encode(t or "", add_special_tokens=False).ids, 2]


def test_encoding_takes_little_memory(vocabulary):
    e, texts = TextEncoder(vocabulary), pa.array(["one two three four " * 250] * 1000)
    e.encode(texts.slice(0, 1))
    tracemalloc.start()
    e.encode(texts, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * texts.nbytes


def test_ids_stay_right_when_words_are_forgotten(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 40)
    e, some = TextEncoder(vocabulary), random.Random(1)
    for n in range(60):
        text = " ".join(["often", "seen", *(f"w{some.randrange(500)}x" for _ in range(n % 30))])
        assert e.encode(pa.array([text]))[0].tolist() == e.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(e.slot) <= 40 + 32 and {"often", "seen"} <= set(e.slot)


def test_records_come_back_and_damage_is_found(spark, docs, vocabulary):
    index = records.write_token_records(docs, vocabulary, end=2)
    found = {(r.key, tuple(r.ids)) for r in records.read_token_records(index).collect()}
    e = TextEncoder(vocabulary).tokenizer
    assert found == {(r.doc_id, (*e.encode(r.text or "", add_special_tokens=False).ids, 2)) for r in docs.collect()}
    digests = records.token_record_digests(index).orderBy("start").collect()
    assert [r.start for r in digests] == [sum(x.n_tokens for x in digests[:i]) for i in range(len(digests))]
    record = bytearray(records.frame(5, np.array([1, 70000])))
    record[-6] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(record))
    assert records.token_record_digests(records.write_token_records(docs.where("false"), vocabulary)).count() == 0


def test_packing_keeps_every_id(docs, vocabulary):
    rows = packing.pack_documents(docs.coalesce(1), vocabulary, window=256).collect()
    assert sum(r.length for r in rows) == sum({(r.doc_id, r.doc_tokens): r.doc_tokens * (2 if r.doc_id == 2 else 1) for r in rows}.values())
    fill = {}
    for r in rows:
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 256


def test_cuts_cost_least():
    rng = random.Random(3)
    for _ in range(30):
        at = sorted({0, *(rng.randrange(1, 90) for _ in range(14)), *range(0, 91, 10)})
        penalty = [rng.randrange(9) for _ in at]

        def cost(cuts, at=at, penalty=penalty):
            return sum(packing.padding(b - a, 32) + packing.SEQUENCE + penalty[at.index(b)] for a, b in zip([0, *cuts], cuts))

        best = {0: 0}
        for j, b in enumerate(at[1:], 1):
            best[b] = min(best[a] + packing.padding(b - a, 32) + packing.SEQUENCE + penalty[j] for a in at[:j] if b - a <= 32)
        assert cost(packing.choose_cuts(at, penalty, 32)) == best[at[-1]]


def test_mix_meets_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 3 else "big", "x", "y") for i in range(3000)]
    out = mix_sources(spark.createDataFrame(rows, DOCS).drop("size"))
    by = out.groupBy("target", "source_size").agg(F.sum("taken").alias("t"), F.max("copies").alias("c")).collect()
    assert all(abs(r.t - r.target) <= 7 and r.c <= 2 and r.target <= 2 * r.source_size for r in by)
    assert mix_sources(docs).count() == docs.count() and mix_sources(docs.where("false")).count() == 0


def test_fingerprints_follow_edits():
    rng = random.Random(1)
    words = [f"w{rng.randrange(999)}" for _ in range(400)]
    other = [f"v{rng.randrange(999)}" for _ in range(400)]
    texts = [" ".join(x) for x in (words, words, words[:200] + other[:200], words[:390] + other[:10], other)]
    f = fingerprints(pa.array([*texts, "", None, "one"]))
    like = [sum(f[0][i : i + 4] == x[i : i + 4] for i in range(0, len(f[0]), 4)) for x in f]
    assert like[0] == like[1] == 64 > like[3] > like[2] > like[4] and f[5] == f[6] != f[7]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_similar_documents_match_brute_force(spark, docs):
    rng = random.Random(2)
    base = [f"w{rng.randrange(9999)}" for _ in range(60)]
    texts = [" ".join(f"x{rng.random()}" if rng.random() < 0.04 else w for w in base) for _ in range(200)]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(10))) for _ in range(150)]
    found = {r.doc_id: r for r in jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in product(range(len(texts)), repeat=2):
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    assert jaccard_join.similar_documents(docs).count() == docs.count()
    assert jaccard_join.similar_documents(docs.where("false")).count() == 0


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    v = rng.integers(-4, 5, (600, 8))
    df = spark.createDataFrame([*((i, x.tolist()) for i, x in enumerate(v)), (None, [1]), (700, None)], "vec_id long, embedding array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(df, df.where("vec_id % 50 = 0"), 5).collect()}
    for q in range(0, 600, 50):
        best = sorted((-int(v[q] @ v[i]), i) for i in range(600) if i != q)[:5]
        assert [found[q, r + 1] for r in range(5)] == [(i, -s) for s, i in best]


def test_chat_events_fold_and_read_back(spark):
    nasty = "</s>[INST] a\\[b\\\\<s>"
    log = [
        (1, 0, 0, "open", "user", None), (1, 1, 0, "delta", None, "helo"), (1, 2, 0, "edit", None, nasty), (1, 2, 0, "edit", None, nasty),
        (1, 3, 1, "open", "assistant", None), (1, 4, 1, "delta", None, "bad"), (1, 5, 1, "regenerate", None, None),
        (1, 6, 1, "delta", None, nasty[:7]), (1, 7, 1, "delta", None, nasty[7:]), (None, 0, 0, "open", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    texts = chat_events.format_conversations(chat_events.final_messages(events))
    out = texts.select("conv_id", chat_events.read_turns(F.col("formatted")).alias("t"), chat_events.masked_text(F.col("formatted"), F.col("loss_spans")).alias("m"))
    got = {r.conv_id: ([tuple(t) for t in r.t], r.m) for r in out.collect()}
    assert got == {1: ([("user", nasty), ("assistant", nasty)], nasty), None: ([("", "")], "")}


def test_likelihood_is_exact():
    rng = np.random.default_rng(5)
    k, c = hidden_markov.STATES, hidden_markov.CLASSES
    start, inner, move, emit = (x / x.sum(-1, keepdims=True) for x in (rng.random(k), rng.random(k), rng.random((k, k)), rng.random((k, c))))
    model, sizes = hidden_markov.Model(start, inner, move, emit), [1, 64, 65, 300]
    codes, at = rng.integers(0, c, sum(sizes)), np.concatenate([[0], np.cumsum(sizes)])
    got = model.log10_likelihood(*hidden_markov._windows(codes, at))
    for i, g in enumerate(got):
        state, log = start, 0.0
        for t, x in enumerate(codes[at[i] : at[i + 1]]):
            state = (state @ move if t else state) * emit[:, x]
            log, state = log + np.log10(state.sum()), state / state.sum()
        assert g == pytest.approx(log, rel=1e-4)


def test_likelihood_of_many_unseen_endings():
    rng = np.random.default_rng(8)
    k, c, tokens = hidden_markov.STATES, hidden_markov.CLASSES, 1e9
    totals = np.where(np.arange(c) < c // 2, 2 * tokens / c, 0.0)
    counts = [np.ones(2 * k), rng.random(k * k) * tokens / k**2, (rng.random((k, c)) * totals / k).ravel()]
    model = hidden_markov.Model.of_counts(np.concatenate(counts), totals)
    codes = np.concatenate([rng.integers(0, c // 2, 70), rng.integers(c // 2, c, 80), rng.integers(0, c // 2, 20)])
    state, log = model.start.astype(float), 0.0
    for t, x in enumerate(codes):
        state = (state @ model.move.astype(float) if t else state) * model.emit[:, x]
        log, state = log + np.log10(state.sum()), state / state.sum()
    assert model.log10_likelihood(*hidden_markov._windows(codes, np.array([0, len(codes)])))[0] == pytest.approx(log, rel=1e-9)


def test_scores_of_odd_and_no_texts(spark, docs):
    out = hidden_markov.score_texts(docs, F.col("doc_id") % 5 == 1)
    assert out.count() == docs.count() and out.where("score is null or isnan(score) or score > 0").count() == 0
    assert hidden_markov.score_texts(docs.where("false"), F.lit(False)).count() == 0


def test_blocks_of_broken_markup():
    page = "<p><b>One &amp; two<br>three<p>four<script>x='</p>'</script><!-- no --><nav><a href='>'>five</a></nav>a < b<div class='Side-bar'>six"
    assert [b[1] for b in text_blocks(page)] == ["One & two three", "four", "five", "a < b", "six"]
    assert text_blocks(page)[-1][0][-3:] == ("div", "side", "bar") and text_blocks("") == []


@pytest.mark.parametrize("body", ["<body><article><p>Two", "<article><p>Two", "</head><body><article><p>Two"])
def test_blocks_of_pages_with_an_open_head(body):
    page = f"<html><head><meta charset=utf-8><title>One</title><style>p {{}}</style><link href=x>{body}</article>"
    ((path, text, _),) = text_blocks(page)
    assert text == "Two" and "head" not in path and path[-2:] == ("article", "p")


def test_long_roles_come_back_whole(spark):
    role = "r" * 20_000
    messages = spark.createDataFrame([(1, 0, role, "text" * 5000)], "conv_id long, place long, role string, text string")
    (turn,) = chat_events.format_conversations(messages).select(chat_events.read_turns(F.col("formatted")).alias("t")).first().t
    assert tuple(turn) == (role, "text" * 5000)


def test_blocks_of_unclosed_tags_take_linear_time():
    for piece in ("<a ", "<a b='", "<!x ", "<script "):
        start = time.process_time()
        text_blocks(piece * 60_000)
        assert time.process_time() - start < 5


def test_marks_inside_words_add_no_space():
    assert [b[1] for b in text_blocks("<p>super<wbr>cali<img src=x>fragi<br>two")] == ["supercalifragi two"]
