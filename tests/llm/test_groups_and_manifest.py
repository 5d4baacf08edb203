"""Near-copy groups, vector clusters and dataset manifests against plain Python versions.

All texts here are made up for the tests.
"""

import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundline.llm import lookup_clusters, manifest_tree, set_links, super_minhash
from fundline.llm.components import connected_components


def shingles(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + k]) for i in range(max(len(w) - k + 1, 1))} if w else set()


def groups_of(sets, part, whole):
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and whole * len(sets[i] & sets[j]) >= part * len(sets[i] | sets[j]) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


def test_near_copies_match_brute_force(spark):
    rng = random.Random(11)
    base = [f"w{rng.randrange(9999)}" for _ in range(80)]
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join(f"x{rng.random()}" if rng.random() < 0.03 else w for w in base) for _ in range(250)]
    texts += [f"{passage} {' '.join(f'y{rng.randrange(10**6)}' for _ in range(20))}" for _ in range(150)]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(150)] + ["", None, "Same TEXT here", "same text\there", "word " * 9000]
    df = spark.createDataFrame([(i, t, "x", True) for i, t in enumerate(texts)], "doc_id long, text string, component string, kept boolean")
    found = {r.doc_id: r for r in super_minhash.near_copies(df).collect()}
    sets = [shingles(t, 4) for t in texts]
    group = groups_of(sets, 4, 5)
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))] == [(len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_copies_of_odd_rows(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, None), (3, "a b c d e")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in super_minhash.near_copies(df).collect())
    assert out == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 2, True), (3, 1, False)]
    assert super_minhash.near_copies(df.where("false")).count() == 0


@pytest.mark.parametrize("common", [4, 80, 800])
def test_signatures_estimate_similarity_with_less_variance(common):
    rng, n = np.random.default_rng(common), common * 5 // 4
    sets = []
    for _ in range(400):
        u = rng.integers(0, 2**63, n, dtype=np.uint64)
        sets += [u[:common], u]
    found = super_minhash.signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    equal = (found[::2] == found[1::2]).sum(axis=1) / super_minhash.SLOTS
    assert abs(equal.mean() - 0.8) < 0.01
    assert equal.std() < 1.05 * np.sqrt(0.8 * 0.2 / super_minhash.SLOTS)


def test_links_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    counts = {}

    def counted(edges):
        counts[size] = max(counts.get(size, 0), edges.count())
        return connected_components(edges)

    monkeypatch.setattr(set_links, "connected_components", counted)
    rng = random.Random(12)
    base = [f"w{rng.randrange(9999)}" for _ in range(100)]
    for size in (200, 800):
        texts = [" ".join(f"x{rng.random()}" if rng.random() < 0.02 else w for w in base) for _ in range(size)]
        out = super_minhash.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert out.count() == size
    assert all(n <= 3 * size for size, n in counts.items())  # pairs: 19900 and 319600


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK", 8)
    rng = random.Random(13)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"{passage} {' '.join(f'y{rng.randrange(40)}' for _ in range(9))}" for _ in range(150)]
    found = super_minhash.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    group = groups_of([shingles(t, 4) for t in texts], 4, 5)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(14)
    vectors = rng.integers(-3, 4, (700, 6)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0]), (902, [None] * 6), (903, [float("inf")] * 6), (904, [float("nan")] * 6), (905, [1e30] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    out = {r.vec_id: r for r in lookup_clusters.cluster_vectors(lookup_clusters.integer_vectors(df, "embedding", 8, 6), 9, 3).collect()}
    whole = np.floor(vectors * 8).astype(int)
    centroids = whole[sorted(range(700), key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:9]]
    for turn in range(4):
        distance = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if turn < 3:
            centroids = np.array([whole[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(9)])
    least = distance.min(axis=1)
    assert len(out) == 700
    for i, r in out.items():
        digest = sha256(",".join(map(str, centroids[cluster[i]])).encode()).hexdigest()
        assert r[1:] == (cluster[i], least[i], least[cluster == cluster[i]].sum(), least.sum(), digest)


def test_clusters_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (None, [5, 5])], "vec_id long, embedding array<long>")
    assert sorted((r.vec_id or 0, r.distance) for r in lookup_clusters.cluster_vectors(df, 16).collect()) == [(0, 0), (1, 0), (1, 0)]
    assert lookup_clusters.cluster_vectors(df.where("false")).count() == 0


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and each leaf's siblings on the way to it."""
    paths, levels = [[] for _ in nodes], [nodes]
    while len(levels[-1]) > 1:
        n, d = levels[-1], len(levels) - 1
        for i, p in enumerate(paths):
            p += n[(i >> d) ^ 1 : ((i >> d) ^ 1) + 1]
        levels.append([H(*n[i : i + 2]) for i in range(0, len(n), 2)])
    return levels[-1][0], paths


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_manifest_matches_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest_tree, "LEVELS", block_levels)
    monkeypatch.setattr(manifest_tree, "BLOCK", 1 << block_levels)
    langs = [None] * 5 + ["é"] * 37 + ["a"] * 16 + ["b"] + ["Z"] * 3
    docs = [(i * 7 % 101, None if i % 5 == 0 else f"text é {i}", lang, None if i % 3 else "s", None if i % 4 == 0 else i) for i, lang in enumerate(langs)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(6)
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0

    def leaf(d, more=0):
        values = (d[0], d[3], d[2], None if d[4] is None else d[4] + more, d[1])
        return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    names = sorted(set(langs), key=lambda x: (x is not None, (x or "").encode()))
    parts = {n: sorted((d for d in docs if d[2] == n), key=lambda d: d[0]) for n in names}
    trees = {n: tree([leaf(d) for d in part]) for n, part in parts.items()}
    root, tops = tree([trees[n][0] for n in names])
    expected = {}
    for n, top in zip(names, tops):
        for d, path in zip(parts[n], trees[n][1]):
            bad = crc32(str(d[0]).encode()) % 7 == 0 and d[4] is not None
            expected[d[0]] = (leaf(d), trees[n][0], root, H(*path, *top), not bad)
    out = {r.doc_id: r for r in manifest_tree.document_manifest(df, changed).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for i, r in out.items()} == expected
    assert not all(r.verified for r in out.values())


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    df = spark.createDataFrame([(None, None, None, None, None)] * 2 + [(1, "", "a", "", 0)] * 3, schema)
    out = manifest_tree.document_manifest(df, F.lit(True)).collect()
    assert [r.verified for r in sorted(out, key=lambda r: r.doc_id or 0)] == [True, True, False, False, False]
    assert manifest_tree.document_manifest(df.where("false"), F.lit(True)).count() == 0
