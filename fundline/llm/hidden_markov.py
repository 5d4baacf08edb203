"""A hidden Markov language model trained on a whole corpus, and exact text likelihoods.

A word is drawn in two steps: the hidden state gives its spelling class (a bounded number,
by its last letters), the class gives the word, by corpus counts. Baum-Welch trains the states
on all training texts: tasks add up expected counts over windows of ``WINDOW`` words, Spark
sums them, and only the sums, whose size the model fixes, reach the driver. The likelihood of
a text is a product of one matrix per word and is taken exactly, however long the text: the
products of all windows are formed side by side in double precision and then chained, and
rescaled before they can get too small for it.

Word counts grow with the corpus. The most frequent words are sent to all tasks; the others
are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import ship_package, slices, stored
from fundline.llm.words import mix, word_hashes, word_spans

STATES, CLASSES, WINDOW, ROUNDS = 8, 4096, 64, 6
FREQUENT = 1 << 18  # words whose counts every task gets: 4 MB
END = 0  # class of the end of a text; words have classes from 1 on


def word_classes(texts: pa.Array) -> np.ndarray:
    """Spelling class of each word: a hash of its last four bytes, without the punctuation that follows."""
    data, begins, ends, _ = word_spans(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    for _ in range(3):
        ends = ends - ((ends - begins > 1) & np.isin(data[ends - 1], [33, 35, 36, 37, 38, 42, 44, 46]))
    code = np.zeros(len(begins), dtype=np.uint64)
    for back in range(1, 5):
        place = ends - back
        code = code * np.uint64(257) + np.where(place >= begins, data[place] + np.uint64(1), np.uint64(0))
    return (mix(code) % np.uint64(CLASSES - 1)).astype(np.int64) + 1


def _with_ends(values: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(values, offsets[1:], end), offsets + np.arange(len(offsets))


def _windows(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes as (window, place), -1 after a window's end; whether each begins a text; windows before each text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(len(classes)) - np.repeat(offsets[:-1], sizes)
    out = np.full((first[-1], WINDOW), -1, dtype=np.int64)
    out[np.repeat(first[:-1], sizes) + place // WINDOW, place % WINDOW] = classes
    begins = np.zeros(first[-1], dtype=bool)
    begins[first[:-1][counts > 0]] = True
    return out, begins, first


class Model:
    """Start and inner-window distributions, transitions and class emissions."""

    def __init__(self, start: np.ndarray, inner: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.inner, self.move, self.emit = (x.astype(np.float32) for x in (start, inner, move, emit))

    @classmethod
    def first(cls, totals: np.ndarray, seed: int = 11) -> Model:
        """States that differ at random around the corpus's class shares and seldom change."""
        rng = np.random.default_rng(seed)
        emit = (totals + 0.5) * rng.gamma(2.0, 0.5, (STATES, len(totals)))
        even = np.full(STATES, 1 / STATES)
        move = np.full((STATES, STATES), 0.05 / (STATES - 1))
        np.fill_diagonal(move, 0.95)
        return cls(even, even, move, emit / emit.sum(1, keepdims=True))

    @classmethod
    def of_counts(cls, counts: np.ndarray, totals: np.ndarray) -> Model:
        """The next model from expected counts laid out as by ``expected``."""
        k = STATES
        start, inner, move, emit = np.split(counts, [k, 2 * k, 2 * k + k * k])
        move, emit = move.reshape(k, k) + 0.1, emit.reshape(k, -1)
        emit = emit + 0.5 * (totals + 0.5) / (totals + 0.5).sum() * k
        return cls((start + 0.1) / (start + 0.1).sum(), (inner + 0.1) / (inner + 0.1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    def expected(self, windows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Expected starts, transitions and emissions over all windows (forward-backward)."""
        n, k = len(windows), STATES
        emit = np.concatenate([self.emit.T, np.zeros((1, k), np.float32)])
        alpha = np.empty((WINDOW, n, k), dtype=np.float32)
        scale = np.empty((WINDOW, n, 1), dtype=np.float32)
        a = np.where(begins[:, None], self.start, self.inner)
        live = (windows >= 0).T[:, :, None]
        for t in range(WINDOW):
            a = (a if t == 0 else a @ self.move) * emit[windows[:, t]]
            scale[t] = np.maximum(a.sum(1, keepdims=True), 1e-30)
            alpha[t] = a = a / scale[t]
        move, b = np.zeros((k, k)), np.ones((n, k), dtype=np.float32)
        share = np.empty_like(alpha)
        for t in range(WINDOW - 1, -1, -1):
            share[t] = alpha[t] * b * live[t]
            if t:
                ahead = emit[windows[:, t]] * b / scale[t]
                move += alpha[t - 1].T @ (ahead * live[t])
                b = np.where(live[t], ahead @ self.move.T, 1.0).astype(np.float32)
        share /= np.maximum(share.sum(2, keepdims=True), 1e-30)
        seen = live[:, :, 0]
        codes = windows.T[seen]
        emitted = [np.bincount(codes, weights=share[:, :, s][seen], minlength=CLASSES) for s in range(k)]
        return np.concatenate([share[0][begins].sum(0), share[0][~begins].sum(0), (move * self.move).ravel(), *emitted])

    def log10_likelihood(self, windows: np.ndarray, begins: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each text's classes."""
        n, k = len(windows), STATES
        emit, move = np.concatenate([self.emit.T, np.ones((1, k))]), self.move.astype(float)
        logs = np.zeros(n)
        # a text's first word comes from the start distribution, without a transition
        product = np.where(begins[:, None, None], np.eye(k), move) * emit[windows[:, 0]][:, None, :]
        for t in range(1, WINDOW):
            rows = np.flatnonzero(windows[:, t] >= 0)  # past the end nothing changes
            step = (product[rows].reshape(-1, k) @ move).reshape(-1, k, k) * emit[windows[rows, t]][:, None, :]
            if len(rows) == n:
                product = step
            else:
                product[rows] = step
            if t % 4 == 3:  # a word of an unseen class has a probability of about 16 / tokens ** 2
                top = product.max(axis=(1, 2))
                logs += np.log10(top)
                product = product / top[:, None, None]
        state = np.broadcast_to(self.start.astype(float), (len(first) - 1, k)).copy()
        counts, out = np.diff(first), np.zeros(len(first) - 1)
        order = np.argsort(-counts, kind="stable")
        for w in range(int(counts.max(initial=0))):
            own = order[: np.searchsorted(-counts[order], -w)]
            at = first[own] + w
            new = np.einsum("ij,ijk->ik", state[own], product[at])
            total = np.maximum(new.sum(1), 1e-300)
            out[own] += np.log10(total) + logs[at]
            state[own] = new / total[:, None]
        return out


def _add_up(rows: DataFrame, size: int) -> np.ndarray:
    """Sum ``place, value`` rows into an array of fixed size."""
    out = np.zeros(size)
    for r in rows.groupBy("place").agg(F.sum("value").alias("value")).toLocalIterator():
        out[r["place"]] = r["value"]
    return out


def _train(classes: DataFrame, totals: np.ndarray) -> Model:
    model = Model.first(totals)
    for _ in range(ROUNDS):
        sent = classes.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(2 * STATES + STATES * STATES + STATES * CLASSES)
            for batch in slices(batches, "classes", 1_000_000):
                texts = batch["classes"].to_pylist()
                offsets = np.concatenate([[0], np.cumsum([len(x) // 2 for x in texts])])
                windows, begins, _ = _windows(np.frombuffer(b"".join(texts), dtype=np.uint16).astype(np.int64), offsets)
                counts += sent.value.expected(windows, begins)
            place = np.flatnonzero(counts)
            yield pa.record_batch({"place": place, "value": counts[place]})

        model = Model.of_counts(_add_up(classes.mapInArrow(expect, "place long, value double"), 2 * STATES + STATES * STATES + STATES * CLASSES), totals)
    return model


def score_texts(df: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all: log10 probabilities.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score, score``; tokens are
    words (A-Z read as a-z) and the end of the text. ``base_score`` is that of word counts
    alone. Null texts count as empty and consist of their end. Repeated rows are each scored;
    an empty table gives no rows. Other columns take no part.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("out"))
    kind = rows.schema["id"].dataType.simpleString()

    def classify(batches):
        for batch in slices(batches, "text"):
            codes, at = _with_ends(word_classes(batch["text"]), word_hashes(batch["text"])[1], END)
            data = codes.astype(np.uint16)
            yield pa.record_batch({"classes": pa.array([data[at[i] : at[i + 1]].tobytes() for i in range(len(at) - 1)], type=pa.binary())})

    def count(batches):
        for batch in slices(batches, "text", 8_000_000):
            words, _ = word_hashes(batch["text"])
            words, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "class": word_classes(batch["text"])[first], "n": n})

    learned = rows.where("not out").select("text")
    classes = stored(learned.mapInArrow(classify, "classes binary"), "word-classes")
    ends = classes.count()
    words = learned.mapInArrow(count, "word long, class long, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))
    words = stored(words, "word-counts")
    by_class = np.zeros((2, CLASSES))  # words and distinct words of each class
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        by_class[:, r["class"]] = r["n"], r["v"]
    train_tokens, distinct = int(by_class[0].sum()) + ends, int(by_class[1].sum()) + (ends > 0)
    totals = by_class[0].copy()
    totals[END] = ends
    model = _train(classes, totals)

    frequent = words.orderBy(F.col("n").desc(), "word").limit(FREQUENT).select("word", "n").toArrow()
    common = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    sent = df.sparkSession.sparkContext.broadcast((model, by_class, common[order], frequent["n"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, by_class, common, counts = sent.value
        below = np.log10(by_class[0] + 0.5 * (by_class[1] + 1))
        for batch in slices(batches, "text", 1_000_000):
            hashes, at = word_hashes(batch["text"])
            codes = word_classes(batch["text"])
            values, word = np.unique(hashes, return_inverse=True)
            spot = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
            found = common[spot] == values if len(common) else np.zeros(len(values), dtype=bool)
            known = found[word]
            logs = np.where(found, np.log10(counts[spot] + 0.5), 0.0)[word] if len(common) else np.zeros(len(word))
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (logs, below[codes], known)]
            upper, lower, hits = (s[at[1:]] - s[at[:-1]] for s in sums)
            windows, begins, first = _windows(*_with_ends(codes, at, END))
            rare = np.flatnonzero(~known)
            cuts = np.searchsorted(rare, at).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "out": batch["out"],
                    "words": np.diff(at),
                    "hits": hits.astype(np.int64),
                    "upper": upper,
                    "model": model.log10_likelihood(windows, begins, first) - lower,
                    "rare": pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare].view(np.int64))),
                }
            )

    scored = rows.mapInArrow(score, f"id {kind}, out boolean, words long, hits long, upper double, model double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    asked = scored.select("row", F.explode("rare").alias("word")).join(words.select("word", "n"), "word", "left")
    looked_up = asked.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("more_hits"))
    upper = F.col("upper") + F.coalesce("more", F.lit(0.0))
    base_below = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(key),
        F.col("out").alias("held_out"),
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("hits") + F.coalesce("more_hits", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (upper + float(np.log10(ends + 0.5)) - (F.col("words") + 1) * base_below).alias("base_score"),
        (upper + F.col("model")).alias("score"),
    )
