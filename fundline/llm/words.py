"""Hashes of words and word runs for whole Arrow batches, by array operations.

A word is a run of bytes other than ASCII white space (0x09-0x0D, 0x20). Its 64-bit hash is
a polynomial over random numbers that stand for its bytes, taken from running sums over
the batch's text buffer, so no text is split into Python strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits (a finaliser; distinct inputs stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_POWERS = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _POWERS[base] = known
    return known[:n]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, each word's begin and end in them, and where each text's words begin."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    at = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data else np.zeros(0, dtype=np.uint8)
    at = at - at[0]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[at] = inside[at]  # a text's first word begins with it, whatever the text before ends with
    begins = np.flatnonzero(first)
    last = inside[:-1] & (first[1:] | ~inside[1:])
    return data, begins, np.flatnonzero(last) + 1, np.searchsorted(begins, at)


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts).

    ``lower`` reads A-Z as a-z. Null counts as the empty text.
    """
    data, begins, ends, offsets = word_spans(texts)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if lower else _BYTE)[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _powers(_INVERSE, len(data) + 1)[begins]), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and where each text's runs begin.

    A text with fewer words (but some) has one run: all its words.
    """
    counts = np.diff(offsets)
    ends = np.repeat(offsets[1:], counts)
    place = np.arange(len(words))
    out = np.zeros(len(words), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    for i in range(k):
        out += np.where(place + i < ends, padded[i : i + len(words)], np.uint64(0)) * np.uint64(pow(_BASE, i + 1, 1 << 64))
    keep = (place + k <= ends) | (place == np.repeat(offsets[:-1], counts))
    sizes = np.where(counts, np.maximum(counts - k + 1, 1), 0)
    return mix(out[keep]), np.concatenate([[0], np.cumsum(sizes)])
