"""Order MinHash fingerprints: likeness of texts under edits that move or replace parts.

A text's word pairs are numbered by occurrence, so that repeats count. For each of
``COMPONENTS`` hash functions the two numbered pairs with the least hashes are taken and put
back into text order; their hash is one component. Two texts agree in a component with a
chance that falls with each replaced, lost or moved passage, where plain MinHash sees no
difference between a text and its passages in another order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundline.llm.words import mix, shingle_hashes, word_hashes

COMPONENTS = 64
WORDS = 2  # words of a k-mer
_FACTORS = mix(np.arange(1, COMPONENTS + 1, dtype=np.uint64)) | np.uint64(1)
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _numbered(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of each k-mer with its occurrence number within its text."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    own = mix(grams + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.arange(len(own))
    number = np.empty(len(own), dtype=np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(grams ^ mix(number + np.uint64(1)))


def _signatures(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Components (texts x COMPONENTS, 16 bits each); every text has one k-mer at least."""
    numbered, begins, counts = _numbered(grams, offsets), offsets[:-1], np.diff(offsets)
    out = np.empty((len(begins), COMPONENTS), dtype=np.uint16)
    single = counts == 1
    for c, factor in enumerate(_FACTORS):
        value = numbered * factor
        first = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begins), counts))
        value[first] = _TOP
        second = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begins), counts))
        if len(first) != len(begins) or len(second) != len(begins):  # equal hashes of two k-mers: the earlier one counts
            first, second = (x[np.searchsorted(x, begins)] for x in (first, second))
        early, late = np.minimum(first, second), np.maximum(first, second)
        pair = mix(grams[early] * np.uint64(3) + np.where(single, np.uint64(0), grams[late]))
        out[:, c] = (pair >> np.uint64(48)).astype(np.uint16)
    return out


def fingerprints(texts: pa.Array, block: int = 65_536) -> list[str]:
    """A string of 4 hexadecimal digits per component for each text.

    Texts without words get zeros throughout; null counts as the empty text.
    """
    words, at = word_hashes(texts, lower=False)
    grams, at = shingle_hashes(words, at, WORDS)
    out = np.zeros((len(at) - 1, COMPONENTS), dtype=np.uint16)
    full = np.flatnonzero(np.diff(at))
    start = 0
    while start < len(full):  # blocks that fit the processor's cache
        stop = max(start + 1, int(np.searchsorted(at[full], at[full[start]] + block)))
        own = full[start:stop]
        begin, end = at[own[0]], at[own[-1] + 1]
        out[own] = _signatures(grams[begin:end], np.append(at[own], end) - begin)
        start = stop
    digits = out.astype(">u2").tobytes().hex()
    size = 4 * COMPONENTS
    return [digits[i * size : (i + 1) * size] for i in range(len(out))]


@F.pandas_udf(StringType())
def order_minhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text column. Equal texts have equal fingerprints in any table."""
    for texts in batches:
        found, step = [], 512
        for i in range(0, len(texts), step):
            found += fingerprints(pa.array(texts.iloc[i : i + step], type=pa.string(), from_pandas=True))
        yield pd.Series(found, dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components of two fingerprints, 0 to 1; null if one is null."""
    same = F.filter(F.sequence(F.lit(0), F.lit(COMPONENTS - 1)), lambda i: F.substring(a, 4 * i + 1, F.lit(4)) == F.substring(b, 4 * i + 1, F.lit(4)))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / F.lit(float(COMPONENTS)))
