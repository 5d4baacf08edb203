"""Token ids of whole texts, one Arrow batch at a time.

A word-level BPE vocabulary never joins text across white space, so each distinct word
needs encoding once per worker; texts are then put together from the stored ids by array
operations. The ids equal those of encoding each text as a whole. Vocabularies that keep
white space are encoded text by text.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundline.llm.common import spans

PART = 1_000_000  # bytes of text that are split into words at once, which takes many times their memory
WORDS_KEPT = 300_000  # distinct words a worker remembers before it drops those that came once

# Byte-level BPE writes each byte as one printable character: these bytes as themselves,
# the others, in order, as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _byte_characters() -> dict[int, int]:
    rest = iter(range(256, 512))
    return {b: b if b in set(_PRINTABLE) else next(rest) for b in range(256)}


def drops_white_space(definition: dict) -> bool:
    """Whether the vocabulary lower-cases, drops white space and marks word ends."""
    steps = [x["type"] for x in (definition.get("normalizer") or {}).get("normalizers", [])]
    split = ((definition.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    return steps == ["NFC", "Replace", "Lowercase"] and split.get("behavior") == "Removed" and r"[\p{L}]+" in split["pattern"].get("Regex", "")


class TextEncoder:
    """Encodes Arrow string arrays with one tokenizer definition (the JSON text of its file)."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self.by_word = drops_white_space(parsed)
        self.special = any(not t["normalized"] for t in parsed.get("added_tokens", []))
        self.bytes = _byte_characters()
        self.slot: dict[str, int] = {}  # each word's place in the arrays, ascending
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.lengths = np.zeros(1 << 16, dtype=np.int64)
        self.again = np.zeros(1 << 16, dtype=bool)  # whether the word was looked up after it was stored
        self.used = 0

    def _forget(self) -> None:
        """Drop the words that didn't come again, or all if these are too few to make room."""
        kept = np.flatnonzero(self.again[: len(self.slot)])
        if len(kept) > WORDS_KEPT // 2:
            kept = kept[:0]
        words = list(self.slot)
        self.slot = {words[i]: k for k, i in enumerate(kept.tolist())}
        lengths = self.lengths[kept]
        starts = np.cumsum(lengths) - lengths
        self.used = int(lengths.sum())
        self.ids = self.ids[np.repeat(self.starts[kept] - starts, lengths) + np.arange(self.used)]
        self.starts, self.lengths, self.again = starts, lengths, np.zeros(len(kept), dtype=bool)

    def _encode_word(self, word: str) -> list[int]:
        if word.isalpha() and word == word.lower() and (word.isascii() or unicodedata.is_normalized("NFC", word)):
            plain = word if word.isascii() else word.encode().decode("latin-1").translate(self.bytes)
            return [t.id for t in self.tokenizer.model.tokenize(plain)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _slots(self, words: list[str]) -> np.ndarray:
        if len(self.slot) > WORDS_KEPT:
            self._forget()
        known = self.slot
        out = np.fromiter((known.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        self.again[out[out >= 0]] = True
        for i in np.flatnonzero(out < 0).tolist():
            ids = self._encode_word(words[i])
            k = len(known)
            if k == len(self.starts):
                more = np.zeros(k + (1 << 16), dtype=np.int64)
                self.starts, self.lengths = np.concatenate([self.starts, more]), np.concatenate([self.lengths, more])
                self.again = np.concatenate([self.again, more.astype(bool)])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.resize(self.ids, 2 * (self.used + len(ids)))
            self.ids[self.used : self.used + len(ids)] = ids
            self.starts[k], self.lengths[k] = self.used, len(ids)
            self.used += len(ids)
            known[words[i]] = out[i] = k
        return out

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one entry more than texts).

        Null counts as the empty text; ``end`` is put after each text.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        parts = [self._encode(texts.slice(i, j - i), end) for i, j in spans(texts, PART)]
        sizes = [np.diff(offsets) for _, offsets in parts]
        ids = np.concatenate([np.zeros(0, dtype=np.uint32), *(ids for ids, _ in parts)])
        return ids, np.concatenate([[0], *sizes]).astype(np.int64).cumsum()

    def _encode(self, texts: pa.Array, end: int | None) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word or (self.special and pc.any(pc.match_substring(texts, "<|")).as_py()):
            found = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            found = [x + [end] for x in found] if end is not None else found
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
            return np.fromiter((i for x in found for i in x), dtype=np.uint32, count=int(offsets[-1])), offsets
        # a full stop or comma after a letter is a piece of its own in any case: apart, words repeat more often
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,]+)", r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        coded = split.flatten().dictionary_encode()
        at = np.asarray(split.offsets, dtype=np.int64)
        at = at - at[0]
        slots = self._slots(coded.dictionary.to_pylist())
        word = slots[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.zeros(0, dtype=np.int64)
        lengths = self.lengths[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[word] - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = ends[at]
        if end is not None:
            ids = np.insert(ids, offsets[1:], end)
            offsets = offsets + np.arange(len(offsets))
        return ids.astype(np.uint32, copy=False), offsets


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """The worker's encoder of this definition; its words stay known from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read once on the driver and sent to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()
