"""Encoding with a byte-level BPE tokenizer, one distinct piece of text at a time.

A byte-level tokenizer never merges across certain places: before a space that
something other than white space follows, around a single line break, and where
ASCII letters, digits and punctuation meet. The pieces between them encode alike
wherever they stand. Texts repeat most of their pieces, and each distinct one is
encoded once.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripmill.llm.shingles import text_buffer

MAX_KEPT = 1_000_000
MAX_IDS = 8_000_000

# Bytes that may follow a word's leading space: all but ASCII white space and
# control bytes, and the lead bytes of other white space (U+0085, U+00A0, U+1680,
# U+2000 to U+205F, U+3000).
_STARTS = np.zeros(256, bool)
_STARTS[0x21:0x7F] = True
_STARTS[0xC3:] = True
_STARTS[0xE1:0xE4] = False

# White space and kinds of visible ASCII bytes; all others are 0 and never cut.
_SPACE, _LETTER, _DIGIT, _MARK = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = _MARK
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KINDS[[0x09, 0x0A, 0x0D, 0x20]] = _SPACE


class WordEncoder:
    """Token ids of texts, equal to the library's for each whole text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        split = rules["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex") \
                or rules["normalizer"] or any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"]):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.special = [t["content"].encode() for t in rules["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _lookup(self, words: list[str]) -> np.ndarray:
        """The place of each word's ids among the kept ones."""
        new = [w for w in words if w not in self.places]
        if new and (len(self.places) + len(new) > MAX_KEPT or len(self.ids) > MAX_IDS):
            self._forget()
            new = words
        if new:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Positions at which the bytes of several texts may be cut."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[:-2] = (data[:-1] == 0x20) & _STARTS[data[1:]]
            ends = offsets[1:] - 1
            cut[ends[ends >= 0]] = False
            kind = _KINDS[data]
            # An apostrophe may belong to the letters after it.
            cut[1:-1] |= (kind[:-1] > _SPACE) & (kind[1:] > 0) & (kind[:-1] != kind[1:]) & (data[:-1] != 0x27)
            cut[2:-1] |= (kind[:-2] > _SPACE) & (data[1:-1] == 0x0A) & (kind[2:] > _SPACE)
            whole = data.tobytes()
            for special in self.special:
                at = whole.find(special)
                while at >= 0:  # white space before a special string counts as the end of a text
                    cut[max(0, at - 1):at + len(special)] = False
                    at = whole.find(special, at + 1)
        cut[offsets] = True
        return np.flatnonzero(cut)

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word's ids, and the word at which each text starts."""
        data, offsets = text_buffer(texts)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        at = self._cuts(data, offsets)
        words = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        words = words.dictionary_encode()
        return self._lookup(words.dictionary.to_pylist())[words.indices.to_numpy(zero_copy_only=False)], np.searchsorted(at, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offset at which each text's ids start (one more at the end)."""
        words, bounds = self._words(texts)
        found = pa.LargeListArray.from_arrays(self.ends, self.ids).take(pa.array(words))
        ends = found.offsets.to_numpy()
        return found.values.to_numpy()[ends[0]:ends[-1]], (ends - ends[0])[bounds]

    def count(self, texts: pa.Array) -> np.ndarray:
        words, bounds = self._words(texts)
        return np.diff(np.concatenate(([0], np.cumsum(np.diff(self.ends)[words])))[bounds])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker process's encoder, which keeps its words from task to task."""
    return WordEncoder(path)


def slices(texts: pa.Array, most: int = 4 << 20):
    """Parts of a column with about ``most`` bytes of text, or one row if it has more."""
    _, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, texts[row:stop]
        row = stop
