"""Vectorised word-shingle hashing over Arrow text columns.

Words are maximal runs of anything but ASCII white space, with A-Z lower-cased.
Every distinct run of ``size`` words hashes to one unsigned 64-bit number; a text
with fewer words is a single shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that sums of results are
    well spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mix((lower + np.uint64(1)) * _BASE) | np.uint64(1)


_VALUES = _byte_values()
_POWERS = np.cumprod(np.full(64, _BASE), dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.cumprod(np.full(2 * n, _BASE), dtype=np.uint64)
    return _POWERS


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in the bytes; both ends count as white space."""
    gap = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    at = place + np.repeat(starts, lengths)
    values = _VALUES[data[at]] * _powers(int(lengths.max()))[place]
    return starts, mix(np.add.reduceat(values, first))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (nulls are
    empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_buffer(texts)
    row, n = 0, len(offsets) - 1
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, n)
        words = _rows_words(data, offsets[row:stop + 1])
        for hashes in words:
            m = len(hashes)
            if m == 0:
                yield np.zeros(0, np.uint64)
            elif m < size:
                yield mix(np.array([(hashes * weights[:m]).sum() + np.uint64(m)], np.uint64))
            else:
                total = hashes[:m - size + 1] * weights[0]
                for k in range(1, size):
                    total += hashes[k:m - size + 1 + k] * weights[k]
                total = mix(total)
                total.sort()
                yield total[np.concatenate(([True], total[1:] != total[:-1]))]
        row = stop


def _rows_words(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Word hashes of each row. A row longer than a slice is hashed piece by
    piece, cut at white space, so that memory stays bounded."""
    if len(offsets) == 2:
        yield _long_row(data[offsets[0]:offsets[1]])
        return
    # One byte of white space is put between rows, so that no word spans two.
    lengths = np.diff(offsets)
    part = data[offsets[0]:offsets[-1]]
    at = np.arange(len(part)) + np.repeat(np.arange(len(lengths)), lengths)
    joined = np.full(len(part) + len(lengths), 0x20, np.uint8)
    joined[at] = part
    starts, hashes = _hash_words(joined)
    bounds = np.searchsorted(starts, offsets - offsets[0] + np.arange(len(offsets)))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield hashes[a:b]


def _long_row(data: np.ndarray) -> np.ndarray:
    found, at = [], 0
    while at < len(data):
        stop = min(len(data), at + SLICE_BYTES)
        while stop < len(data) and not (gaps := np.flatnonzero(_SPACE[data[stop:stop + SLICE_BYTES]])).size:
            stop = min(len(data), stop + SLICE_BYTES)
        if stop < len(data):
            stop += int(gaps[0])
        found.append(_hash_words(data[at:stop])[1])
        at = stop
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
