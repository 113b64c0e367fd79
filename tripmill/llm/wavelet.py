"""A wavelet matrix over a short alphabet: how often a symbol stands before any position."""

from __future__ import annotations

import numpy as np

U = np.uint64


class WaveletMatrix:
    """Symbols ``0 .. 2**levels - 1``, stored as one bit vector for each bit, highest first.

    Each level is ordered by the bits above it, zeros before ones, so one rank query a level
    follows a symbol down. A level takes one bit a symbol and a count for every 64."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bit = (symbols >> level) & 1
            packed = np.zeros(len(symbols) // 64 * 8 + 8, np.uint8)
            packed[:(len(symbols) + 7) // 8] = np.packbits(bit, bitorder="little")
            words = packed.view(U)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((level, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        part = words[at >> 6] & ((U(1) << (at & 63).astype(U)) - U(1))
        return before[at >> 6] + np.bitwise_count(part)

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` symbols are ``symbol``, for an array of positions."""
        at = np.append(at, 0)  # the last one follows where the symbol's own part starts
        for level, words, before, zeros in self.levels:
            ones = self._ones(words, before, at)
            at = zeros + ones if symbol >> level & 1 else at - ones
        return at[:-1] - at[-1]
