"""Full-text index of a shard of documents: phrases are counted and located by backward search.

The index holds the Burrows-Wheeler transform of the shard's word numbers in a
wavelet matrix, whose ranks extend a match by one word to the left in a few
table lookups, for all phrases at once.  Positions are kept for a sample of the
suffixes; others are reached by stepping left to a kept one.

Word number 0 is a break: the end of a document, or a word that no phrase has.
A phrase never runs over a break, so suffixes are sorted up to their next break
only, and each break is a symbol of its own.
"""

from __future__ import annotations

import numpy as np

KEPT = 16  # every 16th position is kept, and those after a break


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit string a level, from the highest bit of the symbols down."""

    def __init__(self, symbols: np.ndarray, width: int):
        self.levels = []
        for bit in range(width - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((bit, words, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        part = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return before[at >> 6] + np.bitwise_count(part)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        start = np.zeros(len(at), np.int64)
        for bit, words, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            high, low = self._ones(words, before, at), self._ones(words, before, start)
            at, start = np.where(one, zeros + high, at - high), np.where(one, zeros + low, start - low)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        found = np.zeros(len(at), np.int64)
        for bit, words, before, zeros in self.levels:
            one = words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1
            high = self._ones(words, before, at)
            at = np.where(one, zeros + high, at - high)
            found |= one.astype(np.int64) << bit
        return found


class PhraseIndex:
    """Index of a sequence of word numbers (0: break, others below ``size``)."""

    def __init__(self, words: np.ndarray, size: int):
        words = np.concatenate([words, [0]]).astype(np.int64)
        order = sorted_suffixes(words)
        previous = np.where(order > 0, words[order - 1], 0)
        self.ranks = WaveletMatrix(previous, max(1, (size - 1).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=size))])
        kept = (order % KEPT == 0) | (previous == 0)
        self.kept_rows = np.flatnonzero(kept)
        self.kept_places = order[kept].astype(np.int32)
        self.is_kept = kept

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase; ``phrases`` has one a row, all of one length."""
        last = phrases[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            alive = np.flatnonzero(low < high)
            word = phrases[alive, column]
            low[alive] = self.first[word] + self.ranks.rank(word, low[alive])
            high[alive] = self.first[word] + self.ranks.rank(word, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        while len(left):
            done = self.is_kept[rows[left]]
            at = left[done]
            found[at] = self.kept_places[np.searchsorted(self.kept_rows, rows[at])] + steps[at]
            left = left[~done]
            word = self.ranks.symbol(rows[left])
            rows[left] = self.first[word] + self.ranks.rank(word, rows[left])
            steps[left] += 1
        return found


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Positions in the order of the words from there to the next break; equal ones in order of position.

    The width compared doubles each round, from three words, until it covers the longest stretch without a break.
    """
    n = len(words)
    at = np.arange(n)
    breaks = np.flatnonzero(words == 0)
    length = breaks[np.searchsorted(breaks, at)] - at  # words up to the break
    bits = int(words.max()).bit_length()
    width = max(1, 62 // max(bits, 1))
    key = np.zeros(n, np.int64)
    for k in range(width):
        key = key << bits | np.where(k < length, words[np.minimum(at + k, n - 1)], 0)
    longest = int(length.max())
    while True:
        order = np.argsort(key, kind="stable")
        if width > longest:
            return order
        step = np.concatenate([[0], np.diff(key[order]) != 0]).cumsum()
        rank = np.empty(n, np.int64)
        rank[order] = step + 1
        key = rank << 31 | np.where(width < length, rank[np.minimum(at + width, n - 1)], 0)
        width *= 2
