"""A suffix array over words, and a wavelet tree that finds the next place of a word sequence."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Repeats(NamedTuple):
    """Places whose next ``size`` words also stand elsewhere, and for each the range of equal ones in the suffix array."""

    size: int
    places: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sort_suffixes(codes: np.ndarray) -> tuple[np.ndarray, list[Repeats]]:
    """Suffix array of ``codes``, and what repeats at each length 1, 2, 4, ... until nothing does.

    Only suffixes that equal another one so far are sorted again by their next codes, which keeps
    them inside their range.  The last code must be unique.
    """
    size = 1
    places = np.argsort(codes, kind="stable")
    keys, slots = codes[places], np.arange(len(codes))
    suffixes, rank = places.copy(), np.empty(len(codes), np.int64)
    repeats = []
    while True:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        lengths = np.diff(starts, append=len(keys))
        low, length = np.repeat(slots[starts], lengths), np.repeat(lengths, lengths)
        rank[places] = low
        shared = length > 1
        if not shared.any():
            return suffixes, repeats
        places, slots, low, length = places[shared], slots[shared], low[shared], length[shared]
        repeats.append(Repeats(size, places, low, low + length))
        keys = low * len(codes) + rank[places + size]
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        suffixes[slots] = places
        size *= 2


class WaveletTree:
    """Answers, for many ranges of a sequence of numbers at once, how many are small and which is the n-th smallest.

    One row of bits per binary digit, highest first; each row is ordered by the digits before
    it, zeros first.  Counts of ones are kept per 64 bits, so it takes little more than its bits.
    """

    def __init__(self, values: np.ndarray):
        self.digits = int(values.max(initial=1)).bit_length()
        self.rows = []
        for digit in reversed(range(self.digits)):
            ones = (values >> digit & 1).astype(bool)
            bits = np.zeros(len(values) // 64 * 8 + 8, np.uint8)
            packed = np.packbits(ones, bitorder="little")
            bits[: len(packed)] = packed
            words = bits.view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64)))
            self.rows.append((digit, words, before, len(values) - int(ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ones among the first ``at`` bits."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(words[word] & below)

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers of each range ``low`` to ``high`` are smaller than ``bound``."""
        found = np.where(bound >> self.digits > 0, high - low, 0)
        inside = bound >> self.digits == 0
        for digit, words, before, zeros in self.rows:
            ones_low, ones_high = self._ones(words, before, low), self._ones(words, before, high)
            one = (bound >> digit & 1).astype(bool)
            found += np.where(one & inside, (high - ones_high) - (low - ones_low), 0)
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return found

    def nth_smallest(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The number with ``n`` smaller ones (or equal ones before it) in each range ``low`` to ``high``."""
        value = np.zeros(len(low), np.int64)
        for digit, words, before, zeros in self.rows:
            ones_low, ones_high = self._ones(words, before, low), self._ones(words, before, high)
            n_zeros = (high - ones_high) - (low - ones_low)
            one = n >= n_zeros
            value |= one.astype(np.int64) << digit
            n = np.where(one, n - n_zeros, n)
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return value
