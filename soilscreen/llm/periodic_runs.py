"""Find stretches of text that repeat themselves word by word, such as stuck generators and copied menus.

A run is a stretch whose words equal those ``period`` words further on, at least twice around.
Every run holds a block of ``size`` words (a power of two, at a multiple of it) together
with a copy of the block one period later.  So for every block the copies in the next few
windows are looked up: equal blocks are neighbours in the suffix array of all words, and a
wavelet tree over it gives the next place of a block after a given one.  In one window the
copies lie at equal distances, so two places and their number give all.  Each distance is a
candidate period, which counts if the equal stretch around it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from soilscreen.llm.text_arrays import find_words, id_type, mix, text_slices, word_hashes
from soilscreen.llm.word_index import Repeats, WaveletTree, sort_suffixes

MIN_LENGTH = 12
# The smallest blocks stand at every second word: a run of 12 words then holds one and its copy for any period.
SMALLEST_BLOCK, SMALLEST_STEP = 4, 2


class Runs(NamedTuple):
    """First word, length and smallest period of every run, by start and period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class _Stretches:
    """Compares stretches of words by their Rabin-Karp hashes."""

    def __init__(self, hashes: np.ndarray):
        base = np.uint64(0x9E3779B97F4A7C15)
        self.powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(hashes), base))), dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:-1], dtype=np.uint64)))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` on equal those from ``b`` on, where ``a <= b``."""
        first, second = self.sums[a + length] - self.sums[a], self.sums[b + length] - self.sums[b]
        return first * self.powers[b - a] == second

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on (``step`` 1) or before them (-1), where ``a <= b``."""
        low, high = np.zeros(len(a), np.int64), len(self.sums) - 1 - b if step > 0 else a.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if step < 0 else 0
            same = self.equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _copies(tree: WaveletTree, stretches: _Stretches, blocks: Repeats) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, distance) of blocks and of their copies in the next windows, where the distance may be a run's period."""
    size = blocks.size
    # Runs of shorter periods hold smaller blocks, those of longer periods larger ones.
    nearest, farthest = 1 if size == SMALLEST_BLOCK else 2 * size - 1, 4 * size - 2
    low, high, place = blocks.low, blocks.high, blocks.places
    passed = tree.count_below(low, high, place + nearest)
    near = tree.count_below(low, high, place + farthest + 1) > passed
    all_low, all_high, all_places, passed = low[near], high[near], place[near], passed[near]
    for window in range(nearest, farthest + 1, size):
        low, high, place, before = all_low, all_high, all_places, passed
        passed = tree.count_below(low, high, place + min(window + size, farthest + 1))
        copies = passed - before
        some = copies > 0
        low, high, place, before, copies = low[some], high[some], place[some], before[some], copies[some]
        first = tree.nth_smallest(low, high, before)
        more = np.flatnonzero(copies > 1)
        apart = np.zeros(len(place), np.int64)
        apart[more] = tree.nth_smallest(low[more], high[more], before[more] + 1) - first[more]
        # Three copies in one window overlap, so the block repeats itself at their distance.  Copies in the same
        # repetition as the block tell nothing new: that period is found with smaller blocks, or nearest to the block.
        many = np.flatnonzero(copies > 2)
        if window == 1:
            copies[many] = 1
        else:
            period = apart[many]
            reach = place[many] + period + stretches.common(place[many], place[many] + period, 1)
            known = np.clip((reach - size - first[many]) // period + 1, 0, copies[many])
            first[many] += known * period
            copies[many] -= known
        number = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        place = np.repeat(place, copies)
        yield place, np.repeat(first, copies) + number * np.repeat(apart, copies) - place


def find_runs(hashes: np.ndarray, first: np.ndarray, min_length: int = MIN_LENGTH) -> Runs:
    """All runs in texts whose words have ``hashes``; text i begins at word ``first[i]``.

    A run has at least ``min_length`` words (12 or more) and two periods, and no neighbouring word extends it.
    """
    # A word of its own after every text keeps runs from crossing into the next one.
    ends = first[1:] + np.arange(len(first) - 1)
    is_word = np.ones(len(hashes) + len(ends), bool)
    is_word[ends] = False
    distinct, codes = np.unique(hashes, return_inverse=True)
    words = np.empty(len(is_word), np.int64)
    words[is_word], words[ends] = codes, len(distinct) + np.arange(len(ends))

    suffixes, repeats = sort_suffixes(words)
    repeats = [r for r in repeats if r.size >= SMALLEST_BLOCK]
    found = [np.zeros((3, 0), np.int64)]
    if repeats:
        # Only suffixes that repeat a whole block matter; they keep their order.
        repeated = np.zeros(len(words), bool)
        repeated[repeats[0].places] = True
        slots = np.flatnonzero(repeated[suffixes])
        tree = WaveletTree(suffixes[slots])
        stretches = _Stretches(mix(words.astype(np.uint64)))
        for r in repeats:
            aligned = r.places % (SMALLEST_STEP if r.size == SMALLEST_BLOCK else r.size) == 0
            low = np.searchsorted(slots, r.low[aligned])
            blocks = Repeats(r.size, r.places[aligned], low, low + (r.high - r.low)[aligned])
            for place, period in _copies(tree, stretches, blocks):
                start = place - stretches.common(place, place + period, -1)
                length = place + period + stretches.common(place, place + period, 1) - start
                long = length >= np.maximum(min_length, 2 * period)
                found.append(np.stack((start, period, length))[:, long])
    start, period, length = np.unique(np.concatenate(found, axis=1), axis=1)
    # A stretch also repeats at multiples of its smallest period.
    order = np.lexsort((period, length, start))
    start, period, length = start[order], period[order], length[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, period, length = start[smallest], period[smallest], length[smallest]
    order = np.lexsort((period, start))
    return Runs((start - np.searchsorted(ends, start))[order], length[order], period[order])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed_text) per row of ``docs``.

    Words lie between ASCII white space and are compared unchanged.  ``runs`` lists every
    stretch of at least 12 words that repeats itself at least twice around: ``start`` (word number
    from 0), ``length`` and smallest ``period``, by start and period.  ``collapsed_text`` holds the
    words but those that lie in a run after its first period, joined by single spaces.  Null and
    empty texts have no runs and collapse to an empty text.  Every row is judged by itself, so
    repeated rows come back as often as they appear; an empty table gives no rows.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                found = find_runs(word_hashes(texts, words), words.first)
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, found.start + found.period, 1)
                np.add.at(change, found.start + found.length, -1)
                kept = np.cumsum(change[:-1]) == 0
                collapsed = []
                for row, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    text = texts.data[texts.offsets[row] : texts.offsets[row + 1]].tobytes().split()
                    collapsed.append(b" ".join(text if kept[a:b].all() else [text[i] for i in np.flatnonzero(kept[a:b])]).decode())
                edges = np.searchsorted(found.start, words.first)
                starts = found.start - np.repeat(words.first[:-1], np.diff(edges))
                runs = pa.StructArray.from_arrays([pa.array(starts), pa.array(found.length), pa.array(found.period)], fields=list(run_type))
                columns = [
                    batch.column("doc_id")[texts.rows.start : texts.rows.stop],
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs),
                    pa.array(collapsed, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed_text"])

    kinds = f"doc_id {id_type(docs)}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
    return docs.select("doc_id", "text").mapInArrow(run, kinds)
