"""Words of many texts as numpy arrays, straight from Arrow's string buffers.

Operators that look at every word of every text run inside Arrow-batched map
tasks.  Turning a batch into arrays of word positions lets them count, hash and
compare words without a Python object per word.  Memory stays bounded: a batch
is cut into slices of a few megabytes (a longer single text is a slice of its
own), and hashes are computed block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
HASH_BLOCK = 1 << 20

_BYTES = np.arange(256)
# Words between ASCII white space (space, tab, line ends).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Words of ASCII letters, digits and every non-ASCII character.
ALNUM = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
ASCII_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


class Texts(NamedTuple):
    """Some rows of a batch: their UTF-8 bytes end to end, and where each row begins."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte positions of every word, and the first word of each row (with the total at the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column (null counts as empty) into slices of about ``slice_bytes``."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield Texts(slice(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Positions of the longest runs of ``word_bytes``; a word never crosses two rows."""
    inside = word_bytes[texts.data]
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    start = np.flatnonzero(inside & (~before | edge[:n]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * HASH_BLOCK:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so any part of them can serve as a key."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[s:e]`` for each range; equal ranges hash alike wherever they lie.

    Prefix sums of ``value * base^position`` give any range's polynomial by one
    subtraction; multiplying by the inverse power moves it to position 0.
    ``start`` and ``end`` must not decrease.
    """
    out = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        origin = start[done]
        to = max(done + 1, int(np.searchsorted(end, origin + HASH_BLOCK, "right")))
        s, e = start[done:to] - origin, end[done:to] - origin
        part = values[origin : origin + e[-1]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * _power_table(_BASE, len(part)), dtype=np.uint64)))
        out[done:to] = (sums[e] - sums[s]) * _power_table(_INVERSE, len(part) + 1)[s]
        done = to
    return mix(out)


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """64-bit hash of every word, with ``lower`` ignoring the case of ASCII letters."""
    return range_hashes(ASCII_LOWER[texts.data] if lower else texts.data, words.start, words.end)


def window_hashes(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every window of ``size`` consecutive words inside one row."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero(np.arange(len(hashes)) + size <= last)
    return start, range_hashes(hashes, start, start + size)


def row_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values[edges[i]:edges[i + 1]]`` for every i; an empty range gives 0."""
    totals = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[edges]
    return totals[1:] - totals[:-1]


def repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier item of their row, and which equal any other item of it."""
    order = np.lexsort((hashes, rows))
    same = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    later, shared = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def binary_rows(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[edges[i]:edges[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(edges) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def id_type(docs) -> str:
    """SQL type of ``doc_id``, for the schema of a result that carries it along."""
    return docs.schema["doc_id"].dataType.simpleString()
