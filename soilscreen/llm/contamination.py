"""Documents that contain items of a benchmark.

A test item is short and a document may be very long, so their overall
similarity says little; what counts is the share of the item's word shingles
that the document holds (containment).  Items are grouped by size.  Each group
keeps, per item, a MinHash sketch: the item's smallest shingle hashes, as many as
an item of the group's largest size can miss, plus one.  A document that holds
the required share of an item therefore holds at least one hash of its sketch,
and no match is lost.  Every document's shingles are looked up among the
sketches, and each candidate is verified on the words themselves.

An item shorter than a shingle has all of its words as its only shingle, and the
documents' shingles of that length are looked up too.  Scripts that put no spaces
between words count every character as a word, as an item would otherwise only be
found where it fills a whole sentence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from soilscreen.llm.text_arrays import (
    ALNUM,
    Texts,
    Words,
    find_words,
    id_type,
    text_slices,
    window_hashes,
    word_hashes,
)

# Most text of test items (bytes) that is sent to the tasks at once; more items take more passes.
# In a task the items take some 40 times as much memory, as every shingle keeps its words.
BLOCK_BYTES = 8 << 20


# First and last characters of scripts without spaces between words: Thai and Lao, Tibetan, Burmese, Khmer,
# kana with the ideographic marks, Chinese characters with their later blocks, half-width kana.
UNSPACED = np.array(
    [
        (0x0E00, 0x0EFF),
        (0x0F00, 0x0FFF),
        (0x1000, 0x109F),
        (0x1780, 0x17FF),
        (0x3005, 0x3007),
        (0x3021, 0x302F),
        (0x3031, 0x312F),
        (0x31A0, 0x31FF),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0xFF66, 0xFF9F),
        (0x20000, 0x3FFFF),
    ]
)
# Their punctuation, which parts words as ASCII punctuation does.
WIDE_MARKS = np.array(
    [(0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]
)


class Item(NamedTuple):
    item_id: Any
    shingles: dict[int, bytes]


class Sketches(NamedTuple):
    """Sketch hashes of shingles of ``size`` words in ascending order, with the item of each, and the items themselves."""

    size: int
    hashes: np.ndarray
    owners: np.ndarray
    items: list[Item]


def _shingle_text(texts: Texts, words: Words, at: int, size: int) -> bytes:
    return b" ".join(texts.data[s:e].tobytes().lower() for s, e in zip(words.start[at : at + size], words.end[at : at + size]))


def _within(code: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which characters lie in one of the ascending ``ranges``."""
    at = np.searchsorted(ranges[:, 0], code, "right") - 1
    return (at >= 0) & (code <= ranges[at, 1])


def _words(texts: Texts) -> Words:
    """Runs of ASCII letters, digits and non-ASCII characters, with a word for every character of an unspaced script."""
    words = find_words(texts, ALNUM)
    lead = np.flatnonzero(texts.data >= 0xE0)
    if not len(lead):
        return words
    # UTF-8: three bytes from 0xE0 on, four from 0xF0 on.  A text may be cut off inside its last character.
    long = texts.data[lead] >= 0xF0
    code = texts.data[lead].astype(np.int64) & np.where(long, 0x07, 0x0F)
    tail = texts.data.take(lead + np.arange(1, 4)[:, None], mode="clip") & 0x3F
    code = code << 12 | tail[0].astype(np.int64) << 6 | tail[1]
    code = np.where(long, code << 6 | tail[2], code)
    alone, mark = _within(code, UNSPACED), _within(code, WIDE_MARKS)
    cut = alone | mark
    if not cut.any():
        return words
    # Every such character ends the word before it and begins a new one after it.
    after = lead[cut] + 3 + long[cut]
    edges = np.unique(np.concatenate((lead[cut], after)))
    inside = np.searchsorted(words.start, edges, "right") - 1
    edges = edges[(edges > words.start[inside]) & (edges < words.end[inside])]
    start, end = np.union1d(words.start, edges), np.union1d(words.end, edges)
    kept = ~np.isin(start, lead[mark])
    return Words(start[kept], end[kept], np.searchsorted(start[kept], texts.offsets))


def sketch_items(item_ids: list, texts: list[str | None], shingle: int = 5, containment: float = 0.8) -> list[Sketches]:
    """Sketches for each length of shingles: ``shingle`` words, or all words of an item that has fewer."""
    items = defaultdict(list)
    for part in text_slices(pa.array(texts, pa.string())):
        words = _words(part)
        hashes = word_hashes(part, words, lower=True)
        n_words = np.minimum(np.diff(words.first), shingle)
        for size in np.unique(n_words[n_words > 0]).tolist():
            start, found = window_hashes(hashes, words, size)
            bounds = np.searchsorted(start, words.first)
            for row in np.flatnonzero(n_words == size).tolist():
                own = slice(bounds[row], bounds[row + 1])
                shingles = {int(h): _shingle_text(part, words, s, size) for h, s in zip(found[own], start[own])}
                items[size].append(Item(item_ids[part.rows.start + row], shingles))
    return [_sketch(size, found, containment) for size, found in sorted(items.items())]


def _sketch(size: int, items: list[Item], containment: float) -> Sketches:
    """Group items by their number of shingles (powers of two) and keep each item's smallest shingle hashes."""
    by_size = defaultdict(list)
    for i, item in enumerate(items):
        by_size[len(item.shingles).bit_length()].append(i)
    pairs = []
    for members in by_size.values():
        largest = max(len(items[i].shingles) for i in members)
        length = largest - math.ceil(containment * largest - 1e-9) + 1
        pairs += [(h, i) for i in members for h in sorted(items[i].shingles)[:length]]
    pairs.sort()
    return Sketches(size, np.array([h for h, _ in pairs], np.uint64), np.array([i for _, i in pairs], np.int64), items)


def _matches(texts: Texts, block: list[Sketches], containment: float) -> Iterator[tuple[int, Any, float]]:
    """(row, item id, containment) of every item that a row holds."""
    words = _words(texts)
    hashes = word_hashes(texts, words, lower=True)
    for sketches in block:
        yield from _matches_of_size(texts, words, *window_hashes(hashes, words, sketches.size), sketches, containment)


def _matches_of_size(
    texts: Texts, words: Words, start: np.ndarray, hashes: np.ndarray, sketches: Sketches, containment: float
) -> Iterator[tuple[int, Any, float]]:
    low = np.searchsorted(sketches.hashes, hashes, "left")
    hit = np.flatnonzero(sketches.hashes[np.minimum(low, len(sketches.hashes) - 1)] == hashes)
    if not len(hit):
        return
    rows = np.searchsorted(words.first, start[hit], "right") - 1
    high = np.searchsorted(sketches.hashes, hashes[hit], "right")
    candidates = {(int(r), int(i)) for r, a, b in zip(rows, low[hit], high) for i in sketches.owners[a:b]}
    bounds = np.searchsorted(start, words.first)
    by_row = defaultdict(list)
    for row, item in sorted(candidates):
        by_row[row].append(item)
    for row, found in by_row.items():
        own = hashes[bounds[row] : bounds[row + 1]]
        distinct, place = np.unique(own, return_index=True)
        for i in found:
            item = sketches.items[i]
            wanted = np.fromiter(item.shingles, np.uint64, len(item.shingles))
            at = np.minimum(np.searchsorted(distinct, wanted), len(distinct) - 1)
            held = sum(
                _shingle_text(texts, words, start[bounds[row] + place[p]], sketches.size) == item.shingles[int(h)]
                for h, p in zip(wanted, at)
                if distinct[p] == h
            )
            if held >= containment * len(wanted) - 1e-9:
                yield row, item.item_id, held / len(wanted)


def _item_blocks(benchmark: DataFrame, shingle: int, containment: float, block_bytes: int) -> Iterator[list[Sketches]]:
    """Sketches of the benchmark, in blocks of bounded size."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        sketches = sketch_items([r.item_id for r in rows], [r.text for r in rows], shingle, containment)
        if sketches:
            yield sketches


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds at least ``containment`` of an item's shingles.

    Words are runs of ASCII letters, digits and non-ASCII characters, and ASCII
    case is ignored; in scripts without spaces, such as Chinese, Japanese and Thai,
    every character is a word.  An item of fewer than ``shingle`` words matches where
    all of them stand in a row.  Texts without words never match.  Repeated documents are
    reported once per row, repeated items once.  The documents are scanned once
    per block of ``block_bytes`` of benchmark text, and never shuffled.
    """
    kinds = f"doc_id {id_type(docs)}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, containment double"
    context = docs.sparkSession.sparkContext
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = docs.sparkSession.createDataFrame([], kinds)
    for sketches in _item_blocks(benchmark, shingle, containment, block_bytes):
        shared = context.broadcast(sketches)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, items, shares = [], [], []
                for texts in text_slices(batch.column("text")):
                    for row, item, share in _matches(texts, shared.value, containment):
                        ids.append(batch.column("doc_id")[texts.rows.start + row].as_py())
                        items.append(item)
                        shares.append(share)
                columns = [pa.array(ids, batch.schema.field("doc_id").type), pa.array(items, item_type), pa.array(shares, pa.float64())]
                if ids:
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(run, kinds))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, judged as in :func:`find_contamination`."""
    context = docs.sparkSession.sparkContext
    for sketches in _item_blocks(benchmark, shingle, containment, BLOCK_BYTES):
        shared = context.broadcast(sketches)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for texts in text_slices(batch.column("text")):
                    for row, _, _ in _matches(texts, shared.value, containment):
                        clean[texts.rows.start + row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
