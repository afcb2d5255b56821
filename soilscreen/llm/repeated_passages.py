"""Remove passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark finds
the smallest document of each hash.  The windows of a document that also start
in a smaller one are merged into maximal intervals and cut out.

A corpus has about as many windows as words, so they travel packed: one row per
task and part of the hash range holds many windows, and what repeats returns packed
by document.  A task first settles the
windows it sees more than once, keeping only the smallest document for each; a
passage shared by a third of all documents then adds one entry per task instead
of one per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilscreen.llm.text_arrays import (
    binary_rows,
    find_words,
    id_type,
    mix,
    text_slices,
    window_hashes,
    word_hashes,
)

# Text (bytes) whose windows make one part: some two million windows.
RANGE_BYTES = 12 << 20
# Windows that a task gathers before it settles and packs them.
GATHERED_WINDOWS = 2_000_000

_PACKED = "part int, docs binary, counts binary, hashes binary"


def _by_document(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group hashes by document: ids, where each one's hashes begin (with the end), and the hashes."""
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order]
    edges = np.concatenate((np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1)), [len(docs)]))
    return docs[edges[:-1]], edges, hashes


def _split_first(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the entries that belong to the smallest document of their hash (once), and of all larger ones."""
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    smallest = docs[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    return order[new], order[docs > smallest]


def _pack(part: np.ndarray, parts: int, docs: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """One row per part that has entries: its documents, how many hashes each has, and the hashes."""
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(edges)).tolist():
        own = order[edges[p] : edges[p + 1]]
        ids, starts, values = _by_document(docs[own], hashes[own])
        rows.append((p, ids.tobytes(), np.diff(starts).astype(np.int32).tobytes(), values.tobytes()))
    kinds = {"part": pa.int32(), "docs": pa.binary(), "counts": pa.binary(), "hashes": pa.binary()}
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every entry of packed rows."""
    packed = list(zip(*(table.column(c).to_pylist() for c in ("docs", "counts", "hashes"))))
    docs = [np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int32)) for ids, counts, _ in packed]
    hashes = [np.frombuffer(values, np.uint64) for _, _, values in packed]
    return np.concatenate([np.zeros(0, np.int64), *docs]), np.concatenate([np.zeros(0, np.uint64), *hashes])


def _hash_windows(parts: int, window: int):
    def packed(docs: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, later = _split_first(docs, hashes)
        part = (hashes[first] % np.uint64(parts)).astype(np.int64)
        settled = _document_part(docs[later], parts)
        yield from _pack(part, parts, docs[first], hashes[first]).to_batches()
        # Windows already known to repeat go to parts of their own, numbered after the others.
        yield from _pack(parts + settled, 2 * parts, docs[later], hashes[later]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, hashes, gathered = [], [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                start, found = window_hashes(word_hashes(texts, words), words, window)
                docs.append(ids[texts.rows][np.searchsorted(words.first, start, "right") - 1])
                hashes.append(found)
                gathered += len(found)
                if gathered >= GATHERED_WINDOWS:
                    yield from packed(np.concatenate(docs), np.concatenate(hashes))
                    docs, hashes, gathered = [], [], 0
        if gathered:
            yield from packed(np.concatenate(docs), np.concatenate(hashes))

    return run


def _document_part(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, hashes): windows of each document that also start in a document with a smaller id."""
    known = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / RANGE_BYTES))

    def later_windows(group: pa.Table) -> pa.Table:
        found, hashes = _unpack(group)
        if group.column("part")[0].as_py() < parts:
            later = _split_first(found, hashes)[1]
            found, hashes = found[later], hashes[later]
        return _pack(_document_part(found, parts), parts, found, hashes)

    def by_document(group: pa.Table) -> pa.Table:
        ids, edges, values = _by_document(*_unpack(group))
        return pa.table({"doc_id": ids, "hashes": binary_rows(values, edges)})

    by_hash = known.mapInArrow(_hash_windows(parts, window), _PACKED).groupBy("part").applyInArrow(later_windows, _PACKED)
    return by_hash.groupBy("part").applyInArrow(by_document, "doc_id bigint, hashes binary")


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) per row of ``docs``.

    Words lie between ASCII white space and are compared unchanged.  A word goes
    when it is covered by a window of ``window`` words that also starts in a
    document with a smaller ``doc_id``; all windows are judged on the input.  The
    kept words are joined by single spaces.  A null text has no words, a text
    shorter than a window keeps all, and a row without ``doc_id`` is neither
    earlier nor later than others, so it keeps all too.  Rows with the same
    ``doc_id`` don't count as earlier than each other.
    """
    marked = docs.select("doc_id", "text").join(repeated_windows(docs, window), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                start, found = window_hashes(word_hashes(texts, words), words, window)
                bounds = np.searchsorted(start, words.first)
                remove = np.zeros(len(words.start), bool)
                marks = batch.column("hashes")[texts.rows.start : texts.rows.stop]
                for row in np.flatnonzero(marks.is_valid()):
                    own = slice(bounds[row], bounds[row + 1])
                    listed = np.frombuffer(marks[row].as_py(), np.uint64)
                    for at in start[own][np.isin(found[own], listed)]:
                        remove[at : at + window] = True
                for row, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    text = texts.data[texts.offsets[row] : texts.offsets[row + 1]].tobytes().split()
                    gone = remove[a:b]
                    if gone.any():
                        text = [text[i] for i in np.flatnonzero(~gone)]
                    n_words.append(b - a)
                    n_removed.append(int(gone.sum()))
                    kept.append(b" ".join(text).decode())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    return marked.mapInArrow(run, f"doc_id {id_type(docs)}, n_words bigint, n_removed bigint, kept_text string")
