"""Pack tokenised documents into training sequences of a fixed length.

Pieces are sorted into classes by the reciprocal of their share of a sequence: a
piece of class k is so long that k of its kind fill a sequence and k + 1 don't fit.
A sequence of class k therefore takes exactly k pieces, whatever else arrives, and every
task fills its own sequences without knowing of the others: nothing is shuffled.

A document that is longer than a sequence, or whose class would leave too much of a
sequence empty, is cut so that its first part fills its share and the rest
belongs to a higher class.  What is left in a task's open sequences at its end is laid end
to end, and the last of it fills sequences whose lengths are powers of two.
"""

from __future__ import annotations

import functools
import json
from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from soilscreen.llm.bpe import byte_characters
from soilscreen.llm.text_arrays import id_type, text_slices

CAPACITY = 2048
END_TOKEN = 1
# Largest part of a sequence that whole pieces of one class may leave empty.
SLACK = 1 / 32

# Words of this kind of vocabulary: English contractions, letters, digits, other characters, white space.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Piece(NamedTuple):
    """Tokens of a document from ``start`` on, and how many tokens the whole document has."""

    doc_id: Any
    start: int
    tokens: np.ndarray
    doc_tokens: int


def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a ``tokenizers`` JSON file of a byte-level model whose token ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    code = {character: byte for byte, character in enumerate(byte_characters())}
    ranks = {bytes(map(code.__getitem__, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=1 << 16)
def class_lengths(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> tuple[tuple[int, int], ...]:
    """Cut ``length`` tokens into pieces: (class, tokens) of each, in order."""
    pieces = []
    while length:
        k = capacity // length
        if k and capacity - k * length <= slack * capacity:
            pieces.append((k, length))
            break
        pieces.append((k + 1, capacity // (k + 1)))
        length -= capacity // (k + 1)
    return tuple(pieces)


def fill_end_to_end(pieces: list[Piece], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """Sequences without any padding: full ones, then ones whose lengths are powers of two."""
    total = sum(len(p.tokens) for p in pieces)
    rest = total % capacity
    rooms = [capacity] * (total // capacity) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    waiting = pieces[::-1]
    for room in rooms:
        sequence = []
        while room:
            piece = waiting.pop()
            if len(piece.tokens) > room:
                waiting.append(piece._replace(start=piece.start + room, tokens=piece.tokens[room:]))
                piece = piece._replace(tokens=piece.tokens[:room])
            sequence.append(piece)
            room -= len(piece.tokens)
        yield sequence


def fill_sequences(documents: Iterator[tuple[Any, np.ndarray]], capacity: int = CAPACITY, slack: float = SLACK) -> Iterator[list[Piece]]:
    """Pack (doc_id, tokens) into sequences; at most one sequence per class is open at a time."""
    still_open = defaultdict(list)
    for doc_id, tokens in documents:
        start = 0
        for k, length in class_lengths(len(tokens), capacity, slack):
            still_open[k].append(Piece(doc_id, start, tokens[start : start + length], len(tokens)))
            start += length
            if len(still_open[k]) == k:
                yield still_open.pop(k)
    yield from fill_end_to_end([piece for _, pieces in sorted(still_open.items()) for piece in pieces], capacity)


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """(doc_id, start, tokens, doc_tokens, sequence_id, offset): the pieces that make up the sequences.

    Every document is its text's token ids (a special token spelled out in a text gets its own
    id) and ``end_token``.  ``tokens`` holds a piece's ids as little-endian unsigned 32-bit integers,
    ``start`` and ``offset`` say where it begins in its document and in its sequence.  Sequences
    of other lengths than ``capacity`` or a power of two are meant to be padded to ``capacity``.  A null or
    empty text is just the end token; repeated rows, also without ``doc_id``, are documents of
    their own; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_encoding(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode_to_numpy
        first_id = TaskContext.get().partitionId() << 33
        id_kind = pa.null()

        def documents() -> Iterator[tuple[Any, np.ndarray]]:
            nonlocal id_kind
            for batch in batches:
                id_kind = batch.schema.field("doc_id").type
                for part in text_slices(batch.column("text")):
                    rows = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
                    for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                        yield doc_id, np.append(encode(text or "", allowed_special="all"), np.uint32(end_token))

        def rows(found: list[tuple[int, int, Piece]]) -> pa.RecordBatch:
            columns = {
                "doc_id": pa.array([p.doc_id for _, _, p in found], id_kind),
                "start": pa.array([p.start for _, _, p in found], pa.int64()),
                "tokens": pa.array([p.tokens.astype("<u4").tobytes() for _, _, p in found], pa.binary()),
                "doc_tokens": pa.array([p.doc_tokens for _, _, p in found], pa.int64()),
                "sequence_id": pa.array([s for s, _, _ in found], pa.int64()),
                "offset": pa.array([o for _, o, _ in found], pa.int64()),
            }
            return pa.RecordBatch.from_pydict(columns)

        found = []
        for number, sequence in enumerate(fill_sequences(documents(), capacity)):
            offset = 0
            for piece in sequence:
                found.append((first_id + number, offset, piece))
                offset += len(piece.tokens)
            if len(found) >= 2000:
                yield rows(found)
                found = []
        if found:
            yield rows(found)

    kinds = f"doc_id {id_type(docs)}, start bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text").mapInArrow(run, kinds)
