"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

A task gathers the distinct words of many texts, lays their symbols out end to
end and indexes every adjacent pair by its merge rank: rank -> all positions.
The lowest active rank is applied to all its positions at once; the pairs that a
merge creates join the lists of their own ranks.  Each distinct word is thus
encoded once per task, however often it occurs, and nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from soilscreen.llm.text_arrays import id_type, text_slices

# Text (bytes) whose distinct words are encoded together.
GATHERED_BYTES = 8 << 20
# Word bytes whose pairs are looked up together.
PAIRS_AT_ONCE = 1 << 18
WORD_END = "</w>"
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Python and the library know different versions of Unicode, which disagree on marks and on characters new to one of them.
_RECENT = regex.compile(r"[\p{M}\p{Cn}]")


class Vocabulary(NamedTuple):
    """Tokens by id, the pieces of a word's bytes (inside a word, and as its last byte), and the merges."""

    tokens: list[str]
    inner: np.ndarray
    final: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    at_once: np.ndarray
    word_pattern: str
    special: dict[str, int]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file of a lower-casing, byte-level model with word ends."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model = stored["model"]
    if model["end_of_word_suffix"] != WORD_END or model["type"] != "BPE":
        raise ValueError(f"{path} is not a BPE vocabulary with word ends")
    ids = model["vocab"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    tokens = [""] * (1 + max(*ids.values(), *special.values()))
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    left = np.array([ids[a] for a, _ in merges], np.int64)
    right = np.array([ids[b] for _, b in merges], np.int64)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    keys = left * len(tokens) + right
    order = np.argsort(keys)
    # A merge may touch all its places at once if no pair with its result has a lower rank.
    lowest = np.full(len(tokens), len(merges))
    np.minimum.at(lowest, left, np.arange(len(merges)))
    np.minimum.at(lowest, right, np.arange(len(merges)))
    pattern = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    characters = byte_characters()
    return Vocabulary(
        tokens=tokens,
        inner=np.array([ids[c] for c in characters]),
        final=np.array([ids[c + WORD_END] for c in characters]),
        left=left,
        right=right,
        merged=merged,
        pair_keys=keys[order],
        pair_ranks=order,
        at_once=lowest[merged] > np.arange(len(merges)),
        word_pattern=pattern,
        special=special,
    )


def _distinct(at: np.ndarray) -> np.ndarray:
    at = np.sort(at)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    return at[new]


class _PairIndex:
    """Positions of adjacent symbol pairs by merge rank."""

    def __init__(self, vocabulary: Vocabulary, symbols: np.ndarray, after: np.ndarray):
        self.vocabulary, self.symbols, self.after = vocabulary, symbols, after
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, at: np.ndarray) -> None:
        """Index the pairs that begin at ``at``."""
        at = at[self.after[at] >= 0]
        keys = self.symbols[at].astype(np.int64) * len(self.vocabulary.tokens) + self.symbols[self.after[at]]
        found = np.minimum(np.searchsorted(self.vocabulary.pair_keys, keys), len(self.vocabulary.pair_keys) - 1)
        known = self.vocabulary.pair_keys[found] == keys
        at, ranks = at[known], self.vocabulary.pair_ranks[found[known]]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)] if len(ranks) else [0]
        for a, b in zip(edges, edges[1:]):
            self.put(int(ranks[a]), at[a:b])

    def put(self, rank: int, at: np.ndarray) -> None:
        if rank not in self.places:
            self.places[rank] = []
            heapq.heappush(self.active, rank)
        self.places[rank].append(at)

    def take(self) -> tuple[int, np.ndarray]:
        """The lowest active rank and the places where its pair still stands, in order."""
        rank = heapq.heappop(self.active)
        at = _distinct(np.concatenate(self.places.pop(rank)))
        at = at[(self.symbols[at] == self.vocabulary.left[rank]) & (self.after[at] >= 0)]
        return rank, at[self.symbols[self.after[at]] == self.vocabulary.right[rank]]


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and where each word's ids begin (with the total at the end)."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    first = np.concatenate(([0], np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)))))
    data = np.frombuffer("".join(words).encode(), np.uint8)
    # Positions and symbols take 4 bytes each, as there are several for every byte of the words.
    symbols = vocabulary.inner[data].astype(np.int32)
    symbols[first[1:] - 1] = vocabulary.final[data[first[1:] - 1]]
    after, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
    after[first[1:] - 1], before[first[:-1]] = -1, -1
    word_of = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(first))
    index = _PairIndex(vocabulary, symbols, after)
    for at in range(0, len(data), PAIRS_AT_ONCE):
        index.add(np.arange(at, min(at + PAIRS_AT_ONCE, len(data)), dtype=np.int32))
    while index.active:
        rank, at = index.take()
        if not len(at):
            continue
        if vocabulary.left[rank] == vocabulary.right[rank]:
            # In a run of equal symbols every second pair overlaps the one before it.
            new_run = np.ones(len(at), bool)
            new_run[1:] = after[at[:-1]] != at[1:]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        if not vocabulary.at_once[rank]:
            # A merge here can create a pair of lower rank, which comes first within its word.
            leftmost = np.ones(len(at), bool)
            leftmost[1:] = word_of[at[1:]] != word_of[at[:-1]]
            if not leftmost.all():
                index.put(rank, at[~leftmost])
            at = at[leftmost]
        gone = after[at]
        symbols[at], symbols[gone] = vocabulary.merged[rank], -1
        after[at] = after[gone]
        linked = after[at] >= 0
        before[after[at[linked]]] = at[linked]
        index.add(_distinct(np.concatenate((before[at][before[at] >= 0], at))))
    kept = symbols >= 0
    return symbols[kept], np.concatenate(([0], np.cumsum(kept)))[first]


def _numbering() -> defaultdict[str, int]:
    """Numbers every new key from 0 on.

    The counter is no part of the dictionary: one that refers to itself would stay in memory long after its last use.
    """
    return defaultdict(count().__next__)


def _joined(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The stretches ``values[start:start + length]`` end to end."""
    ends = np.cumsum(length)
    return values[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Splits texts into words and encodes them, many texts at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find_words = regex.compile(vocabulary.word_pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.normalise = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.split_words = pre_tokenizers.Split(Regex(vocabulary.word_pattern), "removed", invert=True).pre_tokenize_str
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split

    def _chunks(self, text: str) -> list[str] | list[tuple[str]]:
        """The text between white space, normalised; no word reaches across white space.

        A text with characters that Unicode versions treat differently is left to the library, which gives single words.
        """
        if not text.isascii() and _RECENT.search(text):
            return [(word,) for word, _ in self.split_words(self.normalise(text))]
        # Each capital sigma becomes a plain small one; str.lower() would pick another at a word's end.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also breaks at these four control characters, which belong to words here.
        return regex.split(r"\p{White_Space}+", text) if _SEPARATORS.search(text) else text.split()

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of every text; special tokens spelled out in a text get their own ids."""
        special = list(self.vocabulary.special)
        chunks = _numbering()
        rows = []
        for text in texts:
            if "<|" in text:
                found = []
                for i, part in enumerate(self.split_special(text)):
                    found += [-1 - special.index(part)] if i % 2 else [chunks[c] for c in self._chunks(part)]
            else:
                found = list(map(chunks.__getitem__, self._chunks(text)))
            rows.append(np.array(found, np.int32))
        # Chunks share most of their words, so each distinct word is kept and encoded once.
        words, word_codes, edges = _numbering(), array("i"), array("q", [0])
        for chunk in chunks:
            word_codes.extend(map(words.__getitem__, chunk if isinstance(chunk, tuple) else self.find_words(chunk)))
            edges.append(len(word_codes))
        del chunks
        word_ids, word_start = encode_words(list(words), self.vocabulary)
        codes = np.array(word_codes)
        n = np.diff(word_start)[codes]
        first = np.concatenate(([0], np.cumsum(n)))[np.array(edges)]
        # The special tokens follow in reverse order, where their negative codes find them.
        ids = np.concatenate((_joined(word_ids, word_start[codes], n), [self.vocabulary.special[s] for s in reversed(special)])).astype(np.uint32)
        start = np.concatenate((first[:-1], first[-1] + np.arange(len(special))))
        length = np.concatenate((np.diff(first), np.ones(len(special), np.int64)))
        return [_joined(ids, start[row], length[row]) for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as this kind of vocabulary (without a decoder) is written out."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, tokens, decoded_text) per row of ``docs``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.  Null and
    empty texts, and texts of white space only, have no tokens.  Every row is
    encoded by itself, so repeated rows come back as often as they appear, and an
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part in text_slices(batch.column("text"), GATHERED_BYTES):
                rows = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
                found = encoder.encode(t.as_py() or "" for t in rows.column("text"))
                for at in range(0, len(found), 1000):
                    ids = found[at : at + 1000]
                    columns = [
                        rows.column("doc_id")[at : at + 1000],
                        pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                        pa.array([encoder.decode(i) for i in ids], pa.string()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "decoded_text"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type(docs)}, tokens binary, decoded_text string")
