"""Token counts of texts under a unigram language model over a given vocabulary.

The model splits a word into the pieces with the highest total score.  The best
score of a prefix doesn't depend on what follows, so the distinct words of many
texts form a trie whose nodes hold that score and its number of pieces, worked
out once for all words that share the prefix.  The end node of a word gives its
token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from soilscreen.llm.text_arrays import id_type, text_slices

WORD_START = "▁"
# Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
UNKNOWN_PENALTY = 10.0


class Pieces(NamedTuple):
    """Score of every piece and (minus infinity) of every other ending of one; score of an unknown character."""

    scores: dict[str, float]
    unknown: float


def load_pieces(path: str) -> Pieces:
    """Read the pieces of a SentencePiece model and score them as log-probabilities.

    The file lists its pieces from frequent to rare without probabilities, so the
    r-th piece gets the share 1/r of Zipf's law.  Control and byte tokens stand
    for no text and take no part.
    """
    model = SentencePieceProcessor(model_file=path)
    usable = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / r for r in range(1, len(usable) + 1)))
    scores = {piece: -math.log(r) - total for r, piece in enumerate(usable, 1)}
    endings = {piece[i:]: -math.inf for piece in usable for i in range(1, len(piece))}
    return Pieces(endings | scores, min(scores.values()) - UNKNOWN_PENALTY)


def count_tokens(words: list[str], pieces: Pieces) -> dict[str, int]:
    """Number of tokens of each distinct word; a character in no piece counts one per UTF-8 byte.

    The sorted words are the trie's depth-first order: the path to the last word
    is kept, cut back to the prefix it shares with the next, and extended.
    """
    scores, unknown = pieces.scores.get, pieces.unknown
    counts = {}
    last, best, used = "", [0.0], [0]
    for word in sorted(words):
        text = WORD_START + word
        shared = 0
        for a, b in zip(last, text):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], used[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            top = best[end - 1] + unknown
            tokens = used[end - 1] + len(text[end - 1].encode())
            for start in range(end - 1, -1, -1):
                score = scores(text[start:end])
                if score is None:
                    break
                if best[start] + score > top:
                    top, tokens = best[start] + score, used[start] + 1
            best.append(top)
            used.append(tokens)
        counts[word] = used[-1]
        last = text
    return counts


def count_document_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) per row of ``docs``.

    Words are split at white space, as Python's ``str.split`` does.  Null and empty
    texts, and texts of white space only, have 0 words and tokens.  Every row is
    counted by itself, so repeated rows come back as often as they appear, and an
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for part in text_slices(batch.column("text"), 8 << 20):
                rows = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
                words = [(t or "").split() for t in rows.column("text").to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                known |= count_tokens(list(set().union(*words) - known.keys()), shared.value)
                tokens = [sum(map(known.__getitem__, w)) for w in words]
                columns = [rows.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array(tokens, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type(docs)}, n_words bigint, n_tokens bigint")
