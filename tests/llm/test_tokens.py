"""Encoding, decoding and token counts against the tokenizers library."""

import gc
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from soilscreen.llm import bpe, token_counts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    "Hello  wörld 12 <|endoftext|>it's ΑΣ 你",
    "aaaaaaa aaaa!!!!!!!!!! ------ banana bananas",
    "".join(map(chr, range(0x250))),
    "\x1c\x1d\x85\xa0​y",
    "I'Ve DON'T İstanbul ﬁ Å Ω é",
    "<|startoftext|><|endoftext|> <| x <|ENDOFTEXT|>",
    "ha" * 2000,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    letters = "aabcdeefghiijklmnoopqrstuuvwxyzé'1. \n"
    # Marks, and characters that only recent versions of Unicode know.
    recent = [chr(c) for c in (0x0898, 0x088F, 0x1AC7, 0x1C89, 0x0301, 0x0327, 0xA7CB, 0x10D4A)]
    mixed = ["".join(rng.choices([*"aeSΣ1. ", *recent, *map(chr, range(0x900, 0x990))], k=40)) for _ in range(200)]
    return [*TEXTS, *mixed, *("".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(200))]


def test_documents_encode_and_decode_as_the_library_does(make_docs, texts):
    library = Tokenizer.from_file(WORDS)
    for row in bpe.encode_documents(make_docs(texts, "tokens"), WORDS).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids, texts[row.doc_id]
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_merges_of_lower_rank_come_first_within_a_word():
    vocabulary = bpe.load_vocabulary(WORDS)
    words = ["banana", "anananan", "!!!!!!!", "the", "x"]
    at_once = bpe.encode_words(words, vocabulary)
    one_by_one = bpe.encode_words(words, vocabulary._replace(at_once=np.zeros_like(vocabulary.at_once)))
    assert all((a == b).all() for a, b in zip(at_once, one_by_one))


def test_encoding_takes_each_word_once_and_keeps_none(monkeypatch):
    encoder = bpe.Encoder(bpe.load_vocabulary(WORDS))
    taken = []
    encode_words = bpe.encode_words
    monkeypatch.setattr(bpe, "encode_words", lambda words, vocabulary: taken.append(len(words)) or encode_words(words, vocabulary))
    gc.disable()
    try:
        encoder.encode(["(unrepeated unrepeated, unrepeated)", "unrepeated. unrepeated"])
        left = [x for x in gc.get_objects() if isinstance(x, dict) and "unrepeated" in x]
    finally:
        gc.enable()
    # The word and its four marks.
    assert taken == [5] and not left


def test_token_counts_equal_a_unigram_model(make_docs, texts):
    pieces = token_counts.load_pieces(PIECES)
    scored = [(p, s) for p, s in pieces.scores.items() if s > float("-inf")]
    byte_tokens = [(f"<0x{b:02X}>", -1e9) for b in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", pieces.unknown), *byte_tokens, *scored], 0, True))
    for row in token_counts.count_document_tokens(make_docs(texts, "n_tokens"), PIECES).collect():
        words = texts[row.doc_id].split()
        assert row.n_words == len(words)
        assert row.n_tokens == sum(len(library.encode(token_counts.WORD_START + w).ids) for w in words)


def test_odd_rows_and_empty_table(odd_docs, make_docs):
    encoded = bpe.encode_documents(odd_docs, WORDS).collect()
    counted = token_counts.count_document_tokens(odd_docs, PIECES).collect()
    assert len(encoded) == len(counted) == odd_docs.count()
    assert sum(r.n_tokens == 0 for r in counted) == sum(r.tokens == b"" for r in encoded) == 7
    assert bpe.encode_documents(make_docs([]), WORDS).count() == 0
    assert token_counts.count_document_tokens(make_docs([]), PIECES).count() == 0
