"""Packed sequences hold every token once, in order, with little padding."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from soilscreen.llm import packing


def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def lay_out(rows, key):
    """Token ids of every ``key``, put together from the pieces' places; fails on gaps and overlaps."""
    place = {"doc_id": "start", "sequence_id": "offset"}[key]
    parts = defaultdict(list)
    for r in rows:
        parts[r[key]].append((r[place], np.frombuffer(r["tokens"], "<u4")))
    whole = {}
    for k, found in parts.items():
        found.sort(key=lambda p: p[0])
        ends = np.cumsum([0, *(len(t) for _, t in found)])
        assert [at for at, _ in found] == ends[:-1].tolist()
        whole[k] = np.concatenate([t for _, t in found])
    return whole


def test_every_token_lies_in_one_piece(spark, make_docs):
    rng = random.Random(5)
    words = ["soil", " Lead", "\n", "naïve", "世界", "don't", "  ", "3.14", "<|endoftext|>", "\U0001f600"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 3, 80, 300, 900, 6000]))) for _ in range(150)] + [None, "", "x" * 9000]
    library = Tokenizer.from_file(vocabulary_path())
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, packing.END_TOKEN] for i, t in enumerate(texts)}
    rows = packing.pack_documents(make_docs(texts, "tokens").repartition(3), vocabulary_path()).collect()
    assert {d: t.tolist() for d, t in lay_out(rows, "doc_id").items()} == expected
    assert all(r.doc_tokens == len(expected[r.doc_id]) for r in rows)
    lengths = [len(t) for t in lay_out(rows, "sequence_id").values()]
    assert max(lengths) <= packing.CAPACITY
    padding = sum(0 if n & (n - 1) == 0 else packing.CAPACITY - n for n in lengths)
    assert padding < packing.SLACK * sum(lengths)


def test_a_class_fills_sequences_of_its_own_number():
    for capacity in (8, 100, 2048):
        for length in range(1, 3 * capacity):
            pieces = packing.class_lengths(length, capacity)
            assert sum(n for _, n in pieces) == length
            assert all(0 < k * n <= capacity < (k + 1) * n or n == capacity // k for k, n in pieces)
    documents = [(i, np.zeros(500 + i % 12, np.uint32)) for i in range(400)]
    sequences = list(packing.fill_sequences(iter(documents)))
    assert [p.doc_id for p in sequences[0]] == [0, 1, 2, 3]


def test_the_last_sequences_are_powers_of_two():
    sequences = list(packing.fill_sequences(iter([("a", np.arange(70, dtype=np.uint32)), ("b", np.arange(35, dtype=np.uint32))]), 100))
    assert [sum(len(p.tokens) for p in s) for s in sequences] == [100, 4, 1]
    assert np.concatenate([p.tokens for s in sequences for p in s if p.doc_id == "a"]).tolist() == list(range(70))


def test_odd_documents_and_an_empty_table(make_docs, odd_docs):
    rows = packing.pack_documents(odd_docs, vocabulary_path()).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert sum(r.start == 0 for r in rows) == odd_docs.count()
    assert sum(r.doc_id is None for r in rows) == 2
    assert packing.pack_documents(make_docs([]), vocabulary_path()).count() == 0
