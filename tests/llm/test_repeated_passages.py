"""Passage removal against a plain search of every window in every smaller document."""

import random

import numpy as np

from soilscreen.llm import repeated_passages as rp


def plain_removal(docs, size):
    words = {i: (t or "").encode().split() for i, t in docs}
    starts = {}
    for i, w in words.items():
        for a in range(len(w) - size + 1):
            key = tuple(w[a : a + size])
            starts[key] = min(starts.get(key, i), i)
    out = {}
    for i, w in words.items():
        gone = {a + k for a in range(len(w) - size + 1) if starts[tuple(w[a : a + size])] < i for k in range(size)}
        out[i] = (len(w), len(gone), b" ".join(x for a, x in enumerate(w) if a not in gone).decode())
    return out


def made_texts(rng, count):
    vocabulary = ["é", "Alpha", "alpha", "\x1f", "0", "beta.", "γ"] + [f"w{i}" for i in range(50)]
    passages = [rng.choices(vocabulary, k=rng.randint(10, 40)) for _ in range(6)]
    texts = []
    for _ in range(count):
        parts = [rng.choices(vocabulary, k=rng.randint(0, 30)), rng.choice(passages), rng.choices(vocabulary, k=rng.randint(0, 30))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p))
    return texts


def test_same_words_go_as_by_plain_search(make_docs, monkeypatch):
    rng = random.Random(3)
    texts = made_texts(rng, 60) + ["", None, "a b c", "loop " * 40, "loop " * 30]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    monkeypatch.setattr(rp, "RANGE_BYTES", 2000)
    for window in (13, 5):
        rows = rp.remove_repeated_passages(make_docs(docs, "kept_text").repartition(5), window).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_removal(docs, window)


def test_a_task_settles_repeats_it_sees_itself():
    docs, hashes = np.array([5, 3, 9, 3, 4]), np.array([7, 7, 7, 8, 8], np.uint64)
    first, later = rp._split_first(docs, hashes)
    assert sorted(first.tolist()) == [1, 3] and sorted(later.tolist()) == [0, 2, 4]


def test_odd_rows_and_empty_table(odd_docs, make_docs):
    rows = rp.remove_repeated_passages(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_removed == 0 for r in rows)
    assert rp.remove_repeated_passages(make_docs([])).count() == 0
