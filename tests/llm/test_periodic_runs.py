"""Periodic runs against a search over every period, and the parts of the index against plain ones."""

import random

import numpy as np
import pytest

from soilscreen.llm import periodic_runs
from soilscreen.llm.word_index import WaveletTree, sort_suffixes


def plain_runs(words, min_length=12):
    """(start, length, period) of every run, found by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts(rng):
    """Random, periodic and nested texts over few words, so that many runs of many kinds occur."""
    texts = []
    for _ in range(300):
        alphabet = "abcdefghij"[: rng.choice([1, 2, 3, 10])]
        words = []
        for _ in range(rng.randint(0, 4)):
            unit = rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 6, 7, 8, 15, 16, 31, 40]))
            if rng.random() < 0.3:
                unit = unit * rng.randint(2, 6) + rng.choices(alphabet, k=1)
            words += (unit * rng.randint(1, 7))[: rng.randint(1, 400)]
        texts.append(" ".join(words))
    return texts


def test_finds_the_same_runs_as_a_plain_search(make_docs):
    texts = made_texts(random.Random(7))
    rows = periodic_runs.collapse_runs(make_docs(texts, "runs")).collect()
    assert len(rows) == len(texts)
    total = 0
    for r in rows:
        words = texts[r.doc_id].split()
        expected = plain_runs(words)
        assert [tuple(x) for x in r.runs] == expected, texts[r.doc_id]
        assert r.collapsed_text == plain_collapse(words, expected)
        total += len(expected)
    assert total > 500


@pytest.mark.parametrize("length", [1, 63, 64, 65, 1000])
def test_wavelet_tree_counts_and_selects(length):
    rng = np.random.default_rng(length)
    values = rng.permutation(3 * length)[:length]
    tree = WaveletTree(values)
    low = rng.integers(0, length, 200)
    high = rng.integers(low, length + 1)
    bound = rng.integers(0, 5 * length, 200)
    assert tree.count_below(low, high, bound).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, bound)]
    some = high > low
    low, high = low[some], high[some]
    n = rng.integers(0, high - low)
    assert tree.nth_smallest(low, high, n).tolist() == [int(np.sort(values[a:b])[i]) for a, b, i in zip(low, high, n)]


def test_suffixes_are_sorted():
    rng = random.Random(2)
    codes = np.array([*rng.choices(range(3), k=300), 3])
    suffixes, repeats = sort_suffixes(codes)
    assert suffixes.tolist() == sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
    for r in repeats:
        for place, low, high in zip(r.places, r.low, r.high):
            block = codes[place : place + r.size].tolist()
            equal = [i for i in range(len(codes)) if codes[i : i + r.size].tolist() == block]
            assert sorted(suffixes[low:high].tolist()) == equal and len(equal) > 1


def test_a_very_long_repetition(make_docs):
    rows = periodic_runs.collapse_runs(make_docs(["ab " * 300_000, "x " + "a b c " * 100_000])).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(0, 300_000, 1)], [(1, 300_000, 3)]]
    assert [r.collapsed_text for r in rows] == ["ab", "x a b c"]


def test_odd_documents_and_an_empty_table(make_docs, odd_docs):
    rows = periodic_runs.collapse_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.collapsed_text for r in rows if not r.runs} >= {"", "one", "one two three four"}
    assert [[tuple(x) for x in r.runs] for r in rows if r.runs] == [[(0, 180, 3)]] * 2
    assert periodic_runs.collapse_runs(make_docs([])).count() == 0
