"""Counts of the quality rules against plain string code, line labels against all label sequences."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from soilscreen.llm import line_labels, quality_rules, text_arrays
from soilscreen.llm.text_statistics import measure


def plain_counts(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    copies = sum(1 for i, x in enumerate(lines) if x.encode().split() and x in lines[:i])
    return len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), copies, len(repeated)


def test_counts_equal_plain_code(make_docs, monkeypatch):
    rng = random.Random(4)
    parts = ["a", "b", "é", "#", "|x", "\n", "\n", "\t", "世界", "\x1c", "END.", "\x85"]
    texts = [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(150)] + [None, "", "\n\n", "a b c " * 30]
    rows = {r.doc_id: r for r in quality_rules.rate_documents(make_docs(texts, "kept")).collect()}
    for i, text in enumerate(texts):
        row = rows[i]
        counts = plain_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts, text
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)


def test_slices_and_hash_blocks_make_no_difference(monkeypatch):
    texts = pa.array(["one two two", "", None, "x" * 50, "one two two"])
    whole = [measure(t).n_words.tolist() for t in text_arrays.text_slices(texts)]
    assert sum(whole, []) == [3, 0, 0, 1, 3]
    assert sum((measure(t).n_words.tolist() for t in text_arrays.text_slices(texts, 4)), []) == [3, 0, 0, 1, 3]
    part = next(text_arrays.text_slices(texts))
    words = text_arrays.find_words(part)
    hashes = text_arrays.word_hashes(part, words)
    monkeypatch.setattr(text_arrays, "HASH_BLOCK", 5)
    assert (text_arrays.word_hashes(part, words) == hashes).all()
    assert hashes[1] == hashes[2] == hashes[5] and len(set(hashes.tolist())) == 3


def test_best_labels_beat_every_other_sequence():
    rng = random.Random(8)
    for _ in range(60):
        scores, same = [rng.uniform(-2, 2) for _ in range(rng.randint(1, 7))], rng.uniform(0, 2)

        def total(labels):
            equal = sum(a == b for a, b in zip(labels, labels[1:]))
            return sum(s for s, x in zip(scores, labels) if x) + same * equal

        best = max(product([True, False], repeat=len(scores)), key=total)
        assert total(line_labels.best_labels(scores, same)) == pytest.approx(total(best))


def test_fitting_tells_navigation_from_prose():
    prose = "The committee met on Tuesday and agreed on the plan for the year.\nIt will report again in spring."
    bar = "Home | News | Sport | Weather | More\nLogin | Help | About | Terms | Jobs"
    sample = []
    for text, label in [(prose, 1.0), (bar, 0.0)] * 5:
        lines = measure(next(text_arrays.text_slices(pa.array([text])))).lines
        sample.append((line_labels.line_features(lines), np.full(2, label)))
    field = line_labels.fit_line_field(sample, steps=60)
    both = measure(next(text_arrays.text_slices(pa.array([prose, bar, ""])))).lines
    assert line_labels.content_shares(both, field).tolist() == [1.0, 0.0, 0.0]


def test_keeps_prose_and_drops_junk(make_docs):
    prose = " ".join(f"Sentence {chr(97 + i)} tells of thing {chr(98 + i % 20)}{i} calmly." for i in range(20))
    bar = " | ".join(f"Item{i}" for i in range(80))
    kept = quality_rules.keep_good_documents(make_docs([prose, bar, "short", None]))
    assert [r.doc_id for r in kept.collect()] == [0]
    assert kept.columns == make_docs([prose]).columns


def test_odd_rows_and_empty_table(odd_docs, make_docs):
    assert quality_rules.rate_documents(odd_docs).count() == odd_docs.count()
    assert quality_rules.rate_documents(make_docs([])).count() == 0
    assert quality_rules.keep_good_documents(make_docs([])).count() == 0
