"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

from soilscreen.llm import lexical_search


def plain_terms(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in words]


def plain_search(docs, items, k):
    counted = [(d, Counter(plain_terms(t))) for d, t in docs]
    n_documents = sum(1 for _, c in counted if c)
    all_words = sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counted:
            score = 0
            for term in set(plain_terms(text)) & set(count):
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[term] + 1)))
                norm = 10 + 90 * count.total() * n_documents // all_words
                score += weight * (10**9 * count[term] // (1000 * count[term] + 8 * norm))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k], 1):
            found.append((item_id, rank, None if missing else doc_id, -score))
    return found


def test_ranks_like_a_plain_search(spark, make_docs, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"t{i}" for i in range(150)] + ["Été", "I"]
    weights = [1 / (1 + i) for i in range(len(vocabulary))]

    def text(n):
        return " ".join(rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.choice([0, 1, 5, 40, 90, 700]))) for i in range(400)]
    docs += [(400 + i, docs[i % 7][1]) for i in range(60)] + [(None, docs[3][1]), (500, None), (501, " ,. ")]
    items = [(i, text(rng.choice([1, 3, 20, 200]))) for i in range(25)] + [(30, "nowhere"), (31, None), (32, ""), (33, " ".join(vocabulary))]
    expected = plain_search(docs, items, 10)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for documents, item_bytes in ((1 << 14, 8 << 20), (50, 900)):
        monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", documents)
        rows = lexical_search.search(make_docs(docs, "score"), benchmark, item_bytes=item_bytes).collect()
        assert sorted(map(tuple, rows)) == sorted(expected)


def test_items_with_one_id_are_one_item(spark, make_docs):
    docs = make_docs(["red fox", "blue fox", "green hen", "grey owl"])
    items = spark.createDataFrame([("a", "red"), ("a", "blue"), ("a", "red")], "item_id string, text string")
    assert [r.doc_id for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [0, 1]


def test_empty_tables_and_odd_documents(spark, make_docs, odd_docs):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert lexical_search.search(make_docs([]), items).count() == 0
    assert lexical_search.search(odd_docs, items.limit(0)).count() == 0
    found = lexical_search.search(odd_docs, items).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [4, 4, None, 3, 3]
