"""Containment search against the share of shingles counted item by item."""

import random
import re

from soilscreen.llm import contamination


def plain_words(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in words]


def plain_shingles(words, size):
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def plain_matches(docs, items, share=0.8):
    words = {i: plain_words(x) for i, x in items}
    size = {i: min(5, len(w)) for i, w in words.items()}
    docs = [(d, plain_words(t)) for d, t in docs]
    held = {(d, i): (plain_shingles(t, size[i]), plain_shingles(w, size[i])) for d, t in docs for i, w in words.items()}
    return {k: len(a & b) / len(b) for k, (a, b) in held.items() if b and len(a & b) >= share * len(b) - 1e-9}


def test_finds_every_contained_item(spark, make_docs):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(80)] + ["Été", "a"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([4, 5, 9, 10, 20, 33, 60])))) for i in range(40)]
    docs = []
    for d in range(80):
        passage = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 2)):
            passage[rng.randrange(len(passage))] = "changed"
        around = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 30, 3000]))) for _ in range(2)]
        docs.append((d, f"{around[0]}.\n{' '.join(passage).upper()}, {around[1]}"))
    benchmark = spark.createDataFrame(items + [(90, None), (91, ""), items[7]], "item_id long, text string")
    expected = plain_matches(docs, items)
    assert 15 < len(expected) < 200
    for block in (contamination.BLOCK_BYTES, 2000):
        rows = contamination.find_contamination(make_docs(docs, "item_id"), benchmark, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id): r.containment for r in rows} == expected and len(rows) == len(expected)
    clean = contamination.drop_contaminated(make_docs(docs), benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert clean.columns == make_docs(docs).columns


def test_odd_rows_and_empty_tables(spark, odd_docs, make_docs):
    benchmark = spark.createDataFrame([(1, "same words again same words again"), (2, "one two three four")], "item_id long, text string")
    rows = contamination.find_contamination(odd_docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in rows) == [(0, 2), (4, 2), (4, 2), (6, 1), (6, 1)]
    unnamed = benchmark.selectExpr("cast(null as int) as item_id", "text")
    assert [r.item_id for r in contamination.find_contamination(odd_docs, unnamed).collect()] == [None] * 5
    assert contamination.find_contamination(odd_docs, benchmark.limit(0)).count() == 0
    assert contamination.drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert contamination.find_contamination(make_docs([]), benchmark).count() == 0


def test_short_items_and_scripts_without_spaces(spark, make_docs):
    items = [(1, "Blue whale"), (2, "42"), (3, "水の沸点は何度ですか。"), (4, "光合作用"), (5, "น้ำเดือด"), (6, "𠀀𠀁"), (7, "。!")]
    docs = [
        "the blue, WHALE sings",
        "blue whales, a whale and 142 more",
        "answer: 42",
        "では、水の沸点は何度ですか?百度です。",
        "植物通过光合作用制造养分。",
        "植物的光合,作用",
        "ที่ระดับน้ำทะเลน้ำเดือดที่",
        "x𠀀𠀁y。",
        "光合é作用",
    ]
    rows = contamination.find_contamination(make_docs(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(0, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 5), (7, 6)}
    assert {(r.doc_id, r.item_id) for r in rows} == found and {r.containment for r in rows} == {1.0}
