"""Fingerprints against a word-by-word count, and components against all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from soilscreen.llm import simhash


def plain_fingerprint(text, size=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marked, bits=4):
    group = {i: i for i, _ in marked}
    changed = True
    while changed:
        changed = False
        for i, a in marked:
            for j, b in marked:
                low = min(group[i], group[j])
                if (a ^ b).bit_count() <= bits and (group[i], group[j]) != (low, low):
                    group[i] = group[j] = low
                    changed = True
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", None, "A b", "The quick brown fox jumps over the lazy dog", "É é x\x1fy Z", "w " * 50]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_components_equal_those_of_all_pairs(make_docs):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["", None, " "]
    expected = plain_components([(i, plain_fingerprint(t)) for i, t in enumerate(texts)])
    rows = simhash.near_duplicates(make_docs(texts, "fingerprint")).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts)


@pytest.mark.parametrize("tile", [4, 4096])
def test_large_buckets_keep_every_link(spark, tile):
    rng = random.Random(9)
    values = {0}
    while len(values) < 60:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)))
    far = {v ^ ((1 << 63) - 1) for v in values}
    frame = spark.createDataFrame([(v,) for v in values | far], "fingerprint long")
    edges = simhash.connected_components(simhash.close_links(frame, tile=tile)).collect()
    expected = plain_components([(v, v) for v in sorted(values | far)])
    assert {r.node: r.component for r in edges} == expected


def test_keys_of_a_small_file_are_not_broadcast(spark, tmp_path):
    spark.range(100).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/distinct")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        links = simhash.close_links(spark.read.parquet(f"{tmp_path}/distinct"))
        plan = links._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_classes_of_fingerprints_are_not_broadcast(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("made up text "), F.col("id") % 30).alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        found = simhash.near_duplicates(docs)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_forest_has_one_edge_per_reached_value():
    values = np.array([0, 1, 3, 7, 3 << 40, (3 << 40) + 1, (1 << 20) - 1])
    a, b = simhash.close_forest(values, 1)
    assert sorted(zip(a.tolist(), b.tolist())) == [(1, 0), (3, 1), (7, 3), ((3 << 40) + 1, 3 << 40)]


def test_the_highest_bit_counts_as_one():
    top = -(1 << 63)
    a, b = simhash.close_forest(np.array([0, top | 1, -1, (1 << 62) - 1]), 2)
    assert sorted(map(sorted, zip(a.tolist(), b.tolist()))) == [[top | 1, 0], [-1, (1 << 62) - 1]]


def test_odd_rows_and_empty_table(odd_docs, make_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.fingerprint == 0} == {0}
    assert {r.component_id for r in rows if r.doc_id is None} == {0, 4}
    assert simhash.near_duplicates(make_docs([])).count() == 0
