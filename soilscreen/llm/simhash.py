"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so similar texts get fingerprints that differ in few bits.  Fingerprints
within ``max_bits`` are linked, and linked documents form a component.

Finding the links: 64 bits are cut into seven blocks.  Two fingerprints that
differ in at most four bits agree on at least three whole blocks, so they meet
under one of the 35 keys made of three blocks.  Only distinct fingerprints take
part (exact copies are one), keys held by one fingerprint are dropped before
any comparison, and a key held by very many is cut into tiles compared two at a
time.  A comparison returns a forest that connects what is close, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilscreen.llm.components import connected_components
from soilscreen.llm.text_arrays import id_type
from soilscreen.plans.lineage import materialize

HASH_SEED = 42
BLOCKS = 7
# Fingerprints compared in one task at a time; a larger bucket is cut into tiles of this size.
TILE = 4096
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's ``shingle``-word runs, ASCII case ignored; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    start = (end - length)[: len(words) - size + 1]
    end = end[size - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(start), SHINGLES_AT_ONCE):
        ranges = zip(start[at : at + SHINGLES_AT_ONCE].tolist(), end[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in ranges], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(start), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            column = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type(docs)}, fingerprint bigint")


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Bit masks (signed) of every choice of blocks that ``max_bits`` changed bits can leave whole."""
    if not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be less than the number of blocks")
    bits = [sum(1 << int(b) for b in part) for part in np.array_split(np.arange(64), blocks)]
    masks = (sum(chosen) for chosen in combinations(bits, blocks - max_bits))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same values as all pairs within ``max_bits`` would, at most one per value."""
    # Bits of a signed number are counted on its absolute value, so the comparison is unsigned.
    left = np.unique(values).view(np.uint64)
    children, parents = [], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = np.bitwise_count(left ^ node) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                children.append(found)
                parents.append(np.full(len(found), node))
                reached.extend(found)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *children]).view(np.int64), np.concatenate([empty, *parents]).view(np.int64)


def close_links(distinct: DataFrame, max_bits: int = 4, blocks: int = BLOCKS, tile: int = TILE) -> DataFrame:
    """Edges (a, b) that connect every two values of ``distinct(fingerprint)`` within ``max_bits``."""
    masks = F.array(*[F.struct(F.lit(i).alias("key"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks(blocks, max_bits))])
    keyed = distinct.select("fingerprint", F.explode(masks).alias("_m")).select(
        "fingerprint", F.col("_m.key").alias("key"), F.col("fingerprint").bitwiseAND(F.col("_m.mask")).alias("block")
    )
    shared = keyed.groupBy("key", "block").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    tiles = F.ceil(F.col("_n") / tile).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: (t != F.col("own")) | (F.col("tiles") == 1))
    placed = (
        # A stored table of fingerprints looks small enough to broadcast, but its keys are many times as large.
        keyed.join(shared.hint("merge"), ["key", "block"])
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("key", "block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )

    def link(group: pa.Table) -> pa.Table:
        a, b = close_forest(group.column("fingerprint").to_numpy(), max_bits)
        return pa.table({"a": a, "b": b})

    return placed.groupBy("key", "block", "low", "high").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  Null and empty texts,
    and texts of white space only, have fingerprint 0 and link like any other.
    Rows without a ``doc_id`` are part of their component but never name it
    unless it has no other rows.  Repeated rows come back as often as they
    appear; an empty table gives no rows.
    """
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    first = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(close_links(first.select("fingerprint"), max_bits))
    # One row per fingerprint on either side: shuffled, so that Spark's driver never holds them all.
    grouped = first.join(found.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = materialize(grouped.join(named.hint("merge"), "component").select("fingerprint", "component_id"), "fingerprint-classes")
    return marked.join(classes.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
