"""Ranked search: the documents that match each item's words best.

Documents are indexed in blocks: per term of the items, the places of the documents
that hold it and how often they do.  To search a block for an item, the terms' bitmaps
are combined into one mask per document that says which of the item's terms it holds.
Documents with equal masks form a group, and no document of a group can score more
than the sum of its terms' highest parts.  Groups are scored from the highest such bound
down, until enough documents score more than any group left can.

Items are few and documents many, so the items' terms travel to the documents' tasks.  Each
task returns at most ``k`` documents per item and block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from soilscreen.llm.text_arrays import ALNUM, find_words, id_type, text_slices, word_hashes
from soilscreen.plans.lineage import materialize

# Documents and postings (document and term) that one block of the index holds at most, but for a last document or slice.
BLOCK_DOCUMENTS = 1 << 14
BLOCK_POSTINGS = 1 << 21
# Most text of items (bytes) whose terms are sent to the tasks at once; more items take more passes.
ITEM_BYTES = 8 << 20
FIRST_DOCUMENTS = 64


class Items(NamedTuple):
    """Hashes of all terms in ascending order, and for each item its id and the numbers of its terms."""

    terms: np.ndarray
    items: list[tuple[Any, np.ndarray]]


class Postings(NamedTuple):
    """For every term number: places of its documents, how much the term adds to their scores, and the largest such part."""

    n_documents: int
    places: dict[int, np.ndarray]
    parts: dict[int, np.ndarray]
    highest: dict[int, int]


def term_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """Hashes of the distinct terms of each text."""
    found = []
    for part in text_slices(pa.array(texts, pa.string())):
        words = find_words(part, ALNUM)
        hashes = word_hashes(part, words, lower=True)
        found += [np.unique(hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
    return found


def collect_items(rows: list[tuple[Any, str | None]]) -> Items:
    """Terms of items; rows that share an id are one item with the terms of all."""
    own = defaultdict(list)
    for (item_id, _), hashes in zip(rows, term_hashes([text for _, text in rows])):
        own[item_id].append(hashes)
    merged = {item_id: np.unique(np.concatenate(hashes)) for item_id, hashes in own.items()}
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *merged.values()]))
    return Items(terms, [(item_id, np.searchsorted(terms, hashes)) for item_id, hashes in merged.items()])


def _index_row(ids: list[pa.Array], lengths: list[np.ndarray], keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """One block as a row; documents are put in the order of their ids, so equal scores can be settled by place."""
    doc_ids = pa.concat_arrays(ids)
    order = pc.sort_indices(doc_ids, null_placement="at_end")
    place_of = np.empty(len(order), np.uint64)
    place_of[order.to_numpy()] = np.arange(len(order))
    n_words = np.concatenate(lengths)
    key, count = np.concatenate(keys), np.concatenate(counts)
    term, place = key >> np.uint64(32), place_of[key & np.uint64(0xFFFFFFFF)]
    by_term = np.lexsort((place, term))
    terms, documents = np.unique(term, return_counts=True)
    columns = {
        "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), doc_ids.take(order)),
        "n_words": pa.array([n_words[order.to_numpy()].astype(np.int64).tobytes()], pa.binary()),
        "n_documents": pa.array([int((n_words > 0).sum())], pa.int64()),
        "all_words": pa.array([int(n_words.sum())], pa.int64()),
        "terms": pa.array([terms.astype(np.int32)], pa.list_(pa.int32())),
        "documents": pa.array([documents.astype(np.int32)], pa.list_(pa.int32())),
        "places": pa.array([place[by_term].astype(np.uint32).tobytes()], pa.binary()),
        "counts": pa.array([count[by_term].astype(np.uint32).tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def index_documents(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """One row per block of documents: their ids and lengths, and the postings of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        ids, lengths, keys, counts = [], [], [], []
        n_documents = n_postings = 0
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts, ALNUM)
                hashes = word_hashes(texts, words, lower=True)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                rows = n_documents + words.row_of_word()[hit]
                key, count = np.unique(at[hit].astype(np.uint64) << np.uint64(32) | rows.astype(np.uint64), return_counts=True)
                ids.append(batch.column("doc_id")[texts.rows.start : texts.rows.stop])
                lengths.append(np.diff(words.first))
                keys.append(key)
                counts.append(count)
                n_documents += len(lengths[-1])
                n_postings += len(key)
                if n_documents >= BLOCK_DOCUMENTS or n_postings >= BLOCK_POSTINGS:
                    yield _index_row(ids, lengths, keys, counts)
                    ids, lengths, keys, counts = [], [], [], []
                    n_documents = n_postings = 0
        if n_documents:
            yield _index_row(ids, lengths, keys, counts)

    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_ids array<{id_type(docs)}>, n_words binary, n_documents bigint, all_words bigint, "
        "terms array<int>, documents array<int>, places binary, counts binary",
    )


def score_parts(counts: np.ndarray, n_words: np.ndarray, n_documents: int, all_words: int) -> np.ndarray:
    """What a term that occurs ``counts`` times adds per unit of weight in documents of ``n_words`` words."""
    lengths, own = np.unique(n_words, return_inverse=True)
    # Python's integers: the product outgrows 64 bits for a long document in a very large corpus.
    norm = np.array([10 + 90 * int(n) * n_documents // all_words for n in lengths], np.int64)[own]
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


def load_postings(row: dict[str, Any], n_documents: int, all_words: int) -> Postings:
    """Postings of one row of the index."""
    places = np.frombuffer(row["places"], np.uint32).astype(np.int64)
    n_words = np.frombuffer(row["n_words"], np.int64)
    parts = score_parts(np.frombuffer(row["counts"], np.uint32).astype(np.int64), n_words[places], n_documents, all_words)
    edges = np.cumsum([0, *row["documents"]]).tolist()
    ranges = dict(zip(row["terms"], zip(edges, edges[1:])))
    return Postings(
        len(n_words),
        {t: places[a:b] for t, (a, b) in ranges.items()},
        {t: parts[a:b] for t, (a, b) in ranges.items()},
        {t: int(parts[a:b].max()) for t, (a, b) in ranges.items()},
    )


def _masks(postings: Postings, terms: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sets of matched terms (rows of flags), the set of each document, and how many documents have each set."""
    bitmaps = np.zeros((-len(terms) % 64 + len(terms), postings.n_documents), bool)
    for row, term in enumerate(terms):
        bitmaps[row, postings.places[term]] = True
    words = np.ascontiguousarray(np.packbits(bitmaps, axis=0, bitorder="little").T).view(np.uint64)
    group = np.zeros(postings.n_documents, np.int64)
    for column in words.T:
        found, code = np.unique(column, return_inverse=True)
        _, example, group, sizes = np.unique(group * len(found) + code, return_index=True, return_inverse=True, return_counts=True)
    return bitmaps[: len(terms), example].T, group, sizes


def best_documents(postings: Postings, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` documents that score highest above 0, equal scores by place."""
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    terms = [t for t in terms.tolist() if t in postings.places and weights[t] > 0]
    if not terms:
        return places, scores
    flags, group, sizes = _masks(postings, terms)
    bounds = flags @ np.array([weights[t] * postings.highest[t] for t in terms], np.int64)
    order = np.argsort(-bounds, kind="stable")
    order = order[bounds[order] > 0]
    reached = np.cumsum(sizes[order])
    done, wanted = 0, max(k, FIRST_DOCUMENTS)
    while done < len(order) and (len(scores) < k or bounds[order[done]] >= scores[-1]):
        to = min(int(np.searchsorted(reached, wanted)) + 1, len(order))
        chosen = np.zeros(len(bounds), bool)
        chosen[order[done:to]] = True
        found = np.flatnonzero(chosen[group])
        total = np.zeros(len(found), np.int64)
        for row, term in enumerate(terms):
            held = flags[group[found], row]
            total[held] += weights[term] * postings.parts[term][np.searchsorted(postings.places[term], found[held])]
        places, scores = np.concatenate((places, found)), np.concatenate((scores, total))
        best = np.lexsort((places, -scores))[:k]
        places, scores = places[best], scores[best]
        done, wanted = to, 4 * int(reached[to - 1])
    return places[scores > 0], scores[scores > 0]


def _search_block(docs: DataFrame, items: Items, item_kind: str, item_type: pa.DataType, k: int) -> DataFrame:
    """(item_id, doc_id, score): at most ``k`` documents per item and block of the index."""
    index = materialize(index_documents(docs, items.terms), "search-index")
    totals = index.agg(F.sum("n_documents"), F.sum("all_words")).first()
    n_documents, all_words = totals[0] or 0, totals[1] or 0
    holders = index.select(F.explode(F.arrays_zip("terms", "documents")).alias("t")).groupBy("t.terms").agg(F.sum("t.documents"))
    weights = np.zeros(len(items.terms), np.int64)
    for term, n in holders.collect():  # at most one row per term of the items
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((items.items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight_of = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                columns = ("n_words", "terms", "documents", "places", "counts")
                postings = load_postings({c: batch.column(c)[i].as_py() for c in columns}, n_documents, all_words)
                own_ids = batch.column("doc_ids")[i].values
                found = [(item_id, *best_documents(postings, terms, weight_of, k)) for item_id, terms in wanted]
                item_ids = [item_id for item_id, places, _ in found for _ in range(len(places))]
                places = np.concatenate([p for _, p, _ in found])
                scores = np.concatenate([s for _, _, s in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item_ids, item_type), own_ids.take(pa.array(places)), pa.array(scores)], ["item_id", "doc_id", "score"]
                )

    return index.mapInArrow(run, f"item_id {item_kind}, doc_id {id_type(docs)}, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each of ``items(item_id, text)``.

    Terms are runs of ASCII letters, digits and non-ASCII characters; ASCII case is ignored.
    A term counts once per item, more the rarer it is, and more the more often it stands in a
    document, less so in a long one.  Equal scores rank by ascending ``doc_id`` (null last).  Only
    documents with a score above 0 are ranked, so an item without terms, or whose terms no
    document holds, has no rows.  Null texts have no terms, repeated documents rank one by
    one, and items that share an id are one item.  ``items`` is taken in blocks of about
    ``item_bytes`` of text; the documents are indexed once per block.
    """
    spark = docs.sparkSession
    item_kind = items.schema["item_id"].dataType
    texts = items.select("item_id", "text").where("text is not null")
    blocks = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / item_bytes))
    found = spark.createDataFrame([], f"item_id {item_kind.simpleString()}, doc_id {id_type(docs)}, score bigint")
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        own = collect_items([(r.item_id, r.text) for r in rows])
        if len(own.terms):
            found = found.union(_search_block(docs, own, item_kind.simpleString(), to_arrow_type(item_kind), k))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
