"""Keep or reject documents by counting rules and by the share of their words in content lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from soilscreen.llm.line_labels import LineField, content_shares
from soilscreen.llm.text_arrays import id_type, text_slices
from soilscreen.llm.text_statistics import Statistics, measure

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Fitted with line_training.fit_on_samples on web pages and on documents labelled by quality.
CONTENT_LINES = LineField((0.94, -2.72, -0.91, -1.18, 0.38, -0.29, -1.1, -0.28, 0.66, -1.08, -2.74, -2.17), 1.08)

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(found: Statistics, field: LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base_failed, content_share, kept) per row."""
    failed = (found.n_words < MIN_WORDS) | (100 * found.n_repeat_words > MAX_REPEATED_PERCENT * found.n_words)
    share = content_shares(found.lines, field)
    return failed, share, ~failed & (share >= MIN_CONTENT_SHARE)


def rate_documents(docs: DataFrame, field: LineField = CONTENT_LINES) -> DataFrame:
    """Counts and verdict per row of ``docs``.

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in three-word windows that occur
    at least twice), ``base_failed`` (too short or mostly repeats), ``content_share``
    (words in lines labelled content) and ``kept``.  A null or empty text counts as
    no words, so it fails.  Every row is judged by itself: repeated rows get
    the same verdict, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = measure(texts)
                failed, share, kept = judge(found, field)
                counts = [pa.array(getattr(found, name).astype(np.int64)) for name in _COUNTS]
                verdict = [pa.array(failed), pa.array(share), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[texts.rows.start : texts.rows.stop], *counts, *verdict],
                    ["doc_id", *_COUNTS, "base_failed", "content_share", "kept"],
                )

    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type(docs)}, {counts}, base_failed boolean, content_share double, kept boolean"
    )


def keep_good_documents(docs: DataFrame, field: LineField = CONTENT_LINES) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`rate_documents` keeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(measure(texts), field)[2] for texts in text_slices(batch.column("text"))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)
