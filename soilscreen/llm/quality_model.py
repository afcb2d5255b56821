"""A quality classifier over document statistics.

Random Fourier features turn a Gaussian kernel over a few statistics into an inner
product, so kernel ridge regression becomes a linear system of fixed size.  Every
partition of the training rows adds up its share of that system; the sums
are solved once.  Isotonic regression on other training rows then turns the raw
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilscreen.llm.text_arrays import id_type, text_slices
from soilscreen.llm.text_statistics import Statistics, measure
from soilscreen.plans.lineage import materialize

# Labelled documents that a model is fitted on at most, drawn by a hash of their id.
MAX_TRAINING_ROWS = 100_000
FOURIER_FEATURES = 256
RIDGE = 1e-3
# Every fifth training document calibrates the scores instead of fitting them.
CALIBRATION_SHARE = 5
_PARTS = 16


class QualityModel(NamedTuple):
    """Centre and scale of the statistics, the random features and their weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray


def statistic_columns(found: Statistics) -> np.ndarray:
    """One row of statistics per document; all are defined for a text without words."""
    words, letters, lines = (np.maximum(n, 1) for n in (found.n_words, found.n_letters, found.n_lines))
    return np.column_stack(
        (
            np.log1p(found.n_words),
            np.log1p(found.word_chars / words),
            np.sqrt(found.n_symbols / words),
            found.n_dup_lines / lines,
            found.n_repeat_words / words,
            found.n_distinct_words / words,
            found.n_upper / letters,
            np.sqrt(found.n_digits / words),
            np.sqrt(found.n_stops / words),
            np.sqrt(found.n_shouts / words),
            np.log1p(found.n_words / lines),
        )
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) per row of ``docs``, from the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                values = statistic_columns(measure(texts))
                edges = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                column = pa.ListArray.from_arrays(edges, values.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[texts.rows.start : texts.rows.stop], column], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type(docs)}, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _features(statistics: np.ndarray, model: QualityModel) -> np.ndarray:
    centred = np.clip((statistics - model.centre) / model.scale, -6, 6)
    waves = np.cos(centred @ model.directions + model.phases) * np.sqrt(2 / len(model.phases))
    return np.column_stack((waves, np.ones(len(waves))))


def isotonic(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the rising step curve closest to the labels, as its points."""
    blocks: list[list[float]] = []
    for score, label, count in sorted(zip(scores.tolist(), labels.tolist(), counts.tolist())):
        blocks.append([score, score, label, count])
        while len(blocks) > 1 and blocks[-2][2] >= blocks[-1][2]:
            low, high, value, n = blocks.pop()
            last = blocks[-1]
            last[2] = (last[2] * last[3] + value * n) / (last[3] + n)
            last[1], last[3] = high, last[3] + n
    points = [(x, value) for low, high, value, _ in blocks for x in ((low,) if low == high else (low, high))]
    return np.array([x for x, _ in points]), np.array([y for _, y in points])


def fit_quality_model(training: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 7) -> QualityModel:
    """Fit to ``training(doc_id, statistics, quality)``, where quality is 0 or 1.

    At most about ``max_rows`` rows take part.  Without any, every score is 0.5.
    """
    n = training.count()
    share = 1.0 if n <= max_rows else max_rows / n
    drawn = training.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) < int(share * 1_000_000))
    drawn = materialize(drawn.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE))).repartition(_PARTS), "quality-training")
    fitted, held = drawn.where("fold > 0"), drawn.where("fold = 0")
    spread = fitted.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if not spread:
        return QualityModel(*[np.zeros(0)] * 5, np.zeros(1), np.full(1, 0.5))
    rng = np.random.default_rng(seed)
    centre, scale = np.array([r[1] for r in spread]), np.array([max(r[2], 1e-6) for r in spread])
    directions = rng.normal(0, 1 / np.sqrt(len(centre)), (len(centre), FOURIER_FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    model = QualityModel(centre, scale, directions, phases, np.zeros(FOURIER_FEATURES + 1), np.zeros(0), np.zeros(0))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = FOURIER_FEATURES + 1
        total = np.zeros((size, size + 1))
        for batch in batches:
            features = _features(_matrix(batch.column("statistics")), model)
            total += features.T @ np.column_stack((features, batch.column("quality").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = fitted.select("statistics", F.col("quality").cast("double")).mapInArrow(add_up, "sums binary").collect()
    total = sum(np.frombuffer(r.sums).reshape(FOURIER_FEATURES + 1, -1) for r in sums)
    gram, target = total[:, :-1], total[:, -1]
    model = model._replace(weights=np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) * np.eye(len(gram)), target))

    raw = _scored(held.select("doc_id", "statistics", F.col("quality").cast("double").alias("quality")), model, ["quality"], "quality double")
    steps = raw.groupBy(F.round("score", 3).alias("score")).agg(F.avg("quality").alias("quality"), F.count(F.lit(1)).alias("n")).collect()
    if not steps:
        return model._replace(raw=np.array([0.0, 1.0]), calibrated=np.array([0.0, 1.0]))
    curve = isotonic(*(np.array([r[k] for r in steps], float) for k in ("score", "quality", "n")))
    return model._replace(raw=curve[0], calibrated=curve[1])


def _scored(rows: DataFrame, model: QualityModel, keep: list[str], kinds: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = shared.value
            if len(own.weights):
                raw = _features(_matrix(batch.column("statistics")), own) @ own.weights
            else:
                raw = np.zeros(batch.num_rows)
            if len(own.calibrated):
                raw = np.interp(np.clip(raw, -1, 2), own.raw, own.calibrated)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(raw)], [*keep, "score"])

    return rows.mapInArrow(run, f"{kinds}, score double")


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) per row of :func:`document_statistics`; the score lies between 0 and 1."""
    return _scored(statistics, model, ["doc_id"], f"doc_id {id_type(statistics)}")


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) per row of ``docs``: how likely its text is good, learned from ``labels(doc_id, quality)``.

    Only statistics of the text enter a score.  Null and empty texts are scored like
    any other, repeated rows alike, and an empty table gives no rows.
    """
    statistics = materialize(document_statistics(docs), "document-statistics")
    known = labels.select("doc_id", "quality").where("quality is not null")
    return score_statistics(statistics, fit_quality_model(statistics.join(known, "doc_id"), max_rows))
