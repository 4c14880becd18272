"""Quality classifier: ridge regression on random Fourier features of document
statistics, calibrated by isotonic regression.

The features describe the form of a text (word lengths, capitals, symbols,
repetition), not its words. Random Fourier features approximate a Gaussian
kernel over them, and ridge weights follow from normal equations that each
partition sums on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardlens.llm.common import (IS_DIGIT, IS_LETTER, IS_UPPER, NOT_SPACE, Texts, hash_spans, mix, per_text, prepare, slices, stored)

#: Labelled rows that a model is fitted on at most; which ones depends on doc_id alone.
MAX_LABELLED = 20_000
FOURIER_FEATURES = 256
#: Width of the kernel in standard deviations of the features.
KERNEL_WIDTH = 3.0
RIDGE = 1e-3

_BYTES = np.arange(256)
_STOPS = np.isin(_BYTES, np.frombuffer(b".,;:", np.uint8))
_SHOUTS = np.isin(_BYTES, np.frombuffer(b"!?", np.uint8))
_SYMBOLS = (_BYTES > 32) & (_BYTES < 127) & ~IS_LETTER & ~IS_DIGIT & ~_STOPS & ~_SHOUTS


def statistics(texts: Texts) -> np.ndarray:
    """One row of statistics per text; all zero for a text without words."""
    starts, ends, first = texts.words()
    n = np.diff(first)
    some = np.maximum(n, 1)
    lengths = ends - starts
    hashes = hash_spans(texts.data, starts, ends)
    doc = np.repeat(np.arange(len(texts)), n)
    repeats = np.zeros(len(starts), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    _, once = np.unique(mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    capitals = np.concatenate([[0], np.cumsum(IS_UPPER[texts.data])])
    shouted = capitals[ends] - capitals[starts] > np.maximum(1, lengths // 2)
    of_bytes = lambda kind: per_text(kind[texts.data], texts.offsets) / np.maximum(1, per_text(NOT_SPACE[texts.data], texts.offsets))
    of_words = lambda kind: per_text(kind, first) / some
    table = np.stack([
        np.log1p(n), np.log1p(of_words(lengths)), of_words(lengths <= 3), of_words(lengths >= 16), of_words(repeats),
        np.bincount(doc[once], minlength=len(texts)) / some, np.sqrt(np.bincount(doc[once], minlength=len(texts)) / some ** 0.8),
        of_words(shouted), of_bytes(IS_LETTER), of_bytes(IS_UPPER), of_bytes(IS_DIGIT), of_bytes(_STOPS), of_bytes(_SHOUTS),
        of_bytes(_SYMBOLS), np.log1p(per_text(texts.data == 10, texts.offsets) / some * 100),
    ], 1)
    return np.where(n[:, None] > 0, table, 0.0)


@dataclass
class QualityModel:
    """``score`` maps statistics to the calibrated probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    values: np.ndarray

    def fourier(self, table: np.ndarray) -> np.ndarray:
        around = np.clip((table - self.mean) / self.scale, -8, 8) @ self.waves + self.phases
        return np.concatenate([np.sqrt(2 / len(self.phases)) * np.cos(around), np.ones((len(table), 1))], 1)

    def score(self, table: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(table) @ self.weights, self.bounds, self.values)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label, calibrate, text) of at most MAX_LABELLED rows with a label.

    The rows are those with the smallest hash of doc_id. The sample's ids are
    few enough to be broadcast. ``calibrate`` marks a quarter kept for calibration.
    """
    known = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
             .withColumn("hash", F.xxhash64("doc_id")).orderBy("hash", "doc_id").limit(MAX_LABELLED))
    return (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", "label", (F.pmod("hash", F.lit(4)) == 0).alias("calibrate"), "text"))


def _statistics_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [rows.column("label"), rows.column("calibrate"), pa.array([x.tobytes() for x in statistics(texts)], pa.binary())],
            ["label", "calibrate", "statistics"])


def _table(column: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(x.as_buffer()) for x in column]).reshape(len(column), -1)


def _summed(rows: DataFrame, step: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``step(statistics, labels)`` over all rows; each partition sends one array."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [step(_table(b.column("statistics")), b.column("label").to_numpy(zero_copy_only=False)) for b in batches if b.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts).tobytes()], pa.binary())], ["sum"])
    return sum(np.frombuffer(r["sum"]) for r in rows.coalesce(16).mapInArrow(run, "sum binary").collect())


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel | None:
    """Fit on the documents that ``labels`` (doc_id, ``label`` 0 or 1) covers; None without any.

    Null labels are left out; of several labels of a document the largest counts.
    """
    prepare(documents.sparkSession)
    rows = stored(labelled_sample(documents, labels, label)
                  .mapInArrow(_statistics_rows, "label double, calibrate boolean, statistics binary"), "quality-statistics")
    fit, rest = rows.where("not calibrate"), rows.where("calibrate")
    if fit.isEmpty() or rest.isEmpty():
        fit = rest = rows
    if rows.isEmpty():
        return None
    n, total, squares = np.split(_summed(fit, lambda x, y: np.concatenate([np.full(x.shape[1], len(x)), x.sum(0), (x ** 2).sum(0)])), 3)
    mean = total / n
    random = np.random.default_rng(7)
    model = QualityModel(mean, np.sqrt(np.maximum(squares / n - mean ** 2, 1e-6)),
                         random.normal(size=(len(n), FOURIER_FEATURES)) / KERNEL_WIDTH,
                         random.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(FOURIER_FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.fourier(x)
        return np.concatenate([z.T @ z, (z.T @ y)[:, None]], 1).ravel()

    size = FOURIER_FEATURES + 1
    sums = _summed(fit, equations).reshape(size, size + 1)
    model.weights = np.linalg.solve(sums[:, :size] + RIDGE * n[0] * np.eye(size) / size, sums[:, size])

    def raw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [b.column("label"), pa.array(model.fourier(_table(b.column("statistics"))) @ model.weights)], ["label", "features"])

    curve = IsotonicRegression().fit(rest.mapInArrow(raw, "label double, features double"))
    model.bounds, model.values = curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)
    return model


def append_scores(documents: DataFrame, score: Callable[[Texts], np.ndarray], column: str, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` (all by default) and ``column`` with a double per text; an old column of that name goes."""
    names = [c for c in carry or documents.columns if c != column]
    schema = StructType([documents.schema[c] for c in names] + [StructField(column, DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.array(score(texts), pa.float64())], [*names, column])

    return documents.select(*dict.fromkeys([*names, "text"])).mapInArrow(run, schema)


def score_quality(documents: DataFrame, model: QualityModel | None, column: str = "score", carry: list[str] | None = None) -> DataFrame:
    """``documents`` with the probability, 0 to 1, that a text is of good quality.

    Null and empty texts get the score of a text without words. Without a model
    (nothing was labelled) every score is 0.5.
    """
    prepare(documents.sparkSession)
    return append_scores(documents, lambda texts: model.score(statistics(texts)) if model else np.full(len(texts), 0.5), column, carry)
