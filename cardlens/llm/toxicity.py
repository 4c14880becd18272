"""Toxicity classifier: gradient-boosted trees over a few dense features.

A lexicon of toxic terms is read off labelled texts: words, and beginnings of
words, that toxic texts share and clean ones lack. The features are how often
such terms occur, how near to a second-person word, how many only show once
digits and signs are read as letters, and how much a text shouts. MLlib fits the
trees and the isotonic calibration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cardlens.llm.common import IS_DIGIT, IS_LETTER, IS_UPPER, LOWER, Texts, hash_spans, mix, per_text, prepare, slices, stored
from cardlens.llm.quality import labelled_sample

#: Toxic texts that a term occurs in at least.
MIN_TEXTS = 3
#: A term is this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 30
#: Least log-likelihood ratio of a term's counts: chance gives it to one term in ten thousand.
SIGNIFICANT = 15.0
#: Beginnings of words, in bytes, that can be terms.
PREFIXES = (4, 5, 6)
#: Distance in words up to which a term counts as addressed to somebody.
NEAR = 6
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi", "vous", "votre", "tú", "ti", "usted", "ustedes", "vos"]
#: Signs and digits often written for letters.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_WORD = IS_LETTER | IS_DIGIT
_READ = LOWER.copy()
for _sign, _letter in LOOK_ALIKES.items():
    _READ[ord(_sign)] = ord(_letter)
_BYTES = np.arange(256)
_SHOUTS = np.isin(_BYTES, np.frombuffer(b"!?", np.uint8))
_SIGNS = (_BYTES > 32) & (_BYTES < 127) & ~_WORD


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginnings (0: none), the words' bounds, and the first word of each text."""
    starts, ends, first = texts.words(_WORD)
    spans = [hash_spans(texts.data, starts, ends)]
    for k in PREFIXES:
        start = hash_spans(texts.data, starts, np.minimum(ends, starts + k)) + np.uint64(k)
        spans.append(np.where(ends - starts > k, start, np.uint64(0)))
    return np.stack(spans, 1), starts, ends, first


def _known(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(terms.shape, bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms


_ADDRESS = Texts(pa.array(SECOND_PERSON))
_ADDRESS = np.sort(hash_spans(_ADDRESS.data, _ADDRESS.offsets[:-1], _ADDRESS.offsets[1:]))


def features(texts: Texts, lexicon: np.ndarray, strong: np.ndarray) -> np.ndarray:
    """One row of features per text; all zero for a text without words.

    ``lexicon`` and ``strong``, its most frequent half, are sorted term hashes.
    """
    terms, starts, ends, first = _terms(texts)
    n = np.diff(first)
    some = np.maximum(n, 1)
    known = _known(terms, lexicon)
    hits = known.any(1)
    doc = np.repeat(np.arange(len(texts)), n)
    _, once = np.unique(mix(terms[hits, 0] + doc[hits].astype(np.uint64)), return_index=True)
    address = np.flatnonzero(_known(terms[:, 0], _ADDRESS))
    close = np.zeros(len(hits), bool)
    if len(address):
        at = np.flatnonzero(hits)
        right = np.minimum(np.searchsorted(address, at), len(address) - 1)
        for near in (address[right], address[np.maximum(right - 1, 0)]):
            close[at] |= (np.abs(near - at) <= NEAR) & (doc[near] == doc[at])
    plain = Texts.__new__(Texts)
    plain.data, plain.offsets = _READ[texts.data], texts.offsets
    read_terms, _, _, read_first = _terms(plain)
    read = per_text(_known(read_terms, lexicon).any(1), read_first)
    digits = np.concatenate([[0], np.cumsum(IS_DIGIT[texts.data])])
    inner = digits[ends] - digits[starts]
    size = np.maximum(1, np.diff(texts.offsets))
    count = per_text(hits, first)
    table = np.stack([
        count / some, np.log1p(count), per_text(_known(terms, strong).any(1), first), np.bincount(doc[hits][once], minlength=len(texts)),
        per_text(close, first) / some, np.maximum(0, read - count), per_text((inner > 0) & (inner < ends - starts), first) / some,
        per_text(ends - starts == 1, first) / some, per_text(IS_UPPER[texts.data], texts.offsets) / size,
        per_text(_SHOUTS[texts.data], texts.offsets) / size, per_text(_SIGNS[texts.data], texts.offsets) / size, np.log1p(n),
    ], 1)
    return np.where(n[:, None] > 0, table, 0.0)


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    strong: np.ndarray
    trees: GBTClassificationModel
    curve: IsotonicRegressionModel


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts that hold a term, for each slice."""
    for _, texts in slices(batches):
        terms, _, _, first = _terms(texts)
        doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))[:, None]
        keep = terms > 0
        own = terms[keep]
        _, once = np.unique(mix(own + (doc * np.uint64(0x9E3779B97F4A7C15) + np.zeros_like(terms))[keep]), return_index=True)
        found, counts = np.unique(own[once], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["term", "n"])


def find_terms(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes that mark toxic texts in (label, text): all that pass the test of significance, and the more frequent half."""
    size = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = size.get(1.0, 0), size.get(0.0, 0)
    count = lambda label, name: (rows.where(F.col("label") == label).select("text").mapInArrow(_count_terms, "term long, n long")
                                 .groupBy("term").agg(F.sum("n").alias(name)))
    frequent = count(1.0, "n").where(F.col("n") >= MIN_TEXTS)
    lift = F.col("n") / max(toxic, 1) / ((F.coalesce("in_clean", F.lit(0)) + 0.5) / max(clean, 1))
    share, both = toxic / max(toxic + clean, 1), F.col("n") + F.coalesce("in_clean", F.lit(0))
    in_clean = F.when(F.col("in_clean") > 0, F.col("in_clean") * F.log(F.col("in_clean") / (both * (1 - share)))).otherwise(0.0)
    kept = (frequent.join(count(0.0, "in_clean"), "term", "left").withColumn("lift", lift)
            .where(F.col("lift") >= min(MIN_LIFT, max(4, clean / 10)))
            .where(2 * (F.col("n") * F.log(F.col("n") / (both * share)) + in_clean) >= SIGNIFICANT).select("term", "n").collect())
    as_hashes = lambda found: np.sort(np.array([r["term"] for r in found], np.int64).view(np.uint64))
    often = sorted(kept, key=lambda r: (-r["n"], r["term"]))[:(len(kept) + 1) // 2]
    return as_hashes(kept), as_hashes(often)


def _with_features(documents: DataFrame, lexicon: np.ndarray, strong: np.ndarray, carry: list[str]) -> DataFrame:
    schema = StructType([documents.schema[c] for c in carry] + [StructField("__features", ArrayType(DoubleType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            table = features(texts, lexicon, strong)
            column = pa.ListArray.from_arrays(pa.array(np.arange(0, table.size + 1, table.shape[1]), pa.int32()), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in carry), column], [*carry, "__features"])

    return documents.select(*dict.fromkeys([*carry, "text"])).mapInArrow(run, schema)


def _toxic_share() -> Column:
    return vector_to_array("probability")[1]


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel | None:
    """Fit on the documents that ``labels`` (doc_id, ``label`` 0 or 1) covers; None unless both labels occur.

    Null labels are left out; of several labels of a document the largest counts.
    A quarter of the rows serves for calibration alone, not for the lexicon or the trees.
    """
    prepare(documents.sparkSession)
    sample = stored(labelled_sample(documents, labels, label), "toxicity-sample")
    rows, rest = sample.where("not calibrate").dropDuplicates(["text"]), sample.where("calibrate")
    if any(x.select("label").distinct().count() < 2 for x in (rows, rest)):
        rows = rest = sample
        if sample.select("label").distinct().count() < 2:
            return None
    lexicon, strong = find_terms(rows)
    vectors = lambda df: _with_features(df, lexicon, strong, ["label"]).select("label", array_to_vector("__features").alias("__vector"))
    trees = GBTClassifier(featuresCol="__vector", labelCol="label", maxIter=20, maxDepth=3,
                          stepSize=0.3, seed=7).fit(stored(vectors(rows).repartition(4), "toxicity-features"))
    curve = (IsotonicRegression(featuresCol="__raw", labelCol="label", predictionCol="__calibrated")
             .fit(trees.transform(vectors(rest)).select("label", _toxic_share().alias("__raw"))))
    return ToxicityModel(lexicon, strong, trees, curve)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, column: str = "score", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` (all by default) and ``column``, the probability, 0 to 1, that a text is toxic.

    An old column of that name goes. Null and empty texts get the score of a text
    without words. Without a model every score is 0.
    """
    prepare(documents.sparkSession)
    names = [c for c in carry or documents.columns if c != column]
    if model is None:
        return documents.select(*names, F.lit(0.0).alias(column))
    rows = (_with_features(documents, model.lexicon, model.strong, names)
            .select(F.struct(*names).alias("__row"), array_to_vector("__features").alias("__vector")))
    rows = model.trees.transform(rows).select("__row", _toxic_share().alias("__raw"))
    return model.curve.transform(rows).select("__row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "__calibrated")).alias(column))
