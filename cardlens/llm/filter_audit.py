"""How text filters interact: what each one removes in every order they can run in.

Each document fails or passes each filter whatever else runs, so a part of the
corpus is fully described by how many documents show each combination of
failures: a contingency tensor with one axis of length two per filter. Every
figure of every order is a contraction of that tensor which picks pass, fail or
both along each axis. Texts are read once, and only counts are gathered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from cardlens.llm.common import BYTE_VALUES, IS_UPPER, Texts, hash_spans, per_text, prepare, slices, stored

#: The filters, by letter: too few words, too many repeated words, too many capitals, markup signs, a copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 50
#: Least percentage of distinct words, and largest percentage of capitals.
MIN_DISTINCT, MAX_CAPITALS = 65, 5
SIGNS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))
#: First bytes of characters; the others continue one.
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_MEASURES = ["n", "good", "toxic"]
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(texts: Texts) -> np.ndarray:
    """For each text, the filters it fails on its own, as bits in the order of FILTERS (the last is never set)."""
    starts, ends, first = texts.words()
    words = hash_spans(texts.data, starts, ends, BYTE_VALUES)
    n = np.diff(first)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])], np.int64)
    characters, capitals, signs = (per_text(kind[texts.data], texts.offsets) for kind in (_STARTS_CHARACTER, IS_UPPER, SIGNS))
    failed = [n < MIN_WORDS, 100 * distinct < MIN_DISTINCT * n, 100 * capitals > MAX_CAPITALS * characters, signs > 0]
    return sum(x.astype(np.int32) << k for k, x in enumerate(failed))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(c) for c in ("doc_id", "part", "digest")), pa.array(text_failures(texts), pa.int32())],
            ["doc_id", "part", "digest", "failed"])


def _selections() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """All (order, step), and for each figure the weights of (pass, fail) along every axis at that step."""
    steps = [("".join(order), k) for order in permutations(FILTERS) for k in range(len(FILTERS))]
    passes, fails, either = (1, 0), (0, 1), (1, 1)
    picks = {name: np.empty((len(steps), len(FILTERS), 2), np.int64) for name in ("kept", "removed", "failing", "unique_fails")}
    for row, (order, k) in enumerate(steps):
        for axis, letter in enumerate(FILTERS):
            at = order.index(letter)
            picks["kept"][row, axis] = passes if at <= k else either
            picks["removed"][row, axis] = passes if at < k else fails if at == k else either
            picks["failing"][row, axis] = fails if at == k else either
            picks["unique_fails"][row, axis] = fails if at == k else passes
    return steps, picks


def report(counts: pd.DataFrame) -> pd.DataFrame:
    """All figures of one part from its counts by ``failed``, at most one row for each combination of failures."""
    table = np.zeros((2 ** len(FILTERS), len(_MEASURES)), np.int64)
    np.add.at(table, counts["failed"].to_numpy(), counts[_MEASURES].to_numpy(np.int64))
    # The first filter is the lowest bit, so it is the last axis of the reshaped table.
    tensor = table.reshape(*[2] * len(FILTERS), len(_MEASURES)).transpose(*reversed(range(len(FILTERS))), len(FILTERS))
    steps, picks = _selections()
    found = {name: np.einsum("abcdem,ka,kb,kc,kd,ke->km", tensor, *pick.transpose(1, 0, 2)) for name, pick in picks.items()}
    removed = found["removed"]
    letters = np.array([order[k] for order, k in steps])
    shapley = {letter: removed[letters == letter, 0].sum() for letter in FILTERS}
    return pd.DataFrame({
        "part": counts["part"].iloc[0], "filter_order": [order for order, _ in steps], "step": [k + 1 for _, k in steps],
        "kept": found["kept"][:, 0], "removed": removed[:, 0], "redundant": found["failing"][:, 0] - removed[:, 0],
        "unique_fails": found["unique_fails"][:, 0], "good_lost": removed[:, 1], "toxic_lost": removed[:, 2],
        "shapley": [shapley[letter] for letter in letters]})


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes at each step of all 120 orders, for each value of the column ``part``.

    Returns part, filter_order, step, and counts of documents: kept after the step,
    removed by it, redundant (it fails them too, but an earlier step took them),
    unique_fails (no other filter fails them), good_lost and toxic_lost (removed, with
    that label at 1), and shapley (removed by this filter, summed over all orders).

    ``documents`` needs doc_id and text, ``labels`` doc_id, quality and toxic. A null part is
    the empty string, a null text an empty one. A text fails as a copy if a smaller doc_id
    has the same text; rows that share a doc_id aren't copies of each other, and a row
    without doc_id is no copy and has none. Of several labels the largest counts. An
    empty table gives an empty result.
    """
    prepare(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            F.unhex(F.sha2(text, 256)).alias("digest"), "text")
    schema = StructType([StructField("doc_id", LongType()), StructField("part", StringType()),
                         StructField("digest", BinaryType()), StructField("failed", IntegerType())])
    keys = ["doc_id", "part", "digest", "failed"]
    rows = stored(rows.mapInArrow(_read, schema).groupBy(*keys).count(), "filter-failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("is_first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    rows = (rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .withColumn("failed", F.col("failed") + copy.cast("int") * 2 ** (len(FILTERS) - 1)))
    counts = rows.groupBy("part", "failed").agg(
        F.sum("count").alias("n"), *[F.sum(F.when(F.col(m), F.col("count")).otherwise(0)).alias(m) for m in _MEASURES[1:]])
    return counts.groupBy("part").applyInPandas(report, _REPORT)
