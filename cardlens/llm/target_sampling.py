"""Draw the documents that look most like a target collection, by importance resampling.

Words and phrases are hashed into buckets. A bucket that is more frequent in the
target than in the corpus raises the weight of a document that uses it. Seeded
Gumbel noise on the weights turns "take the largest" into sampling without
replacement. The k-th largest is found by distributed quickselect: random pivots, and
counts of the rows above, at and below each. Only the rows drawn are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cardlens.llm.common import IS_DIGIT, IS_LETTER, LOWER, Texts, per_text, prepare, slices, stored

#: Pivots of one pass. Each pass leaves about this fraction of the rows to search.
PIVOTS = 32
#: Bytes of a word that are hashed side by side with other words; the rest of a longer one follows alone.
SIDE_BY_SIDE = 32

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)
_ALL = np.uint32(0xFFFFFFFF)


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte span, carried on from the checksums ``before``."""
    crc = before ^ _ALL
    rows, k = np.flatnonzero(ends > starts), 0
    while len(rows) and k < SIDE_BY_SIDE:
        crc[rows] = _CRC[(crc[rows] ^ data[starts[rows] + k]) & 0xFF] ^ (crc[rows] >> np.uint32(8))
        k += 1
        rows = rows[ends[rows] > starts[rows] + k]
    crc ^= _ALL
    for i in rows:
        crc[i] = zlib.crc32(data[starts[i] + k:ends[i]], int(crc[i]))
    return crc


def features(texts: Texts, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every run of one to ``longest`` words, and the number of words of each text."""
    data = LOWER[texts.data]
    starts, ends, first = texts.words(IS_LETTER | IS_DIGIT)
    doc, space = np.repeat(np.arange(len(texts)), np.diff(first)), np.frombuffer(b" ", np.uint8)
    head = np.arange(len(starts))  # the first word of each run
    crc = _checksums(data, starts, ends, np.zeros(len(starts), np.uint32))
    found, owners = [crc % np.uint32(buckets)], [doc]
    for length in range(1, longest):
        head, crc = head[:max(0, len(starts) - length)], crc[:max(0, len(starts) - length)]
        inside = doc[head] == doc[np.minimum(head + length, len(starts) - 1)]
        inside &= head + length < len(starts)
        head, crc = head[inside], crc[inside]
        word = head + length
        spaced = _checksums(space, np.zeros(len(word), np.int64), np.ones(len(word), np.int64), crc)
        crc = _checksums(data, starts[word], ends[word], spaced)
        found.append(crc % np.uint32(buckets))
        owners.append(doc[head])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), np.diff(first)


def bucket_counts(documents: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts. Every task sends one row for each bucket that it has seen."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in slices(batches):
            total += np.bincount(features(texts, longest, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in documents.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))))


def _weigh(gains, longest: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            found, owner, n_words = features(texts, longest, len(gains.value))
            weight = np.bincount(owner, gains.value[found], minlength=len(texts)).astype(np.int64)
            n_features = np.bincount(owner, minlength=len(texts))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, (n_words, n_features, weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return run


def _place() -> Column:
    """Rows of equal score are taken by rising doc_id, those without one last."""
    return F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1))


def _above(pivot: tuple[int, int]) -> Column:
    return (F.col("score") > pivot[0]) | ((F.col("score") == pivot[0]) & (_place() < pivot[1]))


def _at(pivot: tuple[int, int]) -> Column:
    return (F.col("score") == pivot[0]) & (_place() == pivot[1])


def kth_key(rows: DataFrame, k: int) -> tuple[int, int]:
    """Score and doc_id of the k-th row (from 1) by falling score and rising doc_id; there must be that many.

    Each pass counts the rows above and at random pivots, and goes on between the two
    pivots that enclose the k-th row, until it is a pivot itself.
    """
    left, turn = rows.select("score", "doc_id"), 0
    while True:
        drawn = left.orderBy(F.xxhash64("score", "doc_id", F.lit(turn))).select("score", _place().alias("place")).limit(PIVOTS).collect()
        pivots = sorted({(r["score"], r["place"]) for r in drawn}, key=lambda p: (-p[0], p[1]))
        counts = left.agg(*[F.count_if(test(p)) for p in pivots for test in (_above, _at)]).first()
        upper, passed = None, 0
        for i, pivot in enumerate(pivots):
            above, here = counts[2 * i], counts[2 * i + 1]
            if above < k <= above + here:
                return pivot
            if k <= above:
                left = left.where(_above(pivot))
                break
            upper, passed = pivot, above + here
        if upper:
            left = left.where(~_above(upper) & ~_at(upper))
        k, turn = k - passed, turn + 1


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, from 1, by falling score and rising doc_id: a distributed sort, and how many rows come before each part of it."""
    order = [F.desc("score"), _place()]
    at = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", at), "ranked-documents")
    rows = rows.withColumn("part", F.shiftright("at", 33)).withColumn("at", F.col("at").bitwiseAND((1 << 33) - 1))
    before, parts = 0, []
    for part, n in sorted(rows.groupBy("part").count().collect()):  # one row for each part of the sort
        parts.append((part, before))
        before += n
    parts = rows.sparkSession.createDataFrame(parts, "part long, before long")
    return rows.join(F.broadcast(parts), "part").withColumn("rank", F.col("before") + F.col("at") + 1).drop("part", "at", "before")


def sample_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
                       min_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like the texts of ``target`` more often.

    Returns for every row of ``documents`` (doc_id, text; other columns are ignored) doc_id,
    n_features (runs of one to ``longest`` words), weight, score (the weight with noise that
    depends on ``seed`` and doc_id) and rank, from 1 for the highest score and null if not
    drawn. Ties go to the smaller doc_id, then to rows with one. Rows that share doc_id and
    text are as good as each other. Null texts are empty and have no features. Without target texts
    the weights only tell how rare a document's words are. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    prepare(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(*(bucket_counts(x, longest, buckets) for x in (documents, target))))
    weighed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0 ** 32
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "target-scores")
    result = ["doc_id", "n_features", "weight", "score"]
    eligible = F.col("n_words") >= min_words
    wanted = percent * scored.where(eligible).count() // 100
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    last = kth_key(scored.where(eligible), wanted)
    drawn = eligible & (_above(last) | _at(last))
    ranked = _ranked(scored.where(drawn).select(*result)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")).union(ranked.select(*result, "rank"))
