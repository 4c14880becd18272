"""Sampling towards a target against a plain calculation, on small texts made up for the test."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardlens.llm.target_sampling import kth_key, sample_like_target

TEXTS = [None, "", "...", "One two", "straße ÄÖ 123 x_y", "long " * 3000, "x" * 5000 + " tail"] + [
    " ".join(f"Word{(k * j) % 37}" for j in range(k % 50)) for k in range(200)]
TARGET = ["word1 word2 word3, word5", "one WORD7", None, "x" * 5000]


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def plainly(rows, target, percent, longest, buckets):
    bucket = lambda x: zlib.crc32(x.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)[1]) for texts in ([t for _, t in rows], target))
    total, aim = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (aim + buckets))))
    out = []
    for doc_id, text in rows:
        words, own = features(text, longest)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in own)
        out.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    eligible = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100]):
        row[4] = rank + 1
    return [tuple(r[:5]) for r in out]


@pytest.mark.parametrize("longest, percent, odd_ids", [(1, 10, False), (3, 37, False), (1, 60, True), (1, 0, False), (2, 100, False)])
def test_equals_plain_calculation(spark, longest, percent, odd_ids):
    rows = [(None if odd_ids and k % 9 == 0 else k, text) for k, text in enumerate(TEXTS)]
    rows += [rows[30]] * 40 if odd_ids else []
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clashing name")).repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = sample_like_target(documents, target, percent, longest, buckets=500)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(plainly(rows, TARGET, percent, longest, 500), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sample_like_target(none, none).count() == 0
    some = spark.createDataFrame([(1, "word " * 30)] * 10, "doc_id long, text string")
    assert sample_like_target(some, none).where("rank is not null").count() == 1


def test_selection_among_equal_scores(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("score"), F.col("id").alias("doc_id"))
    ordered = sorted(((r.score, r.doc_id) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    for k in (1, 2, 1666, 1667, 4999, 5000):
        assert kth_key(rows, k) == ordered[k - 1]
