"""Removal of repeated passages against a search of all windows, on small texts made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlens.llm.repeated_passages import remove_repeated_passages


def by_all_windows(texts, window):
    """(number of words, words left) of each text."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    out = []
    for own in words:
        gone = {k + d for k in range(len(own) - window + 1) if seen[tuple(own[k:k + window])] > 1 for d in range(window)}
        out.append((len(own), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def texts_with_shared_passages(draw, window):
    passages = [[draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(window, 3 * window))] for _ in range(6)]
    texts = [None, "", " \n ", "one", "é é " * 40, "x " * 300, "long " * 5000]
    for _ in range(150):
        words = []
        for _ in range(draw.randint(0, 4)):
            words += [f"w{draw.randint(0, 10 ** 6)}" for _ in range(draw.randint(0, 30))]
            passage = list(draw.choice(passages))
            if draw.random() < 0.3:
                passage[draw.randrange(len(passage))] = "changed"
            words += passage[draw.randint(0, 3):]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return texts + texts[7:12]


@pytest.mark.parametrize("window, ids", [(35, "unique"), (35, "repeated"), (5, "unique"), (1, "unique")])
def test_equals_search_of_all_windows(spark, window, ids):
    texts = texts_with_shared_passages(random.Random(window), window)
    number = {"unique": lambda k: k, "repeated": lambda k: k // 2 or None}[ids]
    documents = spark.createDataFrame([(number(k), t, "clashing name") for k, t in enumerate(texts)], "doc_id long, text string, row string")
    found = remove_repeated_passages(documents.repartition(7), window).collect()
    expected = [(number(k), n, left) for k, (n, left) in enumerate(by_all_windows(texts, window))]
    key = lambda r: (r[0] or -1, r[1], r[3])
    for row, (doc_id, n, left) in zip(sorted(map(tuple, found), key=key), sorted(expected, key=lambda r: (r[0] or -1, r[1], r[2])), strict=True):
        assert row[0] == doc_id and row[1] == n and row[3] == left
        assert row[2] == n - len(re.findall(r"[^\x20\x09-\x0D]+", left))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passage_in_every_document(spark):
    """A passage that all documents share goes, and what stands around it stays."""
    passage = " ".join(f"p{k}" for k in range(60))
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a"), "id", F.lit(f" {passage} b"), "id").alias("text"))
    assert remove_repeated_passages(documents).where("kept_text <> concat('a', doc_id, ' b', doc_id) or n_removed <> 60").count() == 0
