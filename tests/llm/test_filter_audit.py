"""The filter audit against filters that run one after another on small texts made up for the test."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cardlens.llm.filter_audit import FILTERS, audit_filters

LONG = " ".join(f"w{k}" for k in range(60))
TEXTS = [LONG, LONG, None, "", "short", LONG.upper(), "same " * 70, LONG + " | x", LONG + " $", "é" * 5 + " " + LONG, LONG, "short",
         "A" + " b\x0bc" * 40, "Ab " * 30 + LONG]


def failures(doc_id, text, rows):
    """The filters that a text fails, each by its own plain rule."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}


def one_after_another(rows, labels):
    out = []
    for part in {s or "" for _, _, s in rows}:
        found = [(i, failures(i, t or "", rows)) for i, t, s in rows if (s or "") == part]
        removed_by = dict.fromkeys(FILTERS, 0)
        own = []
        for order in permutations(FILTERS):
            left = found
            for step, letter in enumerate(order):
                removed, before = [x for x in left if x[1][letter]], left
                left = [x for x in left if not x[1][letter]]
                removed_by[letter] += len(removed)
                own.append([part, "".join(order), step + 1, len(left), len(removed), sum(f[letter] for _, f in found) - sum(f[letter] for _, f in before),
                            sum(f[letter] and sum(f.values()) == 1 for _, f in found),
                            sum(labels.get(i, (0, 0))[0] == 1 for i, _ in removed), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in removed), letter])
        out += [tuple(row[:-1]) + (removed_by[row[-1]],) for row in own]
    return sorted(out)


@pytest.mark.parametrize("odd_ids", [False, True])
def test_equals_filters_run_in_turn(spark, odd_ids):
    ids = list(range(len(TEXTS)))
    if odd_ids:
        ids[1], ids[10], ids[11] = 0, None, None  # a repeated row, and rows without an id
    rows = [(i, t, ["a", None, ""][k % 3]) for k, (i, t) in enumerate(zip(ids, TEXTS))]
    labels = {0: (1, 0), 4: (1, 1), 6: (0, 1), 8: (1, None), 99: (1, 1)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("failed", F.lit("clashing name")).repartition(3)
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(documents, table).collect()
    assert len(found) == 2 * 120 * 5
    assert sorted(tuple(r) for r in found) == one_after_another(rows, labels)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
