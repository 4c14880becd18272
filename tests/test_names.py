"""Merchant names resolved by edit distance. All names are made up for the tests."""

import random

from pyspark.sql import functions as F

from cardlens.operators import names


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def _respelled(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at, kind = rng.randrange(len(text) + 1), rng.choice("idr")
        text = text[:at] + (rng.choice("abc") if kind != "d" else "") + text[at + (kind != "i"):]
    return text


def test_similar_forms_equal_brute_force(spark):
    rng = random.Random(3)
    known = {"".join(rng.choice("abc") for _ in range(n)) for n in [*range(1, 40), 9, 10, 10, 18, 20, 120, 310]}
    forms = {_respelled(rng, k, rng.randrange(len(k) // 8 + 2)) for k in known for _ in range(6)} - {""}
    for similarity in (0.9, 0.8):
        want = set()
        for a in forms:
            for b in known:
                longer = max(len(a), len(b))
                if min(len(a), len(b)) >= similarity * longer - 1e-9 and 1 - _distance(a, b) / longer >= similarity:
                    want.add((a, b))
        found = names.similar_forms(spark.createDataFrame([(f,) for f in forms], "form string"),
                                    spark.createDataFrame([(k,) for k in known], "form string"), similarity)
        assert {(r[0], r[1]) for r in found.select("form", "known_form").collect()} == want
        assert any(a != b for a, b in want)


def test_resolved_names(spark):
    catalog = spark.createDataFrame([(5, "McDonald's"), (3, "MCDONALDS"), (7, "Café Zoë 24"), (8, "!!"), (9, "Golden Market"), (2, "Golden Markets")],
                                    "catalog_id long, merchant_name string")
    asked = ["McDonalds", "mc donald’s #0042", "Mcdonaldz Ltd", "CAFE ZOE 24 ", "?", "", "Golden Marked", " golden market #7 "]
    rows = spark.createDataFrame([(a, 1) for a in asked], "merchant_name string, extra int")
    got = {r["merchant_name"]: (r["catalog_id"], r["catalog_name"]) for r in names.resolve_names(rows, catalog).collect()}
    assert got == {"McDonalds": (3, "MCDONALDS"), "mc donald’s #0042": (3, "MCDONALDS"), "Mcdonaldz Ltd": (None, None),
                   "CAFE ZOE 24 ": (7, "Café Zoë 24"), "?": (None, None), "": (None, None),
                   "Golden Marked": (9, "Golden Market"), " golden market #7 ": (9, "Golden Market")}
    assert names.resolve_names(rows, catalog.limit(0)).where(F.col("catalog_id").isNotNull()).isEmpty()
