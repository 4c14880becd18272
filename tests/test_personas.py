"""Catalog personas renewed from transactions. Merchants and vectors are made up for the test."""

from cardlens.operators.personas import refresh_personas
from cardlens.plans import jobs


def test_personas_come_from_transactions_or_the_nearest_row(spark):
    segments = spark.createDataFrame([("m1", "B"), ("m2", "A"), ("m3", "C")], "merchant_id string, persona string")
    txns = spark.createDataFrame(
        [("m1", "Golden Market #12")] * 2 + [("m2", "GOLDEN  MARKET")] * 2 + [("m3", "Blue Harbour Cafe"), (None, "Blue Harbour Cafe"), ("m3", None),
                                                                             ("m1", "unknown")], "merchant_id string, merchant_name string")
    catalog = spark.createDataFrame(
        [(1, "Golden Market", "old", [1.0, 0.0]), (2, "golden-market", None, None), (3, "Blue Harbor Café", "old", [0.0, 2.0]),
         (4, "Quiet Row", "old", [0.1, 0.3]), (5, "No Vector", "old", None), (6, "Zero Vector", "old", [0.0, 0.0])],
        "catalog_id long, merchant_name string, persona string, embedding array<double>")
    result = refresh_personas(txns, segments, catalog)
    assert result.columns == [*catalog.columns, "source", "donor_catalog_id", "persona_counts"]
    got = {r["catalog_id"]: (r["persona"], r["source"], r["donor_catalog_id"], r["persona_counts"]) for r in result.collect()}
    tied = ("A", "feed", None, {"A": 2, "B": 2})
    assert got == {1: tied, 2: tied, 3: ("C", "feed", None, {"C": 1}), 4: ("C", "similar", 3, None),
                   5: (None, "none", None, None), 6: (None, "none", None, None)}


def test_every_catalog_row_is_refreshed_once(spark, odd):
    rows = jobs.refresh_catalog_personas(spark, odd).collect()
    assert len({r["catalog_id"] for r in rows}) == len(rows) == spark.read.parquet(f"{odd}/merchant_catalog.parquet").count()
    for r in rows:
        assert (r["source"] == "feed") == (r["persona_counts"] is not None)
        assert (r["source"] == "none") == (r["persona"] is None)
