"""Synthetic tables: quotas, ranges and repeatability."""

from pyspark.sql import functions as F

from cardlens.operators import synthesis as syn
from cardlens.plans import jobs
from cardlens.sources.tables import read_table


def test_assign_profiles_quotas(spark, sf001):
    holders = read_table(spark, sf001, "cardholders")
    profiles = read_table(spark, sf001, "spending_profiles")
    out = {r["customer_id"]: r["profile_id"] for r in jobs.assign_profiles(spark, sf001).collect()}
    ids = sorted(r["customer_id"] for r in holders.collect())
    assert sorted(out) == ids
    m, start = len(ids), 0
    for p in profiles.orderBy("profile_id").collect():
        quota = int(m * p["share"])
        assert all(out[c] == p["profile_id"] for c in ids[start:start + quota])
        start += quota
    again = syn.assign_profiles(holders.repartition(3), profiles, 42).collect()
    assert {r["customer_id"]: r["profile_id"] for r in again} == out


def test_expand_categories_laws(spark, sf001):
    out = jobs.expand_categories(spark, sf001, n=2000, cards=50).persist()
    mcc = {r["mcc"]: r for r in read_table(spark, sf001, "mcc_categories").collect()}
    rows = out.collect()
    assert len(rows) == 2000
    assert len({r["card_number"] for r in rows}) <= 50
    for r in rows:
        assert r["card_number"].startswith("****") and len(r["card_number"]) == 8
        assert r["country_code"] in syn.COUNTRIES and r["merchant"]
        m = mcc[r["mcc"]]
        assert m["amount_low"] <= r["amount"] <= m["amount_high"]
        assert round(r["amount"], 2) == r["amount"]


def test_category_parameters_ranges(spark, sf001):
    out = jobs.category_parameters(spark, sf001).collect()
    cats = {r["category"] for r in read_table(spark, sf001, "mcc_categories").collect()}
    assert {r["category"] for r in out} == cats
    assert len({r["code"] for r in out}) == len(out)
    for r in out:
        assert 20 <= r["mean"] <= 500 and 0.2 <= r["std"] / r["mean"] <= 0.6


def test_expand_profiles_is_a_feed(spark, sf001):
    out = jobs.expand_profiles(spark, sf001).persist()
    assert out.columns == [c for c in read_table(spark, sf001, "card_txns").columns]
    assert out.select("network_transaction_id").distinct().count() == out.count()
    assert out.filter(F.col("transaction_amount") < 5).count() == 0
    again = syn.expand_profiles(
        read_table(spark, sf001, "cardholders").repartition(4),
        jobs.assign_profiles(spark, sf001), read_table(spark, sf001, "spending_profiles"),
        read_table(spark, sf001, "mcc_categories"), 42)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())
