"""Interpolation, oversampling, jitter and augmentation laws."""

import numpy as np
from pyspark.sql import functions as F
from cardlens.plans import jobs
from cardlens.sources.tables import read_table, transactions


def test_cluster_oversample_counts(spark, sf001):
    out = jobs.cluster_oversample(spark, sf001).persist()
    members = (read_table(spark, sf001, "merchant_catalog")
               .filter("embedding is not null and persona is not null"))
    sizes = {r["persona"]: r["count"] for r in members.groupBy("persona").count().collect()}
    got = {r["persona"]: r["count"] for r in out.groupBy("persona").count().collect()}
    assert got == {p: n for p, n in sizes.items() if n >= 2}
    per = {r["catalog_id"]: r["persona"] for r in members.collect()}
    for r in out.collect():
        assert per[r["a_id"]] == r["persona"] == per[r["b_id"]]


def test_jitter_statistics(spark, sf001):
    tx = transactions(spark, sf001)
    j = jobs.jitter_numeric(spark, sf001).alias("j").join(tx.alias("t"), "network_transaction_id")
    ratios = []
    for c in ("transaction_amount", "account_balance", "available_credit"):
        for r in j.select(F.col(f"j.{c}").alias("a"), F.col(f"t.{c}").alias("b")).collect():
            if r["b"] is None:
                assert r["a"] is None
            elif r["b"] != 0:
                ratios.append(r["a"] / r["b"] - 1)
    ratios = np.array(ratios)
    assert len(ratios) >= 10_000
    assert abs(ratios.mean()) <= 0.005 and 0.045 <= ratios.std() <= 0.055
    types = dict(jobs.jitter_numeric(spark, sf001).dtypes)
    assert types["velocity_24h"] == "bigint" and types["transaction_amount"] == "double"
