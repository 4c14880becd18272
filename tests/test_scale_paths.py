"""The code paths taken at large sizes give the same answers as the small-size
paths, checked by forcing them on small tables."""

import math

import numpy as np
from pyspark.sql import functions as F
from cardlens.operators import quantiles as qt
from cardlens.plans import jobs, segmentation
from cardlens.sources.tables import earliest_per_id, transactions


def test_narrowed_quantiles_equal_percentile(spark, sf001, odd):
    for d in (sf001, odd):
        tables = jobs._all_features(spark, d)
        longs = [qt.features_long(df, et) for et, df in tables.items()]
        allf = longs[0]
        for x in longs[1:]:
            allf = allf.unionByName(x)
        allf = allf.repartition(7)
        small = {(r["entity_type"], r["feature"], r["q"]): r["value"] for r in
                 qt.exact_quantiles(allf, ["entity_type", "feature"], qt.NAMING_PROBABILITIES)
                 .collect()}
        big = {(r["entity_type"], r["feature"], r["q"]): r["value"] for r in
               qt.exact_quantiles(allf, ["entity_type", "feature"], qt.NAMING_PROBABILITIES,
                                  in_memory_limit=0).collect()}
        assert set(small) == set(big)
        for k, v in small.items():
            assert (v is None) == (big[k] is None)
            if v is not None:
                assert math.isclose(v, big[k], rel_tol=1e-12, abs_tol=1e-12), k


def test_narrowed_quantiles_of_large_groups(spark):
    """Groups above the sketch's accuracy: skewed values, half of them tied, two distinct ones, and few or none."""
    u = (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) + 1) / 1_000_003
    rows = spark.range(300_000).select(F.explode(F.array(
        F.struct(F.lit("skewed").alias("g"), (1 / u).alias("value")),
        F.struct(F.lit("tied").alias("g"), F.when(u < 0.5, 7.0).otherwise(u * 20).alias("value")),
        F.struct(F.lit("two").alias("g"), F.when(u < 0.6, -1.0).otherwise(1.0).alias("value")),
        F.struct(F.when(F.col("id") < 3, "few").otherwise("none").alias("g"), F.when(F.col("id") < 3, u).alias("value")))).alias("r")).select("r.*")
    probs = [0.0, 0.0001, 0.25, 0.5, 0.6, 0.99999, 1.0]
    want = {(r[0], r[1]): r[2] for r in qt.exact_quantiles(rows, ["g"], probs).collect()}
    got = {(r[0], r[1]): r[2] for r in qt.exact_quantiles(rows, ["g"], probs, in_memory_limit=0).collect()}
    assert len(want) == 5 * len(probs) and set(got) == set(want)
    for key, value in want.items():
        assert got[key] == value or math.isclose(got[key], value, rel_tol=1e-12), key


def test_segmentation_run_keeps_every_transaction(spark, sf001):
    tx = transactions(spark, sf001)
    labelled = jobs.segment_and_label_transactions(spark, sf001)
    assert labelled.count() == tx.count()
    assert labelled.select("network_transaction_id").distinct().count() == tx.count()
    for et, k in segmentation.CLUSTER_COUNTS.items():
        got = labelled.filter(F.col(f"{et}_cluster").isNotNull()).select(
            f"{et}_cluster", f"{et}_cluster_name").distinct().collect()
        assert sorted(r[0] for r in got) == list(range(k)) and all(r[1] for r in got)
        key = {"customer": "customer_id", "merchant": "merchant_id", "issuer": "issuer_id",
               "acquirer": "acquirer_id"}[et]
        assert labelled.filter(F.col(key).isNotNull() & F.col(f"{et}_cluster").isNull()).count() == 0


def test_resent_messages_are_sorted_only_after_the_shuffle(spark):
    """A sort before it would hold a task's whole part of a file."""
    rows = spark.createDataFrame([("a", 2, 20), ("a", 1, 10), ("b", None, 30), ("b", 5, 50), (None, 1, 60)],
                                 "network_transaction_id string, received_at int, amount int")
    first = earliest_per_id(rows)
    before_shuffle = first._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle
    assert {r["amount"] for r in first.collect()} == {10, 50, 60} and first.count() == 3
