"""k-means laws, PCA axes, standardization and naming rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cardlens.operators import naming
from cardlens.plans import jobs, segmentation
from cardlens.sources.tables import transactions
from cardlens.operators import features as feat


def _numpy_kmeans_best(x, k, runs=10, seed=0):
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(runs):
        c = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d = np.min(((x[:, None, :] - np.array(c)[None]) ** 2).sum(-1), axis=1)
            c.append(x[rng.choice(len(x), p=d / d.sum())])
        c = np.array(c)
        for _ in range(300):
            a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[a == j].mean(0) if np.any(a == j) else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x - c[a]) ** 2).sum())
    return best


def test_pca_axes_match_covariance(spark, sf001):
    out = jobs.pca_projection(spark, sf001).collect()
    f = jobs.customer_features(spark, sf001)
    arr, _ = segmentation.scaled_features(f, "customer")
    x = np.array([r["features"] for r in arr.orderBy("entity_id").collect()])
    w, v = np.linalg.eigh(np.cov(x.T))
    top = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] = -top[:, j]
    proj = x @ top
    got = np.array([[r["pca_1"], r["pca_2"]] for r in sorted(out, key=lambda r: r["customer_id"])])
    assert np.allclose(got, proj, atol=1e-8)


def test_standardize_laws(spark, sf001):
    long = jobs.standardize_features(spark, sf001)
    stats = long.groupBy("feature").agg(F.avg("scaled").alias("m"),
                                        F.stddev_pop("scaled").alias("s")).collect()
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert abs(r["s"] - 1) < 1e-9 or abs(r["s"]) < 1e-12


def _frame(spark, rows, cols):
    return spark.createDataFrame(rows, cols)


def test_merchant_rules_first_match_and_strictness(spark):
    cols = ("merchant_id string, avg_ticket_size double, transaction_count long, "
            "decline_rate double, refund_rate double")
    # Five made-up merchants, one per cluster; quantiles over these five values.
    rows = [("M1", 10.0, 1, 0.0, 0.0), ("M2", 20.0, 2, 0.1, 0.1), ("M3", 30.0, 3, 0.2, 0.2),
            ("M4", 40.0, 4, 0.3, 0.3), ("M5", 50.0, 5, 0.4, 0.4)]
    f = _frame(spark, rows, cols)
    cl = f.select(F.col("merchant_id").alias("entity_id"),
                  (F.substring("merchant_id", 2, 1).cast("int") - 1).alias("cluster"))
    got = {r["cluster_id"]: r["name"] for r in naming.merchant_segment_names(f, cl).collect()}
    # q60 of tickets is 34; 40 and 50 exceed it -> Premium.
    assert got[3] == "Premium Merchants" and got[4] == "Premium Merchants"
    # q78 of counts is 4.12: 3 does not exceed; q55 of decline is 0.22: 0.2 does not.
    # q50 of refunds is 0.2: equal is not above -> Standard.
    assert got[2] == "Standard Merchants"
    assert got[0] == "Standard Merchants"


def test_constant_feature_never_exceeds(spark):
    cols = ("acquirer_id string, merchant_portfolio_size long, mcc_diversity long, "
            "total_processing_volume double, ecommerce_ratio double, chargeback_rate double, "
            "approval_rate double")
    rows = [(f"A{i}", 3, 2, 0.1, 0.3, 0.0, 0.9) for i in range(6)]
    f = _frame(spark, rows, cols)
    cl = f.select(F.col("acquirer_id").alias("entity_id"), (F.lit(0)).alias("cluster"))
    names = [r["name"] for r in naming.acquirer_segment_names(f, cl).collect()]
    assert names == ["Standard Acquirers"]


def test_customer_default_rules_tags(spark, sf001):
    tx = transactions(spark, sf001)
    f = feat.customer_features(tx).persist()
    cl = f.select(F.col("customer_id").alias("entity_id"), F.lit(0).alias("cluster"))
    out = naming.customer_segment_names(f, cl).collect()
    assert len(out) == 1 and out[0]["percentage"] == pytest.approx(100.0)
    assert out[0]["tags"][:4] == naming.CUSTOMER_TAGS[out[0]["name"]][:4]
