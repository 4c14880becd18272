"""Published segment tables, and the labels, scores and moves that build on them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.operators import features as feat
from cardlens.plans import jobs, segmentation
from cardlens.sources.tables import transactions


@pytest.fixture(scope="module")
def features(spark, sf001):
    return jobs._all_features(spark, sf001)


@pytest.fixture(scope="module")
def tables(spark, features, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("segments"))
    segmentation.publish_segments(features, root)
    return segmentation.read_segment_tables(spark, root)


def test_all_types_are_published_and_reloaded(spark, tables, tmp_path):
    assert set(tables) == {f"{et}_{kind}" for et in feat.ENTITIES for kind in segmentation.TABLE_KINDS}
    assert segmentation.read_segment_tables(spark, str(tmp_path)) == {}


@pytest.mark.parametrize("entity_type", list(feat.ENTITIES))
def test_profiles_describe_the_clustered_entities(features, tables, entity_type):
    clustered = tables[f"{entity_type}_clustered"].collect()
    profiles = tables[f"{entity_type}_cluster_profiles"].collect()
    assert len(clustered) == features[entity_type].count() == sum(p["size"] for p in profiles)
    assert sum(p["percentage"] for p in profiles) == pytest.approx(100)
    cols = feat.numeric_feature_columns(features[entity_type], entity_type)
    x = np.array([[float(r[c] or 0) for c in cols] for r in clustered])
    spread = x.std(axis=0)
    x = np.where(spread > 0, (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    labels = np.array([r["cluster"] for r in clustered])
    for p in profiles:
        members = x[labels == p["cluster_id"]]
        assert len(members) == p["size"] and p["name"] and p["tags"]
        assert p["within_ss"] == pytest.approx(((members - members.mean(axis=0)) ** 2).sum(), abs=1e-6)
        for c in cols:
            values = [r[c] for r in clustered if r["cluster"] == p["cluster_id"] and r[c] is not None]
            assert p["means"][c] == (pytest.approx(np.mean(values)) if values else None)


def test_clusters_do_not_depend_on_partitioning(features, tables):
    for entity_type, table in features.items():
        again = segmentation.fit_segments(table.repartition(5), entity_type)["clusters"]
        assert ({tuple(r) for r in again.collect()}
                == {tuple(r) for r in segmentation.clusters_of(tables, entity_type).collect()})


def test_placing_the_fitted_entities_gives_their_clusters(features, tables):
    placed = segmentation.place(features["customer"], tables["customer_cluster_model"], "customer")
    assert ({tuple(r) for r in placed.collect()}
            == {tuple(r) for r in segmentation.clusters_of(tables, "customer").collect()})


def test_migration_has_every_customer_of_either_period(spark, sf001):
    rows = jobs.customer_segment_migration(spark, sf001).collect()
    txns = transactions(spark, sf001).where("customer_id is not null")
    early = "transaction_timestamp < timestamp_ntz'2026-08-15'"
    before = {r[0] for r in txns.where(early).select("customer_id").distinct().collect()}
    after = {r[0] for r in txns.where(f"not {early}").select("customer_id").distinct().collect()}
    assert len(rows) == len(before | after)
    for r in rows:
        assert (r["cluster_before"] is None) == (r["segment_before"] is None) == (r["customer_id"] not in before)
        assert (r["cluster_after"] is None) == (r["segment_after"] is None) == (r["customer_id"] not in after)


def test_scores_with_clusters_equal_plain_scores(spark, sf001):
    plain = jobs.score_transactions_risk(spark, sf001)
    scored = jobs.score_transactions_risk_clusters(spark, sf001)
    both = plain.alias("p").join(scored.alias("s"), "network_transaction_id")
    assert both.count() == plain.count()
    for c in ("amount", "fraud_score_blend", "decline_probability", "network_fee"):
        assert both.where(F.abs(F.col(f"p.{c}") - F.col(f"s.{c}")) > 0.011).count() == 0


def test_sized_augmentation_copies_real_rows(spark, sf001):
    out = jobs.augment_table_sized(spark, sf001, n_synthetic=200)
    real, synthetic = out.where("type = 'real'").drop("type"), out.where("type = 'synthetic'").drop("type")
    assert synthetic.count() == 200
    jittered = jobs.JITTER_DOUBLES + jobs.JITTER_LONGS
    assert real.exceptAll(transactions(spark, sf001)).count() == 0
    assert synthetic.drop(*jittered).distinct().exceptAll(real.drop(*jittered)).count() == 0
