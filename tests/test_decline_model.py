"""Decline risk learned from earlier transactions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.operators import decline_model
from cardlens.plans import jobs
from cardlens.sources.tables import transactions
from tests.conftest import data_root


def test_learned_risk_beats_share_and_rules(spark):
    tables = os.path.join(data_root(), "sf0.1")
    txns = transactions(spark, tables).select("network_transaction_id", "transaction_timestamp",
                                              (F.col("authorization_decision") == "declined").cast("double").alias("y"))
    got = jobs.learn_decline_risk(spark, tables).join(txns, "network_transaction_id").toPandas()
    earlier = txns.where("transaction_timestamp < timestamp_ntz'2026-08-15'").agg(F.avg("y")).first()[0]
    assert len(got) == txns.where("transaction_timestamp >= timestamp_ntz'2026-08-15'").count()
    y, p = got["y"].to_numpy(), got["learned_probability"].to_numpy()
    assert ((p > 0) & (p < 1)).all()

    def loss(q):
        return -np.mean(y * np.log(q) + (1 - y) * np.log(1 - q))

    assert loss(p) < 0.95 * loss(np.full(len(y), earlier))
    assert np.mean((p - y) ** 2) < np.mean((got["rule_probability"] - y) ** 2)


def test_same_model_under_any_partitioning(spark, odd):
    txns = transactions(spark, odd).select("network_transaction_id", "authorization_decision", *decline_model.INPUT_COLUMNS)
    found = []
    for parts in (1, 7):
        rows = txns.repartition(parts)
        scored = decline_model.predict_declines(rows, decline_model.fit_decline_model(rows, min_rows=5))
        found.append({r[0]: r[1] for r in scored.select("network_transaction_id", "learned_probability").collect()})
    assert found[0] == found[1] and len(set(found[0].values())) > 1


@pytest.mark.parametrize("condition", ["false", "authorization_decision = 'approved'"])
def test_without_declines(spark, odd, condition):
    txns = transactions(spark, odd)
    scored = decline_model.predict_declines(txns, decline_model.fit_decline_model(txns.where(condition)))
    values = [r[0] for r in scored.select("learned_probability").distinct().collect()]
    assert values == [None] if condition == "false" else all(0 < v < 0.1 for v in values)
