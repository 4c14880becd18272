"""Entity features on hand-built transactions, including odd rows."""

import datetime as dt

import pytest

from cardlens import schemas
from cardlens.operators import features as feat
from cardlens.sources.tables import earliest_per_id


def _tx(spark, rows):
    """Rows given as dicts over the feed columns; missing columns are null."""
    full = []
    for r in rows:
        full.append(tuple(r.get(c) for c in schemas.CARD_TXNS_COLUMNS))
    return spark.createDataFrame(full, schemas.CARD_TXNS)


T0 = dt.datetime(2026, 7, 4, 10, 0)  # a Saturday


def base(i, **kw):
    row = {"network_transaction_id": f"NET{i:014d}", "customer_id": "C1", "merchant_id": "M1",
           "issuer_id": "I1", "acquirer_id": "A1", "transaction_amount": 10.0,
           "transaction_timestamp": T0, "received_at": T0, "authorization_decision": "approved",
           "response_code": "00", "chargeback": 0, "cross_border_indicator": 0,
           "transaction_type": "purchase", "entry_mode": "chip", "network": "N1",
           "merchant_category_code": "5411", "merchant_name": f"Name {i}", "fraud_score": 10.0,
           "interchange_rate": 2.0, "network_fee": 0.2, "card_number": "****0001"}
    row.update(kw)
    return row


def test_single_transaction_customer(spark):
    out = feat.customer_features(_tx(spark, [base(1)])).first()
    assert out["transaction_count"] == 1
    assert out["transaction_amount_std"] is None and out["amount_variance_coef"] is None
    assert out["peak_hour"] == 10 and out["weekend_ratio"] == 1.0
    assert out["transaction_frequency"] == pytest.approx(1 / 90)


def test_peak_hour_tie_takes_smaller(spark):
    rows = [base(1, transaction_timestamp=T0.replace(hour=14)),
            base(2, transaction_timestamp=T0.replace(hour=9)),
            base(3, transaction_timestamp=T0.replace(hour=14)),
            base(4, transaction_timestamp=T0.replace(hour=9))]
    assert feat.customer_features(_tx(spark, rows)).first()["peak_hour"] == 9


def test_shares_ignore_nulls_and_null_keys_drop(spark):
    rows = [base(1, entry_mode="e-commerce"), base(2, entry_mode=None),
            base(3, customer_id=None), base(4, transaction_amount=None)]
    out = feat.customer_features(_tx(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["transaction_count"] == 3
    assert r["online_transaction_ratio"] == pytest.approx(1 / 3)
    assert r["avg_transaction_amount"] == 10.0 and r["total_spend"] == 20.0


def test_issuer_without_3ds_is_zero(spark):
    out = feat.issuer_features(_tx(spark, [base(1), base(2)])).first()
    assert out["3ds_success_rate"] == 0.0
    rows = [base(1, auth_3ds_result="success"), base(2, auth_3ds_result="failed"), base(3)]
    assert feat.issuer_features(_tx(spark, rows)).first()["3ds_success_rate"] == 0.5


def test_merchant_descriptors_from_smallest_id(spark):
    rows = [base(5, merchant_name="Later"), base(2, merchant_name=None, merchant_category_code="1"),
            base(3, merchant_name="  first Name #12 ", merchant_category_code=None)]
    r = feat.merchant_features(_tx(spark, rows)).first()
    assert r["merchant_name"] == "  first Name #12 "
    assert r["mcc"] == "1"


def test_acquirer_primary_network_tie(spark):
    rows = [base(1, network="B"), base(2, network="A"), base(3, network="B"),
            base(4, network="A"), base(5, network=None)]
    r = feat.acquirer_features(_tx(spark, rows)).first()
    assert r["primary_network"] == "A" and r["primary_network_count"] == 2


def test_first_arrival_wins(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [base(1, received_at=later, transaction_amount=10.0),
            base(1, received_at=T0, transaction_amount=10.0),
            base(2)]
    out = earliest_per_id(_tx(spark, rows)).collect()
    assert len(out) == 2
    assert {r["received_at"] for r in out} == {T0}


def test_scan_reads_only_needed_columns(spark, sf001):
    from cardlens.sources.tables import transactions
    spark.catalog.clearCache()  # plan the scan itself, not a cached copy
    plan = feat.dataset_summary(transactions(spark, sf001))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema" in plan
    read = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "cardholder_email" not in read and "ip_address" not in read


def test_persona_map_strategies(spark):
    from cardlens.operators import labels as lab
    # Made-up (name, persona, n) counts.
    counts = spark.createDataFrame(
        [("A", "P1", 5), ("A", "P2", 9), ("B", "P1", 3), ("C", "P2", 4), ("C", "P3", 4),
         ("D", "P1", 1), ("D", "P2", 2), ("D", "P3", 10)], "merchant_name string, persona string, n long")
    dom = dict(tuple(r) for r in lab.persona_map(counts).collect())
    assert dom == {"A": "P2", "B": "P1", "C": "P2", "D": "P3"}
    pct = dict(tuple(r) for r in lab.persona_map(counts, "percentile").collect())
    assert pct["A"] == "P1" and pct["B"] == "P1" and pct["C"] == "P2" and pct["D"] == "P1"
    rnd1 = dict(tuple(r) for r in lab.persona_map(counts, "random", seed=3).collect())
    rnd2 = dict(tuple(r) for r in lab.persona_map(counts.repartition(3), "random", seed=3).collect())
    assert rnd1 == rnd2 and set(rnd1) == set(dom)


@pytest.mark.parametrize("entity_type", list(feat.ENTITIES))
def test_distinct_counts_carry_no_other_aggregates(spark, entity_type):
    """Rows grouped by (entity, value) for a distinct count must not hold the sums of the other features too."""
    out = feat.entity_features(_tx(spark, [base(1)]), entity_type)
    plan = out._jdf.queryExecution().sparkPlan().toString()
    by_value = [line for line in plan.splitlines() if "count(distinct" in line or "Expand" in line]
    assert by_value
    assert not any("transaction_amount" in line for line in by_value)
