"""Round trips through files and keyed stores."""

import json
import os
from collections import Counter

from cardlens import schemas
from cardlens.plans import jobs
from cardlens.sources.tables import read_table, transactions


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_roundtrip_keeps_every_value(spark, sf001, odd):
    for d in (sf001, odd):
        src = read_table(spark, d, "merchant_responses")
        back = jobs.csv_roundtrip(spark, d)
        assert back.schema == schemas.MERCHANT_RESPONSES
        assert _multiset(back) == _multiset(src)


def test_json_export_parses_back(spark, odd):
    tx = transactions(spark, odd)
    out = jobs.json_export(spark, odd)
    want = {r["network_transaction_id"]: r for r in tx.collect()}
    for r in out.collect():
        obj = json.loads(r["json"])
        assert set(obj) == set(schemas.CARD_TXNS_COLUMNS)
        row = want[r["network_transaction_id"]]
        for c in ("response_code", "merchant_category_code", "transaction_amount", "fraud_score",
                  "chargeback"):
            assert obj[c] == row[c]
        assert obj["transaction_timestamp"].startswith(
            row["transaction_timestamp"].strftime("%Y-%m-%dT%H:%M:%S"))


def test_vector_text_roundtrip_exact(spark, sf001, odd):
    for d in (sf001, odd):
        cat = read_table(spark, d, "merchant_catalog")
        out = jobs.vector_text_roundtrip(spark, d).join(cat, "catalog_id")
        for r in out.collect():
            assert r["back"] == r["embedding"]
            if r["embedding"] is None:
                assert r["text"] is None
            else:
                assert r["text"].startswith("[") and ", " in r["text"]


def test_keyed_output_job(spark, sf001):
    out = jobs.keyed_output(spark, sf001)
    req = read_table(spark, sf001, "merchant_requests")
    assert sorted(r["request_id"] for r in out.collect()) == \
        sorted(r["request_id"] for r in req.collect())
