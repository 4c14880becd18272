"""Streams give the batch jobs' rows, also when stopped and resumed."""

import math
import os
import shutil

from pyspark.sql import functions as F

from cardlens.operators import features as feat
from cardlens.plans import jobs
from cardlens.sources.tables import read_table, transactions
from cardlens.streaming.features import stream_customer_features
from cardlens.streaming.ingest import stream_ingest


def _land(df, order_col, folder, n):
    """The table as n files in arrival order (modification times increasing)."""
    staged = folder + "_staged"
    df.repartitionByRange(n, order_col).sortWithinPartitions(order_col) \
        .write.mode("overwrite").parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    return staged, parts


def _deliver(staged, folder, names, base=1_700_000_000):
    for name in names:
        shutil.copyfile(os.path.join(staged, name), os.path.join(folder, name))
        i = int(name.split("-")[1])
        os.utime(os.path.join(folder, name), (base + i, base + i))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_ingest_matches_batch_after_restart(spark, odd, tmp_path):
    feed = read_table(spark, odd, "card_txns")
    landing = str(tmp_path / "landing")
    staged, parts = _land(feed, "received_at", landing, 6)
    args = (str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "c"))
    _deliver(staged, landing, parts[:3])
    stream_ingest(spark, landing, *args, max_files_per_trigger=1)
    _deliver(staged, landing, parts[3:])
    got = stream_ingest(spark, landing, *args, max_files_per_trigger=2)
    want = jobs.ingest_card_txns(spark, odd)
    assert got.count() == got.select("network_transaction_id").distinct().count()
    assert _rows(got, want.columns) == _rows(want, want.columns)
    quarantined = spark.read.parquet(args[1]).count()
    bad = feed.filter(" or ".join(f"{c} is null" for c in
                                  ["customer_id", "merchant_id", "issuer_id", "acquirer_id"]))
    assert quarantined == bad.count()


def test_incremental_features_match_batch(spark, odd, tmp_path):
    feed = read_table(spark, odd, "card_txns")
    landing = str(tmp_path / "landing")
    staged, parts = _land(feed, "received_at", landing, 4)
    args = (str(tmp_path / "features"), str(tmp_path / "c"))
    _deliver(staged, landing, parts[:2])
    stream_customer_features(spark, landing, *args, max_files_per_trigger=1)
    _deliver(staged, landing, parts[2:])
    got = {r["customer_id"]: r for r in
           stream_customer_features(spark, landing, *args, max_files_per_trigger=1).collect()}
    want = {r["customer_id"]: r for r in feat.customer_features(transactions(spark, odd)).collect()}
    assert set(got) == set(want)
    for cid, w in want.items():
        g = got[cid]
        assert g["transaction_count"] == w["transaction_count"]
        assert g["peak_hour"] == w["peak_hour"]
        for c in ("avg_transaction_amount", "total_spend", "decline_rate", "avg_fraud_score"):
            assert (g[c] is None) == (w[c] is None)
            if w[c] is not None:
                assert math.isclose(g[c], w[c], rel_tol=1e-9, abs_tol=1e-9)


def test_batch_writes_only_the_customers_it_changes(spark, odd, tmp_path):
    feed = read_table(spark, odd, "card_txns").where("customer_id is not null")
    one = feed.where(F.col("customer_id") == feed.agg(F.min("customer_id")).first()[0])
    landing = str(tmp_path / "landing")
    args = (str(tmp_path / "features"), str(tmp_path / "c"))
    feed.limit(0).write.parquet(landing)
    assert stream_customer_features(spark, landing, *args).isEmpty()
    feed.write.mode("append").parquet(landing)
    first = _rows(stream_customer_features(spark, landing, *args), ["customer_id", "transaction_count"])
    later = one.limit(1).withColumn("network_transaction_id", F.lit("made up for this test"))
    later.unionByName(later).write.mode("append").parquet(landing)
    second = _rows(stream_customer_features(spark, landing, *args), ["customer_id", "transaction_count"])
    assert second == [(first[0][0], first[0][1] + 1), *first[1:]]
    written = spark.read.parquet(args[0])
    assert written.where(F.col("batch") == written.agg(F.max("batch")).first()[0]).count() == 1
