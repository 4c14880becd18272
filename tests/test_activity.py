"""Customers per range of days from daily summaries, against exact counts."""

import os

from pyspark.sql import functions as F

from cardlens.operators import activity
from cardlens.plans import jobs
from cardlens.sources.tables import transactions


def exact_counts(txns):
    """(entity_type, entity_id, day) -> exact customers over 1, 7 and 30 days."""
    seen, out = {}, {}
    for r in txns.withColumn("n", F.unix_date(F.to_date("transaction_timestamp"))).collect():
        for kind in activity.ENTITY_TYPES:
            if r[f"{kind}_id"] is not None:
                seen.setdefault((kind, r[f"{kind}_id"]), {}).setdefault(r["n"], set()).add(r["customer_id"])
    for key, days in seen.items():
        for day in days:
            out[(*key, day)] = [len(set().union(*(days.get(d, set()) for d in range(day - back + 1, day + 1))) - {None}) for back in (1, 7, 30)]
    return out


def test_counts_are_within_the_stated_error(spark, sf001, odd):
    for tables in (sf001, odd):
        exact = exact_counts(transactions(spark, tables))
        rows = jobs.active_customers_by_period(spark, tables).withColumn("n", F.unix_date("day")).collect()
        assert sorted((r["entity_type"], r["entity_id"], r["n"]) for r in rows) == sorted(exact)
        for k, column in enumerate(("customers_1d", "customers_7d", "customers_30d")):
            pairs = [(r[column], exact[r["entity_type"], r["entity_id"], r["n"]][k]) for r in rows]
            assert all(abs(a - b) <= (5 if b <= 100 else 0.15 * b) for a, b in pairs)
            large = [abs(a - b) <= 0.05 * b for a, b in pairs if b > 100]
            assert sum(large) >= 0.95 * len(large)


def test_late_messages_renew_only_their_day(spark, tmp_path):
    """The transactions are made up for the test."""
    row = lambda day, customer: ("m", "i", None, customer, f"2026-07-{day:02} 10:00:00")
    table = lambda rows: spark.createDataFrame(rows, "merchant_id string, issuer_id string, acquirer_id string, customer_id string, t string") \
        .withColumn("transaction_timestamp", F.col("t").cast("timestamp_ntz"))
    path = str(tmp_path / "days")
    before = [row(1, "a"), row(2, "a"), row(2, None), row(9, "b")]
    activity.write_summaries(table(before), path)
    files = lambda: {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("day=")}
    old = files()
    activity.write_summaries(table([*before, row(2, "c")]), path, spark.sql("select date'2026-07-02' as day"))
    assert {d for d in old if files()[d] != old[d]} == {"day=2026-07-02"}
    found = {r["day"].day: tuple(r)[3:] for r in activity.active_customers(spark, path).where("entity_type = 'merchant'").collect()}
    assert found == {1: (1, 1, 1), 2: (2, 2, 2), 9: (1, 1, 3)}
