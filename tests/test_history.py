"""Transaction history as known at a moment, compared with a search through all pairs."""

import datetime as dt
import random

import pytest

from cardlens.operators import history

SCHEMA = ("network_transaction_id string, customer_id string, merchant_id string, transaction_timestamp timestamp_ntz, "
          "received_at timestamp_ntz, transaction_amount double, authorization_decision string")


def _share(values):
    return sum(values) / len(values) if values else None


def _expected(row, rows):
    _, customer, merchant, at, _, amount, _ = row
    others = [r for r in rows if r is not row and r[4] < at]
    mine = [r for r in others if r[1] == customer]
    theirs = [r for r in others if r[2] == merchant]
    out = [None] * 8
    if customer is not None:
        mean = _share([r[5] for r in mine if r[5] is not None])
        out[:5] = [len(mine), *[sum(r[3] >= at - dt.timedelta(hours=h) for r in mine) for h in (1, 24)], mean,
                   amount / mean if mean and amount is not None else None]
    if customer is not None and merchant is not None:
        out[5] = all(r[2] != merchant for r in mine)
    if merchant is not None:
        out[6:] = [len(theirs), _share([r[6] == "declined" for r in theirs])]
    return out


def test_history_equals_search_through_all_pairs(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 7, 1)
    rows = []
    for i in range(600):
        # Whole half hours make ties; some messages arrive days late, some carry a time after their arrival.
        at = start + dt.timedelta(minutes=30 * rng.randrange(200))
        late = dt.timedelta(minutes=30 * rng.choice([0, 0, 1, 2, 3, 60, -1, -3]))
        rows.append((f"t{i}", rng.choice(["a", "a", "b", "c", None]), rng.choice(["m", "m", "n", "o", None]), at, at + late,
                     rng.choice([None, 0.0, 5.25, 80.1]), rng.choice(["approved", "declined"])))
    got = {r[0]: list(r)[1:] for r in history.history_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for row in rows:
        assert got[row[0]] == [pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in _expected(row, rows)], row


def test_no_transactions(spark):
    assert history.history_features(spark.createDataFrame([], SCHEMA)).isEmpty()
