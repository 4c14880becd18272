"""Features of transactions as they were known when each one happened.

A message counts from its arrival on, so what is known at a moment is a running sum
over arrivals. A count over the last hours is one too: a message adds one when it
arrives and takes it away when it is too old. Running sums are formed within hours,
on top of the totals of the hours before, so a merchant with very many
transactions is spread over as many tasks as it has hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import ratio
from cardlens.session import stored

INPUT_COLUMNS = ["network_transaction_id", "customer_id", "merchant_id", "transaction_timestamp", "received_at",
                 "transaction_amount", "authorization_decision"]


def sums_before(rows: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the sum of each measure over the ``events`` of the same keys before the row's ``at``.

    Columns of ``events`` other than the keys and ``at`` are measures. Events at just
    the same moment don't count. Rows without earlier events get null or 0.
    Keys must not be null. ``rows`` is read twice.
    """
    measures = [c for c in events.columns if c not in (*keys, "at")]
    asked = rows.select(*keys, "at", F.lit(False).alias("is_event"), F.struct(*rows.columns).alias("row"))
    both = (asked.unionByName(events.withColumn("is_event", F.lit(True)), allowMissingColumns=True)
            .withColumn("hour", F.unix_date(F.col("at").cast("date")) * 24 + F.hour("at")))
    hours = both.groupBy(*keys, "hour").agg(*[F.sum(m).alias(m) for m in measures])
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*keys, "hour", *[F.sum(m).over(earlier).alias(f"carried_{m}") for m in measures])
    so_far = Window.partitionBy(*keys, "hour").orderBy("at", "is_event").rowsBetween(Window.unboundedPreceding, 0)
    within = both.select(*keys, "hour", "row", *[F.sum(m).over(so_far).alias(m) for m in measures]).where("row is not null")
    total = [(F.coalesce(F.col(m), F.lit(0)) + F.coalesce(F.col(f"carried_{m}"), F.lit(0))).alias(m) for m in measures]
    return within.join(carried, [*keys, "hour"]).select("row.*", *total)


def _with_history(rows: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """``sums_before`` for rows that have all keys; the others get nulls."""
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return sums_before(rows.where(known), events.where(known), keys).unionByName(rows.where(~known), allowMissingColumns=True)


def _others(count: str, own) -> F.Column:
    """A history count without the transaction itself, which is in it if it arrived before its own time."""
    return F.col(count) - F.when(F.col("received_at") < F.col("at"), own).otherwise(0)


def history_features(txns: DataFrame) -> DataFrame:
    """What was known of its customer and merchant when each transaction happened.

    ``txns`` holds each transaction once, with INPUT_COLUMNS. A transaction's history
    is every other one of its customer, or merchant, that arrived before its time.
    Without a history counts are 0 and means, ratios and shares null. A null customer
    or merchant makes all columns of its history null.
    """
    at = F.col("transaction_timestamp")
    amount = F.col("transaction_amount").cast("decimal(28, 6)")  # exact sums, in whatever order they are formed
    txns = txns.select(*INPUT_COLUMNS, at.alias("at"), amount.alias("amount"))
    declined = F.when(F.col("authorization_decision") == "declined", 1).otherwise(0)

    arrivals = txns.select("customer_id", F.col("received_at").alias("at"), F.lit(1).alias("customer_n"),
                           F.col("amount").alias("spent"), F.when(F.col("amount").isNotNull(), 1).alias("amounts"))
    for hours in (1, 24):
        until = at + F.expr(f"interval {hours} hours")
        recent = txns.where(F.col("received_at") < until)
        for moment, change in ((F.col("received_at"), 1), (until, -1)):
            arrivals = arrivals.unionByName(recent.select("customer_id", moment.alias("at"), F.lit(change).alias(f"last_{hours}h")),
                                            allowMissingColumns=True)
    rows = stored(_with_history(txns, arrivals, ["customer_id"]), "customer-history")

    visits = txns.select("customer_id", "merchant_id", F.col("received_at").alias("at"), F.lit(1).alias("visits"))
    rows = stored(_with_history(rows, visits, ["customer_id", "merchant_id"]), "visit-history")

    outcomes = txns.select("merchant_id", F.col("received_at").alias("at"), F.lit(1).alias("merchant_n"), declined.alias("declines"))
    rows = _with_history(rows, outcomes, ["merchant_id"])

    has_amount = F.when(F.col("amount").isNotNull(), 1).otherwise(0)
    mean = ratio(_others("spent", F.coalesce("amount", F.lit(0))), _others("amounts", has_amount))
    return rows.select(
        "network_transaction_id", _others("customer_n", 1).cast("long").alias("customer_transactions"),
        _others("last_1h", 1).cast("long").alias("velocity_1h"), _others("last_24h", 1).cast("long").alias("velocity_24h"),
        mean.alias("customer_avg_amount"), ratio("transaction_amount", mean).alias("amount_ratio"),
        (_others("visits", 1) == 0).alias("new_merchant"), _others("merchant_n", 1).cast("long").alias("merchant_transactions"),
        ratio(_others("declines", declined), _others("merchant_n", 1)).alias("merchant_decline_rate"))
