"""Deterministic risk scoring of a transactions table from entity features.

Every rule is a projection over the transaction joined with its customer,
merchant and issuer feature rows (left joins: a transaction is never dropped or
doubled). Missing entities and null features take fixed defaults.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import cross_border, network_fee, sized_join

DEFAULT_FRAUD = 20.0
DEFAULT_AMOUNT = 50.0
MIN_AMOUNT = 5.0
DEFAULT_ONLINE = 0.15
DEFAULT_MERCHANT_DECLINE = 0.02
DEFAULT_ISSUER_APPROVAL = 0.98


def enrich_transactions(txns: DataFrame, features: dict[str, DataFrame],
                        clusters: dict[str, DataFrame] | None = None) -> DataFrame:
    """Transactions with the entity features the rules read, prefixed by entity,
    plus a ``<type>_present`` flag per entity and, optionally, clusters."""
    c = features["customer"].select(
        "customer_id", F.lit(True).alias("customer_present"),
        F.col("avg_fraud_score").alias("customer_avg_fraud_score"),
        F.col("avg_transaction_amount").alias("customer_avg_transaction_amount"),
        F.col("online_transaction_ratio").alias("customer_online_ratio"))
    m = features["merchant"].select(
        "merchant_id", F.lit(True).alias("merchant_present"),
        F.col("avg_fraud_score").alias("merchant_avg_fraud_score"),
        F.col("avg_ticket_size").alias("merchant_avg_ticket_size"),
        F.col("decline_rate").alias("merchant_decline_rate"),
        F.col("online_ratio").alias("merchant_online_ratio"))
    i = features["issuer"].select(
        "issuer_id", F.lit(True).alias("issuer_present"),
        F.col("avg_fraud_score").alias("issuer_avg_fraud_score"),
        F.col("approval_rate").alias("issuer_approval_rate"))
    dims = {"customer": c, "merchant": m, "issuer": i}
    if "acquirer" in features:
        dims["acquirer"] = features["acquirer"].select(
            "acquirer_id", F.lit(True).alias("acquirer_present"))
    keys = {"customer": "customer_id", "merchant": "merchant_id", "issuer": "issuer_id",
            "acquirer": "acquirer_id"}
    for et in ("acquirer", "issuer", "merchant", "customer"):
        if et not in dims:
            continue
        dim = dims[et]
        if clusters and et in clusters:
            cl = clusters[et].select(F.col("entity_id").alias(keys[et]),
                                     F.col("cluster").cast("int").alias(f"{et}_cluster"))
            dim = dim.join(cl, keys[et], "left")
        # Entity tables under a measured size are broadcast; larger ones shuffle.
        txns = sized_join(txns, dim, keys[et], "left")
    return txns


def _present(c: str):
    return F.coalesce(F.col(c), F.lit(False))


def missing_entity(types=("customer", "merchant", "issuer")):
    cond = None
    for t in types:
        miss = ~_present(f"{t}_present")
        cond = miss if cond is None else cond | miss
    return cond


def imputed_amount():
    """Amount, else merchant ticket, else customer mean, else 50; at least 5."""
    return F.greatest(F.coalesce(F.col("transaction_amount"), F.col("merchant_avg_ticket_size"),
                                 F.col("customer_avg_transaction_amount"),
                                 F.lit(DEFAULT_AMOUNT)), F.lit(MIN_AMOUNT))


def online_propensity():
    return (F.coalesce(F.col("customer_online_ratio"), F.lit(DEFAULT_ONLINE))
            + F.coalesce(F.col("merchant_online_ratio"), F.lit(DEFAULT_ONLINE))) / 2.0


def imputed_country():
    return F.coalesce(F.col("merchant_country"), F.lit("US"))


def blended_fraud_score():
    """0.4 customer + 0.3 merchant + 0.3 issuer mean score (20 when missing),
    rounded half-up to 2 places, clamped to 0..100."""
    s = (0.4 * F.coalesce(F.col("customer_avg_fraud_score"), F.lit(DEFAULT_FRAUD))
         + 0.3 * F.coalesce(F.col("merchant_avg_fraud_score"), F.lit(DEFAULT_FRAUD))
         + 0.3 * F.coalesce(F.col("issuer_avg_fraud_score"), F.lit(DEFAULT_FRAUD)))
    return F.least(F.greatest(F.round(s, 2), F.lit(0.0)), F.lit(100.0))


def decline_probability(score=None, amount=None):
    """Sum of rule terms; not clamped, all comparisons strict."""
    s = score if score is not None else blended_fraud_score()
    amt = amount if amount is not None else imputed_amount()
    cust_mean = F.coalesce(F.col("customer_avg_transaction_amount"), F.lit(DEFAULT_AMOUNT))
    return (F.lit(0.02)
            + F.when(s > 80, 0.15).when(s > 60, 0.08).otherwise(0.0)
            + F.when(amt > 3 * cust_mean, 0.10).otherwise(0.0)
            + 0.5 * F.coalesce(F.col("merchant_decline_rate"), F.lit(DEFAULT_MERCHANT_DECLINE))
            + 0.3 * (1.0 - F.coalesce(F.col("issuer_approval_rate"),
                                      F.lit(DEFAULT_ISSUER_APPROVAL)))
            + F.when(imputed_country() != "US", 0.05).otherwise(0.0))


def limit_decline_probability(txns: DataFrame) -> DataFrame:
    """Row-only presets: default .01 + .15 if score > 70, legacy .02 + .10 if
    score > 80; both + .05 when the amount exceeds the daily limit."""
    over = F.when(F.col("transaction_amount") > F.col("spending_limit_daily"), 0.05).otherwise(0.0)
    fs = F.col("fraud_score")
    return txns.select(
        "network_transaction_id",
        (F.lit(0.01) + F.when(fs > 70, 0.15).otherwise(0.0) + over).alias("p_default"),
        (F.lit(0.02) + F.when(fs > 80, 0.10).otherwise(0.0) + over).alias("p_legacy"))


def network_fees(txns: DataFrame) -> DataFrame:
    return txns.select("network_transaction_id",
                       network_fee("transaction_amount", "interchange_rate").alias("fee"),
                       cross_border("merchant_country").alias("cross_border"))


def score_transactions(enriched: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """amount, blended score, decline probability, fee and missing-entity flag, then the columns ``keep``."""
    amount = imputed_amount()
    score = blended_fraud_score()
    return enriched.select(
        "network_transaction_id",
        amount.alias("amount"),
        score.alias("fraud_score_blend"),
        decline_probability(score, amount).alias("decline_probability"),
        F.round(amount * F.col("interchange_rate") / 100.0, 2).alias("network_fee"),
        missing_entity().alias("missing_entity"), *keep)
