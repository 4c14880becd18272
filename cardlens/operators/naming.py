"""Segment names and tags for clusters.

Each rule set is an ordered list of (condition, name); the first matching rule
wins and every comparison is strict. Conditions compare cluster means with
population quantiles (``q``) or with the cluster's percentile rank (``p``).
Quantiles are model-sized (a handful of numbers per feature), so they are
collected once and inlined as literals; per-cluster tables have k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.profiles import cluster_means_wide, cluster_percentile_ranks
from cardlens.operators.quantiles import NAMING_PROBABILITIES, exact_quantiles, features_long

# Fixed tag lists of the default customer segment names.
CUSTOMER_TAGS = {
    "High-Risk Customers": ["high-risk", "fraud-prone", "monitoring-required", "elevated-decline"],
    "Premium Frequent Shoppers": ["vip", "high-value", "frequent", "premium", "top-tier"],
    "Big Ticket Buyers": ["high-value", "occasional", "large-purchases", "premium-items"],
    "Digital-First Customers": ["e-commerce", "online", "digital-native", "tech-savvy", "app-users"],
    "International Travelers": ["global", "traveler", "cross-border", "international",
                                "multi-currency"],
    "Everyday Shoppers": ["frequent", "daily-use", "groceries", "routine", "loyal"],
    "Occasional Shoppers": ["infrequent", "low-engagement", "dormant-risk", "casual"],
    "Balanced Customers": ["moderate", "balanced", "stable", "regular"],
}

# Fixed tag lists of the older (quantile-rule) customer segment names.
CUSTOMER_QUANTILE_TAGS = {
    "High-Value Frequent Shoppers": ["premium", "high-spend", "frequent", "valuable"],
    "Big Ticket Buyers": ["premium", "high-spend", "occasional", "large-purchases"],
    "Digital-First Customers": ["online", "tech-savvy", "e-commerce", "digital"],
    "International Travelers": ["traveler", "cross-border", "diverse", "global"],
    "Everyday Shoppers": ["frequent", "regular", "everyday", "loyal"],
    "High-Risk Customers": ["risky", "high-decline", "fraud-prone", "monitoring-needed"],
    "Occasional Shoppers": ["infrequent", "low-engagement", "casual", "basic"],
}

# Fixed tag lists of the merchant segment names.
MERCHANT_TAGS = {
    "Premium Merchants": ["high-value", "premium", "luxury"],
    "High-Volume Merchants": ["busy", "popular", "high-traffic"],
    "High-Risk Merchants": ["risky", "high-decline", "problematic"],
    "High-Refund Merchants": ["returns", "customer-issues", "quality-concerns"],
    "Standard Merchants": ["typical", "average", "stable"],
}

# Fixed tag lists of the issuer segment names.
ISSUER_TAGS = {
    "Large Conservative Issuers": ["large-portfolio", "established", "conservative", "stable"],
    "Large Cautious Issuers": ["large-portfolio", "risk-averse", "strict-controls", "high-decline"],
    "High-Risk Portfolio Issuers": ["risky-portfolio", "fraud-prone", "monitoring-heavy",
                                    "challenging"],
    "High-Activity Issuers": ["active-customers", "high-usage", "engaged",
                              "frequent-transactions"],
    "Digital-First Issuers": ["digital", "online-focused", "tech-savvy", "modern"],
    "High-Dispute Issuers": ["disputes", "chargebacks", "customer-issues", "problematic"],
    "Standard Issuers": ["typical", "balanced", "stable", "moderate"],
}

# Fixed tag lists of the acquirer segment names.
ACQUIRER_TAGS = {
    "Large Diversified Acquirers": ["large-portfolio", "diversified", "multi-industry",
                                    "enterprise"],
    "Large Specialized Acquirers": ["large-portfolio", "specialized", "industry-focused", "niche"],
    "High-Volume Acquirers": ["high-volume", "busy", "major-processor", "scale"],
    "E-commerce Focused Acquirers": ["digital", "online", "card-not-present", "modern"],
    "High-Risk Acquirers": ["risky", "chargebacks", "disputes", "problematic-merchants"],
    "Struggling Acquirers": ["low-approval", "challenges", "merchant-issues", "underperforming"],
    "Standard Acquirers": ["typical", "balanced", "stable", "moderate"],
}


def _quantile_lookup(features: DataFrame, entity_type: str, cols: list[str]) -> dict:
    long = features_long(features, entity_type, cols)
    rows = exact_quantiles(long, ["feature"], NAMING_PROBABILITIES).collect()
    return {(r["feature"], round(r["q"], 4)): r["value"] for r in rows}


class _Q:
    """Accessor for quantile literals: q(feature, 0.75)."""

    def __init__(self, table: dict):
        self.table = table

    def __call__(self, feature: str, prob: float) -> Column:
        v = self.table.get((feature, round(prob, 4)))
        return F.lit(v).cast("double")


def _gt(a: Column, b: Column) -> Column:
    return F.coalesce(a > b, F.lit(False))


def _lt(a: Column, b: Column) -> Column:
    return F.coalesce(a < b, F.lit(False))


def _choose(rules: list[tuple[Column, str]], default: str) -> Column:
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def _tags_of(name: Column, tags: dict) -> Column:
    mapping = F.create_map(*[x for k, v in tags.items()
                             for x in (F.lit(k), F.array(*[F.lit(t) for t in v]))])
    return F.element_at(mapping, name)


def _frame(features: DataFrame, clusters: DataFrame, entity_type: str, cols: list[str],
           with_ranks: bool = False) -> DataFrame:
    """Means (and percentile ranks) per cluster of the features that the rules read."""
    wide = cluster_means_wide(features, clusters, entity_type, cols)
    if with_ranks:
        ranks = (cluster_percentile_ranks(features, clusters, entity_type, cols)
                 .groupBy("cluster_id").pivot("feature", cols).agg(F.first("rank")))
        ranks = ranks.select("cluster_id", *[F.col(f"`{c}`").alias(f"p__{c}") for c in cols])
        wide = wide.join(ranks, "cluster_id", "left")
    return wide


def _output(frame: DataFrame, name: Column, tags: Column) -> DataFrame:
    return (frame.withColumn("name", name).withColumn("tags", tags)
            .select(F.col("cluster_id").cast("int"), F.col("size").cast("long"),
                    F.col("percentage").cast("double"), "name", "tags")
            .orderBy("cluster_id"))


def customer_segment_names(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Default customer rules: percentile ranks of cluster means plus modifier tags."""
    def p(c):
        return F.col(f"p__{c}")

    def m(c):
        return F.col(c)

    amount, freq = "avg_transaction_amount", "transaction_frequency"
    online, intl, fraud = "online_transaction_ratio", "international_ratio", "avg_fraud_score"
    cols = [amount, freq, online, intl, fraud, "decline_rate", "merchant_diversity"]
    frame = _frame(features, clusters, "customer", cols, with_ranks=True)
    rules = [
        (_gt(p(fraud), F.lit(0.85)) & _gt(m("decline_rate"), F.lit(0.05)), "High-Risk Customers"),
        (_gt(p(amount), F.lit(0.75)) & _gt(p(freq), F.lit(0.75)), "Premium Frequent Shoppers"),
        (_gt(p(amount), F.lit(0.80)) & _lt(p(freq), F.lit(0.40)), "Big Ticket Buyers"),
        (_gt(p(online), F.lit(0.80)), "Digital-First Customers"),
        (_gt(p(intl), F.lit(0.75)), "International Travelers"),
        (_gt(p(freq), F.lit(0.75)) & _lt(p(amount), F.lit(0.60)), "Everyday Shoppers"),
        (_lt(p(freq), F.lit(0.30)) & _lt(p(amount), F.lit(0.50)), "Occasional Shoppers"),
    ]
    name = _choose(rules, "Balanced Customers")
    modifiers = F.array(
        F.when(_gt(m("merchant_diversity"), F.lit(0.7)), F.lit("diverse-spending")),
        F.when(_gt(m(online), F.lit(0.5)) & _lt(p(online), F.lit(0.80)), F.lit("omnichannel")),
        F.when(_gt(m(intl), F.lit(0.2)) & _lt(p(intl), F.lit(0.75)),
               F.lit("occasional-traveler")))
    tags = F.concat(_tags_of(name, CUSTOMER_TAGS), F.array_compact(modifiers))
    return _output(frame, name, tags)


def customer_segment_names_quantile(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Older customer rules, comparing cluster means with population quantiles."""
    cols = ["avg_transaction_amount", "transaction_frequency", "online_transaction_ratio",
            "international_ratio", "decline_rate"]
    frame = _frame(features, clusters, "customer", cols)
    q = _Q(_quantile_lookup(features, "customer", cols))
    c = F.col
    rules = [
        (_gt(c("avg_transaction_amount"), q("avg_transaction_amount", 0.75))
         & _gt(c("transaction_frequency"), q("transaction_frequency", 0.75)),
         "High-Value Frequent Shoppers"),
        (_gt(c("avg_transaction_amount"), q("avg_transaction_amount", 0.75)), "Big Ticket Buyers"),
        (_gt(c("online_transaction_ratio"), F.lit(0.7)), "Digital-First Customers"),
        (_gt(c("international_ratio"), F.lit(0.3)), "International Travelers"),
        (_gt(c("transaction_frequency"), q("transaction_frequency", 0.75)), "Everyday Shoppers"),
        (_gt(c("decline_rate"), q("decline_rate", 0.75)), "High-Risk Customers"),
    ]
    name = _choose(rules, "Occasional Shoppers")
    return _output(frame, name, _tags_of(name, CUSTOMER_QUANTILE_TAGS))


def merchant_segment_names(features: DataFrame, clusters: DataFrame,
                           preset: str = "default") -> DataFrame:
    """Merchant rules; ``preset='legacy'`` uses the 0.75 quantile throughout."""
    cols = ["avg_ticket_size", "transaction_count", "decline_rate", "refund_rate"]
    frame = _frame(features, clusters, "merchant", cols)
    q = _Q(_quantile_lookup(features, "merchant", cols))
    probs = (0.6, 0.78, 0.55, 0.5) if preset == "default" else (0.75, 0.75, 0.75, 0.75)
    c = F.col
    rules = [
        (_gt(c("avg_ticket_size"), q("avg_ticket_size", probs[0])), "Premium Merchants"),
        (_gt(c("transaction_count"), q("transaction_count", probs[1])), "High-Volume Merchants"),
        (_gt(c("decline_rate"), q("decline_rate", probs[2])), "High-Risk Merchants"),
        (_gt(c("refund_rate"), q("refund_rate", probs[3])), "High-Refund Merchants"),
    ]
    name = _choose(rules, "Standard Merchants")
    return _output(frame, name, _tags_of(name, MERCHANT_TAGS))


def issuer_segment_names(features: DataFrame, clusters: DataFrame) -> DataFrame:
    cols = ["active_customers", "approval_rate", "avg_fraud_score", "volume_per_customer",
            "ecommerce_ratio", "chargeback_rate"]
    frame = _frame(features, clusters, "issuer", cols)
    q = _Q(_quantile_lookup(features, "issuer", cols))
    c = F.col
    large = _gt(c("active_customers"), q("active_customers", 0.75))
    rules = [
        (large & _gt(c("approval_rate"), q("approval_rate", 0.5)), "Large Conservative Issuers"),
        (large, "Large Cautious Issuers"),
        (_gt(c("avg_fraud_score"), q("avg_fraud_score", 0.75)), "High-Risk Portfolio Issuers"),
        (_gt(c("volume_per_customer"), q("volume_per_customer", 0.75)), "High-Activity Issuers"),
        (_gt(c("ecommerce_ratio"), q("ecommerce_ratio", 0.75)), "Digital-First Issuers"),
        (_gt(c("chargeback_rate"), q("chargeback_rate", 0.75)), "High-Dispute Issuers"),
    ]
    name = _choose(rules, "Standard Issuers")
    return _output(frame, name, _tags_of(name, ISSUER_TAGS))


def acquirer_segment_names(features: DataFrame, clusters: DataFrame) -> DataFrame:
    cols = ["merchant_portfolio_size", "mcc_diversity", "total_processing_volume",
            "ecommerce_ratio", "chargeback_rate", "approval_rate"]
    frame = _frame(features, clusters, "acquirer", cols)
    q = _Q(_quantile_lookup(features, "acquirer", cols))
    c = F.col
    large = _gt(c("merchant_portfolio_size"), q("merchant_portfolio_size", 0.75))
    rules = [
        (large & _gt(c("mcc_diversity"), q("mcc_diversity", 0.5)), "Large Diversified Acquirers"),
        (large, "Large Specialized Acquirers"),
        (_gt(c("total_processing_volume"), q("total_processing_volume", 0.75)),
         "High-Volume Acquirers"),
        (_gt(c("ecommerce_ratio"), q("ecommerce_ratio", 0.75)), "E-commerce Focused Acquirers"),
        (_gt(c("chargeback_rate"), q("chargeback_rate", 0.75)), "High-Risk Acquirers"),
        (_lt(c("approval_rate"), q("approval_rate", 0.25)), "Struggling Acquirers"),
    ]
    name = _choose(rules, "Standard Acquirers")
    return _output(frame, name, _tags_of(name, ACQUIRER_TAGS))


SEGMENT_NAMERS = {
    "customer": customer_segment_names,
    "merchant": merchant_segment_names,
    "issuer": issuer_segment_names,
    "acquirer": acquirer_segment_names,
}
