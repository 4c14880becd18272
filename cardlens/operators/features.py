"""Entity features: one row per customer, merchant, issuer or acquirer.

Each table is one ``groupBy(entity).agg(...)`` over the deduplicated
transactions, followed by a projection for the ratios. Every aggregate is
algebraic (count, sum, avg, stddev, count_if), so Spark combines partial results map-side
before the shuffle; a merchant that carries a third of the feed therefore
ships one partial row per task, not its raw rows. Distinct counts are planned
by Spark as a two-level aggregation on (entity, value), which also spreads a
hot entity over many tasks. They are an aggregation of their own: beside other
aggregates, every (entity, value) pair in a task's memory would carry all their sums.

Nothing is filtered first: declines and refunds count as volume. Rows with a
null entity id are dropped. Ratios over zero or null are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import hour_of, is_weekend, ratio, share

AMT = "transaction_amount"


def _declined():
    return F.col("authorization_decision") == "declined"


def _online():
    return F.col("entry_mode") == "e-commerce"


WINDOW_DAYS = 90

CUSTOMER_COLUMNS = [
    "customer_id", "avg_transaction_amount", "transaction_amount_std", "total_spend",
    "transaction_count", "unique_merchants", "unique_mcc_count", "online_transaction_ratio",
    "international_ratio", "peak_hour", "weekend_ratio", "avg_fraud_score", "avg_velocity_24h",
    "decline_rate", "avg_available_credit", "avg_spending_limit", "chargeback_count",
    "transaction_frequency", "merchant_diversity", "spend_per_merchant", "amount_variance_coef",
    "chargeback_rate",
]

MERCHANT_COLUMNS = [
    "merchant_id", "avg_ticket_size", "total_volume", "transaction_count", "unique_customers",
    "avg_fraud_score", "decline_rate", "refund_rate", "international_customer_ratio", "mcc",
    "merchant_name", "chargeback_count", "online_ratio", "transactions_per_customer",
    "repeat_customer_score", "chargeback_rate",
]

ISSUER_COLUMNS = [
    "issuer_id", "active_customers", "active_cards", "total_transaction_volume",
    "avg_transaction_amount", "transaction_count", "avg_available_credit", "avg_spending_limit",
    "avg_account_age_days", "avg_fraud_score", "avg_cardholder_risk_score", "decline_rate",
    "insufficient_funds_rate", "chargeback_count", "cross_border_ratio", "ecommerce_ratio",
    "cash_advance_ratio", "3ds_success_rate", "avg_velocity_24h", "transactions_per_customer",
    "volume_per_customer", "chargeback_rate", "approval_rate", "cards_per_customer",
]

ACQUIRER_COLUMNS = [
    "acquirer_id", "merchant_portfolio_size", "mcc_diversity", "total_processing_volume",
    "avg_transaction_amount", "transaction_count", "total_network_fees", "unique_customers",
    "country_diversity", "avg_fraud_score", "decline_rate", "chargeback_count",
    "cross_border_ratio", "ecommerce_ratio", "refund_rate", "primary_network",
    "primary_network_count", "avg_interchange_rate", "transactions_per_merchant",
    "volume_per_merchant", "chargeback_rate", "approval_rate", "avg_fee_per_transaction",
    "customers_per_merchant",
]

# Entity type -> (id column, output columns, descriptor columns that are not features).
ENTITIES = {
    "customer": ("customer_id", CUSTOMER_COLUMNS, []),
    "merchant": ("merchant_id", MERCHANT_COLUMNS, ["mcc", "merchant_name"]),
    "issuer": ("issuer_id", ISSUER_COLUMNS, []),
    "acquirer": ("acquirer_id", ACQUIRER_COLUMNS, ["primary_network"]),
}


#: Transaction columns that the four feature tables read.
INPUT_COLUMNS = [
    "network_transaction_id", "customer_id", "merchant_id", "issuer_id", "acquirer_id",
    "card_number", "transaction_amount", "transaction_timestamp", "transaction_type",
    "merchant_category_code", "merchant_name", "merchant_country", "entry_mode", "network",
    "network_fee", "interchange_rate", "cross_border_indicator", "chargeback", "fraud_score",
    "cardholder_risk_score", "velocity_24h", "authorization_decision", "response_code",
    "auth_3ds_result", "available_credit", "spending_limit_daily", "account_age_days",
]

#: What each feature table reads; all aggregate the transactions more than once.
TABLE_COLUMNS = {
    "customer": ["customer_id", "merchant_id", "merchant_category_code", "transaction_amount",
                 "transaction_timestamp", "entry_mode", "cross_border_indicator", "fraud_score", "velocity_24h",
                 "authorization_decision", "available_credit", "spending_limit_daily", "chargeback"],
    "merchant": ["network_transaction_id", "merchant_id", "customer_id", "merchant_category_code",
                 "merchant_name", "transaction_amount", "transaction_type", "entry_mode", "fraud_score",
                 "authorization_decision", "cross_border_indicator", "chargeback"],
    "issuer": ["issuer_id", "customer_id", "card_number", "transaction_amount", "available_credit",
               "spending_limit_daily", "account_age_days", "fraud_score", "cardholder_risk_score",
               "authorization_decision", "response_code", "chargeback", "cross_border_indicator", "entry_mode",
               "transaction_type", "auth_3ds_result", "velocity_24h"],
    "acquirer": ["acquirer_id", "merchant_id", "customer_id", "merchant_category_code",
                 "merchant_country", "transaction_amount", "transaction_type", "entry_mode", "fraud_score",
                 "authorization_decision", "cross_border_indicator", "chargeback", "network", "network_fee",
                 "interchange_rate"],
}


def _keyed(txns: DataFrame, key: str) -> DataFrame:
    return txns.filter(F.col(key).isNotNull())


def _distinct_counts(keyed: DataFrame, key: str, **values: str) -> DataFrame:
    """One row per ``key`` with the number of distinct values of each named column."""
    return keyed.groupBy(key).agg(*[F.count_distinct(column).alias(name) for name, column in values.items()])


def _peak_hour() -> Column:
    """Busiest hour of the day, the earliest on ties: 24 counters in the main
    aggregation, which combine map-side however hot the key is."""
    hour = hour_of("transaction_timestamp")
    counts = F.array(*[F.count_if(hour == h) for h in range(24)])
    busiest = F.array_max(counts)
    return F.when(busiest > 0, F.array_position(counts, busiest).cast("int") - 1)


def customer_features(txns: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Twenty-one spending features per customer."""
    keyed = _keyed(txns, "customer_id")
    agg = keyed.groupBy("customer_id").agg(
        F.avg(AMT).alias("avg_transaction_amount"),
        F.stddev_samp(AMT).alias("transaction_amount_std"),
        F.sum(AMT).alias("total_spend"),
        F.count(F.lit(1)).alias("transaction_count"),
        share(_online()).alias("online_transaction_ratio"),
        F.avg("cross_border_indicator").alias("international_ratio"),
        F.avg(is_weekend("transaction_timestamp")).alias("weekend_ratio"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.avg("velocity_24h").alias("avg_velocity_24h"),
        share(_declined()).alias("decline_rate"),
        F.avg("available_credit").alias("avg_available_credit"),
        F.avg("spending_limit_daily").alias("avg_spending_limit"),
        F.sum("chargeback").cast("long").alias("chargeback_count"),
        _peak_hour().alias("peak_hour"),
    )
    distinct = _distinct_counts(keyed, "customer_id", unique_merchants="merchant_id", unique_mcc_count="merchant_category_code")
    out = (agg.join(distinct, "customer_id")
           .withColumn("transaction_frequency", F.col("transaction_count") / float(window_days))
           .withColumn("merchant_diversity", ratio("unique_merchants", "transaction_count"))
           .withColumn("spend_per_merchant", ratio("total_spend", "unique_merchants"))
           .withColumn("amount_variance_coef",
                       ratio("transaction_amount_std", "avg_transaction_amount"))
           .withColumn("chargeback_rate", ratio("chargeback_count", "transaction_count")))
    return out.select(*CUSTOMER_COLUMNS)


def _first_non_null_by_id(column: str):
    """Value of ``column`` on the row with the smallest transaction id where it is set."""
    order = F.when(F.col(column).isNotNull(), F.col("network_transaction_id"))
    return F.min_by(F.col(column), order)


def merchant_features(txns: DataFrame) -> DataFrame:
    """Thirteen features and two descriptors (mcc, merchant_name) per merchant.

    The descriptors (values picked by the smallest transaction id) need string
    aggregation buffers, which Spark sorts; they are computed over a slim
    four-column projection so the thirteen features stay a hash aggregation."""
    keyed = _keyed(txns, "merchant_id")
    descriptors = (keyed.select("merchant_id", "network_transaction_id",
                                "merchant_category_code", "merchant_name")
                   .groupBy("merchant_id").agg(
                       _first_non_null_by_id("merchant_category_code").alias("mcc"),
                       _first_non_null_by_id("merchant_name").alias("merchant_name")))
    agg = keyed.groupBy("merchant_id").agg(
        F.avg(AMT).alias("avg_ticket_size"),
        F.sum(AMT).alias("total_volume"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        share(_declined()).alias("decline_rate"),
        share(F.col("transaction_type") == "refund").alias("refund_rate"),
        F.avg("cross_border_indicator").alias("international_customer_ratio"),
        F.sum("chargeback").cast("long").alias("chargeback_count"),
        share(_online()).alias("online_ratio"),
    )
    out = (agg.join(_distinct_counts(keyed, "merchant_id", unique_customers="customer_id"), "merchant_id")
           .join(descriptors, "merchant_id", "left")
           .withColumn("transactions_per_customer",
                       ratio("transaction_count", "unique_customers"))
           .withColumn("repeat_customer_score",
                       F.when(F.col("unique_customers") > 0,
                              ratio("unique_customers", "transaction_count")))
           .withColumn("chargeback_rate", ratio("chargeback_count", "transaction_count")))
    return out.select(*MERCHANT_COLUMNS)


def issuer_features(txns: DataFrame) -> DataFrame:
    """Twenty-three portfolio features per card issuer."""
    keyed = _keyed(txns, "issuer_id")
    agg = keyed.groupBy("issuer_id").agg(
        F.sum(AMT).alias("total_transaction_volume"),
        F.avg(AMT).alias("avg_transaction_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("available_credit").alias("avg_available_credit"),
        F.avg("spending_limit_daily").alias("avg_spending_limit"),
        F.avg("account_age_days").alias("avg_account_age_days"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.avg("cardholder_risk_score").alias("avg_cardholder_risk_score"),
        share(_declined()).alias("decline_rate"),
        share(F.col("response_code") == "51").alias("insufficient_funds_rate"),
        F.sum("chargeback").cast("long").alias("chargeback_count"),
        F.avg("cross_border_indicator").alias("cross_border_ratio"),
        share(_online()).alias("ecommerce_ratio"),
        share(F.col("transaction_type") == "cash_advance").alias("cash_advance_ratio"),
        F.coalesce(F.try_divide(F.count_if(F.col("auth_3ds_result") == "success"),
                                F.count("auth_3ds_result")), F.lit(0.0)).alias("3ds_success_rate"),
        F.avg("velocity_24h").alias("avg_velocity_24h"),
    )
    distinct = _distinct_counts(keyed, "issuer_id", active_customers="customer_id", active_cards="card_number")
    out = (agg.join(distinct, "issuer_id")
           .withColumn("transactions_per_customer",
                       ratio("transaction_count", "active_customers"))
           .withColumn("volume_per_customer", ratio("total_transaction_volume", "active_customers"))
           .withColumn("chargeback_rate", ratio("chargeback_count", "transaction_count"))
           .withColumn("approval_rate", 1.0 - F.col("decline_rate"))
           .withColumn("cards_per_customer", ratio("active_cards", "active_customers")))
    return out.select(*ISSUER_COLUMNS)


def primary_values(txns: DataFrame, key: str, value: str) -> DataFrame:
    """Most frequent non-null ``value`` per ``key`` (smallest on ties) and its count.

    A two-level count: (key, value) pairs first, which Spark pre-aggregates
    map-side, then one pick per key over those few pairs.
    """
    pairs = (_keyed(txns, key).filter(F.col(value).isNotNull())
             .groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(key).orderBy(F.col("_n").desc(), F.col(value).asc())
    return (pairs.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1")
            .select(key, F.col(value).alias(f"primary_{value}"),
                    F.col("_n").alias(f"primary_{value}_count")))


def acquirer_features(txns: DataFrame) -> DataFrame:
    """Twenty-one portfolio features plus the primary network per acquirer."""
    keyed = _keyed(txns, "acquirer_id")
    agg = keyed.groupBy("acquirer_id").agg(
        F.sum(AMT).alias("total_processing_volume"),
        F.avg(AMT).alias("avg_transaction_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("network_fee").alias("total_network_fees"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        share(_declined()).alias("decline_rate"),
        F.sum("chargeback").cast("long").alias("chargeback_count"),
        F.avg("cross_border_indicator").alias("cross_border_ratio"),
        share(_online()).alias("ecommerce_ratio"),
        share(F.col("transaction_type") == "refund").alias("refund_rate"),
        F.avg("interchange_rate").alias("avg_interchange_rate"),
    )
    distinct = _distinct_counts(keyed, "acquirer_id", merchant_portfolio_size="merchant_id", mcc_diversity="merchant_category_code",
                                unique_customers="customer_id", country_diversity="merchant_country")
    out = (agg.join(distinct, "acquirer_id").join(primary_values(keyed, "acquirer_id", "network"), "acquirer_id", "left")
           .withColumn("transactions_per_merchant",
                       ratio("transaction_count", "merchant_portfolio_size"))
           .withColumn("volume_per_merchant",
                       ratio("total_processing_volume", "merchant_portfolio_size"))
           .withColumn("chargeback_rate", ratio("chargeback_count", "transaction_count"))
           .withColumn("approval_rate", 1.0 - F.col("decline_rate"))
           .withColumn("avg_fee_per_transaction",
                       ratio("total_network_fees", "transaction_count"))
           .withColumn("customers_per_merchant",
                       ratio("unique_customers", "merchant_portfolio_size")))
    return out.select(*ACQUIRER_COLUMNS)


FEATURE_BUILDERS = {
    "customer": customer_features,
    "merchant": merchant_features,
    "issuer": issuer_features,
    "acquirer": acquirer_features,
}


def entity_features(txns: DataFrame, entity_type: str) -> DataFrame:
    return FEATURE_BUILDERS[entity_type](txns)


def numeric_feature_columns(features: DataFrame, entity_type: str) -> list[str]:
    """The numeric feature columns of an entity table (id and descriptors excluded)."""
    key, _, descriptors = ENTITIES[entity_type]
    numeric = ("double", "bigint", "int", "long", "float", "smallint", "decimal")
    return [n for n, t in features.dtypes
            if n != key and n not in descriptors and t.split("(")[0] in numeric]


def dataset_summary(txns: DataFrame) -> DataFrame:
    """One-row overview: size, distinct entities, time range, volume, approval %."""
    return txns.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.count_distinct("issuer_id").alias("issuers"),
        F.count_distinct("acquirer_id").alias("acquirers"),
        F.min("transaction_timestamp").alias("first_at"),
        F.max("transaction_timestamp").alias("last_at"),
        F.sum(AMT).alias("total_volume"),
        (F.try_divide(F.count_if(F.col("authorization_decision") == "approved") * 100.0,
                      F.count(F.lit(1)))).alias("approval_rate_pct"),
    )


def approx_unique_counts(txns: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers per merchant and distinct
    merchants per customer. The sketch has a fixed size per entity, so the
    aggregation never materialises the distinct sets even for a merchant that
    carries a third of the feed."""
    m = (txns.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
         .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_distinct"))
         .select(F.lit("merchant").alias("entity_type"),
                 F.col("merchant_id").alias("entity_id"), "approx_distinct"))
    c = (txns.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.approx_count_distinct("merchant_id", rsd).alias("approx_distinct"))
         .select(F.lit("customer").alias("entity_type"),
                 F.col("customer_id").alias("entity_id"), "approx_distinct"))
    return m.unionByName(c)
