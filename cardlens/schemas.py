"""Declared schemas of the input tables. Nothing is ever inferred.

Codes with leading zeros (response codes, MCCs, BINs) are strings; money is
double; timestamps are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The authorization feed: the 39 transaction columns, then received_at.
CARD_TXNS_FIELDS = [
    ("network_transaction_id", S), ("customer_id", S), ("card_number", S),
    ("cardholder_email", S), ("device_id", S), ("ip_address", S), ("issuer_id", S),
    ("issuer_bin", S), ("account_balance", D), ("available_credit", D),
    ("spending_limit_daily", L), ("account_age_days", L), ("cardholder_risk_score", D),
    ("fraud_score", D), ("velocity_1h", L), ("velocity_24h", L),
    ("authorization_decision", S), ("response_code", S), ("decline_reason", S),
    ("authorization_code", S), ("auth_3ds_result", S), ("merchant_id", S),
    ("merchant_name", S), ("merchant_category_code", S), ("merchant_country", S),
    ("terminal_id", S), ("acquirer_id", S), ("acquirer_bin", S),
    ("transaction_amount", D), ("transaction_currency", S), ("transaction_timestamp", TS),
    ("transaction_type", S), ("entry_mode", S), ("pos_condition_code", S),
    ("chargeback", I), ("network", S), ("interchange_rate", D), ("network_fee", D),
    ("cross_border_indicator", I), ("received_at", TS),
]
CARD_TXNS = _struct(CARD_TXNS_FIELDS)
CARD_TXNS_COLUMNS = [n for n, _ in CARD_TXNS_FIELDS]

CARDHOLDERS = _struct([
    ("customer_id", S), ("card_number", S), ("cardholder_email", S), ("device_id", S),
    ("issuer_id", S), ("issuer_bin", S), ("home_country", S), ("enrolled_at", TS),
])

SPENDING_PROFILES = _struct([
    ("profile_id", I), ("profile_name", S), ("share", D),
    ("amount_mean_low", D), ("amount_mean_high", D),
    ("daily_rate_low", D), ("daily_rate_high", D),
    ("online_share", D), ("international_share", D),
    ("fraud_low", D), ("fraud_high", D),
    ("diversity_low", D), ("diversity_high", D), ("weekend_share", D),
])

MCC_CATEGORIES = _struct([("mcc", S), ("category", S), ("amount_low", D), ("amount_high", D)])

MERCHANT_RESPONSES = _struct([
    ("response_id", L), ("merchant_name", S), ("raw_response", S), ("attempt", I),
    ("responded_at", TS),
])

MERCHANT_CATALOG = _struct([
    ("catalog_id", L), ("merchant_name", S), ("persona", S), ("country", S), ("city", S),
    ("sector", S), ("founded_year", S), ("embedding", T.ArrayType(D)), ("updated_at", TS),
])

MERCHANT_REQUESTS = _struct([
    ("request_id", L), ("merchant_name", S), ("n_synthetic", I), ("oversample_factor", D),
    ("requested_at", TS),
])

TABLES = {
    "card_txns": CARD_TXNS,
    "cardholders": CARDHOLDERS,
    "spending_profiles": SPENDING_PROFILES,
    "mcc_categories": MCC_CATEGORIES,
    "merchant_responses": MERCHANT_RESPONSES,
    "merchant_catalog": MERCHANT_CATALOG,
    "merchant_requests": MERCHANT_REQUESTS,
}

# The eleven attributes a model answer describes a merchant with, in display order.
MERCHANT_ATTRIBUTE_KEYS = [
    "merchant_name", "country", "city", "number_of_customers", "daily_customers",
    "yearly_revenue", "valuation", "years_in_business", "founded_year", "sector",
    "num_employees",
]
