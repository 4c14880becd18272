"""Repeatable synthetic tables for tests and demos at any size.

Every random value is a hashed draw keyed by (seed, tag, row key), so a table
is the same under any partitioning and can be regenerated piecewise. Rows are
produced by ``explode(sequence(...))`` per cardholder or by ``spark.range``,
and small lookup tables (spending profiles, MCCs) are broadcast: their size is
bounded by the profile count and by the 4-digit MCC code space.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import draws
from cardlens.operators.augment import dense_index

# Merchant countries and their currencies (home country first).
COUNTRIES = ["US", "UK", "CA", "DE", "FR", "IN", "AU"]
CURRENCIES = {"US": "USD", "UK": "GBP", "CA": "CAD", "DE": "EUR", "FR": "EUR", "IN": "INR",
              "AU": "AUD"}
# Decline response codes used by the generator.
DECLINE_CODES = ["05", "51", "54", "57", "61", "62", "63", "65"]
SPENDING_LIMITS = [500, 1000, 2500, 5000, 10000]


def _padded(text: Column, width: int) -> Column:
    """``text`` with zeros in front up to ``width``; longer text stays whole."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), F.lit("0"))


def assign_profiles(cardholders: DataFrame, profiles: DataFrame, seed: int = 42) -> DataFrame:
    """Profile i takes int(m x share_i) cardholders, consecutive in customer_id
    order after those of earlier profiles; the remaining few get a hashed pick."""
    m = cardholders.count()
    plist = profiles.select("profile_id", "share").orderBy("profile_id").collect()
    indexed = dense_index(cardholders.select("customer_id"), [], ["customer_id"])
    expr, start = None, 0
    for p in plist:
        quota = int(m * p["share"])
        cond = (F.col("idx") >= start) & (F.col("idx") < start + quota)
        expr = F.when(cond, F.lit(p["profile_id"])) if expr is None else \
            expr.when(cond, F.lit(p["profile_id"]))
        start += quota
    ids = F.array(*[F.lit(p["profile_id"]) for p in plist])
    rest = F.element_at(ids, (draws.integer(seed, "profile", len(plist), "customer_id") + 1)
                        .cast("int"))
    chosen = rest if expr is None else expr.otherwise(rest)
    return indexed.select("customer_id", chosen.cast("int").alias("profile_id"))


def category_parameters(categories: DataFrame, seed: int = 42) -> DataFrame:
    """One row per category name: a hashed code, mean ~ U[20, 500], std = mean x U[.2, .6]."""
    names = categories.select("category").distinct()
    mean = draws.uniform_range(seed, "mean", 20.0, 500.0, "category")
    return names.select(
        "category",
        F.concat(F.lit("C"), F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), "category"),
                                                256), 1, 16)).alias("code"),
        mean.alias("mean"),
        (mean * draws.uniform_range(seed, "spread", 0.2, 0.6, "category")).alias("std"))


def expand_categories(spark: SparkSession, categories: DataFrame, n: int, cards: int,
                      seed: int = 42) -> DataFrame:
    """``n`` compact transactions: card, country, merchant, amount within the MCC's
    range (2 places), mcc."""
    mccs = dense_index(categories.select("mcc", "category", "amount_low", "amount_high"),
                       [], ["mcc"], out="_mi")
    n_mcc = categories.count()
    rows = spark.range(n).withColumnRenamed("id", "_row")
    card_ix = draws.integer(seed, "card", cards, "_row")
    picked = rows.select(
        "_row", card_ix.alias("_card"),
        draws.integer(seed, "mcc", n_mcc, "_row").alias("_mi"),
        draws.choice(seed, "country", COUNTRIES, [1.0] * len(COUNTRIES), "_row")
        .alias("country_code"),
        draws.uniform(seed, "amount", "_row").alias("_u"),
        draws.integer(seed, "store", 50, "_row").alias("_store"))
    joined = picked.join(F.broadcast(mccs), "_mi")
    amount = F.round(F.col("amount_low") + (F.col("amount_high") - F.col("amount_low"))
                     * F.col("_u"), 2)
    amount = F.least(F.greatest(amount, F.col("amount_low")), F.col("amount_high"))
    card_digits = F.pmod(F.xxhash64(F.lit(seed), F.lit("card-number"), F.col("_card")),
                         F.lit(10000))
    return joined.select(
        F.concat(F.lit("****"), F.lpad(card_digits.cast("string"), 4, "0")).alias("card_number"),
        "country_code",
        F.concat(F.col("category"), F.lit(" #"), F.col("_store").cast("string")).alias("merchant"),
        amount.alias("amount"),
        "mcc")


def expand_profiles(cardholders: DataFrame, assigned: DataFrame, profiles: DataFrame,
                    categories: DataFrame, seed: int = 42,
                    start: dt.datetime = dt.datetime(2026, 7, 1), days: int = 90,
                    merchants: int = 500, acquirers: int = 30) -> DataFrame:
    """Cardholders with their profiles -> a 40-column transactions table.

    Per cardholder: mean amount ~ U(profile range), daily rate ~ U(profile range),
    rows = max(1, int(rate x days x U(.8, 1.2))); a merchant pool of
    max(1, int(rows x diversity)) merchants. Per row: amount = max(5, N(m, .3 m)),
    e-commerce with the profile's online share, international with its share,
    fraud score ~ U(profile range), hour ~ 24 x Beta(5, 2) or Beta(3, 2) on a
    weekend draw, decline probability .01 + .15 if score > 70 + .05 over the limit.
    """
    cust = (cardholders.join(assigned, "customer_id")
            .join(F.broadcast(profiles), "profile_id"))
    c = "customer_id"
    cust = (cust
            .withColumn("_mean", draws.uniform_range(seed, "mean", F.col("amount_mean_low"),
                                                     F.col("amount_mean_high"), c))
            .withColumn("_rate", draws.uniform_range(seed, "rate", F.col("daily_rate_low"),
                                                     F.col("daily_rate_high"), c))
            .withColumn("_div", draws.uniform_range(seed, "div", F.col("diversity_low"),
                                                    F.col("diversity_high"), c))
            .withColumn("_rows", F.greatest(F.lit(1), F.floor(
                F.col("_rate") * days * draws.uniform_range(seed, "rows", 0.8, 1.2, c))
                .cast("long")))
            .withColumn("_pool", F.greatest(F.lit(1), F.floor(F.col("_rows") * F.col("_div"))
                                            .cast("long")))
            .withColumn("_limit", F.element_at(F.array(*[F.lit(v) for v in SPENDING_LIMITS]),
                                               (draws.integer(seed, "limit", 5, c) + 1).cast("int")))
            .withColumn("_balance", F.round(draws.uniform_range(seed, "bal", 100.0, 50000.0, c), 2))
            .withColumn("_credit", F.round(draws.uniform_range(seed, "cred", 1000.0, 20000.0, c), 2))
            .withColumn("_age", (30 + draws.integer(seed, "age", 3620, c)))
            .withColumn("_risk", F.round(100.0 * draws.beta_int(seed, "risk", 2, 8, c), 2)))
    rows = cust.withColumn("_seq", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
    rk = [F.col(c), F.col("_seq").cast("string")]
    mccs = dense_index(categories.select("mcc", "category"), [], ["mcc"], out="_mi")
    n_mcc = categories.count()
    slot = draws.integer(seed, "slot", F.col("_pool"), *rk)
    merch = draws.integer(seed, "merchant", merchants, F.col(c), slot.cast("string")) + 1
    intl = draws.uniform(seed, "intl", *rk) < F.col("international_share")
    online = draws.uniform(seed, "online", *rk) < F.col("online_share")
    weekend = draws.uniform(seed, "weekend", *rk) < F.col("weekend_share")
    hour = F.floor(24 * F.when(weekend, draws.beta_int(seed, "hw", 3, 2, *rk))
                   .otherwise(draws.beta_int(seed, "hd", 5, 2, *rk))).cast("int")
    ts = (F.lit(start).cast("timestamp_ntz")
          + F.make_dt_interval(draws.integer(seed, "day", days, *rk).cast("int"),
                               F.least(hour, F.lit(23)),
                               draws.integer(seed, "minute", 60, *rk).cast("int"), F.lit(0)))
    amount = F.round(F.greatest(F.lit(5.0), F.col("_mean") + 0.3 * F.col("_mean")
                                * draws.normal(seed, "amount", *rk)), 2)
    fraud = F.round(draws.uniform_range(seed, "fraud", F.col("fraud_low"), F.col("fraud_high"),
                                        *rk), 2)
    t = (rows.select(
        "*", merch.alias("_merch"), intl.alias("_intl"), online.alias("_online"),
        ts.alias("transaction_timestamp"), amount.alias("transaction_amount"),
        fraud.alias("fraud_score"),
        draws.integer(seed, "mccpick", n_mcc, F.col(c), slot.cast("string")).alias("_mi"),
        draws.uniform(seed, "decline", *rk).alias("_ud"),
        draws.uniform(seed, "type", *rk).alias("_ut"),
        F.round(draws.uniform_range(seed, "ic", 1.5, 3.0, *rk), 2).alias("interchange_rate"))
        .join(F.broadcast(mccs), "_mi"))
    country = F.when(F.col("_intl"), F.element_at(
        F.array(*[F.lit(x) for x in COUNTRIES[1:]]),
        (draws.integer(seed, "country", len(COUNTRIES) - 1, *rk) + 1).cast("int"))) \
        .otherwise(F.lit("US"))
    t = t.withColumn("merchant_country", country)
    p_decline = (F.lit(0.01) + F.when(F.col("fraud_score") > 70, 0.15).otherwise(0.0)
                 + F.when(F.col("transaction_amount") > F.col("_limit"), 0.05).otherwise(0.0))
    declined = F.col("_ud") < p_decline
    code = F.when(declined, F.element_at(F.array(*[F.lit(x) for x in DECLINE_CODES]),
                                         (draws.integer(seed, "code", len(DECLINE_CODES), *rk)
                                          + 1).cast("int"))).otherwise(F.lit("00"))
    from cardlens.functions.columns import decline_reason
    entry = F.when(F.col("_online"), F.lit("e-commerce")).otherwise(
        draws.choice(seed, "entry", ["chip", "contactless", "swipe"], [0.5, 0.35, 0.15], *rk))
    tx_id = F.concat(F.lit("SYN"), _padded(F.col(c), 14), F.lit("-"),
                     _padded(F.col("_seq").cast("string"), 4))
    out = t.select(
        tx_id.alias("network_transaction_id"), "customer_id", "card_number", "cardholder_email",
        "device_id",
        F.concat_ws(".", *[(1 + draws.integer(seed, f"ip{i}", 255, F.col(c))).cast("string")
                           for i in range(4)]).alias("ip_address"),
        "issuer_id", "issuer_bin",
        F.col("_balance").alias("account_balance"), F.col("_credit").alias("available_credit"),
        F.col("_limit").cast("long").alias("spending_limit_daily"),
        F.col("_age").cast("long").alias("account_age_days"),
        F.col("_risk").alias("cardholder_risk_score"), "fraud_score",
        draws.poisson(seed, "v1h", 0.5, *rk).alias("velocity_1h"),
        draws.poisson(seed, "v24h", 3.0, *rk).alias("velocity_24h"),
        F.when(declined, "declined").otherwise("approved").alias("authorization_decision"),
        code.alias("response_code"), decline_reason(code).alias("decline_reason"),
        F.when(~declined, F.concat(F.lit("AUTH"), F.lpad(
            draws.integer(seed, "auth", 1000000, *rk).cast("string"), 6, "0")))
        .alias("authorization_code"),
        F.when(F.col("_online"), draws.choice(seed, "3ds", ["success", "failed", "not_attempted"],
                                              [0.85, 0.05, 0.10], *rk)).alias("auth_3ds_result"),
        F.concat(F.lit("MERCH_"), _padded(F.col("_merch").cast("string"), 8))
        .alias("merchant_id"),
        F.concat(F.col("category"), F.lit(" #"), F.col("_merch").cast("string"))
        .alias("merchant_name"),
        F.col("mcc").alias("merchant_category_code"), "merchant_country",
        F.concat(F.lit("TERM_"), F.lpad(draws.integer(seed, "term", 100000, *rk).cast("string"),
                                        5, "0")).alias("terminal_id"),
        F.concat(F.lit("ACQ_"), _padded(
            (1 + draws.integer(seed, "acq", acquirers, *rk)).cast("string"), 3)).alias("acquirer_id"),
        (500000 + draws.integer(seed, "acqbin", 100000, *rk)).cast("string").alias("acquirer_bin"),
        "transaction_amount",
        F.element_at(F.create_map(*[F.lit(x) for kv in CURRENCIES.items() for x in kv]),
                     F.col("merchant_country")).alias("transaction_currency"),
        "transaction_timestamp",
        F.when(F.col("_ut") < 0.93, "purchase").when(F.col("_ut") < 0.98, "refund")
        .otherwise("cash_advance").alias("transaction_type"),
        entry.alias("entry_mode"), F.lit("00").alias("pos_condition_code"),
        (draws.uniform(seed, "chargeback", *rk) < 0.005).cast("int").alias("chargeback"),
        F.lit("Meridian").alias("network"), "interchange_rate",
        F.round(F.col("transaction_amount") * F.col("interchange_rate") / 100.0, 2)
        .alias("network_fee"),
        (F.col("merchant_country") != "US").cast("int").alias("cross_border_indicator"),
        (F.col("transaction_timestamp") + F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0), (1 + draws.integer(seed, "lag", 300, *rk)).cast("int")))
        .alias("received_at"))
    return out
