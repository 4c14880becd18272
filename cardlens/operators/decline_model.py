"""Decline risk learned from past transactions: a decision tree over binned columns.

Bins come from exact quantiles and leaves from counts, so the same transactions give
the same model however they are partitioned. Columns that tell the outcome, such as
the response code, are not read.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.quantiles import exact_quantiles

#: None is negative, so missing values get the bin below 0.
MEASURES = {
    "amount": "transaction_amount",
    "fraud": "fraud_score",
    "cardholder_risk": "cardholder_risk_score",
    "limit_share": "try_divide(transaction_amount, spending_limit_daily)",
    "credit_share": "try_divide(transaction_amount, available_credit)",
    "account_age": "account_age_days",
    "last_hour": "velocity_1h",
    "last_day": "velocity_24h",
}
CATEGORIES = ["entry_mode", "transaction_type", "merchant_country"]
INPUT_COLUMNS = ["transaction_amount", "fraud_score", "cardholder_risk_score", "spending_limit_daily", "available_credit",
                 "account_age_days", "velocity_1h", "velocity_24h", *CATEGORIES]
#: Bin borders, closer at the top, where rare risks lie.
PROBABILITIES = [*[i / 20 for i in range(1, 19)], *[0.9 + i / 100 for i in range(10)], 0.995, 0.999]

#: Nothing is certain, even where all past transactions ended alike.
MIN_RISK = 0.001


def fit_decline_model(txns: DataFrame, depth: int = 5, min_rows: int = 50, seed: int = 42) -> PipelineModel | None:
    """Model of ``authorization_decision = 'declined'``, to be saved with its ``write()``; None without transactions.

    ``txns`` is read several times, so it should be a stored table.
    """
    if txns.isEmpty():
        return None
    measures = SQLTransformer(statement="select *, " + ", ".join(
        f"coalesce(cast({sql} as double), -1.0) as {name}" for name, sql in MEASURES.items()) + " from __THIS__")
    values = measures.transform(txns).select(*MEASURES).unpivot([], list(MEASURES), "measure", "value").where("value > 0")
    borders: dict[str, set] = {name: set() for name in MEASURES}
    for row in exact_quantiles(values, ["measure"], PROBABILITIES).where("value is not null").collect():  # a few per measure
        borders[row["measure"]].add(row["value"])
    splits = [[-math.inf, 0.0, *sorted(borders[name]), math.inf] for name in MEASURES]
    bins = [f"{name}_bin" for name in MEASURES]
    steps = [f"{name}_step" for name in MEASURES]
    # A bin by itself counts as a category; as a plain number it keeps its order.
    ordered = SQLTransformer(statement="select *, " + ", ".join(f"{b} + 0 as {s}" for b, s in zip(bins, steps)) + " from __THIS__")
    codes = [f"{name}_code" for name in CATEGORIES]
    labelled = txns.withColumn("declined", (F.col("authorization_decision") == "declined").cast("double"))
    return Pipeline(stages=[
        measures,
        Bucketizer(splitsArray=splits, inputCols=list(MEASURES), outputCols=bins),
        ordered,
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        VectorAssembler(inputCols=steps + codes, outputCol="inputs"),
        # A regressor's leaves hold shares. A classifier would merge them, as hardly any leaf has more declines than approvals.
        DecisionTreeRegressor(featuresCol="inputs", labelCol="declined", predictionCol="share", maxDepth=depth,
                              minInstancesPerNode=min_rows, maxBins=64, seed=seed),
    ]).fit(labelled)


def predict_declines(txns: DataFrame, model: PipelineModel | None, out: str = "learned_probability") -> DataFrame:
    """``txns`` with the probability that each is declined, above 0 and below 1; null without a model."""
    if model is None:
        return txns.withColumn(out, F.lit(None).cast("double"))
    share = F.least(F.greatest("share", F.lit(MIN_RISK)), F.lit(1 - MIN_RISK))
    return model.transform(txns).select(*txns.columns, share.alias(out))
