"""Cluster profiles: size, share and mean features of every cluster, where each
cluster mean sits in the population, and the feature standardization used for
clustering.

Clusters arrive as a table (entity_id, cluster). Per-cluster tables have k rows,
k being the number of clusters the caller asked for, so they are the only
tables broadcast here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.features import ENTITIES, numeric_feature_columns
from cardlens.operators.quantiles import features_long


def _mean_exact(c: str):
    """Mean rounded once from an exact decimal sum, so that strict comparisons
    with member values are not flipped by summation order: a value equal to the
    mean never counts as below it, and a constant feature's mean is the constant."""
    exact = F.avg(F.col(c).cast("double").cast("decimal(38,18)")).cast("double")
    return F.when(F.min(c) == F.max(c), F.min(c).cast("double")).otherwise(exact)


def labelled_features(features: DataFrame, clusters: DataFrame, entity_type: str) -> DataFrame:
    key = ENTITIES[entity_type][0]
    cl = clusters.select(F.col("entity_id").alias(key), F.col("cluster").cast("int"))
    return features.join(cl, key)


def cluster_means_wide(features: DataFrame, clusters: DataFrame, entity_type: str,
                       columns: list[str] | None = None) -> DataFrame:
    """One row per cluster: cluster_id, size, percentage and one mean per feature."""
    cols = columns or numeric_feature_columns(features, entity_type)
    lab = labelled_features(features, clusters, entity_type)
    agg = lab.groupBy(F.col("cluster").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("size"),
        *[_mean_exact(f"`{c}`").cast("double").alias(c) for c in cols])
    total = F.sum("size").over(Window.partitionBy())
    return agg.withColumn("percentage", F.col("size") * 100.0 / total)


def cluster_profiles(features: DataFrame, clusters: DataFrame, entity_type: str) -> DataFrame:
    """(entity_type, cluster_id, feature, size, percentage, mean) rows."""
    cols = numeric_feature_columns(features, entity_type)
    wide = cluster_means_wide(features, clusters, entity_type, cols)
    return (wide.unpivot(["cluster_id", "size", "percentage"], cols, "feature", "mean")
            .select(F.lit(entity_type).alias("entity_type"), "cluster_id", "feature",
                    "size", "percentage", "mean"))


def cluster_percentile_ranks(features: DataFrame, clusters: DataFrame, entity_type: str,
                             columns: list[str] | None = None) -> DataFrame:
    """Share of all entities of the type whose value is strictly below each
    cluster mean (nulls count in the denominator, never as below)."""
    cols = columns or numeric_feature_columns(features, entity_type)
    wide = cluster_means_wide(features, clusters, entity_type, cols)
    means = (wide.unpivot(["cluster_id"], cols, "feature", "mean"))
    population = features_long(features, entity_type, cols)
    # k means per feature: broadcast; each entity value is compared with its
    # feature's k means and counted map-side.
    below = (population.join(F.broadcast(means), "feature")
             .groupBy("cluster_id", "feature")
             .agg(F.count_if(F.col("value") < F.col("mean")).alias("_below")))
    n = features.count()
    return (means.join(below, ["cluster_id", "feature"], "left")
            .select(F.lit(entity_type).alias("entity_type"), "cluster_id", "feature",
                    (F.coalesce(F.col("_below"), F.lit(0)) / float(n) if n else F.lit(None)
                     ).cast("double").alias("rank")))


# Chart metrics per entity type: the two headline means of each cluster.
KEY_METRICS = {
    "customer": ("avg_transaction_amount", "transaction_frequency"),
    "merchant": ("avg_ticket_size", "transaction_count"),
    "issuer": ("total_transaction_volume", "active_customers"),
    "acquirer": ("total_processing_volume", "merchant_portfolio_size"),
}


def cluster_key_metrics(features: DataFrame, clusters: DataFrame, entity_type: str) -> DataFrame:
    m1, m2 = KEY_METRICS[entity_type]
    lab = labelled_features(features, clusters, entity_type)
    return lab.groupBy(F.col("cluster").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("entities"),
        F.avg(m1).cast("double").alias("metric_1"),
        F.avg(m2).cast("double").alias("metric_2"),
    ).select(F.lit(entity_type).alias("entity_type"), "cluster_id", "entities",
             F.lit(m1).alias("metric_1_name"), "metric_1",
             F.lit(m2).alias("metric_2_name"), "metric_2")


class Scaler:
    """Null -> 0, then z-score with the population deviation; a constant column
    scales to 0. Keeps the fitted means and deviations so the scaling can be
    applied to new rows and inverted."""

    def __init__(self, columns: list[str], means: list[float], stds: list[float]):
        self.columns, self.means, self.stds = columns, means, stds

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "Scaler":
        filled = [F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)) for c in columns]
        row = df.select(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
                        *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)]).first()
        means = [row[f"m{i}"] or 0.0 for i in range(len(columns))]
        stds = [row[f"s{i}"] or 0.0 for i in range(len(columns))]
        return cls(columns, means, stds)

    def scaled_columns(self):
        out = []
        for c, m, s in zip(self.columns, self.means, self.stds):
            x = F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0))
            out.append(((x - F.lit(m)) / F.lit(s)) if s > 0 else F.lit(0.0))
        return out

    def transform_to_array(self, df: DataFrame, keep: list[str], out: str = "features"):
        return df.select(*keep, F.array(*self.scaled_columns()).alias(out))

    def inverse_array(self, arr) -> object:
        """Column expression mapping a scaled array back to the original units."""
        ms = F.array(*[F.lit(float(m)) for m in self.means])
        ss = F.array(*[F.lit(float(s)) for s in self.stds])
        return F.zip_with(F.zip_with(arr, ss, lambda v, s: v * s), ms, lambda v, m: v + m)


def standardize_long(features: DataFrame, entity_type: str) -> tuple[DataFrame, Scaler]:
    """(entity_id, feature, scaled) rows and the fitted scaler."""
    key = ENTITIES[entity_type][0]
    cols = numeric_feature_columns(features, entity_type)
    scaler = Scaler.fit(features, cols)
    wide = features.select(F.col(key).alias("entity_id"),
                           *[c.alias(n) for c, n in zip(scaler.scaled_columns(), cols)])
    return wide.unpivot("entity_id", cols, "feature", "scaled"), scaler
