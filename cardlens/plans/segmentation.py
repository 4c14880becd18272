"""The segmentation run: entity features -> scaling -> k-means -> projection ->
segment names -> published tables, which labels, scores and reports read.

Per entity type three tables are written: ``<type>_clustered`` (every entity with
its features, cluster and projection), ``<type>_cluster_profiles`` (one row per
cluster) and ``<type>_cluster_model`` (centres and scaling, to place later
entities without fitting again). The four types are fitted concurrently; only
centres and scaler statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import features as feat
from cardlens.operators import kmeans as km
from cardlens.operators import labels as lab
from cardlens.operators import naming
from cardlens.operators.profiles import Scaler, cluster_means_wide
from cardlens.session import stored

# Clusters per entity type.
CLUSTER_COUNTS = {"customer": 6, "merchant": 5, "issuer": 5, "acquirer": 5}

TABLE_KINDS = ("clustered", "cluster_profiles", "cluster_model")


def _each_type(run, types: Iterable[str]) -> dict:
    """``run(entity_type)`` for all types at once: their Spark jobs share the cluster."""
    types = list(types)
    with ThreadPoolExecutor(max_workers=len(types)) as pool:
        return dict(zip(types, pool.map(run, types)))


def feature_tables(txns: DataFrame, types: Iterable[str] = tuple(feat.ENTITIES)) -> dict[str, DataFrame]:
    """The entity feature tables, written once each. They read ``txns`` several
    times, so it should be a stored table."""
    return _each_type(lambda et: stored(feat.entity_features(txns, et), f"{et}-features"), types)


def scaled_features(features: DataFrame, entity_type: str) -> tuple[DataFrame, Scaler]:
    """(entity_id, features array) scaled as for clustering, and the scaler."""
    key = feat.ENTITIES[entity_type][0]
    cols = feat.numeric_feature_columns(features, entity_type)
    scaler = Scaler.fit(features, cols)
    arr = features.select(F.col(key).alias("entity_id"),
                          F.array(*scaler.scaled_columns()).alias("features"))
    return arr, scaler


def fit_segments(features: DataFrame, entity_type: str, k: int | None = None, seed: int = 42,
                 restarts: int = 20) -> dict:
    """Scale, cluster and project one entity table."""
    arr, scaler = scaled_features(features, entity_type)
    labels, centres, cost = km.kmeans(arr, "entity_id", "features",
                                      k or CLUSTER_COUNTS[entity_type], seed=seed,
                                      restarts=restarts)
    axes = km.pca_axes(arr, "features", 2)
    p1, p2 = km.project(F.col("features"), axes)
    projection = arr.select("entity_id", p1.alias("pca_1"), p2.alias("pca_2"))
    return {"scaled": arr, "scaler": scaler, "clusters": labels, "centres": centres,
            "cost": cost, "axes": axes, "projection": projection}


def kmeans_segments(features: dict[str, DataFrame], seed: int = 42,
                    restarts: int = 20) -> dict[str, DataFrame]:
    """(entity_id, cluster) per entity type."""
    return _each_type(lambda et: fit_segments(features[et], et, None, seed, restarts)["clusters"],
                      features)


def _within_ss(clustered: DataFrame, scaler: Scaler, centres: np.ndarray) -> DataFrame:
    """Sum of squared distances of a cluster's members to its centre, in scaled features."""
    points = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    gaps = F.zip_with(F.array(*scaler.scaled_columns()), F.element_at(points, F.col("cluster") + 1),
                      lambda x, c: (x - c) * (x - c))
    squared = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g)
    # Rounded so that the order of summation does not show.
    return (clustered.groupBy(F.col("cluster").alias("cluster_id"))
            .agg(F.round(F.sum(squared), 9).alias("within_ss")))


def _publish(features: DataFrame, entity_type: str, root: str, seed: int, restarts: int) -> None:
    spark = features.sparkSession
    key = feat.ENTITIES[entity_type][0]
    cols = feat.numeric_feature_columns(features, entity_type)
    fit = fit_segments(features, entity_type, seed=seed, restarts=restarts)
    path = f"{root}/{entity_type}_clustered"
    (features.join(fit["clusters"].withColumnRenamed("entity_id", key), key)
     .join(fit["projection"].withColumnRenamed("entity_id", key), key).write.parquet(path))
    clustered = spark.read.parquet(path)
    clusters = clustered.select(F.col(key).alias("entity_id"), "cluster")
    means = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(f"`{c}`"))])
    names = naming.SEGMENT_NAMERS[entity_type](features, clusters).select("cluster_id", "name", "tags")
    (cluster_means_wide(features, clusters, entity_type, cols)
     .join(names, "cluster_id")
     .join(_within_ss(clustered, fit["scaler"], fit["centres"]), "cluster_id")
     .select(F.lit(entity_type).alias("entity_type"), "cluster_id", "size", "percentage",
             means.alias("means"), "within_ss", "name", "tags")
     .coalesce(1).write.parquet(f"{root}/{entity_type}_cluster_profiles"))
    model = [(i, [float(v) for v in c], cols, fit["scaler"].means, fit["scaler"].stds)
             for i, c in enumerate(fit["centres"])]
    spark.createDataFrame(model, "cluster int, centre array<double>, features array<string>, "
                                 "means array<double>, deviations array<double>") \
        .coalesce(1).write.parquet(f"{root}/{entity_type}_cluster_model")


def publish_segments(features: dict[str, DataFrame], root: str, seed: int = 42,
                     restarts: int = 20) -> None:
    """Fit and name the segments of each entity table and write their tables under
    ``root``, a folder without earlier ones."""
    _each_type(lambda et: _publish(features[et], et, root, seed, restarts), features)


def read_segment_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published tables present under ``root`` by name, such as ``customer_clustered``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {}
    for name in (f"{et}_{kind}" for et in feat.ENTITIES for kind in TABLE_KINDS):
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
        if path.getFileSystem(conf).exists(path):
            found[name] = spark.read.parquet(f"{root}/{name}")
    return found


def clusters_of(tables: dict[str, DataFrame], entity_type: str) -> DataFrame:
    """(entity_id, cluster) from the published tables."""
    return tables[f"{entity_type}_clustered"].select(
        F.col(feat.ENTITIES[entity_type][0]).alias("entity_id"), "cluster")


def place(features: DataFrame, model: DataFrame, entity_type: str) -> DataFrame:
    """(entity_id, cluster): the nearest published centre of each row of a later
    feature table, scaled as the model's own entities were."""
    rows = model.orderBy("cluster").collect()  # one row per cluster
    scaler = Scaler(rows[0]["features"], rows[0]["means"], rows[0]["deviations"])
    arr = features.select(F.col(feat.ENTITIES[entity_type][0]).alias("entity_id"),
                          F.array(*scaler.scaled_columns()).alias("features"))
    return km.assign(arr, "entity_id", "features", np.array([r["centre"] for r in rows]))


def label_with_segments(txns: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every transaction with the published cluster and segment name of its four entities."""
    labels = {et: lab.entity_labels(clusters_of(tables, et), tables[f"{et}_cluster_profiles"], et)
              for et in feat.ENTITIES}
    return lab.label_transactions(txns, labels)


def customer_migration(before: DataFrame, after: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """Segments of customers in two periods, given the customer features of each.

    Segments are fitted on the first period and published under ``root``; the second
    period's customers are placed in them. One row per customer of either period,
    with nulls for a period in which the customer is absent."""
    publish_segments({"customer": before}, root, seed)
    tables = read_segment_tables(before.sparkSession, root)
    names = tables["customer_cluster_profiles"].select(F.col("cluster_id").alias("cluster"), "name")

    def period(clusters: DataFrame, suffix: str) -> DataFrame:
        return (clusters.join(F.broadcast(names), "cluster")  # one row per cluster
                .select(F.col("entity_id").alias("customer_id"), F.col("cluster").alias(f"cluster_{suffix}"),
                        F.col("name").alias(f"segment_{suffix}")))

    return (period(clusters_of(tables, "customer"), "before")
            .join(period(place(after, tables["customer_cluster_model"], "customer"), "after"),
                  "customer_id", "full"))
