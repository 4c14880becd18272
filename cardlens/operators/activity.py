"""Active customers over any range of days, from one small summary per entity and day.

A summary is a HyperLogLog sketch. Sketches of several days combine into that of
the whole range, so a question about a range never reads transactions again, and a
late message only renews the day that it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENTITY_TYPES = ("merchant", "issuer", "acquirer")
SUMMARY_SCHEMA = "entity_type string, entity_id string, customers binary, day date"
#: Logarithm of a sketch's size: at most 4 KB, with a standard error of 1.6 %. Some hundred customers are counted almost exactly.
SKETCH_SIZE = 12


def daily_summaries(txns: DataFrame) -> DataFrame:
    """(entity_type, entity_id, customers, day) for each day on which an entity has a transaction."""
    ids = F.array(*[F.struct(F.lit(t).alias("entity_type"), F.col(f"{t}_id").alias("entity_id")) for t in ENTITY_TYPES])
    rows = txns.select(F.explode(ids).alias("entity"), "customer_id", F.to_date("transaction_timestamp").alias("day"))
    return (rows.select("entity.*", "customer_id", "day").where("entity_id is not null").groupBy("entity_type", "entity_id", "day")
            .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")).select("entity_type", "entity_id", "customers", "day"))


def write_summaries(txns: DataFrame, path: str, only_days: DataFrame | None = None) -> None:
    """Write the summaries of ``txns`` into a folder for each day.

    With ``only_days`` (a column ``day``, one row each), just these days are computed and replaced.
    """
    if only_days is not None:
        txns = txns.withColumn("day", F.to_date("transaction_timestamp")).join(F.broadcast(only_days), "day", "left_semi")
    mode = "static" if only_days is None else "dynamic"
    (daily_summaries(txns).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("day").parquet(path))


def active_customers(spark: SparkSession, path: str, ranges: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each entity and day with a transaction, its customers over the last 1, 7 and 30 days, from the summaries in ``path``."""
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(path).withColumn("number", F.unix_date("day"))
    until = Window.partitionBy("entity_type", "entity_id").orderBy("number")
    counts = [F.hll_sketch_estimate(F.hll_union_agg("customers").over(until.rangeBetween(1 - days, 0))).alias(f"customers_{days}d") for days in ranges]
    return summaries.select("entity_type", "entity_id", "day", *counts)
