"""Batch ingest of the authorization feed into a clean transactions table.

Messages missing any entity id (customer, merchant, issuer, acquirer) are
quarantined with a reason in a side table; the rest keep one row per
``network_transaction_id`` (the first arrival) with all 40 columns unchanged.
The table is Parquet partitioned by transaction date; the job overwrites whole
output folders, so running it again over the same input, or after a stop,
gives the same rows (a half-written attempt is replaced, never appended to).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens import schemas
from cardlens.sources.tables import earliest_per_id

ENTITY_IDS = ["customer_id", "merchant_id", "issuer_id", "acquirer_id"]


def quarantine_reason() -> Column:
    """Comma-separated list of missing entity ids; null for a usable message."""
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in ENTITY_IDS])
    reasons = F.array_compact(missing)
    return F.when(F.size(reasons) > 0, F.array_join(reasons, ", "))


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): clean has one row per id; quarantined keeps every
    unusable message with its reason."""
    tagged = feed.withColumn("_reason", quarantine_reason())
    quarantined = tagged.filter(F.col("_reason").isNotNull()) \
        .withColumnRenamed("_reason", "quarantine_reason")
    clean = earliest_per_id(tagged.filter(F.col("_reason").isNull()).drop("_reason"))
    return clean.select(*schemas.CARD_TXNS_COLUMNS), quarantined


# Table layout shared by the batch job and the stream: partitioned by
# transaction date, then by the load that wrote the rows (-1 for a batch load,
# the micro-batch id for stream loads), so a retried load replaces exactly its
# own files.
PARTITIONS = ["txn_date", "ingest_batch"]
BATCH_LOAD = -1


def with_partitions(df: DataFrame, load_id: int) -> DataFrame:
    return (df.withColumn("txn_date", F.to_date("transaction_timestamp"))
            .withColumn("ingest_batch", F.lit(int(load_id))))


# Rows one writer task takes (a day is split into hash slices of about this
# size), and the most rows one output file holds.
ROWS_PER_WRITER = 2_000_000
MAX_RECORDS_PER_FILE = 5_000_000


def write_loads(df: DataFrame, path: str, load_id: int,
                tasks_per_date: int | None = None) -> None:
    """Write one load, replacing only that load's partitions. A day is spread
    over several writers by a hash of the id (sized from the measured rows per
    day), so no single task writes a whole day however large the feed."""
    if tasks_per_date is None:
        stats = df.agg(F.count(F.lit(1)).alias("n"),
                       F.count_distinct(F.to_date("transaction_timestamp")).alias("d")).first()
        per_day = (stats["n"] or 0) / max(1, stats["d"] or 1)
        tasks_per_date = max(1, int(-(-per_day // ROWS_PER_WRITER)))
    slice_ = F.pmod(F.xxhash64("network_transaction_id"), F.lit(tasks_per_date))
    (with_partitions(df, load_id).repartition("txn_date", slice_).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*PARTITIONS).parquet(path))


def ingest_feed(spark: SparkSession, feed_path: str, table_path: str,
                quarantine_path: str) -> DataFrame:
    """Read the feed with the declared schema, write the clean table partitioned
    by transaction date and the quarantine table; returns the clean table."""
    feed = spark.read.schema(schemas.CARD_TXNS).parquet(feed_path)
    clean, quarantined = split_feed(feed)
    write_loads(clean, table_path, BATCH_LOAD)
    (quarantined.withColumn("ingest_batch", F.lit(BATCH_LOAD)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch")
     .parquet(quarantine_path))
    return read_ingested(spark, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean table with its 40 feed columns (partition columns dropped)."""
    return spark.read.parquet(table_path).select(*schemas.CARD_TXNS_COLUMNS)
