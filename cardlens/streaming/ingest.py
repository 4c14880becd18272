"""Continuous ingest of the authorization feed.

Files arriving in a landing folder are read as a stream with the declared
schema and processed in micro-batches (``foreachBatch``). Each batch:

1. routes messages without an entity id to the quarantine table;
2. keeps the first arrival per ``network_transaction_id`` within the batch;
3. drops ids already in the table -- looked up only in the transaction-date
   partitions the batch touches (copies share their transaction time), so the
   lookup reads a few days of ids, not the whole table;
4. writes the new rows into partitions tagged with the batch id.

A retried batch rewrites exactly its own partitions and ignores them during
the lookup, and the checkpoint records which files each batch consumed, so
stopping and restarting at any point neither loses nor doubles rows. Late
messages are kept (there is no watermark drop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens import schemas
from cardlens.sources import ingest
from cardlens.sources.tables import earliest_per_id


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds any data folder or file (partitioned tables
    written with dynamic overwrite carry no _SUCCESS marker at their root)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(not st.getPath().getName().startswith(("_", "."))
               for st in fs.listStatus(p))


def new_unique_rows(spark: SparkSession, batch: DataFrame, table_path: str,
                    batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(new clean rows not yet in the table, quarantined messages) of one batch."""
    tagged = batch.withColumn("_reason", ingest.quarantine_reason())
    quarantined = (tagged.filter(F.col("_reason").isNotNull())
                   .withColumnRenamed("_reason", "quarantine_reason"))
    clean = earliest_per_id(tagged.filter(F.col("_reason").isNull()).drop("_reason")) \
        .withColumn("txn_date", F.to_date("transaction_timestamp"))
    if table_exists(spark, table_path):
        dates = clean.select("txn_date").distinct()
        seen = (spark.read.parquet(table_path)
                .filter(F.col("ingest_batch") < batch_id)
                .join(F.broadcast(dates), "txn_date", "left_semi")
                .select("network_transaction_id", "txn_date"))
        clean = clean.join(seen, ["network_transaction_id", "txn_date"], "left_anti")
    return clean.drop("txn_date").select(*schemas.CARD_TXNS_COLUMNS), quarantined


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str,
                 quarantine_path: str) -> DataFrame:
    """Process one micro-batch; returns the rows it added (materialized)."""
    new, quarantined = new_unique_rows(spark, batch, table_path, batch_id)
    # Materialize before writing: the lookup above reads the table being written.
    new = new.checkpoint(eager=True)
    ingest.write_loads(new, table_path, batch_id)
    (quarantined.withColumn("ingest_batch", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch")
     .parquet(quarantine_path))
    return new


def stream_ingest(spark: SparkSession, landing_dir: str, table_path: str, quarantine_path: str,
                  checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``landing_dir`` (resuming from the checkpoint)
    and return the ingested table."""
    from cardlens.session import checkpoint_root

    checkpoint_root(spark)
    reader = spark.readStream.schema(schemas.CARD_TXNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, table_path, quarantine_path)

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ingest.read_ingested(spark, table_path)
