"""Customer features kept current as transactions stream in.

Spark keeps the state: the ids it has seen, and each customer's counts, sums and
24-slot hour histogram. Every batch brings the features of just the customers whose
state it changed, and they are added to the feature table as a partition of that
batch. The newest row of a customer counts. A batch that runs again after a failure
replaces its own partition, so the table equals the batch job over the same input,
duplicates counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens import schemas
from cardlens.functions.columns import hour_of
from cardlens.streaming.ingest import table_exists

INPUT_COLUMNS = ["network_transaction_id", "customer_id", "transaction_amount", "authorization_decision", "fraud_score",
                 "transaction_timestamp"]
#: Keeps the state on the executors' disks, out of their heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def customer_partials(txns: DataFrame) -> DataFrame:
    hour = hour_of("transaction_timestamp")
    return txns.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("transaction_amount").alias("amt_sum"),
        F.count("transaction_amount").alias("amt_cnt"),
        F.count_if(F.col("authorization_decision") == "declined").alias("declined"),
        F.sum("fraud_score").alias("fraud_sum"),
        F.count("fraud_score").alias("fraud_cnt"),
        *[F.count_if(hour == i).alias(f"h{i}") for i in range(24)])


def features_from_partials(state: DataFrame) -> DataFrame:
    hours = F.array(*[F.struct((-F.col(f"h{i}")).alias("neg"), F.lit(i).alias("hour"))
                      for i in range(24)])
    return state.select(
        "customer_id", F.col("n").cast("long").alias("transaction_count"),
        F.try_divide(F.col("amt_sum"), F.col("amt_cnt").cast("double"))
        .alias("avg_transaction_amount"),
        F.when(F.col("amt_cnt") > 0, F.col("amt_sum")).alias("total_spend"),
        F.try_divide(F.col("declined").cast("double"), F.col("n").cast("double"))
        .alias("decline_rate"),
        F.try_divide(F.col("fraud_sum"), F.col("fraud_cnt").cast("double"))
        .alias("avg_fraud_score"),
        F.array_min(hours)["hour"].cast("int").alias("peak_hour"))


def current_features(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest row of every customer in the feature table."""
    rows = spark.read.parquet(table_path)
    columns = [c for c in rows.columns if c not in ("customer_id", "batch")]
    newest = rows.groupBy("customer_id").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select("customer_id", "row.*")


def stream_customer_features(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every new file in ``landing_dir`` and return the current features.

    Ids are kept for good, as a copy of a message may come at any time later.
    """
    reader = spark.readStream.schema(schemas.CARD_TXNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    messages = reader.parquet(landing_dir).select(*INPUT_COLUMNS).dropDuplicates(["network_transaction_id"])

    def upsert(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_path))

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, STATE_STORE)
    try:
        query = (features_from_partials(customer_partials(messages)).writeStream.outputMode("update").foreachBatch(upsert)
                 .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(provider, before)
    if not table_exists(spark, table_path):  # nothing has arrived yet
        return features_from_partials(customer_partials(spark.createDataFrame([], schemas.CARD_TXNS)))
    return current_features(spark, table_path)
