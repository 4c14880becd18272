"""Look-alike requests answered as they arrive.

Request files are read as a stream; each micro-batch answers the request names
not answered by an earlier batch (looked up by name in the match store) and
writes their matches into the store, bucketed by slug and with a folder for each
batch, so names that share a slug never replace each other. A retried batch ignores and then replaces
its own earlier output, so restarts give the same final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens import schemas
from cardlens.functions.columns import merchant_slug
from cardlens.plans.lookalike import STORE_SCHEMA, name_key, request_matches
from cardlens.sources import files
from cardlens.streaming.ingest import table_exists

MATCH_COLUMNS = ["query_name", "rank", "matched_catalog_id", "matched_name", "persona", "score"]


def stream_lookalike_requests(spark: SparkSession, landing_dir: str, catalog: DataFrame,
                              store: str, checkpoint_path: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    from cardlens.session import checkpoint_root

    checkpoint_root(spark)
    catalog = catalog.persist()
    stored = spark.read.format("parquet").schema(f"{STORE_SCHEMA}, answer_batch int")
    reader = spark.readStream.schema(schemas.MERCHANT_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        requests = batch.withColumn("query_name", name_key("merchant_name"))
        if table_exists(spark, store):
            done = (stored.load(store).filter(F.col("answer_batch") < batch_id)
                    .select("query_name").distinct())
            requests = requests.join(done, "query_name", "left_anti")
        matches = (request_matches(requests.drop("query_name"), catalog)
                   .withColumn("slug", merchant_slug("query_name"))
                   .withColumn("answer_batch", F.lit(int(batch_id))))
        matches = matches.checkpoint(eager=True)
        (files.bucketed(matches, "slug").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "answer_batch").parquet(store))

    query = (reader.parquet(landing_dir).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not table_exists(spark, store):
        return spark.createDataFrame([], "query_name string, rank int, matched_catalog_id bigint, "
                                         "matched_name string, persona string, score double")
    return stored.load(store).select(*MATCH_COLUMNS)
