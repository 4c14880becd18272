"""Reading the input tables with their declared schemas.

``transactions`` is the cleaned view every feature job starts from: the feed
resends messages, so it keeps one row per ``network_transaction_id`` -- the
copy that reached the platform first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def earliest_per_id(df: DataFrame, key: str = "network_transaction_id",
                    order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` (first arrival).

    Rows are dealt out by ``key`` first and sorted after that. Otherwise Spark would
    sort them before the shuffle too, to drop copies early, and each task would hold
    its whole part of a file for it. Copies of one id are equal except for the arrival
    time, so any tie on ``order`` is harmless.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return df.repartition(key).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated transactions table (all 40 feed columns)."""
    return earliest_per_id(read_table(spark, base_dir, "card_txns"))
