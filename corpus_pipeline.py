"""Clean a table of documents and pack it for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again as the next stage's ``docs``. All but the last return the
columns of ``docs``. ``run`` applies them to the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardlens.llm import packing, quality, queries, shingle_join, toxicity
from cardlens.llm.common import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score_quality(docs, model, "__score").where("__score >= 0.3").select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, "__score").where("__score < 0.7").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each class of near copies: the first of those with the smallest doc_id.

    A row whose doc_id is null stays only if no row of its class has one, and then
    just the first. Texts without words are no copies of each other and all stay.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        copies = stored(shingle_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "near-copies")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    classes = shingle_join.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "__row"))["__row"].alias("__row")
    kept = stored(rows.select("__row", "doc_id").join(classes, "__row").groupBy("component_id").agg(first).select("__row"), "kept-rows")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring sources towards their target weights: every document stays, and those of short sources come up to three times."""
    mixture = queries.mixed(docs, None, 3)
    return mixture.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences for training, one row for each piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_near_copies),
    ("mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents table; each result but the last is stored before the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
