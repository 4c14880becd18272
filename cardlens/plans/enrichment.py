"""Merchant enrichment: ask a language model about requested merchants in bulk,
and turn its answers into catalog rows.

``batch_enrichment`` builds a search query and a prompt per pending merchant name.
The prompt holds what a context table knows about the name: search results that the
caller gathered with those queries or, by default, facts from the transactions. The
caller's model is applied to Arrow batches of prompts inside tasks, and every raw
answer is kept. Without a model the default responder answers from the context, so
the pipeline runs end to end offline.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.columns import merchant_slug
from cardlens.operators import embed as emb
from cardlens.operators import extract as ex
from cardlens.operators import lookup as lk
from cardlens.operators.augment import dense_index
from cardlens.session import ensure_workers_import, stored
from cardlens.sources.files import latest_per_slug
from cardlens.sources.tables import read_table, transactions

# Prompt sent for each merchant: the name, then what the context table knows.
PROMPT_TEMPLATE = (
    "Use the following search results to fill in the fields for the merchant '{name}'.\n\n"
    "{context}\n\n"
    "Answer with one JSON object with the keys merchant_name, country, city, "
    "number_of_customers, daily_customers, yearly_revenue, valuation, years_in_business, "
    "founded_year, sector, num_employees.")

CONTEXT_FIELDS = ["country", "city", "sector", "founded_year"]


def context_responder(prompts: pd.Series, rows: pd.DataFrame) -> pd.Series:
    """Offline stand-in for a model: answers with the facts found in the context."""
    return "[Answer]: " + rows["facts"]


def transaction_facts(txns: DataFrame, categories: DataFrame) -> DataFrame:
    """(merchant_name, country, sector) as the transactions show them: per name, the most
    frequent country and category. Both have few values, so their counters stay small."""
    mcc = categories.select(F.col("mcc").alias("merchant_category_code"), F.col("category").alias("sector"))
    return (txns.where("merchant_name is not null")
            .join(F.broadcast(mcc), "merchant_category_code", "left")  # bounded by the 4-digit codes
            .groupBy(merchant_slug("merchant_name").alias("slug"))
            .agg(F.min("merchant_name").alias("merchant_name"), F.mode("merchant_country", True).alias("country"),
                 F.mode("sector", True).alias("sector")).drop("slug"))


def build_prompts(names: DataFrame, context: DataFrame) -> DataFrame:
    """(merchant_name, search_query, prompt, facts) per name. ``context`` has merchant_name
    and any of CONTEXT_FIELDS; its rows are matched by slug, and of several rows of one
    slug each field takes its smallest value."""
    known = [c for c in CONTEXT_FIELDS if c in context.columns]
    ctx = (context.groupBy(merchant_slug("merchant_name").alias("slug"))
           .agg(F.count("*").alias("_rows"), *[F.min(c).cast("string").alias(c) for c in known]).drop("_rows"))
    joined = names.withColumn("slug", merchant_slug("merchant_name")).join(ctx, "slug", "left")
    lines = F.concat_ws("\n", *[F.concat(F.lit(c + ": "), F.col(c)) for c in known])
    before, after = PROMPT_TEMPLATE.split("{name}")
    between, end = after.split("{context}")
    fields = [F.col(c) if c in known else F.lit(None).cast("string").alias(c) for c in CONTEXT_FIELDS]
    about = [F.col(c) for c in ("sector", "country") if c in known]
    return joined.select(
        "merchant_name",
        F.concat_ws(" ", "merchant_name", *about, F.lit("company headquarters founded revenue employees")).alias("search_query"),
        F.concat(F.lit(before), F.col("merchant_name"), F.lit(between), lines, F.lit(end)).alias("prompt"),
        F.to_json(F.struct("merchant_name", *fields), {"ignoreNullFields": "false"}).alias("facts"))


def call_model(prompts: DataFrame, responder: Callable | None = None) -> DataFrame:
    """Apply ``responder(prompts: Series, rows: DataFrame) -> Series`` per Arrow batch."""
    ensure_workers_import(prompts.sparkSession)
    fn = responder or context_responder
    kept = ["merchant_name", "search_query", "prompt"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*kept, "raw_response"]])

    def run(batches):
        for pdf in batches:
            if not pdf.empty:
                yield pdf[kept].assign(raw_response=fn(pdf["prompt"], pdf).to_numpy())

    return prompts.mapInPandas(run, schema)


def batch_enrichment(spark: SparkSession, tables_dir: str, responder: Callable | None = None,
                     context: DataFrame | None = None) -> DataFrame:
    """Raw answers for every requested name that is neither in the catalog nor
    already answered. ``context`` defaults to facts from the transactions."""
    requests = read_table(spark, tables_dir, "merchant_requests")
    catalog = read_table(spark, tables_dir, "merchant_catalog")
    responses = read_table(spark, tables_dir, "merchant_responses")
    pending = lk.pending_merchants(requests, catalog, responses).select("slug")
    names = (requests.withColumn("slug", merchant_slug("merchant_name"))
             .join(pending, "slug", "left_semi")
             .groupBy("slug").agg(F.min("merchant_name").alias("merchant_name"))
             .select("merchant_name"))
    if context is None:
        context = transaction_facts(transactions(spark, tables_dir), read_table(spark, tables_dir, "mcc_categories"))
    return call_model(build_prompts(names, context), responder).withColumn("responded_at", F.localtimestamp())


def answered_merchants(responses: DataFrame) -> DataFrame:
    """The attributes of every merchant that was asked for, from the latest answer, with its ``slug`` and a description, ``text``."""
    attrs = stored(ex.merchant_attributes(ex.repair_json_records(ex.extract_json_block(responses)), responses), "merchant-attributes")
    described = ex.merchant_descriptions(attrs).select("response_id", "text")
    answered = responses.dropDuplicates(["response_id"]).select("response_id", "responded_at")
    latest = latest_per_slug(attrs.join(answered, "response_id").withColumn("slug", merchant_slug("asked_name")))
    return latest.join(described, "response_id")


def enrich_catalog(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """``catalog`` plus a row per answered merchant that it lacks, from the latest answer.

    New rows go by the name that was asked, so a second run adds nothing. Their
    description is encoded into ``description_embedding``, a column of its own: the
    catalog's ``embedding`` comes from another encoder, and vectors of different
    encoders can't be compared."""
    known = catalog.select(merchant_slug("merchant_name").alias("slug"))
    new = answered_merchants(responses).join(known, "slug", "left_anti")
    new = dense_index(emb.embed_text(new, "text", "description_embedding"), [], ["slug"], out="_i")
    last = catalog.agg(F.max("catalog_id")).first()[0] or 0
    added = new.select(
        (F.lit(int(last)) + F.col("_i") + 1).alias("catalog_id"), F.col("asked_name").alias("merchant_name"),
        "country", "city", "sector", "founded_year", F.col("responded_at").alias("updated_at"), "description_embedding")
    return catalog.unionByName(added, allowMissingColumns=True)


def enrich_merchant_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant catalog with rows for all merchants known only from model answers."""
    return enrich_catalog(read_table(spark, tables_dir, "merchant_catalog"),
                          read_table(spark, tables_dir, "merchant_responses"))
