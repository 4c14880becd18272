"""Runnable jobs on whole tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardlens.llm import (filter_audit, licenses, mixture, packing, quality, repeated_passages, shingle_join, target_sampling,
                          token_counts, toxicity, vector_join, vector_search, warc)
from cardlens.session import scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of five never trains the model."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.fit_quality(documents, labels.where(_fold(5) != 0))
    return quality.score_quality(documents, model, carry=["doc_id"]).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 1 of three never trains the model."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(_fold(3) != 1))
    return toxicity.score_toxicity(documents, model, carry=["doc_id"]).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return shingle_join.near_duplicates(_table(spark, tables_dir, "documents"))


#: Sources that are raw crawls; all others count as curated.
CRAWLS = ["src0"]
#: The mixture that training asks for; names not listed weigh 1.
MIXTURE = {"domain": {"curated": 2.0, "crawl": 1.0}, "lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def mixed(documents: DataFrame, budget_share: float | None, max_epochs: int) -> DataFrame:
    """The training mixture of ``documents``, by domain, language and source; without a ``budget_share``, every text is in it."""
    levels = {"domain": F.when(F.col("source").isin(CRAWLS), "crawl").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}
    return mixture.mix_sources(documents, levels, MIXTURE, budget_share, max_epochs, seed=17)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is used in a mixture as large as the corpus, with at most three epochs of a source."""
    return mixed(_table(spark, tables_dir, "documents"), 1.0, 3).select("doc_id", "source", "lang", "tokens", "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of all documents, one row per piece, with a checksum of its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (packing.pack_documents(_table(spark, tables_dir, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and templates in every document."""
    return licenses.license_scan(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), path)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and report the records read back."""
    folder = scratch_dir(spark, "page-archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder, "2026-01-01T00:00:00Z")
    return warc.resolve_revisits(warc.read_archives(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between vectors of one label with a cosine of 0.93 or more."""
    return vector_join.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, at each step of every order they can run in."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 35 words or more that occur twice, as word counts and a digest of the text left."""
    return (repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark's texts; the others have no rank."""
    return target_sampling.sample_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
