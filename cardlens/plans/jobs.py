"""Runnable jobs: each takes a session and the folder holding the input tables
(``card_txns.parquet``, ``merchant_catalog.parquet``, ...) and returns a
DataFrame. They read the whole tables; jobs that must write (exports, keyed
stores, versioned tables) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens import schemas
from cardlens.functions import columns as fc
from cardlens.operators import activity
from cardlens.operators import augment as aug
from cardlens.operators import decline_model
from cardlens.operators import embed as emb
from cardlens.operators import extract as ex
from cardlens.operators import features as feat
from cardlens.operators import history
from cardlens.operators import kmeans as km
from cardlens.operators import lookup as lk
from cardlens.operators import names
from cardlens.operators import personas
from cardlens.operators import quantiles as qt
from cardlens.operators import scoring as sc
from cardlens.operators import similarity as sim
from cardlens.operators import synthesis as syn
from cardlens.plans import enrichment, lookalike, segmentation
from cardlens.session import scratch_dir, stored
from cardlens.sources import files, ingest
from cardlens.sources.tables import read_table, transactions


def _features(spark: SparkSession, tables_dir: str, entity_type: str) -> DataFrame:
    # Deduplicate once, though several aggregations read the rows.
    txns = stored(transactions(spark, tables_dir).select(*feat.TABLE_COLUMNS[entity_type]), f"{entity_type}-input")
    return feat.entity_features(txns, entity_type)


def _feature_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean transactions, deduplicated once, with the columns that features and scores read."""
    return stored(transactions(spark, tables_dir).select(*feat.INPUT_COLUMNS), "feature-input")


def _all_features(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return segmentation.feature_tables(_feature_input(spark, tables_dir))


# --- Entity features and summaries ------------------------------------------

def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-one spending features per customer."""
    return _features(spark, tables_dir, "customer")


def merchant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen features and two descriptors per merchant."""
    return _features(spark, tables_dir, "merchant")


def issuer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-three portfolio features per card issuer."""
    return _features(spark, tables_dir, "issuer")


def acquirer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-one portfolio features and the primary network per acquirer."""
    return _features(spark, tables_dir, "acquirer")


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview of the transactions table."""
    return feat.dataset_summary(transactions(spark, tables_dir))


def approx_unique_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct customers per merchant and vice versa."""
    return feat.approx_unique_counts(transactions(spark, tables_dir))


def population_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quantiles of every entity feature at the naming probabilities."""
    return qt.population_quantiles(_all_features(spark, tables_dir))


def approx_population_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quantiles of every entity feature (bounded memory per feature)."""
    return qt.population_quantiles(_all_features(spark, tables_dir), approximate=True)


# --- Row-level projections ---------------------------------------------------

def decline_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = transactions(spark, tables_dir)
    return tx.select("network_transaction_id", "response_code",
                     fc.decline_reason("response_code").alias("reason"))


def network_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.network_fees(transactions(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = transactions(spark, tables_dir)
    ts = "transaction_timestamp"
    return tx.select("network_transaction_id", fc.hour_of(ts).alias("hour"),
                     fc.day_of_week(ts).alias("day_of_week"), fc.is_weekend(ts).alias("is_weekend"))


def limit_decline_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.limit_decline_probability(transactions(spark, tables_dir))


def category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category (default 'Retail') and country (default 'USA') per transaction, with
    the number of distinct merchants seen in that category."""
    tx = stored(transactions(spark, tables_dir).select(
        "network_transaction_id", "merchant_category_code", "merchant_id", "merchant_country"), "category-input")
    mcc = read_table(spark, tables_dir, "mcc_categories").select(
        F.col("mcc").alias("_mcc"), F.col("category").alias("_cat"))
    # The MCC table is bounded by the 4-digit code space: broadcast.
    with_cat = (tx.join(F.broadcast(mcc), F.col("merchant_category_code") == F.col("_mcc"), "left")
                .withColumn("category", F.coalesce(F.col("_cat"), F.lit("Retail"))))
    index = (with_cat.groupBy("category")
             .agg(F.count_distinct("merchant_id").alias("merchants_in_category")))
    return (with_cat.join(index, "category", "left")
            .select("network_transaction_id", "category",
                    F.coalesce(F.col("merchant_country"), F.lit("USA")).alias("country"),
                    "merchants_in_category"))


def transaction_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.transaction_descriptions(transactions(spark, tables_dir),
                                       read_table(spark, tables_dir, "mcc_categories"))


def row_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.row_text(transactions(spark, tables_dir))


# --- Risk scoring ----------------------------------------------------------------

def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _feature_input(spark, tables_dir)
    return sc.enrich_transactions(txns, segmentation.feature_tables(txns, ["customer", "merchant", "issuer"]))


def impute_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _enriched(spark, tables_dir)
    return e.select("network_transaction_id", sc.imputed_amount().alias("amount"),
                    sc.online_propensity().alias("online_propensity"),
                    sc.imputed_country().alias("country"))


def blended_fraud_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _enriched(spark, tables_dir)
    return e.select("network_transaction_id", sc.blended_fraud_score().alias("score"))


def decline_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _enriched(spark, tables_dir)
    return e.select("network_transaction_id", sc.decline_probability().alias("p"))


def score_transactions_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every transaction and exports the scored rows as JSON lines."""
    scored = sc.score_transactions(_enriched(spark, tables_dir))
    out = scratch_dir(spark, "risk-scores")
    files.write_json_lines(scored, out)
    schema = ("network_transaction_id string, amount double, fraud_score_blend double, "
              "decline_probability double, network_fee double, missing_entity boolean")
    return spark.read.schema(schema).json(out)


def learn_decline_risk(spark: SparkSession, tables_dir: str, cutoff: str = "2026-08-15 00:00:00") -> DataFrame:
    """Decline risk of the transactions from ``cutoff`` on, learned from the earlier ones, beside that of the fixed rules."""
    columns = list(dict.fromkeys([*feat.INPUT_COLUMNS, *decline_model.INPUT_COLUMNS]))
    txns = stored(transactions(spark, tables_dir).select(*columns), "decline-input")
    is_earlier = F.col("transaction_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    earlier, later = txns.where(is_earlier), txns.where(~is_earlier)
    model = decline_model.fit_decline_model(earlier)
    if model is not None:
        path = scratch_dir(spark, "decline-model")
        model.write().save(path)
        model = PipelineModel.load(path)
    features = segmentation.feature_tables(earlier, ("customer", "merchant", "issuer"))
    scored = sc.enrich_transactions(decline_model.predict_declines(later, model), features)
    return scored.select("network_transaction_id", "learned_probability", sc.decline_probability().alias("rule_probability"))


def score_transactions_risk_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk scores of every transaction with the fitted segments of its four entities."""
    txns = _feature_input(spark, tables_dir)
    features = segmentation.feature_tables(txns)
    clusters = segmentation.kmeans_segments(features)
    clusters = {et: stored(c, f"{et}-clusters") for et, c in clusters.items()}
    enriched = sc.enrich_transactions(txns, features, clusters)
    return sc.score_transactions(enriched, [f"{et}_cluster" for et in feat.ENTITIES])


# --- Exchange formats and stores -------------------------------------------------

def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw model answers written as CSV with a header and read back."""
    out = scratch_dir(spark, "responses-csv")
    files.write_csv(read_table(spark, tables_dir, "merchant_responses"), out)
    return files.read_csv(spark, out, schemas.MERCHANT_RESPONSES)


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions as JSON lines: written once as gzip files, returned from them as (id, json)."""
    out = scratch_dir(spark, "transactions-json")
    files.write_json_lines(transactions(spark, tables_dir), out, compression="gzip")
    return files.written_json_lines(spark, out, "network_transaction_id")


def active_customers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers of merchants, issuers and acquirers over 1, 7 and 30 days, from stored daily summaries.

    The feed's last day of arrival comes as an update: it renews only the days that its messages belong to."""
    columns = [*[f"{t}_id" for t in activity.ENTITY_TYPES], "customer_id", "transaction_timestamp", "received_at"]
    txns = stored(transactions(spark, tables_dir).select(*columns), "activity-transactions")
    path = scratch_dir(spark, "daily-activity")
    last = txns.agg(F.max(F.to_date("received_at"))).first()[0]
    arrived = F.to_date("received_at") < F.lit(last)
    activity.write_summaries(txns.where(arrived), path)
    activity.write_summaries(txns, path, txns.where(~arrived).select(F.to_date("transaction_timestamp").alias("day")).distinct())
    return activity.active_customers(spark, path)


def transaction_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and merchant history of every transaction, as known when it happened."""
    return history.history_features(stored(transactions(spark, tables_dir).select(*history.INPUT_COLUMNS), "history-input"))


def keyed_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests stored per merchant slug; one slug is then rewritten alone."""
    req = read_table(spark, tables_dir, "merchant_requests")
    rows = req.select(fc.merchant_slug("merchant_name").alias("slug"), *req.columns)
    out = scratch_dir(spark, "requests-by-slug")
    files.write_keyed(rows, out)
    first = rows.select("slug").orderBy("slug").first()
    if first is not None:
        one = rows.filter(F.col("slug") == first["slug"])
        files.write_keyed(one, out, only_keys=True)
    back = files.read_keyed(spark, out, schema=rows.schema)
    return back.select("slug", "request_id", "merchant_name", "n_synthetic",
                       "oversample_factor", "requested_at")


def vector_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = read_table(spark, tables_dir, "merchant_catalog")
    text = files.vector_to_text("embedding")
    return cat.select("catalog_id", text.alias("text")) \
        .withColumn("back", files.text_to_vector("text"))


def attribute_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six display attributes per catalog row as (attribute, value) rows."""
    cat = read_table(spark, tables_dir, "merchant_catalog")
    attrs = ["merchant_name", "persona", "country", "city", "sector", "founded_year"]
    filled = sum(F.when(F.col(a).isNotNull(), 1).otherwise(0) for a in attrs)
    return (cat.select("catalog_id", *attrs, filled.cast("int").alias("filled"))
            .unpivot(["catalog_id", "filled"], attrs, "attribute", "value")
            .select("catalog_id", "attribute", "value", "filled"))


def ingest_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, deduplicated, date-partitioned transactions with a quarantine table."""
    out = scratch_dir(spark, "ingest")
    return ingest.ingest_feed(spark, f"{tables_dir.rstrip('/')}/card_txns.parquet",
                              f"{out}/transactions", f"{out}/quarantine")


# --- Merchant names, answers and attributes ---------------------------------------

def merchant_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.merchant_slugs(read_table(spark, tables_dir, "merchant_requests"))


def merchant_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.merchant_lookup(read_table(spark, tables_dir, "merchant_requests"),
                              read_table(spark, tables_dir, "merchant_catalog"))


def resolve_merchant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a merchant name in transactions and requests, with its catalog merchant and how often it occurs."""
    spelled = (transactions(spark, tables_dir).select("merchant_name", F.lit(1).alias("t"), F.lit(0).alias("r"))
               .unionByName(read_table(spark, tables_dir, "merchant_requests").select("merchant_name", F.lit(0).alias("t"), F.lit(1).alias("r")))
               .where("merchant_name is not null").groupBy("merchant_name")
               .agg(F.sum("t").alias("transactions"), F.sum("r").alias("requests")))
    resolved = names.resolve_names(stored(spelled, "merchant-spellings"), read_table(spark, tables_dir, "merchant_catalog"))
    return resolved.select("merchant_name", "catalog_id", "catalog_name", "similarity", "transactions", "requests")


def pending_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.pending_merchants(read_table(spark, tables_dir, "merchant_requests"),
                                read_table(spark, tables_dir, "merchant_catalog"),
                                read_table(spark, tables_dir, "merchant_responses"))


def extract_json_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.extract_json_block(read_table(spark, tables_dir, "merchant_responses"))


def repair_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    resp = read_table(spark, tables_dir, "merchant_responses")
    return ex.repair_json_records(ex.extract_json_block(resp))


def merchant_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    resp = read_table(spark, tables_dir, "merchant_responses")
    return ex.merchant_attributes(ex.repair_json_records(ex.extract_json_block(resp)), resp)


def merchant_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.merchant_descriptions(merchant_attributes(spark, tables_dir))


def upsert_merchant_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute rows merged into a slug-keyed table (latest answer wins); the
    batch is merged twice to show the merge is idempotent."""
    resp = read_table(spark, tables_dir, "merchant_responses").dropDuplicates(["response_id"])
    batch = merchant_attributes(spark, tables_dir).join(
        resp.select("response_id", "responded_at"), "response_id")
    root = scratch_dir(spark, "merchant-attributes")
    files.upsert_attributes(spark, batch, root)
    return files.upsert_attributes(spark, batch, root)


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed embeddings of merchant descriptions and of transaction row texts."""
    desc = merchant_descriptions(spark, tables_dir).select(
        F.lit("merchant_description").alias("source"),
        F.col("response_id").cast("string").alias("id"), "text")
    rows = row_text(spark, tables_dir).select(
        F.lit("transaction_row").alias("source"),
        F.col("network_transaction_id").alias("id"), "text")
    return emb.embed_text(desc.unionByName(rows))


def batch_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.batch_enrichment(spark, tables_dir)


def enrich_merchant_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.enrich_merchant_catalog(spark, tables_dir)


# --- Similarity --------------------------------------------------------------------

def cosine_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.cosine_topk(read_table(spark, tables_dir, "merchant_catalog"))


def persona_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.persona_topk(read_table(spark, tables_dir, "merchant_catalog"))


def approx_nearest_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.approx_nearest(read_table(spark, tables_dir, "merchant_catalog"))


def nearest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest row with a persona for every catalog row without one."""
    cat = read_table(spark, tables_dir, "merchant_catalog").filter(
        F.col("embedding").isNotNull())
    donors = cat.filter(F.col("persona").isNotNull())
    probes = cat.filter(F.col("persona").isNull())
    nn = sim.nearest_row(probes, donors, "catalog_id", "embedding")
    return (nn.join(donors.select(F.col("catalog_id").alias("donor_id"), "persona"), "donor_id")
            .select(F.col("probe_id").alias("probe_catalog_id"),
                    F.col("donor_id").alias("donor_catalog_id"), "similarity", "persona"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = read_table(spark, tables_dir, "merchant_catalog").filter(
        F.col("embedding").isNotNull())
    return lookalike.embedding_clusters(cat, "catalog_id", "embedding", k=3)


def lookalike_matches_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookalike.matches_job(spark, tables_dir)


def lookalike_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = lookalike.request_matches(read_table(spark, tables_dir, "merchant_requests"),
                                        read_table(spark, tables_dir, "merchant_catalog"))
    return lookalike.lookalike_transactions(transactions(spark, tables_dir), matches)


def lookalikes_for_new_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog look-alikes of the merchants that only stored model answers describe."""
    return lookalike.new_merchant_matches(read_table(spark, tables_dir, "merchant_responses"),
                                          read_table(spark, tables_dir, "merchant_catalog"))


def lookalike_augmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookalike.lookalike_augmentation(spark, tables_dir)


# --- Augmentation -------------------------------------------------------------------

def interpolate_vectors(spark: SparkSession, tables_dir: str, n: int = 1000,
                        seed: int = 42) -> DataFrame:
    donors = read_table(spark, tables_dir, "merchant_catalog").filter(
        F.col("embedding").isNotNull())
    return aug.interpolate_vectors(donors, "catalog_id", "embedding", n, seed)


def cluster_oversample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    members = read_table(spark, tables_dir, "merchant_catalog").filter(
        F.col("embedding").isNotNull() & F.col("persona").isNotNull())
    return aug.cluster_oversample(members, "persona", "catalog_id", "embedding", seed)


JITTER_DOUBLES = ["transaction_amount", "account_balance", "available_credit"]
JITTER_LONGS = ["velocity_24h", "account_age_days"]


def jitter_numeric(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    tx = transactions(spark, tables_dir)
    j = aug.jitter_numeric(tx, "network_transaction_id", JITTER_DOUBLES, JITTER_LONGS, seed)
    return j.select("network_transaction_id", *JITTER_DOUBLES, *JITTER_LONGS)


def augment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions enlarged by 10% synthetic rows snapped to real rows."""
    return lookalike.augment_table(transactions(spark, tables_dir), oversample_factor=0.1)


def augment_table_sized(spark: SparkSession, tables_dir: str, n_synthetic: int = 1000,
                        seed: int = 42) -> DataFrame:
    """Transactions and exactly ``n_synthetic`` jittered copies, which keep the id of
    the transaction that they were made from."""
    return lookalike.augment_table(transactions(spark, tables_dir), n_synthetic, seed=seed, new_ids=False)


def cluster_augment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookalike.cluster_augment_table(transactions(spark, tables_dir))


# --- Segmentation ---------------------------------------------------------------------

def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer_id, feature, scaled) with null -> 0 and population z-scores."""
    from cardlens.operators.profiles import standardize_long

    long, _ = standardize_long(_features(spark, tables_dir, "customer"), "customer")
    return long.withColumnRenamed("entity_id", "customer_id")


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _all_features(spark, tables_dir)
    clusters = segmentation.kmeans_segments(tables)
    parts = [c.select(F.lit(et).alias("entity_type"), "entity_id", "cluster")
             for et, c in clusters.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = stored(_features(spark, tables_dir, "customer"), "customer-features")
    arr, _ = segmentation.scaled_features(features, "customer")
    axes = km.pca_axes(arr, "features", 2)
    p1, p2 = km.project(F.col("features"), axes)
    return arr.select(F.col("entity_id").alias("customer_id"), p1.alias("pca_1"),
                      p2.alias("pca_2"))


def _segment_tables(txns: DataFrame, types=tuple(feat.ENTITIES)) -> dict[str, DataFrame]:
    """Fit, name and publish the segments of these entity types; the tables read back."""
    spark = txns.sparkSession
    root = scratch_dir(spark, "segment-tables")
    segmentation.publish_segments(segmentation.feature_tables(txns, types), root)
    return segmentation.read_segment_tables(spark, root)


def segment_and_label_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole segmentation run: every transaction with the fitted segments and segment
    names of its four entities, written as a table."""
    txns = stored(transactions(spark, tables_dir), "transactions")
    return stored(segmentation.label_with_segments(txns, _segment_tables(txns)), "labelled-transactions")


def publish_segment_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles, names and tags of all fitted segments, published with the clustered entities."""
    tables = _segment_tables(_feature_input(spark, tables_dir))
    return reduce(DataFrame.unionByName, [tables[f"{et}_cluster_profiles"] for et in feat.ENTITIES])


def refresh_catalog_personas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog merchant with the persona that its transactions have now, written as a new catalog."""
    txns = _feature_input(spark, tables_dir)
    tables = _segment_tables(txns, ("merchant",))
    names_of = tables["merchant_cluster_profiles"].select(F.col("cluster_id").alias("cluster"), F.col("name").alias("persona"))
    segments = (segmentation.clusters_of(tables, "merchant").join(F.broadcast(names_of), "cluster")  # one row per cluster
                .select(F.col("entity_id").alias("merchant_id"), "persona"))
    catalog = stored(personas.refresh_personas(txns, segments, read_table(spark, tables_dir, "merchant_catalog")), "refreshed-catalog")
    return catalog.select("catalog_id", "merchant_name", "persona", "source", "donor_catalog_id", "persona_counts")


def segment_tables_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the published segment tables as they are reloaded: (table, row as JSON)."""
    tables = _segment_tables(_feature_input(spark, tables_dir))
    return reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("table"), F.to_json(F.struct("*")).alias("row"))
                                          for name, t in tables.items()])


def customer_segment_names_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with size, share, name and tags of its fitted segment."""
    tables = _segment_tables(_feature_input(spark, tables_dir), ["customer"])
    profiles = tables["customer_cluster_profiles"].select(
        F.col("cluster_id").alias("cluster"), "size", "percentage", "name", "tags")
    return (tables["customer_clustered"].select("customer_id", "cluster")
            .join(F.broadcast(profiles), "cluster")  # one row per cluster
            .select("customer_id", "cluster", "size", "percentage", "name", "tags"))


def customer_segment_migration(spark: SparkSession, tables_dir: str, cut: str = "2026-08-15 00:00:00",
                               window_days: int = 45) -> DataFrame:
    """How customers move between segments: fitted before ``cut``, then applied after it."""
    txns = _feature_input(spark, tables_dir)
    first = F.coalesce(F.col("transaction_timestamp") < F.lit(cut).cast("timestamp_ntz"), F.lit(False))
    before, after = (stored(feat.customer_features(txns.where(period), window_days), "period-features")
                     for period in (first, ~first))
    return segmentation.customer_migration(before, after, scratch_dir(spark, "segment-tables"))


# --- Synthesis ---------------------------------------------------------------------------

def assign_profiles(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return syn.assign_profiles(read_table(spark, tables_dir, "cardholders"),
                               read_table(spark, tables_dir, "spending_profiles"), seed)


def expand_profiles(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    holders = read_table(spark, tables_dir, "cardholders")
    profiles = read_table(spark, tables_dir, "spending_profiles")
    assigned = syn.assign_profiles(holders, profiles, seed)
    return syn.expand_profiles(holders, assigned, profiles,
                               read_table(spark, tables_dir, "mcc_categories"), seed)


def synthesize_transactions_from_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable synthetic feed (40 columns) from cardholders and profiles."""
    return expand_profiles(spark, tables_dir)


def expand_categories(spark: SparkSession, tables_dir: str, n: int = 5000, cards: int = 500,
                      seed: int = 42) -> DataFrame:
    return syn.expand_categories(spark, read_table(spark, tables_dir, "mcc_categories"),
                                 n, cards, seed)


def category_parameters(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return syn.category_parameters(read_table(spark, tables_dir, "mcc_categories"), seed)
