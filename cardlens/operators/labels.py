"""Segment labels on transactions, persona maps and segment reports.

``label_transactions`` joins every entity's (cluster id, segment name) onto the
transactions with left joins, so no transaction is lost or doubled: names are
first joined onto the entity -> cluster table by cluster id (unique per
cluster), which keeps the label table one row per entity even when two
clusters share a name. Label tables are broadcast when their measured size is
under a bound (typically issuers, acquirers and merchants), so the fact table
is shuffled at most for the large ones, where adaptive execution splits the
partition of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import sized_join

ENTITY_KEYS = {"customer": "customer_id", "merchant": "merchant_id",
               "issuer": "issuer_id", "acquirer": "acquirer_id"}

LABEL_COLUMNS = [
    "customer_cluster", "customer_cluster_name", "merchant_cluster", "merchant_cluster_name",
    "issuer_cluster", "issuer_cluster_name", "acquirer_cluster", "acquirer_cluster_name",
]


def entity_labels(clusters: DataFrame, names: DataFrame, entity_type: str) -> DataFrame:
    """(entity key, <type>_cluster, <type>_cluster_name), one row per entity."""
    key = ENTITY_KEYS[entity_type]
    nm = names.select(F.col("cluster_id").cast("int").alias("_cid"),
                      F.col("name").alias(f"{entity_type}_cluster_name"))
    return (clusters.select(F.col("entity_id").alias(key),
                            F.col("cluster").cast("int").alias(f"{entity_type}_cluster"))
            .join(F.broadcast(nm), F.col(f"{entity_type}_cluster") == F.col("_cid"), "left")
            .drop("_cid"))


def label_transactions(txns: DataFrame, labels: dict[str, DataFrame]) -> DataFrame:
    """All transaction columns, then cluster and name for the four entity types.

    ``labels`` maps entity type -> output of ``entity_labels``.
    """
    out = txns
    # Small label tables first: they are broadcast and cost no shuffle.
    for et in ("acquirer", "issuer", "merchant", "customer"):
        out = sized_join(out, labels[et], ENTITY_KEYS[et], "left")
    return out.select(*txns.columns, *LABEL_COLUMNS)


def merchant_persona_counts(labelled: DataFrame) -> DataFrame:
    """Transactions per (merchant name as stored, persona = merchant segment name)."""
    return (labelled.filter(F.col("merchant_name").isNotNull()
                            & F.col("merchant_cluster_name").isNotNull())
            .groupBy("merchant_name", F.col("merchant_cluster_name").alias("persona"))
            .agg(F.count(F.lit(1)).alias("n")))


def persona_count_percentile(counts: DataFrame, prob: float = 0.1) -> DataFrame:
    """Per merchant name, the interpolated ``prob`` percentile of its per-persona
    counts, truncated toward zero. A name has at most one count per persona, so
    each group is bounded by the number of segments."""
    return (counts.groupBy("merchant_name")
            .agg(F.percentile(F.col("n").cast("double"), F.lit(prob)).alias("_p"))
            .select("merchant_name", F.col("_p").cast("long").alias("p10")))


def persona_at_percentile(counts: DataFrame, percentiles: DataFrame) -> DataFrame:
    """(merchant_name, persona, n) pairs whose count equals the name's p10."""
    return (counts.join(percentiles, "merchant_name")
            .filter(F.col("n") == F.col("p10"))
            .select("merchant_name", "persona", "n"))


def persona_map(counts: DataFrame, strategy: str = "dominant", seed: int = 42) -> DataFrame:
    """One persona per merchant name.

    ``dominant``: the persona with the most transactions, ties to the persona
    that sorts first. ``random``: a seeded hash pick, the same under any
    partitioning. ``percentile``: a persona whose count equals the name's
    truncated 10th-percentile count (first by code point); names without such a
    persona keep their dominant one, so every name is mapped.
    """
    if strategy == "percentile":
        at = (persona_at_percentile(counts, persona_count_percentile(counts))
              .groupBy("merchant_name").agg(F.min("persona").alias("persona")))
        rest = persona_map(counts).join(at.select("merchant_name"), "merchant_name", "left_anti")
        return at.unionByName(rest)
    if strategy == "random":
        order = [F.xxhash64(F.lit(seed), "merchant_name", "persona"), F.col("persona")]
    else:
        order = [F.col("n").desc(), F.col("persona").asc()]
    w = Window.partitionBy("merchant_name").orderBy(*order)
    return (counts.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1")
            .select("merchant_name", "persona"))


def persona_distribution(pmap: DataFrame) -> DataFrame:
    return pmap.groupBy("persona").agg(F.count(F.lit(1)).alias("merchants"))


def label_cardinality(labelled: DataFrame) -> DataFrame:
    """Distinct non-null values in each of the eight label columns."""
    row = labelled.agg(*[F.count_distinct(c).alias(c) for c in LABEL_COLUMNS])
    return row.unpivot([], LABEL_COLUMNS, "label_column", "distinct_values") \
        .select("label_column", F.col("distinct_values").cast("long"))


def top_segment_combinations(labelled: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent (customer, merchant, issuer, acquirer) name
    combinations; ties by the names in code-point order."""
    names = ["customer_cluster_name", "merchant_cluster_name", "issuer_cluster_name",
             "acquirer_cluster_name"]
    cond = None
    for c in names:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    counts = labelled.filter(cond).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), *[F.col(c).asc() for c in names]).limit(n)
    w = Window.orderBy(F.col("n").desc(), *[F.col(c).asc() for c in names])
    return top.withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("rank", *names, "n")


def largest_segments(named: dict[str, DataFrame]) -> DataFrame:
    """Per entity type: population, cluster count, largest cluster's name (lowest
    cluster id on ties). ``named`` maps entity type -> segment-name table."""
    parts = []
    for et, df in named.items():
        parts.append(df.agg(
            F.sum("size").cast("long").alias("entities"),
            F.count(F.lit(1)).cast("long").alias("clusters"),
            F.max_by("name", F.struct(F.col("size"), -F.col("cluster_id"))).alias("largest_name"),
        ).select(F.lit(et).alias("entity_type"), "entities", "clusters", "largest_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_sample(members: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Up to ``n`` members of every (entity_type, cluster_id), chosen by a seeded
    hash of the member id: repeatable under any partitioning, every member equally
    likely. The ``row_number <= n`` filter lets Spark keep only n candidates per
    task before the shuffle, so a huge cluster never travels whole."""
    w = Window.partitionBy("entity_type", "cluster_id").orderBy(
        F.xxhash64(F.lit(seed), "entity_id"), "entity_id")
    return (members.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n)
            .select("entity_type", F.col("cluster_id").cast("int"), "entity_id"))
