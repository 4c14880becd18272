"""Personas of catalog merchants, renewed from the segments of their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import sized_join
from cardlens.operators.names import clean_form, resolve_names
from cardlens.operators.similarity import topk_pairs, usable
from cardlens.session import stored


def refresh_personas(txns: DataFrame, segments: DataFrame, catalog: DataFrame) -> DataFrame:
    """``catalog`` with a new ``persona``, and with ``source``, ``donor_catalog_id`` and ``persona_counts``.

    ``txns`` has merchant_id and merchant_name, ``segments`` one persona for each
    merchant_id. Transactions belong to the catalog rows whose name, in its clean form,
    theirs resolves to. The most frequent persona wins (source ``feed``), the first by
    name on ties. A row without transactions takes that of the row most similar by
    embedding that has some (``similar``), or none (``none``).
    """
    named = txns.where("merchant_id is not null and merchant_name is not null").select("merchant_id", "merchant_name")
    # Counted by name first: names are few beside transactions.
    counts = stored(sized_join(named, segments, "merchant_id", "inner").groupBy("merchant_name", "persona").agg(F.count(F.lit(1)).alias("n")),
                    "persona-counts")
    rows = catalog.drop("persona").withColumn("form", clean_form(F.col("merchant_name")))
    found = resolve_names(counts.select("merchant_name").distinct(), catalog).select("merchant_name", "catalog_id").dropna()
    by_form = (counts.join(found, "merchant_name").join(rows.select("catalog_id", "form"), "catalog_id")
               .groupBy("form", "persona").agg(F.sum("n").alias("n"))
               .groupBy("form").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("persona", "n")))).alias("persona_counts"),  # one a persona
                                    F.min(F.struct((-F.col("n")).alias("n"), "persona"))["persona"].alias("own")))
    rows = stored(rows.join(by_form, "form", "left").drop("form"), "catalog-counts")

    vectors = usable(rows)
    asking = vectors.where("own is null").select(F.col("catalog_id").alias("qid"), F.col("_unit").alias("qvec"))
    donors = vectors.where("own is not null").select(F.col("catalog_id").alias("cid"), F.col("_unit").alias("cvec"), F.lit(None).cast("string").alias("grp"))
    nearest = topk_pairs(asking, donors, 1).select(F.col("qid").alias("catalog_id"), F.col("cid").alias("donor_catalog_id"))
    lent = nearest.join(rows.select(F.col("catalog_id").alias("donor_catalog_id"), F.col("own").alias("lent")), "donor_catalog_id")
    source = F.when(F.col("own").isNotNull(), "feed").when(F.col("lent").isNotNull(), "similar").otherwise("none")
    return (rows.join(lent, "catalog_id", "left").withColumn("persona", F.coalesce("own", "lent"))
            .select(*catalog.columns, source.alias("source"), "donor_catalog_id", "persona_counts"))
