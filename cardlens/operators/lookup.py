"""Merchant name lookup and enrichment bookkeeping.

``merchant_lookup`` finds catalog rows for requested names by exact,
case-insensitive and substring match. The substring mode is an index join,
not a comparison of every pair: each catalog name is indexed by all of its
substrings of length 1 to 3 (a few rows per character), each request joins the
index on its first up-to-3 characters, and only those candidates are checked
with ``contains``. A name that contains the request necessarily contains its
first three characters, so no match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import merchant_slug

GRAM = 3


def _grams(name: Column, max_len: int = GRAM) -> Column:
    """All substrings of ``name`` of length 1..max_len (and '' for every name)."""
    n = F.length(name)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    per_start = F.transform(starts, lambda i: F.array(*[F.substring(name, i, q)
                                                       for q in range(1, max_len + 1)]))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(per_start)))


def merchant_lookup(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, mode, catalog_id) for every request/catalog pair that matches
    under 'exact', 'ignore_case' or 'contains' (lower-cased containment)."""
    req = requests.select("request_id", F.col("merchant_name").alias("_r"),
                          F.lower("merchant_name").alias("_rl"))
    cat = catalog.select("catalog_id", F.col("merchant_name").alias("_c"),
                         F.lower("merchant_name").alias("_cl"))
    exact = (req.join(cat, F.col("_r") == F.col("_c"))
             .select("request_id", F.lit("exact").alias("mode"), "catalog_id"))
    ignore_case = (req.join(cat, F.col("_rl") == F.col("_cl"))
                   .select("request_id", F.lit("ignore_case").alias("mode"), "catalog_id"))
    index = cat.select("catalog_id", "_cl", F.explode(_grams(F.col("_cl"))).alias("_g"))
    probe = req.select("request_id", "_rl",
                       F.substring(F.col("_rl"), 1, GRAM).alias("_g"))
    contains = (probe.join(index, "_g")
                .filter(F.col("_cl").contains(F.col("_rl")))
                .select("request_id", F.lit("contains").alias("mode"), "catalog_id")
                .distinct())
    return exact.unionByName(ignore_case).unionByName(contains)


def pending_merchants(requests: DataFrame, catalog: DataFrame,
                      responses: DataFrame) -> DataFrame:
    """Requested slugs with neither a catalog entry nor a stored model answer."""
    req = requests.select(merchant_slug("merchant_name").alias("slug"), "requested_at")
    known = (catalog.select(merchant_slug("merchant_name").alias("slug"))
             .unionByName(responses.select(merchant_slug("merchant_name").alias("slug")))
             .distinct())
    return (req.join(known, "slug", "left_anti")
            .groupBy("slug").agg(F.count(F.lit(1)).alias("requests"),
                                 F.min("requested_at").alias("first_requested_at")))


def merchant_slugs(requests: DataFrame) -> DataFrame:
    return (requests.select("merchant_name").distinct()
            .select("merchant_name", merchant_slug("merchant_name").alias("slug")))
