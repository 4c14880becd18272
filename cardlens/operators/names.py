"""Resolving respelled merchant names to catalog merchants by edit distance.

Names are compared in a clean form without case, accents, punctuation, spaces and
store numbers. Most forms equal one of the catalog and are found by an equi-join.
The others are found through shared pieces: a catalog form that allows ``k`` edits
is cut into ``k + 1`` pieces, and edits can't touch them all, so any form near
enough holds at least one piece unchanged, at most ``k`` places from where it was.
Only names that share such a piece are compared; none within the threshold is lost.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.9


def clean_form(name: Column) -> Column:
    """Letters and digits of a name in lower case, without accents and a ``#123`` at its end."""
    @F.pandas_udf("string")
    def decomposed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")

    unnumbered = F.regexp_replace(F.lower(name), r"(?U)#\d+\s*\z", "")
    return F.regexp_replace(decomposed(unnumbered), r"[^\p{L}\p{Nd}]", "")


def _edits(length: Column, similarity: float) -> Column:
    """The most edits between a form of this length and any form similar enough, longer ones included."""
    return F.floor(length * ((1 - similarity) / similarity) + 1e-9).cast("int")


def _pieces(form: Column, similarity: float) -> Column:
    """Pieces of a catalog form, (start, piece), one more than it allows edits."""
    length, n = F.length(form), _edits(F.length(form), similarity) + 1

    def piece(i: Column) -> Column:
        start, end = F.floor(i * length / n).cast("int"), F.floor((i + 1) * length / n).cast("int")
        return F.struct((start + 1).alias("start"), F.substring(form, start + 1, end - start).alias("piece"))

    return F.transform(F.sequence(F.lit(0), n - 1), piece)


def _windows(form: Column, similarity: float) -> Column:
    """All substrings of a form, (at, piece), as long as pieces of forms that may be similar to it."""
    length = F.length(form)
    partners = F.sequence(F.ceil(length * similarity - 1e-9).cast("int"), F.floor(length / similarity + 1e-9).cast("int"))
    shortest = F.transform(partners, lambda n: F.floor(n / (_edits(n, similarity) + 1)).cast("int"))
    sizes = F.filter(F.array_distinct(F.concat(shortest, F.transform(shortest, lambda n: n + 1))), lambda n: n <= length)
    return F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), length - size + 1), lambda at: F.struct(at.alias("at"), F.substring(form, at, size).alias("piece")))))


def similar_forms(forms: DataFrame, known: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(form, known_form, similarity) for all pairs at least this similar; a pair may come more than once.

    Both tables hold distinct non-empty forms in a column ``form``. Similarity is one
    minus the edit distance over the length of the longer form; it must be above 0.5.
    """
    probes = forms.select("form", F.explode(_windows(F.col("form"), similarity)).alias("w")).select("form", "w.*")
    index = (known.select(F.col("form").alias("known_form"), F.explode(_pieces(F.col("form"), similarity)).alias("p"))
             .select("known_form", "p.*"))
    longer = F.greatest(F.length("form"), F.length("known_form"))
    shorter = F.least(F.length("form"), F.length("known_form"))
    near = (F.abs(F.col("at") - F.col("start")) <= _edits(F.length("known_form"), similarity)) & (shorter >= longer * similarity - 1e-9)
    return (probes.join(index, "piece").where(near)
            .select("form", "known_form", (1 - F.levenshtein("form", "known_form") / longer).alias("similarity"))
            .where(F.col("similarity") >= similarity))


def resolve_names(names: DataFrame, catalog: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``names`` with the catalog row whose name is most similar to ``merchant_name``.

    Adds ``catalog_id``, ``catalog_name`` and ``similarity``, null where no name is
    similar enough or nothing is left of a name in its clean form. The smallest
    ``catalog_id`` wins ties, so all names with one clean form get the same row.
    """
    named = names.withColumn("form", clean_form(F.col("merchant_name")))
    known = (catalog.select(clean_form(F.col("merchant_name")).alias("form"), "catalog_id", F.col("merchant_name").alias("catalog_name"))
             .where("form <> ''").groupBy("form").agg(F.min(F.struct("catalog_id", "catalog_name")).alias("row")))
    forms = named.select("form").where("form <> ''").distinct()
    equal = forms.join(known, "form").select("form", "row", F.lit(1.0).alias("similarity"))
    respelled = (similar_forms(forms.join(known, "form", "left_anti"), known, similarity)
                 .join(known.withColumnRenamed("form", "known_form"), "known_form")
                 .groupBy("form").agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "row")).alias("best"))
                 .select("form", "best.row", (-F.col("best.unlike")).alias("similarity")))
    return named.join(equal.unionByName(respelled), "form", "left").select(*names.columns, "row.*", "similarity")
