"""Mix sources to target weights under a token budget.

Sources form a tree (domain, language, source). The budget runs down the tree by
weight. A node can't take more than its texts supply; what it lacks goes to its
siblings first, and leaves the parent only when the whole subtree is used up.
Each leaf then takes whole epochs of its texts and, of the next epoch in its own
seeded order, the longest beginning that fits its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardlens.llm.common import stored

#: The seeded order of a leaf's texts is by a hash of 63 bits. Its highest 12 bits are the bucket:
#: running sums are taken over buckets first, then within one.
HASH_BITS, BUCKET_SHIFT = (1 << 63) - 1, 51


def word_count(text: str = "text") -> Column:
    """Number of words, the default measure of a text's tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """Weight of a row's value at a level; names without a weight count as 1."""
    if not weights.get(level):
        return F.lit(1.0)
    given = F.create_map(*[F.lit(x) for pair in weights[level].items() for x in pair])
    return F.coalesce(given[F.col(level)], F.lit(1.0)).cast("double")


def whole_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]]) -> float:
    """The least budget of which every leaf gets ``once``, the tokens of all its texts.

    ``leaves`` has the levels, ``once`` and ``supply``. From the leaves up, the
    sibling that needs most for its weight sets the level for all, and the others
    get as much by their weights as they can supply.
    """
    nodes = leaves.select(*levels, F.col("once").cast("double").alias("need"), F.col("supply").cast("double").alias("cap"))
    for depth in reversed(range(len(levels))):
        siblings = Window.partitionBy(*levels[:depth]) if depth else Window.partitionBy(F.lit(0))
        nodes = (nodes.withColumn("weight", _weight(levels[depth], weights))
                 .withColumn("water", F.max(F.col("need") / F.col("weight")).over(siblings))
                 .groupBy(*levels[:depth])
                 .agg(F.sum(F.greatest("need", F.least("cap", F.col("water") * F.col("weight")))).alias("need"), F.sum("cap").alias("cap")))
    return nodes.first()["need"] or 0.0


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """``leaves`` (the levels and ``supply``) with ``share``, the tokens that each leaf gets.

    Siblings get budget in proportion to their weights until a supply is used up:
    each gets min(supply, level * weight), where ``level`` is the same for all.
    """
    out = leaves.withColumn("share", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parents = levels[:depth]
        nodes = (out.groupBy(*parents, level).agg(F.sum("supply").cast("double").alias("cap"), F.max("share").alias("total"))
                 .withColumn("weight", _weight(level, weights)))
        siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
        ordered = siblings.orderBy(F.col("cap") / F.col("weight"), level)
        before = F.coalesce(F.sum("cap").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        nodes = (nodes.withColumn("water", (F.col("total") - before) / rest)
                 .withColumn("water", F.max("water").over(siblings))
                 .select(*parents, level, F.greatest(F.lit(0.0), F.least("cap", F.col("water") * F.col("weight"))).alias("__share")))
        out = out.join(nodes, [*parents, level]).drop("share").withColumnRenamed("__share", "share")
    return out


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                budget_share: float | None, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The columns of ``documents``, with ``tokens`` and ``copies``: how often each text is used.

    ``levels`` names the tree's levels from the root and says how a row's value is
    found; a null is a value of its own, "unknown". ``weights`` holds the positive
    weight of each value by level. The mixture has ``budget_share`` times the tokens
    there are, or fewer if ``max_epochs`` times all texts don't suffice. Without a
    ``budget_share`` it is as small as the weights allow with every text in it. Texts
    that get no place are left out. Rows of one doc_id are chosen alike. Old columns
    named tokens or copies are replaced.
    """
    names = list(levels)
    order = F.xxhash64(F.col("doc_id"), F.lit(seed)).bitwiseAND(HASH_BITS)
    place = [F.coalesce(column.cast("string"), F.lit("unknown")).alias(name) for name, column in levels.items()]
    rows = stored(documents.select(*place, order.alias("at"), word_count().alias("tokens")), "leaf-tokens")
    bucket = F.shiftright("at", BUCKET_SHIFT).alias("bucket")
    buckets = stored(rows.groupBy(*names, bucket).agg(F.sum("tokens").alias("tokens")), "leaf-buckets")
    supply = buckets.groupBy(*names).agg(F.sum("tokens").alias("once")).withColumn("supply", F.col("once") * max_epochs)
    budget = whole_budget(supply, names, weights) if budget_share is None else budget_share * (supply.agg(F.sum("once")).first()[0] or 0)
    leaves = (share_budget(supply, names, weights, budget)
              .withColumn("epochs", F.when(F.col("once") > 0, F.floor(F.col("share") / F.col("once") + 1e-9)).otherwise(F.lit(max_epochs)))
              .withColumn("left", F.col("share") - F.col("epochs") * F.col("once")))
    leaves = stored(leaves, "leaf-shares")
    running = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    edge = (buckets.withColumn("until", F.sum("tokens").over(running)).join(leaves.select(*names, "left"), names)
            .where("until > left").groupBy(*names)
            .agg(F.min("bucket").alias("edge"), F.min(F.struct("bucket", (F.col("left") - F.col("until") + F.col("tokens")).alias("room")))["room"].alias("room")))
    edge = stored(edge, "leaf-edges")
    within = Window.partitionBy(*names).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    last = (rows.join(edge, names).where(F.shiftright("at", BUCKET_SHIFT) == F.col("edge"))
            .withColumn("until", F.sum("tokens").over(within)).where("until <= room")
            .groupBy(*names).agg(F.max("at").alias("last")))
    first_of_edge = F.shiftleft(F.col("edge"), BUCKET_SHIFT)
    cuts = stored(leaves.join(edge, names, "left").join(last, names, "left")
                  .select(*[F.col(n).alias(f"__{n}") for n in names], F.col("epochs").cast("int").alias("__epochs"),
                          F.coalesce("last", first_of_edge - 1, F.lit(HASH_BITS)).alias("__last"),
                          (F.col("epochs") >= max_epochs).alias("__full")), "leaf-cuts")
    keep = [c for c in documents.columns if c not in ("tokens", "copies")]
    rows = documents.select(*keep, *[p.alias(f"__at_{n}") for p, n in zip(place, names)], order.alias("__order"))
    same = [F.col(f"__at_{n}") == F.col(f"__{n}") for n in names]
    copies = F.col("__epochs") + F.when(~F.col("__full") & (F.col("__order") <= F.col("__last")), 1).otherwise(0)
    return (rows.join(cuts, same).withColumn("copies", copies).where("copies > 0")
            .select(*keep, word_count().alias("tokens"), "copies"))
