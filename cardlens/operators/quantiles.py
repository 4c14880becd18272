"""Population quantiles of entity features.

``exact_quantiles`` computes linearly interpolated quantiles (the definition
``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)])`` with
``h = q * (m - 1)``). For large groups it doesn't sort or gather their values: a
sketch tells between which two values each quantile lies, and only the values
between them, less than a thousandth of the group, are ranked.

``approx_quantiles`` takes the values of the sketch as they are. Its memory is
fixed by the accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.features import ENTITIES, numeric_feature_columns
from cardlens.session import stored

# Probabilities the segment naming rules compare cluster means against.
NAMING_PROBABILITIES = [0.25, 0.5, 0.55, 0.6, 0.75, 0.78]


def features_long(features: DataFrame, entity_type: str,
                  columns: list[str] | None = None) -> DataFrame:
    """(entity_type, entity_id, feature, value) rows for the numeric features."""
    key = ENTITIES[entity_type][0]
    cols = columns or numeric_feature_columns(features, entity_type)
    wide = features.select(F.col(key).alias("entity_id"),
                           *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    return (wide.unpivot("entity_id", cols, "feature", "value")
            .select(F.lit(entity_type).alias("entity_type"), "entity_id", "feature", "value"))


# Largest group whose values one aggregation buffer may hold (Spark's exact
# ``percentile`` keeps a value -> count map per group).
IN_MEMORY_GROUP_LIMIT = 1_000_000


def exact_quantiles(long_df: DataFrame, group_cols: list[str], probs: list[float],
                    value_col: str = "value",
                    in_memory_limit: int = IN_MEMORY_GROUP_LIMIT) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group, one row per (group, q).

    Nulls are skipped; a group whose values are all null gets null. Groups are
    first measured: when the largest holds at most ``in_memory_limit`` values,
    Spark's exact ``percentile`` aggregate is used; otherwise ``narrowed_quantiles``.
    """
    largest = (long_df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols)
               .agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]) or 0
    if largest <= in_memory_limit:
        qarr = F.array(*[F.lit(float(q)) for q in probs])
        agg = long_df.groupBy(*group_cols).agg(
            F.percentile(F.col(value_col).cast("double"), qarr).alias("_vals"))
        idx = F.explode(F.sequence(F.lit(1), F.lit(len(probs)))).alias("_i")
        return (agg.select(*group_cols, "_vals", idx)
                .select(*group_cols, F.element_at(qarr, F.col("_i")).alias("q"),
                        F.element_at(F.col("_vals"), F.col("_i")).alias("value")))
    return narrowed_quantiles(long_df, group_cols, probs, value_col)


# One over the rank error of the sketches, as a share of the group.
SKETCH_ACCURACY = 10_000


def narrowed_quantiles(long_df: DataFrame, group_cols: list[str], probs: list[float],
                       value_col: str = "value") -> DataFrame:
    """Exact interpolated quantiles of large groups, ranking only the values near each quantile.

    The values are read twice: once for the sketch, once to count those below each
    band and, by value, those in it. Equal values are counted together before they
    are shuffled. Groups smaller than the sketch's accuracy are ranked whole.
    """
    values = stored(long_df.select(*group_cols, F.col(value_col).cast("double").alias("v")), "quantile-values")
    margin = 3 / SKETCH_ACCURACY  # the sketch's own error, one rank for interpolation, and as much again
    edges = [min(max(q + side, 0.0), 1.0) for q in probs for side in (-margin, margin)]
    groups = values.groupBy(*group_cols).agg(
        F.count("v").alias("m"), F.percentile_approx("v", F.array(*[F.lit(e) for e in edges]), SKETCH_ACCURACY).alias("edges"))

    def edge(i: int) -> F.Column:  # null where the band is open
        return F.when((F.col("m") > SKETCH_ACCURACY) & F.lit(0 < edges[i] < 1), F.col("edges")[i])

    bands = groups.select(*group_cols, "m", F.explode(F.array(*[
        F.struct(F.lit(float(q)).alias("q"), edge(2 * i).alias("low"), edge(2 * i + 1).alias("high")) for i, q in enumerate(probs)])).alias("band"))
    bands = stored(bands.select(*group_cols, "m", "band.*").withColumn("h", F.col("q") * (F.col("m") - 1)), "quantile-bands")

    near = (values.where("v is not null").join(F.broadcast(bands), group_cols).where("high is null or v <= high")
            .withColumn("v", F.when(F.col("low").isNull() | (F.col("v") >= F.col("low")), F.col("v")))  # null: below the band
            .groupBy(*group_cols, "q", "h", "v").agg(F.count(F.lit(1)).alias("n")))
    so_far = Window.partitionBy(*group_cols, "q").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = near.withColumn("end", F.sum("n").over(so_far)).withColumn("start", F.col("end") - F.col("n"))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("v")))

    found = (ranked.groupBy(*group_cols, "q", "h").agg(at(F.floor("h")).alias("lower"), at(F.ceil("h")).alias("upper"))
             .select(*group_cols, "q", (F.col("lower") + (F.col("h") - F.floor("h")) * (F.col("upper") - F.col("lower"))).alias("value")))
    return bands.select(*group_cols, "q").join(found, [*group_cols, "q"], "left")


def approx_quantiles(long_df: DataFrame, group_cols: list[str], probs: list[float],
                     accuracy: int = 10000, value_col: str = "value") -> DataFrame:
    """Approximate quantiles per group (rank error about 1/accuracy of the count)."""
    qarr = F.array(*[F.lit(float(q)) for q in probs])
    agg = long_df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value_col).cast("double"), qarr, accuracy).alias("_vals"))
    idx = F.explode(F.sequence(F.lit(1), F.lit(len(probs)))).alias("_i")
    return (agg.select(*group_cols, "_vals", idx)
            .select(*group_cols, F.element_at(qarr, F.col("_i")).alias("q"),
                    F.element_at(F.col("_vals"), F.col("_i")).alias("value")))


def population_quantiles(feature_tables: dict[str, DataFrame],
                         probs: list[float] = NAMING_PROBABILITIES,
                         approximate: bool = False) -> DataFrame:
    """(entity_type, feature, q, value) over all entities of each type."""
    longs = [features_long(df, et) for et, df in feature_tables.items()]
    allf = longs[0]
    for d in longs[1:]:
        allf = allf.unionByName(d)
    groups = ["entity_type", "feature"]
    if approximate:
        return approx_quantiles(allf, groups, probs)
    return exact_quantiles(allf, groups, probs)
