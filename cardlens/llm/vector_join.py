"""Near-duplicate vectors: an exact metric range join within each label.

Vectors of equal direction and length are joined first and counted. Pivots split
the others of a label into cells. By the triangle inequality a vector can have a
neighbour in another cell only if it lies near the border between the two pivots;
such vectors are copied to that cell, and cells are joined on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.common import prepare, stored
from cardlens.llm.components import Forest, components
from cardlens.llm.vectors import as_binary, from_binary, of_common_length, usable

#: Vectors of a cell that one task holds; larger cells are split, and each part meets the whole cell.
PART_ROWS = 4096
#: Pivots of a label at most.
MAX_PIVOTS = 64


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, matrix = usable(batch.column("embedding"))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), batch.column("label").take(pa.array(rows)), as_binary(matrix)],
                                         ["vec_id", "label", "vector"])


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))


def _cells(pivots, radius: float) -> Callable:
    """Each vector in the cell of its nearest pivot (own) and in those cells where it may have neighbours."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            units = _unit(from_binary(batch.column("vector"))) if len(labels) else np.zeros((0, 1))
            at, cell, own = [], [], []
            for label in np.unique(labels):
                rows, centres = np.flatnonzero(labels == label), pivots.value.get(int(label))
                if centres is None:
                    at.append(rows)
                    cell.append(np.zeros(len(rows), np.int64))
                    own.append(np.ones(len(rows), bool))
                    continue
                near = units[rows] @ centres.T
                nearest = near.argmax(1)
                between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[nearest]
                border = (near[np.arange(len(rows)), nearest][:, None] - near) <= (radius + 1e-9) * between + 1e-9
                border[np.arange(len(rows)), nearest] = True
                r, c = np.nonzero(border)
                at.append(rows[r])
                cell.append(c)
                own.append(c == nearest[r])
            at, cell, own = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (at, cell, own))
            take = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(take), batch.column("label").take(take), batch.column("copies").take(take),
                 as_binary(units[at]), pa.array(cell, pa.int32()), pa.array(own, pa.bool_())],
                ["vec_id", "label", "copies", "unit", "cell", "own"])
    return run


class _Part:
    """Vectors of one part of a cell, the links each has, and which of them are connected."""

    def __init__(self) -> None:
        self.ids, self.units, self.closed = [], [], False

    def close(self) -> None:
        self.ids, self.units, self.closed = np.concatenate(self.ids), np.concatenate(self.units), True
        self.links, self.group = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))

    def meet(self, ids: np.ndarray, units: np.ndarray, copies: np.ndarray, least: float) -> np.ndarray:
        """Count links with the given vectors; returns edges that connect all that are linked."""
        scores = units @ self.units.T
        for a, b in zip(*np.nonzero(np.abs(scores - least) < 1e-12)):  # the same result from either side
            scores[a, b] = (units[a] * self.units[b]).sum()
        linked = (scores >= least) & (ids[:, None] != self.ids)
        self.links += copies @ linked
        row, own = np.nonzero(linked)
        pairs = np.unique(row * len(self.ids) + self.group[own])
        row, group = np.divmod(pairs, len(self.ids))
        begin = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
        first = group[np.maximum.accumulate(np.where(begin, np.arange(len(row)), 0))] if len(row) else group
        forest = Forest()
        for a, b in np.unique(np.stack([first[~begin], group[~begin]], 1), axis=0).tolist():
            forest.join(a, b)
        joined = np.array([(x, forest.find(x)) for x in forest.parent], np.int64).reshape(-1, 2)
        if len(joined):
            to = np.arange(len(self.ids))
            to[joined[:, 0]] = joined[:, 1]
            self.group = to[self.group]
        return np.concatenate([np.stack([ids[row[begin]], self.ids[group[begin]]], 1), self.ids[joined]])


def _join(least: float) -> Callable:
    """Rows come sorted by part, its own vectors first; the rest of the cell then passes by."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a: np.ndarray, b: np.ndarray, count: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), count))], ["a", "b", "is_count"])

        part, key = _Part(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("label", "cell", "part", "passing")], 1)
            ids, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "copies"))
            units = from_binary(batch.column("unit"))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if key != tuple(keys[a, :3]):
                    if part.closed:
                        yield rows(part.ids, part.links, True)
                    part, key = _Part(), tuple(keys[a, :3])
                if not keys[a, 3]:
                    part.ids.append(ids[a:b])
                    part.units.append(units[a:b])
                elif part.ids is not None and len(part.ids):
                    if not part.closed:
                        part.close()
                    edges = part.meet(ids[a:b], units[a:b], copies[a:b], least)
                    yield rows(edges[:, 0], edges[:, 1], False)
        if part.closed:
            yield rows(part.ids, part.links, True)
    return run


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Links of each vector with cosine of at least ``least`` (above 0) to another of its label.

    ``embeddings`` needs vec_id (unique), embedding and an integer label. Returns vec_id,
    n_links, component_id (the smallest vec_id reachable by links) and kept (whether
    that is its own). A vector that is null, zero, of another length than most or has null
    or non-finite components, or that has no label, has no links.
    """
    spark = embeddings.sparkSession
    prepare(spark)
    kinds = {c: embeddings.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    vectors = stored(of_common_length(embeddings).select("vec_id", F.col("label").cast("long").alias("label"), "embedding").where("label is not null")
                     .mapInArrow(_read, f"vec_id {kinds['vec_id']}, label long, vector binary"), "label-vectors")
    classes = stored(vectors.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")

    sizes = classes.groupBy("label").agg(F.count("*").alias("n"))
    wanted = F.least(F.lit(MAX_PIVOTS), F.ceil(F.col("n") / PART_ROWS))
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    # Labels of one cell need no pivot, so at most one row in PART_ROWS / 4 is sent to the driver.
    split = classes.join(sizes.where(f"n > {PART_ROWS}"), "label")
    chosen = (split.where(draw < 2 * wanted / F.col("n")).select("label", "vector")
              .union(split.groupBy("label").agg(F.min_by("vector", "vec_id").alias("vector"))).distinct().collect())
    pivots: dict[int, np.ndarray] = {}
    for row in sorted(chosen):
        pivots.setdefault(row["label"], []).append(np.frombuffer(row["vector"]))
    pivots = {label: _unit(np.array(found)) for label, found in pivots.items()}

    cells = stored(classes.mapInArrow(_cells(spark.sparkContext.broadcast(pivots), float(np.sqrt(2 - 2 * least))),
                                      f"vec_id {kinds['vec_id']}, label long, copies long, unit binary, cell int, own boolean"), "vector-cells")
    parts = cells.where("own").groupBy("label", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    placed = cells.join(parts, ["label", "cell"])
    own = placed.where("own").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).withColumn("passing", F.lit(0))
    passing = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("passing", F.lit(1))
    joined = stored(own.unionByName(passing).select("label", "cell", "part", "passing", "vec_id", "copies", "unit")
                    .repartition("label", "cell", "part").sortWithinPartitions("label", "cell", "part", "passing")
                    .mapInArrow(_join(least), "a long, b long, is_count boolean"), "vector-links")
    groups = components(joined.where("not is_count").select("a", "b"))
    counts = joined.where("is_count").select(F.col("a").alias("class"), F.col("b").alias("links"))
    found = (classes.withColumnRenamed("vec_id", "class").join(counts, "class").join(groups, F.col("class") == F.col("node"), "left")
             .select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "class").alias("component")))
    found = vectors.join(found, ["label", "vector"]).select("vec_id", "links", "component")
    component = F.coalesce("component", "vec_id")
    return embeddings.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
