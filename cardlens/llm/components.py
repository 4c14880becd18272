"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


class Forest:
    """Union-find over a growing set of numbered nodes."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = self.parent[min(a, b)] = min(a, b)


def _spanning(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by a star for each component seen within a batch."""
    for batch in batches:
        forest = Forest()
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.join(u, v)
        rows = [(x, root) for x in forest.parent if (root := forest.find(x)) != x]
        pairs = np.array(rows, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of long ids).

    The component is the smallest node reachable. Nodes move to the smallest
    neighbour in alternating star steps until no link changes, so the number
    of passes grows with the logarithm of the size, not with the length of
    chains. Every pass is a shuffle of the links alone, kept by checkpoint().
    Self-links and repeated links do no harm; no links give no rows.
    """
    u, v = links.columns
    edges = (links.select(F.col(u).cast("long").alias("u"), F.col(v).cast("long").alias("v"))
             .where("u <> v").mapInArrow(_spanning, "u long, v long").distinct().checkpoint())
    previous = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct())
        edges = small.checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if found == previous:
            break
        previous = found
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
