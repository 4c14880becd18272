"""Approximate nearest vectors by inner product with an inverted multi-index.

The two halves of a vector are quantised on their own, so a cell of the index is a
pair of centroids. For a query, pairs are visited with a heap from the highest
sum of the halves' products until their cells hold a set share of all vectors.
Those vectors are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardlens.llm.common import prepare, stored
from cardlens.llm.vectors import as_binary, from_binary, of_common_length, usable

#: Centroids of each half, the vectors they are fitted on at most, and the rounds of fitting.
CENTROIDS, FIT_ROWS, ROUNDS = 64, 10_000, 12
#: Share of all vectors that a query visits.
VISITED = 0.5
#: Vectors in a block of the index, and queries that meet it at once.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4000


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, matrix = usable(batch.column("embedding"))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), batch.column("is_query").take(pa.array(rows)), as_binary(matrix)],
                                         ["vec_id", "is_query", "vector"])


def _centroids(points: np.ndarray) -> np.ndarray:
    """Cluster centres of a bounded sample, by Lloyd's rounds from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, min(CENTROIDS, len(points))).astype(int)]
    for _ in range(ROUNDS):
        nearest = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)


def _assign(books) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = books.value
        for batch in batches:
            if batch.num_rows:
                matrix = from_binary(batch.column("vector"))
                half = first.shape[1]
                cells = _nearest(matrix[:, :half], first) * len(second) + _nearest(matrix[:, half:], second)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], [*batch.schema.names, "cell"])
    return run


def best_cells(query: np.ndarray, first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> np.ndarray:
    """Which cells to visit: pairs of centroids from the best sum on, until they hold ``wanted`` vectors."""
    a, b = first @ query[:first.shape[1]], second @ query[first.shape[1]:]
    order_a, order_b = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
    a, b, counts, width = a[order_a].tolist(), b[order_b].tolist(), counts.tolist(), len(second)
    visited, heap, held = np.zeros(len(first) * width, bool), [(-a[0] - b[0], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heappop(heap)
        cell = order_a[i] * width + order_b[j]
        visited[cell] = True
        held += counts[cell]
        if j + 1 < len(b):
            heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
    return visited


def _visits(books, counts, wanted: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = [np.packbits(best_cells(q, *books.value, counts.value, wanted)).tobytes() for q in from_binary(batch.column("vector"))]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(cells, pa.binary())], ["query_id", "query", "cells"])
    return run


def _rerank(k: int) -> Callable:
    """The best k vectors of a block for each query, among those in the cells it visits."""
    def run(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(entries):
            entries = entries.sort_values("vec_id")
            ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
            vectors = np.stack([np.frombuffer(x) for x in entries["vector"]])
            for query_id, query, visited in zip(queries["query_id"], queries["query"], queries["cells"]):
                query = np.frombuffer(query)
                rows = np.flatnonzero(np.unpackbits(np.frombuffer(visited, np.uint8))[cells].astype(bool) & (ids != query_id))
                scores = vectors[rows] @ query
                if len(rows) > k:
                    close = scores >= np.partition(scores, -k)[-k] - 1e-9 * (1 + np.abs(scores).max())
                    rows = rows[close]
                scores = (vectors[rows] * query).sum(1)
                best = np.lexsort([ids[rows], -scores])[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    return run


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20, visited: float = VISITED) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``is_query`` marks.

    ``embeddings`` needs vec_id (unique, long) and embedding. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and a query isn't its
    own neighbour. Null and zero vectors, those of another length than most and those with
    null or non-finite components take no part. The centroids are fitted on FIT_ROWS vectors at most,
    those with the smallest hash of vec_id; all vectors are indexed.
    """
    spark = embeddings.sparkSession
    prepare(spark)
    result = "query_id long, rank int, vec_id long, score double"
    vectors = stored(of_common_length(embeddings).select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), "embedding")
                     .mapInArrow(_read, "vec_id long, is_query boolean, vector binary"), "search-vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], result)
    points = np.stack([np.frombuffer(r["vector"]) for r in sample])
    half = (points.shape[1] + 1) // 2
    books = spark.sparkContext.broadcast((_centroids(points[:, :half]), _centroids(points[:, half:])))
    index = stored(vectors.mapInArrow(_assign(books), "vec_id long, is_query boolean, vector binary, cell int"), "search-index")

    counts = np.zeros(len(books.value[0]) * len(books.value[1]), np.int64)
    for row in index.groupBy("cell").count().collect():  # one row per cell at most
        counts[row["cell"]] = row["count"]
    n = int(counts.sum())
    queries = stored(index.where("is_query").repartition("vec_id").mapInArrow(
        _visits(books, spark.sparkContext.broadcast(counts), max(4 * k, int(visited * n))), "query_id long, query binary, cells binary"), "search-queries")
    blocks, groups = -(-n // BLOCK_ROWS), -(-max(1, queries.count()) // BLOCK_QUERIES)
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    entries = index.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group"))
    asked = queries.select("*", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("group")).withColumn("block", every(blocks))
    found = (asked.groupBy("block", "group").cogroup(entries.groupBy("block", "group"))
             .applyInPandas(_rerank(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
