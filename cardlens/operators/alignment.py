"""A linear map from one vector space to another, learned from rows that have a vector in both.

Vectors of two encoders can't be compared as they are. Where enough things were
encoded by both, ridge regression finds the matrix that takes the one to the
other. Each task adds up the products of its own rows, Spark adds the tasks, and
only the sums, whose size is that of the matrix, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.session import ensure_workers_import

#: Weight of the penalty against large coefficients, in rows.
RIDGE = 1.0


def _with_one(vectors: pd.Series) -> np.ndarray:
    x = np.vstack(vectors.to_numpy()).astype(float)
    return np.hstack([x, np.ones((len(x), 1))])


def _products(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """This task's sums of x'x and x'y, one row for each row of the matrices."""
    total = None
    for pdf in batches:
        if not pdf.empty:
            x = _with_one(pdf["source"])
            part = x.T @ np.hstack([x, np.vstack(pdf["target"].to_numpy()).astype(float)])
            total = part if total is None else total + part
    if total is not None:
        yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})


def _added(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for pdf in batches:
        for line, sums in zip(pdf["line"], pdf["sums"]):
            total[line] = total[line] + sums if line in total else np.array(sums)
    if total:
        yield pd.DataFrame({"line": list(total), "sums": list(total.values())})


def fit_linear_map(pairs: DataFrame, source: str, target: str, ridge: float = RIDGE) -> np.ndarray | None:
    """Matrix that takes ``source`` vectors, with a 1 at the end, to ``target`` vectors.

    Rows lacking one of them are left out; None without any row. All vectors of a column have one length.
    """
    ensure_workers_import(pairs.sparkSession)
    both = pairs.select(F.col(source).alias("source"), F.col(target).alias("target")).dropna()
    schema = "line long, sums array<double>"
    lines = both.mapInPandas(_products, schema).repartition("line").mapInPandas(_added, schema).collect()
    if not lines:
        return None
    sums = np.array([r["sums"] for r in sorted(lines, key=lambda r: r["line"])])
    squares = sums[:, :len(sums)]
    penalty = ridge * np.eye(len(sums))
    penalty[-1, -1] = 1e-9  # the constant may be as large as it needs
    values, axes = np.linalg.eigh(squares + penalty)
    return axes @ (axes.T @ sums[:, len(sums):] / np.maximum(values, 1e-12)[:, None])


def apply_linear_map(df: DataFrame, matrix: np.ndarray, source: str, out: str) -> DataFrame:
    """``df`` with ``out``, the mapped ``source`` vector; null where that is null."""
    ensure_workers_import(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(matrix)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def mapped(vectors: pd.Series) -> pd.Series:
        known = vectors.dropna()
        found = iter(_with_one(known) @ shared.value if len(known) else [])
        return pd.Series([None if v is None else next(found) for v in vectors], dtype=object)

    return df.withColumn(out, mapped(F.col(source)))
