"""Cosine search against NumPy brute force, on both execution paths."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cardlens.plans import jobs
from cardlens.sources.tables import read_table


def _brute(cat_rows, k):
    rows = [(r["catalog_id"], np.array(r["embedding"], dtype=float)) for r in cat_rows
            if r["embedding"] is not None and np.any(np.array(r["embedding"]) != 0)]
    ids = np.array([i for i, _ in rows])
    m = np.vstack([v / np.linalg.norm(v) for _, v in rows])
    s = m @ m.T
    out = {}
    for i, q in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (-s[i, j], ids[j]))[:k]
        out[int(q)] = [(int(ids[j]), s[i, j]) for j in order]
    return out


def test_nearest_row_brute_force(spark, sf001):
    cat = read_table(spark, sf001, "merchant_catalog").filter(F.col("embedding").isNotNull())
    donors = cat.filter(F.col("persona").isNotNull())
    rows = donors.collect()
    x = np.vstack([np.array(r["embedding"]) for r in rows])
    mu, sd = x.mean(0), x.std(0)
    z = np.divide(x - mu, sd, out=np.zeros_like(x), where=sd > 0)
    zn = z / np.linalg.norm(z, axis=1)[:, None]
    ids = np.array([r["catalog_id"] for r in rows])
    got = {r["probe_catalog_id"]: r for r in jobs.nearest_row(spark, sf001).collect()}
    probes = cat.filter(F.col("persona").isNull()).collect()
    assert set(got) == {r["catalog_id"] for r in probes}
    for p in probes:
        v = np.divide(np.array(p["embedding"]) - mu, sd, out=np.zeros(len(mu)), where=sd > 0)
        s = zn @ (v / np.linalg.norm(v))
        best = sorted(range(len(ids)), key=lambda j: (-s[j], ids[j]))[0]
        assert got[p["catalog_id"]]["donor_catalog_id"] == ids[best]
        assert abs(got[p["catalog_id"]]["similarity"] - s[best]) < 1e-9
