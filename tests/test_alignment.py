"""Vectors of one encoder compared with those of another through a learned map."""

import json

import numpy as np
from pyspark.sql import functions as F

from cardlens.functions.columns import merchant_slug
from cardlens.operators.alignment import apply_linear_map, fit_linear_map
from cardlens.plans import jobs

SECTORS = [f"sector{k}" for k in range(12)]
CITIES = [f"city{k}" for k in range(12)]


def merchants_and_answers(spark, n=600):
    """Merchants made up for the test, with the answers that describe them. Their catalog vectors come
    from an encoder of its own: a random vector for each sector and city, and some noise."""
    random = np.random.default_rng(1)
    of = {word: random.normal(size=48) for word in SECTORS + CITIES}
    rows, answers = [], []
    for k in range(n):
        sector, city = str(random.choice(SECTORS)), str(random.choice(CITIES))
        vector = of[sector] + of[city] + random.normal(size=48) * 0.3
        rows.append((k, f"Merchant {k}", "Premium Merchants" if k % 2 else "Standard Merchants", vector.tolist()))
        answers.append((k, f"merchant {k}", "Answer: " + json.dumps({"merchant_name": f"Merchant {k}", "sector": sector, "city": city})))
    catalog = spark.createDataFrame(rows, "catalog_id long, merchant_name string, persona string, embedding array<double>")
    responses = spark.createDataFrame(answers, "response_id long, merchant_name string, raw_response string")
    return catalog, responses.withColumns({"attempt": F.lit(1), "responded_at": F.lit("2026-07-01").cast("timestamp_ntz")})


def test_map_equals_least_squares(spark):
    random = np.random.default_rng(0)
    x, y = random.normal(size=(200, 5)), random.normal(size=(200, 3))
    rows = [(a.tolist(), b.tolist()) for a, b in zip(x, y)] + [(None, [1.0] * 3), ([1.0] * 5, None)]
    table = spark.createDataFrame(rows, "a array<double>, b array<double>").repartition(7)
    matrix = fit_linear_map(table, "a", "b", ridge=0.0)
    assert np.allclose(matrix, np.linalg.lstsq(np.hstack([x, np.ones((200, 1))]), y, rcond=None)[0], atol=1e-6)
    mapped = {tuple(r["a"]) if r["a"] else None: r["m"] for r in apply_linear_map(table, matrix, "a", "m").collect()}
    assert mapped[None] is None and np.allclose(mapped[tuple(x[3])], x[3] @ matrix[:-1] + matrix[-1])
    assert fit_linear_map(table.where("false"), "a", "b") is None


def test_job_answers_only_merchants_that_the_catalog_lacks(spark, sf001, odd):
    for tables in (sf001, odd):
        out = jobs.lookalikes_for_new_merchants(spark, tables).cache()
        catalog = spark.read.parquet(f"{tables}/merchant_catalog.parquet").select(merchant_slug("merchant_name").alias("slug"))
        assert out.withColumn("slug", merchant_slug("merchant_name")).join(catalog, "slug", "left_semi").count() == 0
        assert out.groupBy("response_id", "rank").count().where("count > 1").count() == 0
