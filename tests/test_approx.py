"""Approximate distinct counts and quantiles stay within their stated error."""

from pyspark.sql import functions as F

from cardlens.plans import jobs
from cardlens.sources.tables import transactions


def test_approx_unique_counts_error(spark, sf001, odd):
    for d in (sf001, odd):
        tx = transactions(spark, d)
        exact = {}
        for et, key, other in (("merchant", "merchant_id", "customer_id"),
                               ("customer", "customer_id", "merchant_id")):
            rows = (tx.filter(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.count_distinct(other).alias("n")).collect())
            exact.update({(et, r[key]): r["n"] for r in rows})
        got = {(r["entity_type"], r["entity_id"]): r["approx_distinct"]
               for r in jobs.approx_unique_counts(spark, d).collect()}
        assert set(got) == set(exact)
        close = 0
        for k, n in exact.items():
            g = got[k]
            if n <= 100:
                assert abs(g - n) <= 5
            assert abs(g - n) <= 0.15 * max(n, 1) or n <= 100
            close += abs(g - n) <= 0.05 * max(n, 1)
        assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark, sf001):
    from cardlens.operators.features import ENTITIES
    from cardlens.operators.quantiles import features_long

    tables = jobs._all_features(spark, sf001)
    values = {}
    for et, df in tables.items():
        for r in features_long(df, et).collect():
            values.setdefault((et, r["feature"]), []).append(r["value"])
    for r in jobs.approx_population_quantiles(spark, sf001).collect():
        xs = sorted(v for v in values[(r["entity_type"], r["feature"])] if v is not None)
        if not xs:
            assert r["value"] is None
            continue
        m = len(xs)
        h = r["q"] * (m - 1)
        ranks = [i for i, v in enumerate(xs) if v == r["value"]]
        assert ranks, (r, xs[:5])
        if m <= 100:
            assert xs[int(h)] == r["value"] or xs[min(m - 1, int(h) + 1)] == r["value"] \
                or any(abs(i - h) < 1 for i in ranks)
        else:
            assert any(abs(i - h) <= 0.01 * m for i in ranks)
    assert set(ENTITIES) == set(tables)
