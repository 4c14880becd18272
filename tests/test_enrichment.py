"""Prompts with context, and catalog rows made from model answers."""

from cardlens.plans import enrichment
from cardlens.sources.tables import read_table


def test_prompts_hold_what_the_context_knows(spark):
    # Merchants and facts are made up for the test.
    names = spark.createDataFrame([("Blue Fern",), ("Nowhere Shop",)], "merchant_name string")
    context = spark.createDataFrame([("blue fern", "DE", 'Plants "and" pots')],
                                    "merchant_name string, country string, sector string")
    rows = {r["merchant_name"]: r for r in enrichment.call_model(enrichment.build_prompts(names, context)).collect()}
    assert "country: DE\nsector: Plants" in rows["Blue Fern"]["prompt"]
    assert rows["Blue Fern"]["search_query"].startswith('Blue Fern Plants "and" pots DE')
    assert '"country":"DE"' in rows["Blue Fern"]["raw_response"]
    assert '"country":null' in rows["Nowhere Shop"]["raw_response"]


def test_facts_are_the_most_frequent_values(spark):
    txns = spark.createDataFrame([("Blue Fern", "1", "DE"), ("BLUE FERN", "1", "DE"), ("Blue Fern", "2", None), (None, "1", "US")],
                                 "merchant_name string, merchant_category_code string, merchant_country string")
    categories = spark.createDataFrame([("1", "Plants"), ("2", "Toys")], "mcc string, category string")
    rows = enrichment.transaction_facts(txns, categories).collect()
    assert [(r["country"], r["sector"]) for r in rows] == [("DE", "Plants")]


def test_every_pending_name_is_asked_once(spark, sf001):
    rows = enrichment.batch_enrichment(spark, sf001).collect()
    assert len({r["merchant_name"] for r in rows}) == len(rows) and all(r["raw_response"] for r in rows)


def test_second_run_adds_no_merchants(spark, sf001, tmp_path):
    catalog, responses = (read_table(spark, sf001, t) for t in ("merchant_catalog", "merchant_responses"))
    path = str(tmp_path / "catalog")
    enrichment.enrich_catalog(catalog, responses).write.parquet(path)
    once = spark.read.parquet(path)
    added = once.where("description_embedding is not null")
    assert added.count() == once.count() - catalog.count() > 0
    assert added.where("embedding is not null").count() == 0
    assert enrichment.enrich_catalog(once, responses).count() == once.count()
