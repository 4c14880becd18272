"""Answer extraction and repair on hand-made answers (all made up for the test)."""

from pyspark.sql import functions as F

from cardlens.operators import extract as ex


def _responses(spark, texts):
    rows = [(i + 1, f"Shop {i}", t, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "response_id long, merchant_name string, "
                                       "raw_response string, attempt int") \
        .withColumn("responded_at", F.lit("2026-07-01 00:00:00").cast("timestamp_ntz"))


TEXTS = [
    'Prose before.\n[Answer]: {\n  "merchant_name": "Acme", // a comment\n'
    '  "country": "US",\n  founded_year: 1942,\n  "website": "https://acme.example/x",\n}\nAfter.',
    "No object here at all.",
    'Fields: {merchant_name, country}\n{"merchant_name": "Late"}',
    '{"a": {"inner": "x"}, "b": 2}',
    '{"merchant_name": "Dup", "merchant_name": "Last", "valuation": 1.50, "flag": true, '
    '"city": null, "sector": ""}',
    '{"merchant_name": "Broken" "country": "US"}',
    '{"q": "a \\"quoted\\" // not a comment", // cut\n "r": "ok"}',
]


def test_block_and_comments(spark):
    out = {r["response_id"]: r for r in ex.extract_json_block(_responses(spark, TEXTS)).collect()}
    assert out[1]["status"] == "ok"
    assert "// a comment" not in out[1]["block"]
    assert "https://acme.example/x" in out[1]["block"]
    assert out[2]["status"] == "failed" and out[2]["block"] is None
    assert out[3]["block"] == "{merchant_name, country}"
    assert out[4]["block"] == '{"inner": "x"}'
    assert out[7]["block"] == '{"q": "a \\"quoted\\" // not a comment", \n "r": "ok"}'


def test_repair_and_parse(spark):
    blocks = ex.extract_json_block(_responses(spark, TEXTS))
    rec = {r["response_id"]: r for r in ex.repair_json_records(blocks).collect()}
    a = rec[1]["attrs"]
    assert rec[1]["status"] == "ok"
    assert a["merchant_name"] == "Acme" and a["founded_year"] == "1942"
    assert a["website"] == "https://acme.example/x"
    assert rec[2]["status"] == "failed" and rec[2]["attrs"] is None
    assert rec[3]["status"] == "failed"
    b = rec[5]["attrs"]
    assert b["merchant_name"] == "Last" and b["valuation"] == "1.50" and b["flag"] == "true"
    assert b["city"] is None and b["sector"] == ""
    assert rec[6]["status"] == "failed"
    assert rec[7]["attrs"]["q"] == 'a "quoted" // not a comment'


def test_attributes_and_descriptions(spark):
    resp = _responses(spark, TEXTS)
    attrs = ex.merchant_attributes(ex.repair_json_records(ex.extract_json_block(resp)), resp)
    got = {r["response_id"]: r for r in attrs.collect()}
    assert set(got) == {1, 5, 7} - {7}  # 7 has none of the eleven keys
    assert got[5]["sector"] is None and got[5]["merchant_name"] == "Last"
    assert "website" not in attrs.columns
    text = {r["response_id"]: r["text"] for r in ex.merchant_descriptions(attrs).collect()}
    assert text[1].startswith("Acme is a company in the  sector, based in , US.")


def test_long_values_control_characters_and_bad_keys(spark):
    """Answers made up for the test: very long, and with raw tabs and line breaks in strings."""
    long = "x" * 100_000
    texts = ['{"a": "%s", "b": 1}' % long, '{"a": "one\ttwo\nthree"}', '{"k\tey": "v"}', '{"bad\\xkey": "v"}']
    blocks = ex.extract_json_block(_responses(spark, texts))
    got = {r["response_id"]: r for r in ex.repair_json_records(blocks).collect()}
    assert got[1]["attrs"] == {"a": long, "b": "1"}
    assert got[2]["attrs"] == {"a": "one\ttwo\nthree"}
    assert got[3]["attrs"] == {"k\tey": "v"}
    assert got[4]["status"] == "failed"
