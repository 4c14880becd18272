"""Operators on small tables of rows made up for the tests: null, empty, repeated and odd texts, and no rows at all."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardlens.llm.common import Texts, hash_spans
from cardlens.llm import licenses, mixture, packing, quality, token_counts, toxicity, vector_join, vector_search, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [None, "", "  \n ", "One", "CC BY cc-by, all rights\nRESERVED", "Licensed under the Apache License, Version 2.0.",
         "the GNU General  Public-License é", "long " * 20000, "same text", "same text", "straße ÄÖ 123   x"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "en" if k % 2 else None, f"s{k % 3}", 1.5) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").cache()


@pytest.fixture(scope="module")
def labelled(spark):
    """Calm, shouting and insulting texts; the insults are invented words."""
    random = np.random.default_rng(3)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(400):
        text = list(random.choice(words, 60))
        if k % 5 == 0:
            text = [w.upper() + "!!" for w in text]
        if k % 4 == 1:
            text[7], text[30] = "grobnik", "you"
            text[31] = f"zarfel{k}"
        rows.append((k, " ".join(text), int(k % 5 != 0), int(k % 4 == 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()


@pytest.mark.parametrize("fit, score, label", [(quality.fit_quality, quality.score_quality, "quality"),
                                               (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic")])
def test_classifiers_on_held_out_rows(documents, labelled, fit, score, label):
    held_out = F.col("doc_id") % 3 == 0
    model = fit(labelled, labelled.where(~held_out).select("doc_id", label))
    found = score(labelled.where(held_out), model).select(label, "score").collect()
    assert np.mean([(r["score"] >= 0.5) == (r[label] == 1) for r in found]) >= 0.95
    scored = score(documents, model)
    assert set(scored.columns) == set(documents.columns)
    assert all(0 <= r["score"] <= 1 for r in scored.collect()) and scored.count() == len(TEXTS)
    nothing = fit(documents, labelled.where("false").select("doc_id", label))
    assert nothing is None and score(documents.where("false"), nothing).count() == 0


def test_lexicon_holds_all_rare_insults_among_many_common_words(spark):
    """The texts and the insults are made up: 3000 of them, each in 1 of 200 toxic texts."""
    common = " ".join(f"w{k}" for k in range(50))
    insults = lambda k: " ".join(f"{j:03}x" for j in range(k % 200 // 2 * 30, k % 200 // 2 * 30 + 30)) if k % 2 else ""
    rows = spark.createDataFrame([(float(k % 2), f"{common} {insults(k)}") for k in range(4000)], "label double, text string")
    terms, often = toxicity.find_terms(rows)
    spelled = pa.array([f"{j:03}x" for j in range(3000)])
    wanted = Texts(spelled)
    assert np.isin(hash_spans(wanted.data, wanted.offsets[:-1], wanted.offsets[1:]), terms).all() and len(often) == (len(terms) + 1) // 2
    common = Texts(pa.array([f"w{k}" for k in range(50)]))
    assert not np.isin(hash_spans(common.data, common.offsets[:-1], common.offsets[1:]), terms).any()


def test_license_statements(documents):
    found = {r["doc_id"]: r for r in licenses.license_scan(documents).collect()}
    assert len(found) == len(TEXTS)
    assert tuple(found[4])[1:6] == (7, 3, 0, 4, "cc-by,reserved")
    assert found[5]["labels"] == "apache-2.0" and found[5]["n_base"] == 0 and found[5]["first_word"] is None
    assert found[6]["base_labels"] == "gpl" and found[6]["first_word"] == 2
    assert found[0]["n_words"] == 0 and found[0]["labels"] == "" and found[0]["score"] == 0
    assert licenses.license_scan(documents.where("false")).count() == 0


def test_license_statements_across_line_breaks(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    mpl = "/* The contents are subject to the terms of the Mozilla Public\r\n *\r\n * License, Version 2.0. */"
    narrow = "intro\n" + "\n".join("Released under the MIT License".split()) + "\nend"
    apart = "Released under\n" + "some other words\n" * 9 + "the MIT license"
    rows = spark.createDataFrame(list(enumerate([bsd, mpl, narrow, apart])), "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in licenses.license_scan(rows).collect()} == {0: "bsd", 1: "mpl-2.0", 2: "mit", 3: ""}


def test_license_templates_match_a_search_of_all_windows(spark):
    """Template words in random order among other words: the same labels as from every window of every text."""
    random = np.random.default_rng(2)
    words = sorted({w for t in licenses.TEMPLATES.values() for w in t.split()})
    scattered = " ".join(f"{w} " + "filler " * 1500 for w in "released under the mit license".split())
    texts = [None, "", scattered, "license " * 500]
    for _ in range(150):
        own = []
        for _ in range(random.integers(1, 4)):
            part = licenses.TEMPLATES[random.choice(list(licenses.TEMPLATES))].split()
            for _ in range(random.integers(0, 12)):
                part.insert(random.integers(0, len(part) + 1), str(random.choice(["other", str(random.choice(words))])))
            own += part[random.integers(0, 2):] + ["x"] * int(random.integers(0, 30))
        texts.append(str(random.choice([" ", "\n# ", ", "])).join(own))

    def labels(text):
        own = re.findall("[a-z0-9]+", (text or "").lower())
        held = lambda t: max([0, *(len(set(t) & set(own[k:k + 2 * len(t)])) for k in range(len(own)))]) / len(set(t))
        return {label for label, t in licenses.TEMPLATES.items() if held(t.split()) >= 0.9}

    ids = [k // 2 or None for k in range(len(texts))]  # rows without an id and with the same one are documents of their own
    found = licenses.license_scan(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    base = set(licenses.PHRASES.values())
    got = sorted((r["doc_id"] or 0, sorted(set(filter(None, r["labels"].split(","))) - base)) for r in found)
    assert got == sorted((i or 0, sorted(labels(t))) for i, t in zip(ids, texts))


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)], "top string, leaf string, supply long")
    shares = {(r["top"], r["leaf"]): r["share"] for r in mixture.share_budget(leaves, ["top", "leaf"], {}, 120).collect()}
    assert shares == pytest.approx({("a", "x"): 10, ("a", "y"): 50, ("b", "x"): 30, ("b", "y"): 30})
    all_of_it = mixture.share_budget(leaves, ["top", "leaf"], {"top": {"b": 3.0}}, 1000).agg(F.sum("share")).first()[0]
    assert all_of_it == pytest.approx(310)


def test_mixture_takes_whole_epochs_and_a_beginning(spark, documents):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.when(F.col("id") < 500, "small").otherwise("large").alias("source"))
    out = mixture.mix_sources(rows, {"source": F.col("source")}, {}, 0.5, max_epochs=2)
    used = {r["source"]: r["t"] for r in out.groupBy("source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("t")).collect()}
    assert used["small"] == pytest.approx(3000, abs=4) and used["large"] == pytest.approx(3000, abs=4)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    assert mixture.mix_sources(documents, levels, {}, 1.0).where("text is not null").count() == len(TEXTS) - 1
    assert mixture.mix_sources(documents.where("false"), levels, {}, 1.0).count() == 0


def test_mixture_stage_keeps_every_document_and_repeats_short_sources(spark):
    rows = spark.range(1300).select(
        F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") < 100, "src0").when(F.col("id") < 300, "src1").otherwise("src2").alias("source"))
    copies = {(r["source"], r["n"]) for r in corpus_pipeline.mixed_sources(spark, rows, "").groupBy("source", "doc_id").agg(F.count("*").alias("n")).collect()}
    assert copies == {("src0", 3), ("src1", 3), ("src2", 1)}
    balanced = rows.where("doc_id < 300")
    assert corpus_pipeline.mixed_sources(spark, balanced, "").count() == 300
    assert corpus_pipeline.mixed_sources(spark, rows.where("false"), "").count() == 0


def test_packing_is_an_exact_round_trip(documents):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, length=64).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["token_ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    assert packing.pack_documents(documents.where("false"), path).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_token_counts_match_single_words(documents):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -3.0, "▁a": -2.5, "abb": -3.5, "▁abab": -9.0}

    def best(word):
        options = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            choices = [(options[end - 1][0] + size * token_counts.BYTE_SCORE, options[end - 1][1] - size)]
            choices += [(options[s][0] + scores[word[s:end]], options[s][1] - 1) for s in range(end) if word[s:end] in scores]
            options.append(max(choices))
        return -options[-1][1]

    words = ["ab", "abab", "abb", "a", "bé", "abba", "b", "", "ab"]
    assert token_counts.count_pieces(words, scores) == [best("▁" + w) for w in words]
    found = {r["doc_id"]: r for r in token_counts.token_counts(documents, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()}
    assert found[0]["n_tokens"] == found[1]["n_tokens"] == 0 and found[7]["n_words"] == 20000 and found[8]["n_tokens"] == found[9]["n_tokens"] > 0


def test_words_segmented_together_equal_single_words():
    random = np.random.default_rng(5)
    scores = {"".join(random.choice(list("▁abé漢"), n)): -float(random.integers(1, 60)) for n in random.integers(1, 7, 150)}
    words = ["".join(random.choice(list("abcé漢😀"), n)) for n in random.integers(0, 140, 600)]
    table = token_counts.PieceTable(scores)
    assert table.count(words).tolist() == token_counts.count_pieces(words, scores)
    assert table.count([]).tolist() == [] and token_counts.PieceTable({}).count(["aé"]).tolist() == [6]


def test_archives_return_every_payload(spark, tmp_path):
    pages = [(5, "http://a/", "same"), (3, None, "same"), (9, "http://b/\r\nX: y", "same"), (1, "u", None), (2, "u", ""),
             (4, "u", "WARC/1.1\r\n\r\n\r\n\r\nContent-Length: 3 é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "all"), "2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, str(tmp_path / "all"))
    assert {r["page_id"]: r["payload"] for r in records.collect()} == {5: None, 3: "same", 9: None, 1: "", 2: None, 4: pages[5][2]}
    found = {r["page_id"]: (r["payload_bytes"], r["refers_to"]) for r in warc.resolve_revisits(records).collect()}
    assert found == {5: (4, 3), 3: (4, None), 9: (4, 3), 1: (0, None), 2: (0, 1), 4: (len(pages[5][2].encode()), None)}
    warc.write_archives(table.where("false"), str(tmp_path / "none"), "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_of_odd_pages(spark, tmp_path):
    """Null and repeated ids, one payload on most pages, and a very long page, made up for the test."""
    long = "é<p>" * 1_000_000
    pages = [(None, "u", "same"), (None, "u", "only here"), (None, "u", "twice"), (None, "u", "twice"), (2, "u", "same"), (2, "u", "same"), (7, "u", long), (8, "u", long)]
    pages += [(k, "u", "same") for k in range(10, 500)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clashing name")).repartition(4)
    warc.write_archives(table, str(tmp_path / "odd"), "2026-01-01T00:00:00Z")
    found = [tuple(r) for r in warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "odd"))).select("page_id", "payload_bytes", "record_type", "refers_to").collect()]
    expected = [(None, 4, "revisit", 2), (None, 9, "response", None), (None, 5, "response", None), (None, 5, "response", None), (2, 4, "response", None), (2, 4, "response", None),
                (7, 5_000_000, "response", None), (8, 5_000_000, "revisit", 7)] + [(k, 4, "revisit", 2) for k in range(10, 500)]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(found, key=key) == sorted(expected, key=key)


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(5)
    rows = [(k, v.tolist(), int(k % 2)) for k, v in enumerate(random.normal(size=(300, 8)))]
    rows += [(300 + k, rows[k][1], rows[k][2]) for k in range(20)]
    rows += [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] + [1.0] * 7, 0), (403, [None] + [1.0] * 7, 1), (404, [1.0] * 8, None)]
    rows += [(405 + k, [1.0] * 9, k % 2) for k in range(30)]  # of another length than most
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").cache()


def test_vector_links_match_all_pairs(vectors):
    rows = [r for r in vectors.collect() if r["vec_id"] < 400]
    units = np.array([r["embedding"] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r["label"] for r in rows])
    linked = (units @ units.T >= 0.8) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    found = {r["vec_id"]: r for r in vector_join.near_duplicate_vectors(vectors, 0.8).collect()}
    assert [found[r["vec_id"]]["n_links"] for r in rows] == linked.sum(1).tolist()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(400, 435))
    assert all(found[rows[a]["vec_id"]]["component_id"] == found[rows[b]["vec_id"]]["component_id"] for a, b in zip(*np.nonzero(linked)))
    assert vector_join.near_duplicate_vectors(vectors.where("false")).count() == 0


def test_search_of_all_cells_is_exact(vectors):
    rows = {r["vec_id"]: np.array(r["embedding"]) for r in vectors.collect() if r["vec_id"] < 400 or r["vec_id"] == 404}
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5, visited=1.0).collect()
    for query in range(0, 350, 50):
        if query in rows:
            best = sorted((-float((rows[v] * rows[query]).sum()), v) for v in rows if v != query)[:5]
            assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == [v for _, v in best]
    assert vector_search.nearest_vectors(vectors.where("false"), F.lit(True)).count() == 0
    assert not {r["vec_id"] for r in found} & set(range(405, 435))


def test_default_search_finds_nine_in_ten(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    search = lambda **options: {(r["query_id"], r["vec_id"]) for r in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, **options).collect()}
    exact = search(visited=1.0)
    assert len(exact & search()) >= 0.9 * len(exact) > 0


def test_words_learned_in_steps_have_the_ids_of_words_learned_together():
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    texts = [" ".join(f"w{k * 37 % 101} x{k}" for k in range(n, n + 40)) for n in range(0, 200, 20)]
    steps, together = packing.WordEncoder(tokenizer, 1), packing.WordEncoder(tokenizer, 1)
    found = [steps.encode(Texts(pa.array([text])))[0] for text in texts]
    assert np.array_equal(np.concatenate(found), together.encode(Texts(pa.array(texts)))[0])
    assert (np.diff(steps.hashes.astype(object)) > 0).all()
