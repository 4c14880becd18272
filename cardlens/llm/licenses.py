"""Find license statements in texts.

Two searches run side by side: fixed phrases, counted wherever their words stand
in a row, and license templates, matched as sets. The second is an exact
set-similarity join of text blocks with templates: tokens are ordered from the
rarest in the corpus, and a block can only hold enough of a template if it has one
of the template's first tokens, is long enough and leaves enough tokens after it.
Blocks are the words around each rare template word, across line breaks and comment
signs. What is left is checked exactly: some window of twice the template's length
must hold enough of its words.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

from cardlens.llm.common import numbered, stored

#: A word: digits, ASCII letters and everything beyond ASCII.
WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit": "released under the mit license",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mpl-2.0": "subject to the terms of the mozilla public license version 2 0",
}
#: Share of a template's distinct words that a window must hold, and its length in lengths of the template.
CONTAINMENT, WINDOW = 0.9, 2


def _phrase(words: str) -> str:
    return f"(?i)(?<!{WORD}){GAP.join(words.split())}(?!{WORD})"


def _n_words(text: str | Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+")).cast("long")


def _holds_any(text: str, words: list[str]) -> Column:
    """Whether a text has one of the words anywhere, a quick test before patterns are searched."""
    return reduce(Column.__or__, [F.lower(text).contains(w) for w in words])


def _needed(words: set[str]) -> list[str]:
    """Words of which a text that holds enough of a template has one at least. Long words are the rare ones."""
    return sorted(words, key=lambda w: (-len(w), w))[:len(words) - ceil(CONTAINMENT * len(words)) + 1]


def _blocks(documents: DataFrame, templates: dict[str, list[str]]) -> DataFrame:
    """(row, block, tokens): the words around each needed one, as far as a window of the longest template reaches, and the template words there."""
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for words in templates.values() for w in words})])
    needed = sorted({w for words in templates.values() for w in _needed(set(words))})
    reach = WINDOW * max(map(len, templates.values())) - 1

    def block(word: Column, at: Column) -> Column:
        start = F.greatest(F.lit(0), at - reach)
        return F.when(word.isin(needed), F.slice("words", start + 1, at + reach + 1 - start))

    words = F.array_remove(F.split(F.lower("text"), GAP), "")
    return (documents.where(_holds_any("text", needed)).select("row", words.alias("words"))
            .select("row", F.explode(F.array_distinct(F.array_compact(F.transform("words", block)))).alias("block"))
            .withColumn("tokens", F.array_intersect("block", vocabulary)))


def template_matches(documents: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """(row, label, containment) of each template that a text of ``documents`` (row, text) contains, with the best window's share.

    A window is any run of words WINDOW times as long as the template; it must hold CONTAINMENT of the template's distinct words.
    """
    spark = documents.sparkSession
    templates = {label: text.split() for label, text in templates.items()}
    blocks = stored(_blocks(documents, templates).withColumn("block_id", F.monotonically_increasing_id()), "license-blocks")
    counts = dict(blocks.select(F.explode("tokens").alias("token")).groupBy("token").count().collect())  # one row per template word at most
    rank = {w: k for k, w in enumerate(sorted({w for x in templates.values() for w in x}, key=lambda w: (counts.get(w, 0), w)))}
    prefixes = []
    for label, words in templates.items():
        ordered = sorted(set(words), key=rank.__getitem__)
        need = ceil(CONTAINMENT * len(ordered))
        prefixes += [(ordered[k], label, len(ordered) - k, need, WINDOW * len(words), ordered) for k in range(len(ordered) - need + 1)]
    prefix = F.broadcast(spark.createDataFrame(prefixes, "token string, label string, left int, need int, length int, template array<string>"))
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ordered = F.array_sort(F.transform("tokens", lambda w: F.struct(ranks[w].alias("rank"), w.alias("token"))))
    likely = (blocks.select("*", F.posexplode(ordered).alias("at", "entry")).withColumn("token", F.col("entry.token"))
              .join(prefix, "token").where("size(tokens) >= need and least(left, size(tokens) - at) >= need")
              .dropDuplicates(["block_id", "label"]))
    windows = F.transform(F.sequence(F.lit(1), F.size("block")), lambda start: F.size(F.array_intersect(F.slice("block", start, F.col("length")), F.col("template"))))
    return (likely.withColumn("both", F.array_max(windows)).where("both >= need")
            .groupBy("row", "label").agg(F.max(F.col("both") / F.size("template")).alias("containment")))


def license_scan(documents: DataFrame) -> DataFrame:
    """License statements of every document.

    Returns one row for each of ``documents``, whose doc_id may be null or repeated:
    doc_id, n_words, n_base (places of the fixed phrases), first_word and last_word (their first and last start, in words from 0),
    base_labels, labels (those of the templates too), and score: 1 with a phrase,
    else the best containment of a template, else 0. Null text is empty.
    """
    rows = numbered(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    any_phrase = "|".join(f"(?:{_phrase(p)[4:]})" for p in PHRASES)
    places = {label: F.when(_holds_any("text", [max(phrase.split(), key=len)]), F.regexp_count("text", F.lit(_phrase(phrase)))).otherwise(0)
              for phrase, label in PHRASES.items()}
    # A generator of one row keeps the optimizer from repeating these searches in every column below.
    counted = F.struct(_n_words("text").alias("n_words"), *[n.alias(k) for k, n in places.items()])
    rows = rows.select("row", "doc_id", "text", F.explode(F.array(counted)).alias("places")).withColumn("n_words", F.col("places.n_words"))
    n_base = sum((F.col(f"places.`{k}`") for k in places), F.lit(0)).cast("long")
    before = lambda dots: F.when(n_base > 0, _n_words(F.regexp_extract("text", f"(?is)^({dots})(?:{any_phrase})", 1)))
    found = (template_matches(rows.select("row", "text")).groupBy("row")
             .agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment")))
    base = F.array_compact(F.array(*[F.when(F.col(f"places.`{k}`") > 0, F.lit(k)) for k in sorted(places)]))
    rows = rows.select("row", "doc_id", "n_words", n_base.alias("n_base"), before(".*?").alias("first_word"), before(".*").alias("last_word"), base.alias("base"))
    none = F.array().cast("array<string>")
    return rows.join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
