from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from cardlens.llm.components import components
from cardlens.llm.shingle_join import near_duplicates


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    return [w for w in lowered.split(" ") if w]


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {d: low if c == high else c for d, c in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def invented_rows():
    """Texts made up for the test: copies, chains of edits, short, empty and odd ones."""
    base = [f"w{k}" for k in range(60)]
    rows = [" ".join(base), " ".join(base).upper(), None, "", "   \n", "one two", "One  TWO", "one two three"]
    for k in range(12):  # each edit stays close to the one before and drifts from the first
        base = base[1:] + [f"x{k}"]
        rows.append("\t".join(base))
    for k in range(40):  # one passage in texts that differ enough to stay apart
        rows.append(" ".join([f"p{i}" for i in range(40)] + [f"own{k}_{i}" for i in range(12)]))
    for k in range(40):  # a large group of near copies
        text = [f"q{i}" for i in range(80)]
        text[k] = f"changed{k}"
        rows.append(" ".join(text))
    rows += ["Ä Ö Ü ß é", "ä ö ü ß é", "long " * 30000, "long " * 30001]
    return list(enumerate(rows, start=7))


def test_classes_match_all_pairs(spark):
    rows = invented_rows()
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == expected(rows)


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    """The texts are made up for the test."""
    text, other, third = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(None, text), (4, text), (4, text), (9, text + " end"), (None, other), (None, other), (4, third), (5, None), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.one_of_near_copies(spark, table, "").collect()]
    assert sorted(got, key=str) == sorted([(4, text), (None, other), (4, third), (5, None), (5, None)], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chain_star_and_repeated_links(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 40)] + [(20, 7), (9, 9)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(20, 40)]}


def test_rows_without_id_or_with_the_same_one_are_compared(spark):
    """The texts are made up for the test."""
    text, other, third = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(None, text), (4, text + " end"), (4, third), (9, text), (None, other), (None, other + " end"), (5, None)]
    got = [tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(None, 26, 4), (4, 27, 4), (4, 26, 4), (9, 26, 4), (None, 26, None), (None, 27, None), (5, 0, 5)], key=str)
