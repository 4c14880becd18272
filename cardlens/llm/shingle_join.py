"""Near-duplicate documents: a grouped prefix join on sets of word shingles.

Documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8, and the classes are the connected components.

1. Documents with equal sets become one node, named by a hash of the set.
2. A count sketch of fixed size gives a global order of all shingles, rare
   ones first. Linked sets share a shingle within their prefixes, the first
   fifth of each set in that order.
3. Nodes that share a prefix shingle and have a similar size form a group. Each
   member is compared with the group's leader alone, and those of large groups
   that stay apart with a few leaders more. So a group of any size costs a few
   comparisons per member.
4. What is left are pairs that share a prefix shingle but lie in different
   components. They pass the size and the position filter (from the first common shingle
   on, enough of both sets must remain) and are compared too.
   Pairs within a component can't change the result and are never made.

Before that, pairs whose sets differ too much are told by a parity bitmap of each
set: two bitmaps differ in no more bits than their sets in members. All that pass
are compared by intersecting the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.common import BROADCAST_IDS, Texts, has_unique_ids, hash_spans, mix, numbered, prepare, slices, stored
from cardlens.llm.components import components

SHINGLE_WORDS = 5
#: Links need PERCENT * union <= 100 * intersection.
PERCENT = 80
#: Rows of one shingle that a task holds at once, and the mark of a row whose run is longer.
RUN_ROWS, LONG_RUN = 1000, 2
PARITY_BITS = 2048
SKETCH_BITS = 20
SKETCH_PARTS = 16
#: Members compared with one copy of a leader's set; a larger group gets more copies.
MEMBERS_PER_TASK = 2000
#: Shingles that more than CROWD nodes share get LEADERS further leaders before pairs are made.
CROWD, LEADERS = 8, 8
_FACTORS = [np.uint64(2 * k + 0x9E3779B97F4A7C15) for k in range(SHINGLE_WORDS)]


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    starts, ends, first = texts.words()
    words = hash_spans(texts.data, starts, ends)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS):
        rolled = (rolled ^ words[k:k + n]) * factor
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(rolled[a:b - SHINGLE_WORDS + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            few = np.zeros(1, np.uint64)
            for k in range(a, b):
                few = mix(few + words[k]) + np.uint64(1)
            yield few
        else:
            yield np.zeros(0, np.uint64)


def _node(own: np.ndarray) -> int:
    """Name of a set: a hash over all its members; 0 is kept for empty sets."""
    if not len(own):
        return 0
    return int(mix(np.array([np.sum(mix(own ^ np.uint64(0x5851F42D4C957F2D)))], np.uint64) + np.uint64(len(own))).view(np.int64)[0])


def _first_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and node of each document; then this task's counts of shingles by bucket."""
    counts = np.zeros(1 << SKETCH_BITS, np.int32)
    names = ["doc_id", "n_shingles", "node", "part", "counts"]
    for rows, texts in slices(batches):
        sizes, nodes, seen = [], [], []
        for own in shingle_sets(texts):
            sizes.append(len(own))
            nodes.append(_node(own))
            seen.append(own >> np.uint64(64 - SKETCH_BITS))
        counts += np.bincount(np.concatenate(seen).astype(np.int64), minlength=len(counts)).astype(np.int32)
        n = len(sizes)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
    parts = np.split(counts, SKETCH_PARTS)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(SKETCH_PARTS, pa.int64())] * 3
        + [pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names)


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
        ["part", "counts"])


def _ranks(sketches: DataFrame) -> np.ndarray:
    """Rank of each bucket by the logarithm of its count, in quarters of a doubling; 1 MB in all."""
    parts = (sketches.repartition(SKETCH_PARTS, "part").mapInArrow(_add_counts, "part int, counts binary")
             .collect())
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(parts, key=lambda r: r["part"])])
    return np.minimum(127, 4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def _prefixes(ranks) -> Callable:
    """Prefix shingles of each document, as values whose order is the global order."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = ranks.value.astype(np.uint64) << np.uint64(56)
        for _, texts in slices(batches):
            tokens, nodes, counts, sizes = [], [], [], []
            for own in shingle_sets(texts):
                if n := len(own):
                    keep = n - (PERCENT * n + 99) // 100 + 1
                    ordered = rank[(own >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)] | (own & np.uint64((1 << 56) - 1))
                    tokens.append(np.sort(np.partition(ordered, keep - 1)[:keep] if keep < n else ordered))
                    nodes.append(_node(own))
                    counts.append(keep)
                    sizes.append(n)
            if counts:
                at = np.arange(sum(counts)) - np.repeat(np.cumsum([0, *counts[:-1]]), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), counts)),
                     pa.array(np.repeat(np.array(sizes, np.int64), counts) << 32 | at)], ["token", "node", "place"])
    return run


def _enough(size: np.ndarray, at: np.ndarray, other_size: np.ndarray, other_at: np.ndarray) -> np.ndarray:
    """Whether two sets can be linked if the shingles at these positions are their first common one."""
    left = np.minimum(size - at, other_size - other_at)
    return (100 + PERCENT) * left >= PERCENT * (size + other_size)


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by token, size and node: those that may link through their token.

    A row stays if a neighbour in its run has a similar size; in a run of two,
    the positions must fit as well. ``leader`` is the first node of the row's token
    and size band. A run longer than RUN_ROWS is handed on in pieces, with its last
    row carried along.
    """
    held = np.zeros((0, 6), np.int64)  # token, band, node, place, leader, state
    for batch in batches:
        token, band, node, place = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
        rows = np.concatenate([held, np.stack([token, band, node, place, node, np.zeros_like(node)], 1)])
        if not len(rows):
            continue
        same = rows[1:, 0] == rows[:-1, 0]
        rows = rows[np.concatenate([[True], ~(same & (rows[1:, 2] == rows[:-1, 2]))])]
        same = np.concatenate([[False], rows[1:, 0] == rows[:-1, 0]])
        grouped = same & np.concatenate([[False], rows[1:, 1] == rows[:-1, 1]])
        begin = np.maximum.accumulate(np.where(grouped, 0, np.arange(len(rows))))
        rows[:, 4] = rows[begin, 4]
        size, at = rows[:, 3] >> 32, rows[:, 3] & 0xFFFFFFFF
        next_same = np.append(same[1:], False)
        two = same & ~np.roll(same, 1) & ~next_same & (np.roll(rows[:, 5], 1) < LONG_RUN)
        near = same & (100 * np.roll(size, 1) >= PERCENT * size) & (~two | _enough(size, at, np.roll(size, 1), np.roll(at, 1)))
        rows[:, 5] |= near | np.append(near[1:], False)
        last = len(rows) - 1 - int(np.argmax(~same[::-1]))
        if len(rows) - last > RUN_ROWS:
            last = len(rows) - 1
            rows[last, 5] |= LONG_RUN
        held = rows[last:].copy()
        yield _postings(rows[:last])
    yield _postings(held)


def _postings(rows: np.ndarray) -> pa.RecordBatch:
    rows = rows[rows[:, 5] % LONG_RUN > 0]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[:, k])) for k in (0, 2, 3, 4)],
                                      ["token", "node", "place", "leader"])


def _parities(own: np.ndarray) -> np.ndarray:
    """For each of PARITY_BITS residues, whether an odd number of members has it; as 64-bit words."""
    odd = np.bincount((own % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _write_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        sets = list(shingle_sets(texts))
        yield pa.RecordBatch.from_arrays(
            [rows.column("node"), pa.array([len(own) for own in sets], pa.int64()),
             pa.array([_parities(own) for own in sets], pa.list_(pa.int64())), pa.array([own.tobytes() for own in sets], pa.binary())],
            ["node", "size", "parities", "members"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by leader, salt and role: each leader's set is followed by those to compare with it."""
    leader, own = None, None
    for batch in batches:
        found = []
        for key, other, members in zip(batch.column("leader").to_pylist(), batch.column("node").to_pylist(), batch.column("members")):
            values = np.frombuffer(members.as_buffer(), np.uint64)
            if other is None:
                leader, own = key, values
            elif key == leader:
                at = np.minimum(np.searchsorted(own, values), len(own) - 1)
                both = int(np.count_nonzero(own[at] == values))
                if 100 * both >= PERCENT * (len(own) + len(values) - both):
                    found.append((leader, other))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["leader", "node"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (leader, node) whose whole sets are similar enough."""
    marks = sets.select("node", "size", "parities")
    differing = F.expr("aggregate(zip_with(a.parities, b.parities, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)")
    pairs = stored(
        pairs.alias("p").join(marks.alias("a"), F.expr("p.leader = a.node")).join(marks.alias("b"), F.expr("p.node = b.node"))
        .where((100 + PERCENT) * differing <= (100 - PERCENT) * F.expr("a.size + b.size")).select("p.leader", "p.node"), "likely-pairs")
    salts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int").alias("salts"))
    small = F.broadcast if pairs.count() <= BROADCAST_IDS else (lambda table: table)
    members = sets.select("node", "members")
    own = (members.join(small(salts.withColumnRenamed("leader", "node")), "node")
           .select(F.col("node").alias("leader"), F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
                   F.lit(None).cast("long").alias("node"), "members"))
    others = (members.join(small(pairs.join(salts, "leader")), "node")
              .select("leader", F.pmod(F.xxhash64("node"), "salts").cast("int").alias("salt"), "node", "members"))
    return (own.union(others).repartition("leader", "salt")
            .sortWithinPartitions("leader", "salt", F.col("node").asc_nulls_first())
            .mapInArrow(_compare, "leader long, node long"))


def _split(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings of the shingles whose nodes lie in several components, with the largest of them, ``main``."""
    rows = (postings.join(groups, "node", "left")
            .select("token", "node", F.coalesce("component", "node").alias("component"),
                    F.shiftright("place", 32).alias("size"), F.col("place").bitwiseAND((1 << 32) - 1).alias("at")))
    largest = (rows.groupBy("token", "component").count().groupBy("token")
               .agg(F.max(F.struct("count", "component"))["component"].alias("main"),
                    F.count("*").alias("parts"), F.sum("count").alias("n")).where("parts > 1"))
    return stored(rows.join(largest, "token"), "split-shingles")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Class of near copies of every document.

    ``documents`` needs doc_id and text; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach. A text of one to four words is a single shingle. A null or empty text
    has none and stands alone. Rows without doc_id or with a repeated one are compared
    as documents of their own; the component_id is null if no row of a class has a doc_id.
    An empty table gives an empty result.
    """
    if has_unique_ids(documents, "doc_id"):
        return _classes(documents)
    rows = numbered(documents.select("doc_id", "text"))
    classes = _classes(rows.select(F.col("row").alias("doc_id"), "text")).withColumnsRenamed({"doc_id": "row", "component_id": "class"})
    named = stored(rows.select("row", "doc_id").join(classes, "row"), "named-classes")
    smallest = named.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "class").select("doc_id", "n_shingles", "component_id")


def _classes(documents: DataFrame) -> DataFrame:
    """``near_duplicates`` of documents with unique ids."""
    spark = documents.sparkSession
    prepare(spark)
    documents = documents.select("doc_id", "text")
    first = stored(documents.mapInArrow(_first_pass, "doc_id long, n_shingles long, node long, part int, counts binary"),
                   "shingle-sets")
    rows = first.where("part is null").select("doc_id", "n_shingles", "node")
    ranks = spark.sparkContext.broadcast(_ranks(first.where("part is not null").select("part", "counts")))

    band = F.floor(F.log(F.shiftright("place", 32).cast("double")) / F.log(F.lit(100 / PERCENT))).cast("int")
    postings = stored(
        documents.mapInArrow(_prefixes(ranks), "token long, node long, place long")
        .select("token", band.alias("band"), "node", "place").repartition("token")
        .sortWithinPartitions("token", F.shiftright("place", 32), "node")
        .mapInArrow(_shared, "token long, node long, place long, leader long"), "shared-shingles")

    nodes = postings.select("node").distinct()
    named = stored(rows.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(nodes, "node"), "shared-nodes")
    wanted = F.broadcast(named) if named.count() <= BROADCAST_IDS else named
    sets = stored(documents.join(wanted, "doc_id").select("node", "text")
                  .mapInArrow(_write_sets, "node long, size long, parities array<long>, members binary"), "compared-sets")

    pairs = stored(postings.where("leader <> node").select("leader", "node").distinct(), "leader-pairs")
    links = stored(_linked(pairs, sets), "leader-links")
    split = _split(postings, components(links))
    leaders = [F.min(F.struct(F.xxhash64("node", F.lit(k)), "node"))["node"].alias(f"l{k}") for k in range(LEADERS)]
    crowded = split.where(f"n > {CROWD} and component = main").groupBy("token").agg(*leaders)
    again = stored(split.where("component <> main").join(crowded, "token")
             .select(F.explode(F.array(*[f"l{k}" for k in range(LEADERS)])).alias("leader"), "node").distinct()
                   .join(pairs, ["leader", "node"], "left_anti"), "more-leader-pairs")
    links = stored(links.union(_linked(again, sets)), "more-leader-links")

    split = _split(postings, components(links))
    a, b = split.where("component <> main").alias("a"), split.alias("b")
    rest = (a.join(b, F.expr("a.token = b.token and a.component <> b.component")
                   & F.expr("b.component = b.main or a.component < b.component")
                   & F.expr(f"100 * least(a.size, b.size) >= {PERCENT} * greatest(a.size, b.size)")
                   & F.expr(f"{100 + PERCENT} * least(a.size - a.at, b.size - b.at)"
                            f" >= {PERCENT} * (a.size + b.size)"))
            .select(F.col("a.node").alias("leader"), F.col("b.node").alias("node")).distinct())
    rest = stored(rest.join(pairs, ["leader", "node"], "left_anti"), "other-pairs")
    more = _linked(rest, sets)
    groups = components(stored(links.union(more), "all-links"))

    smallest = (groups.join(named, groups["node"] == named["node"])
                .select(groups["node"], "component", "doc_id"))
    smallest = smallest.join(smallest.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    singles = rows.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("own"))
    classes = singles.join(smallest.select("node", "component_id"), "node", "left")
    return (rows.join(classes, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "own", "doc_id").alias("component_id")))
