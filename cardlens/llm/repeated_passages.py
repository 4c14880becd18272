"""Remove passages that occur more than once anywhere in a corpus, by seed and extend.

1. Seeds. Of the word runs within a window of ``window`` words, the one with the
   smallest hash is its seed. Equal windows choose the same seed, so two documents
   can only share a window if they share a seed.
2. Join. Seeds are sorted over the whole corpus, and each is compared with its
   neighbours. One that stands alone is dropped. If a neighbour's surroundings are equal
   as far as the seed's windows reach, all these windows are repeated.
3. Extend. Where surroundings differ, the match ends somewhere near: the seed's windows
   are written out and sorted in the same way, which shows how far it goes to both sides.

Neighbours in a sorted table are all that is ever compared. A passage that a
third of all documents share is spread over many tasks and costs one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardlens.llm.common import BYTE_VALUES, Texts, hash_spans, mix, numbered, prepare, slices, stored

#: What is known of a seed: its windows are repeated, or have to be compared.
REPEATED, OPEN = 1, 2
_PLACE_BITS = np.uint64((1 << 31) - 1)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two things in this order, from their hashes."""
    return mix(a * np.uint64(0xD1342543DE82EF95) + b)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, put together from runs of 1, 2, 4, ... words."""
    n = max(0, len(words) - length + 1)
    out, done, size = None, 0, 1
    while n:
        if length & size:
            out = words[:n] if out is None else _joined(out, words[done:done + n])
            done += size
        if done == length:
            break
        words, size = _joined(words[:-size], words[size:]), 2 * size
    return out if n else np.zeros(0, np.uint64)


def _smallest(keys: np.ndarray, length: int) -> np.ndarray:
    """Smallest of each ``length`` consecutive keys."""
    size = 1
    while 2 * size <= length:
        keys, size = np.minimum(keys[:-size], keys[size:]), 2 * size
    return keys if size == length else np.minimum(keys[:size - length], keys[length - size:])


@dataclass
class Seeds:
    """The seeds of some texts: ``first_seed`` of each text, and the windows ``low`` to ``high`` (by first word) that chose each."""
    first_word: np.ndarray
    first_seed: np.ndarray
    low: np.ndarray
    high: np.ndarray
    seed: np.ndarray
    around: np.ndarray
    windows: np.ndarray


def find_seeds(texts: Texts, window: int) -> Seeds:
    starts, ends, first = texts.words()
    words = hash_spans(texts.data, starts, ends, BYTE_VALUES)
    length = max(1, window // 3)
    runs, windows = run_hashes(words, length), run_hashes(words, window)
    place = np.arange(len(runs), dtype=np.uint64)
    chosen = (_smallest((runs & ~_PLACE_BITS) | place, window - length + 1) & _PLACE_BITS).astype(np.int64) if len(windows) else np.zeros(0, np.int64)
    end = np.repeat(first[1:], np.diff(first))[:len(windows)]  # of the text that a window begins in
    whole = np.flatnonzero(np.arange(len(windows)) + window <= end)
    begins = np.flatnonzero(np.diff(chosen[whole], prepend=-1))
    low, high = whole[begins], whole[np.append(begins[1:], len(whole)) - 1] if len(whole) else whole
    at = chosen[low]
    # The first and the last window overlap, so together they hold all words of those between.
    around = _joined(_joined(windows[low], windows[high]), ((high - low) << 32 | (at - low)).astype(np.uint64))
    return Seeds(first, np.searchsorted(low, first), low, high, runs[at], around, windows)


def _write_seeds(window: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            found = find_seeds(texts, window)
            counts = np.diff(found.first_seed)
            number = np.arange(len(found.low)) - np.repeat(found.first_seed[:-1], counts)
            row = np.repeat(rows.column("row").to_numpy(), counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.seed.view(np.int64)), pa.array(found.around.view(np.int64)), pa.array(row), pa.array(number.astype(np.int32))],
                ["seed", "around", "row", "number"])
    return run


def _neighbours(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """Columns of sorted rows; how many of the first ``keys`` columns agree with the row before and the row after; and which rows begin or end the task."""
    held, before = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy() for c in batch.columns]
        begins = held is None
        if not begins:
            columns = [np.concatenate([a, b]) for a, b in zip(held, columns)]
        equal = np.cumprod([c[1:] == c[:-1] for c in columns[:keys]], axis=0).sum(0)
        previous, border = np.append(before, equal), np.zeros(len(columns[0]), bool)
        border[0] = begins or was_border
        yield [c[:-1] for c in columns], previous[:-1], equal, border[:-1]
        held, before, was_border = [c[-1:] for c in columns], previous[-1], border[-1]
    if held is not None:
        yield held, np.array([before]), np.array([0]), np.array([True])


def _shared_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds that occur again. At the borders of a task this isn't known, so those stay open."""
    for (_, _, row, number), before, after, border in _neighbours(batches, 2):
        state = np.where((before == 2) | (after == 2), REPEATED, 0) | np.where((before == 1) | (after == 1) | border, OPEN, 0)
        keep = state > 0
        yield pa.RecordBatch.from_arrays([pa.array(row[keep]), pa.array(number[keep].astype(np.int64) << 2 | state[keep])], ["row", "found"])


def _extend(window: int) -> Callable:
    """For repeated seeds the words that their windows cover, and for open ones each window with its hash."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            seeds = find_seeds(texts, window)
            found = rows.column("found")
            counts = np.diff(found.offsets.to_numpy())
            found = found.flatten().to_numpy()
            text = np.repeat(np.arange(len(texts)), counts)
            at, row, begin = seeds.first_seed[text] + (found >> 2), rows.column("row").to_numpy()[text], seeds.first_word[text]
            sure, still_open = found & REPEATED > 0, found & OPEN > 0
            low, high = seeds.low[at], seeds.high[at]
            n = (high - low + 1)[still_open]
            start = np.repeat(low[still_open], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.nulls(int(sure.sum()), pa.int64()), pa.array(seeds.windows[start].view(np.int64))]),
                 pa.array(np.concatenate([row[sure], np.repeat(row[still_open], n)])),
                 pa.array(np.concatenate([(low - begin)[sure], start - np.repeat(begin[still_open], n)])),
                 pa.array(np.concatenate([(high - low)[sure] + window, np.full(len(start), window)]))],
                ["window", "row", "start", "length"])
    return run


def _repeated_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that occur again, and those at the borders of a task."""
    for columns, before, after, border in _neighbours(batches, 1):
        repeated = (before == 1) | (after == 1)
        keep = repeated | border
        yield pa.RecordBatch.from_arrays([*(pa.array(c[keep]) for c in columns), pa.array(repeated[keep]), pa.array(border[keep])],
                                         ["window", "row", "start", "length", "repeated", "border"])


def repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """(row, start, length) of word spans of ``documents`` (row, text) that together are all words covered by repeated windows."""
    seeds = stored(documents.select("row", "text").mapInArrow(_write_seeds(window), "seed long, around long, row long, number int"), "passage-seeds")
    order = ["seed", "around", "row", "number"]
    shared = stored(seeds.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_shared_seeds, "row long, found long")
                    .groupBy("row").agg(F.collect_list("found").alias("found")), "shared-seeds")
    spans = stored(documents.select("row", "text").join(shared, "row")
                   .mapInArrow(_extend(window), "window long, row long, start long, length long"), "passage-windows")
    order = ["window", "row", "start"]
    windows = stored(spans.where("window is not null").repartitionByRange(*order).sortWithinPartitions(*order)
                     .mapInArrow(_repeated_windows, "window long, row long, start long, length long, repeated boolean, border boolean"), "repeated-windows")
    borders = windows.where("border")  # two rows for each task at most
    across = borders.where("not repeated").join(borders.groupBy("window").count().where("count > 1"), "window", "left_semi")
    return (spans.where("window is null").select("row", "start", "length")
            .union(windows.where("repeated").select("row", "start", "length")).union(across.select("row", "start", "length")))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        starts, ends, first = texts.words()
        spans = rows.column("spans")
        text = np.repeat(np.arange(len(texts)), np.diff(spans.offsets.to_numpy()) if len(spans) else 0)
        start, length = (spans.flatten().field(k).to_numpy() for k in range(2))
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, first[text] + start, 1)
        np.add.at(depth, first[text] + start + length, -1)
        removed = np.cumsum(depth)[:-1] > 0
        gone = np.concatenate([[0], np.cumsum(removed)])
        # Each word left keeps the byte after it as a space, but for the last word of its text.
        doc = np.repeat(np.arange(len(texts)), np.diff(first))[~removed]
        begin, end = starts[~removed], ends[~removed]
        spaced = np.append(doc[1:] == doc[:-1], False) if len(doc) else np.zeros(0, bool)
        data = np.append(texts.data, np.uint8(32))
        data[end[spaced]] = 32
        inside = np.zeros(len(data) + 1, np.int8)
        inside[begin] += 1
        inside[end + spaced] -= 1
        keep = np.cumsum(inside, dtype=np.int8)[:-1] > 0
        offsets = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
        kept = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(gone[first])), kept], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Take out each word that lies in a run of ``window`` words which also stands anywhere else in the corpus.

    ``documents`` needs doc_id and text; other columns are ignored. Words are runs of anything
    but ASCII white space, compared as they are. Every copy of a passage goes, the
    first as well, and one that overlaps itself counts. Returns one row for each of
    ``documents``: doc_id, n_words, n_removed and kept_text, the words left, joined by single
    spaces. A null text is empty. Rows that share a doc_id, or have none, are documents
    of their own. An empty table gives an empty result.
    """
    prepare(documents.sparkSession)
    rows = numbered(documents.select("doc_id", "text"))
    spans = repeated_spans(rows, window).groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    none = F.array().cast("array<struct<start: bigint, length: bigint>>")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (rows.join(spans, "row", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
            .mapInArrow(_remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string"))
