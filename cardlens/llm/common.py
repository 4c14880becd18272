"""Helpers shared by the text operators: intermediate tables, bounded slices of
text, and words with their hashes computed on whole byte arrays at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardlens.session import ensure_workers_import, scratch_dir

#: Bytes of text that a task works on at once; one longer text is taken alone.
SLICE_BYTES = 1 << 19
#: Rows in a batch that passes between Spark and Python.
BATCH_ROWS = 1000
#: Bytes that are hashed in one step.
WINDOW = 1 << 18
#: Largest table of ids (in rows) that is broadcast; a longer one is shuffled.
BROADCAST_IDS = 1_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
IS_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: Letters of other scripts and accented letters are bytes from 128 on.
IS_LETTER = IS_UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def prepare(spark: SparkSession) -> None:
    """Let the session's Python workers import this package, and hand them texts in batches of few rows.

    Texts can be long, and a batch lies in memory as a whole.
    """
    ensure_workers_import(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(rows)) > BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back."""
    spark = df.sparkSession
    path = scratch_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def has_unique_ids(rows: DataFrame, name: str) -> bool:
    """Whether the column ``name`` holds whole numbers, none of them null or repeated."""
    whole = rows.schema[name].dataType.simpleString() in ("int", "bigint")
    return whole and rows.groupBy(name).count().where(f"{name} is null or count > 1").isEmpty()


def numbered(rows: DataFrame, name: str = "doc_id") -> DataFrame:
    """``rows`` with ``row``, a number that no other row has: the id ``name``, or a new one if ids are null or repeated anywhere."""
    if has_unique_ids(rows, name):
        return rows.withColumn("row", F.col(name).cast("long"))
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them serves as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random 64-bit value per byte, for case-sensitive and for lower-cased hashes.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
LOWER_VALUES = BYTE_VALUES[LOWER]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    ones = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([ones, np.full(n, m, np.uint64)])) for m in (_MULTIPLIER, inverse))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """64-bit hash of each byte span; the spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + WINDOW, "right")))
        n = int(ends[j - 1] - base)
        power, inverse = _powers(max(n, WINDOW))
        run = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[base:base + n]] * power[:n], out=run[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (run[last] - run[first]) * inverse[first]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


class Texts:
    """Texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``. Null counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.data = (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
                     if data is not None else np.zeros(0, np.uint8))
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all maximal runs of ``word_bytes``, and the first word's index per text (and the total)."""
        inside = word_bytes[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        full = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[full] = inside[full]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        stops[last] = inside[last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.offsets)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The rows in slices of at most SLICE_BYTES of text, or of one row."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        i = 0
        while i < batch.num_rows:
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            part = batch.slice(i, j - i)
            yield part, Texts(part.column(column))
            i = j


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds ``first``, as doubles; 0 where there are none."""
    run = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return run[first[1:]] - run[first[:-1]]
