"""Pack documents into token sequences, similar documents side by side.

Each document's words are hashed to a vector that a random projection takes to a
few dimensions. Documents are sorted by their place on a Hilbert curve through
that space, and the sorted stream of tokens is cut into sequences of fixed length.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from cardlens.llm.common import BYTE_VALUES, Texts, hash_spans, per_text, prepare, slices

SEQUENCE_TOKENS = 2048
DIMENSIONS, BITS = 4, 12
#: Spread of the projected vectors that the curve resolves best.
SPREAD = 10.0
#: Distinct words that a task remembers at most.
MAX_WORDS = 2_000_000


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative integers below 2**bits.

    From the highest bit down, the cube that holds the point is found, and the
    lower bits are reflected and rotated to its orientation; a Gray code orders
    the cubes of one level.
    """
    axes = [a.copy() for a in points.astype(np.int64).T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(axes)):
            here = (axes[axis] >> level) & 1 == 1
            swap = np.where(here, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] = np.where(here, axes[0] ^ low, axes[0] ^ swap)
            if axis:
                axes[axis] = axes[axis] ^ swap
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ flips) >> level) & 1
    return key


def curve_keys(texts: Texts) -> np.ndarray:
    """Place of each text on the curve; texts without words lie at its middle value of every axis."""
    starts, ends, first = texts.words()
    hashes = hash_spans(texts.data, starts, ends)
    some = np.maximum(1, np.diff(first))
    means = np.stack([per_text((hashes >> np.uint64(8 * k) & np.uint64(255)).astype(float) - 127.5, first) / some for k in range(DIMENSIONS)], 1)
    return hilbert_keys(np.minimum((1 << BITS) - 1, (1 << BITS) / (1 + np.exp(-2 * means / SPREAD))).astype(np.int64))


class WordEncoder:
    """Token ids of texts, with every distinct white-space separated word encoded once.

    White space separates tokens of such a tokenizer, so a text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.bounds, self.pool = np.array([0, 1]), np.array([self.end_id], np.uint32)  # entry 0: the end of a document

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given with their sorted hashes, which are merged into the known ones."""
        found = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        entries = len(self.bounds) - 1 + np.arange(len(found))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        places = np.searchsorted(self.hashes, hashes)
        self.hashes, self.at = np.insert(self.hashes, places, hashes), np.insert(self.at, places, entries)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text closed by the end id, and the number of ids of each text."""
        starts, ends, first = texts.words()
        own, once, back = np.unique(hash_spans(texts.data, starts, ends, BYTE_VALUES), return_index=True, return_inverse=True)
        if len(self.hashes) > MAX_WORDS:
            self.forget()
        known = np.zeros(len(own), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)] == own
        if not known.all():
            data = texts.data.tobytes()
            new = once[~known]
            self.learn(own[~known], [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        entries = np.insert(self.at[np.searchsorted(self.hashes, own)][back] if len(own) else np.zeros(0, np.int64), first[1:], 0)
        sizes = self.bounds[entries + 1] - self.bounds[entries]
        until = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.bounds[entries] - until + sizes, sizes) + np.arange(until[-1])]
        text_ends = until[first[1:] + np.arange(len(texts))]
        return ids, np.diff(text_ends, prepend=0)


def _encoder(tokenizer, end_id: int) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    key = (tokenizer.id if hasattr(tokenizer, "id") else hash(tokenizer.value), end_id)
    if _ENCODERS.get("key") != key:
        _ENCODERS.update(key=key, encoder=WordEncoder(tokenizer.value, end_id))
    return _ENCODERS["encoder"]


_ENCODERS: dict = {}


def _with_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text"), pa.array(curve_keys(texts))], ["doc_id", "text", "key"])


def _pack(tokenizer, end_id: int, length: int) -> Callable:
    """Cut the token stream of a sorted partition into sequences."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at = _encoder(tokenizer, end_id), 0
        sequences = TaskContext.get().partitionId() << 40
        for rows, texts in slices(batches):
            ids, sizes = encoder.encode(texts)
            begins = np.cumsum(sizes) - sizes
            cuts = np.arange(-at % length, len(ids), length)
            starts = np.union1d(begins, cuts)
            lengths = np.diff(starts, append=len(ids))
            doc = np.searchsorted(begins, starts, "right") - 1
            data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(4 * np.append(starts, len(ids))), data])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), pa.array(starts - begins[doc]), pa.array(lengths), pieces.cast(pa.binary()),
                 pa.array(sizes[doc]), pa.array(sequences + (at + starts) // length), pa.array((at + starts) % length)],
                ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
            at += len(ids)
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document within a sequence.

    ``documents`` needs doc_id and text; null text is empty and has just the end id.
    ``tokenizer_path`` names a tokenizer file whose tokens never span white space;
    the driver reads it and sends it to the tasks. Columns: doc_id, start (ids of the
    document before the piece), length, token_ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset (position in the sequence). Every sequence is
    full but the last of each partition of the curve.
    """
    spark = documents.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    kind = documents.schema["doc_id"]
    slim = documents.select("doc_id", "text")
    keyed = slim.mapInArrow(_with_keys, StructType([*slim.schema, StructField("key", LongType())]))
    return (keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
            .mapInArrow(_pack(tokenizer, end_id, length), f"doc_id {kind.dataType.simpleString()}, start long, length long, "
                        "token_ids binary, doc_tokens long, sequence_id long, offset long"))
