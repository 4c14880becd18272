"""Count the tokens of texts under a unigram vocabulary.

A word's segmentation is the one with the highest sum of piece scores. A task
segments its new distinct words together: NumPy finds the pieces at all places of all
words at once, and the forward scores of all words advance one character at a time.
Very long words are walked one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from cardlens.llm.common import BYTE_VALUES, hash_spans, per_text, prepare, slices

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Score of one byte of a character that no piece covers.
BYTE_SCORE = -20.0
#: Distinct words that a task remembers at most.
MAX_WORDS = 2_000_000
#: Characters of the longest word that is segmented together with others.
LONG_WORD = 100


def read_vocabulary(path: str) -> dict[str, float]:
    """Score of each piece of a SentencePiece model: the logarithm of a Zipf frequency at its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    return {piece: -log(rank + 10) for rank, piece in enumerate(pieces)}


def count_pieces(words: list[str], scores: dict[str, float]) -> list[int]:
    """Pieces in the best segmentation of each word; of equal scores the one with fewer pieces.

    Words in sorted order visit the trie depth first: ``path`` keeps the forward
    score and count of every node on the way to the present word.
    """
    longest = max(map(len, scores), default=0)
    found = [0] * len(words)
    path, before = [(0.0, 0)], ""
    for k in sorted(range(len(words)), key=words.__getitem__):
        word = WORD_START + words[k]
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del path[shared + 1:]
        for end in range(len(path), len(word) + 1):
            score, count = path[end - 1]
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            best = (score + size * BYTE_SCORE, count - size)
            for start in range(max(0, end - longest), end):
                if (own := scores.get(word[start:end])) is not None:
                    best = max(best, (path[start][0] + own, path[start][1] - 1))
            path.append(best)
        before = word
        found[k] = -path[-1][1]
    return found


class PieceTable:
    """The pieces as a trie in sorted arrays, which many words walk at once."""

    def __init__(self, scores: dict[str, float]):
        nodes = {"": 0}
        for piece in scores:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        del nodes[""]
        self.scores = scores
        self.letters = np.array(sorted({ord(p[-1]) for p in nodes}), np.int64)
        parents = np.array([nodes.get(p[:-1], 0) for p in nodes], np.int64)
        steps = self._steps(parents, np.array([ord(p[-1]) for p in nodes], np.int64))
        order = np.argsort(steps)
        self.steps, self.children = steps[order], order + 1
        self.own = np.array([np.nan] + [scores.get(p, np.nan) for p in nodes])

    def _steps(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return nodes * 0x110000 + letters

    def _matches(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First place, length and score of every piece that occurs in ``letters``; -1 is in no piece."""
        places = np.flatnonzero(np.isin(letters, self.letters))
        nodes = np.zeros(len(places), np.int64)
        found, size = [(places[:0], places[:0], self.own[:0])], 0
        while len(places):
            steps = self._steps(nodes, letters[places + size])
            at = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
            on = (self.steps[at] == steps) & (letters[places + size] >= 0)
            places, nodes, size = places[on], self.children[at[on]], size + 1
            own = self.own[nodes]
            whole = ~np.isnan(own)
            found.append((places[whole], np.full(whole.sum(), size), own[whole]))
        return tuple(np.concatenate(part) for part in zip(*found))

    def count(self, words: list[str]) -> np.ndarray:
        """The same counts as ``count_pieces``."""
        sizes = np.array([len(w) for w in words], np.int64) + 1
        counts = np.zeros(len(words), np.int64)
        is_long = sizes > LONG_WORD
        if is_long.any():
            counts[is_long] = count_pieces([words[k] for k in np.flatnonzero(is_long)], self.scores)
            short = np.flatnonzero(~is_long)
            counts[short] = self.count([words[k] for k in short])
            return counts
        if not words:
            return counts
        text = "".join(f"{WORD_START}{w}\n" for w in words)
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        ends = np.cumsum(sizes + 1) - 1
        letters[ends] = -1
        depth = np.arange(len(letters)) - np.repeat(ends - sizes, sizes + 1)
        # Every character can also stand as its bytes.
        single = np.flatnonzero(letters >= 0)
        n_bytes = 1 + (letters[single] >= 0x80) + (letters[single] >= 0x800) + (letters[single] >= 0x10000)
        best, fewest = np.full(len(letters), -np.inf), np.zeros(len(letters), np.int64)
        best[ends - sizes] = 0.0
        places, lengths, own = self._matches(letters)
        options = []
        for start, size, score, pieces in ((single, np.ones(len(single), np.int64), n_bytes * BYTE_SCORE, n_bytes),
                                           (places, lengths, own, np.ones(len(places), np.int64))):
            order = np.argsort(depth[start].astype(np.uint8), kind="stable")
            bounds = np.searchsorted(depth[start][order], np.arange(sizes.max() + 1))
            options.append((start[order], (start + size)[order], score[order], pieces[order], bounds))
        for k in range(sizes.max()):
            for start, end, score, pieces, bounds in options:  # no two options of one kind end at the same place
                part = slice(bounds[k], bounds[k + 1])
                start, end = start[part], end[part]
                total, count = best[start] + score[part], fewest[start] + pieces[part]
                better = (total > best[end]) | ((total == best[end]) & (count < fewest[end]))
                best[end[better]], fewest[end[better]] = total[better], count[better]
        return fewest[ends]


def _count(vocabulary) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for rows, texts in slices(batches):
            starts, ends, first = texts.words()
            own, once, back = np.unique(hash_spans(texts.data, starts, ends, BYTE_VALUES), return_index=True, return_inverse=True)
            new = np.ones(len(own), bool)
            if len(known):
                new = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] != own
            if new.any():
                data, at = texts.data.tobytes(), once[new]
                more = vocabulary.value.count([data[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
                if len(known) > MAX_WORDS:
                    keep = np.isin(known, own)
                    known, counts = known[keep], counts[keep]
                known, counts = np.concatenate([known, own[new]]), np.concatenate([counts, more])
                order = np.argsort(known)
                known, counts = known[order], counts[order]
            tokens = counts[np.searchsorted(known, own)][back] if len(own) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(per_text(tokens, first).astype(np.int64))],
                ["doc_id", "n_words", "n_tokens"])
    return run


def token_counts(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every document.

    Words are separated by ASCII white space. Null and empty texts have no
    tokens. Characters outside the vocabulary count one token per UTF-8 byte.
    """
    spark = documents.sparkSession
    prepare(spark)
    vocabulary = spark.sparkContext.broadcast(PieceTable(read_vocabulary(vocabulary_path)))
    schema = StructType([documents.schema["doc_id"], StructField("n_words", LongType()), StructField("n_tokens", LongType())])
    return documents.select("doc_id", "text").mapInArrow(_count(vocabulary), schema)
