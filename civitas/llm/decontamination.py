"""Benchmark decontamination: find test items that leaked into training documents.

The test items are the indexed side: an inverted index with BM25 weights, scaled so that a
passage holding a whole item scores 1. Every passage of every document is a query. In the
manner of block-max WAND, a block of items is opened only if the largest weights that the
passage could reach in it add up to the threshold. All items above the threshold are then
verified: most five-word shingles of both question and answer must stand in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.wordhash import SHINGLE_WORDS, constants, hashed_words, mix
from civitas.sources.tables import read_table

K1, B = 1.2, 0.75
#: BM25 score, as a part of the item's own, from which a passage is verified.
THRESHOLD = 0.6
#: Part of the score that the most common words may bring; they open no block alone.
COMMON = 0.3
#: Part of an item's shingles that must be found.
OVERLAP = 0.75
BLOCK_ITEMS = 8
#: Items in one index. More items take further passes over the documents.
INDEX_ITEMS = 50_000

_LETTERS = constants(256, 41)
_LETTERS[65:91] = _LETTERS[97:123]
_BYTES = np.arange(256)
#: Words are runs of letters and digits; bytes of other alphabets count as letters.
_BREAK = ~((_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)))
_PLACE = constants(SHINGLE_WORDS, 42)


def _words(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, _, words, offsets in hashed_words(texts, _LETTERS, _BREAK):
        yield first, words, offsets


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    m = max(0, len(words) - n + 1)
    return mix(sum((words[k:k + m] * _PLACE[k] for k in range(n)), np.zeros(m, np.uint64)))


class Item(NamedTuple):
    item_id: int
    n: int  # words in a shingle: five, or all words of a shorter item
    question: np.ndarray
    answer: np.ndarray


class ItemIndex:
    """Blocks of items with the weight of each word in each item."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        entries = []
        for first, words, offsets in _words([(t or "").encode() for t in texts]):
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                if b > a:
                    entries.append((ids[first + i], texts[first + i], words[a:b]))
        entries.sort(key=lambda e: (np.sort(e[2]).tolist()[:4], e[0]))
        self.items = [self._parts(*e) for e in entries]
        self.passage = 2 * max([32, *(len(w) for *_, w in entries)])
        self.terms, df = np.unique(np.concatenate([np.unique(w) for *_, w in entries] or [np.empty(0, np.uint64)]), return_counts=True)
        idf = np.log(1 + (len(entries) - df + 0.5) / (df + 0.5))
        mean = np.mean([len(w) for *_, w in entries] or [1])
        self.weights: list[tuple[np.ndarray, np.ndarray]] = []
        for *_, w in entries:
            term, tf = np.unique(w, return_counts=True)
            at = np.searchsorted(self.terms, term)
            weight = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(w) / mean))
            self.weights.append((at, weight / weight.sum()))
        self._build_blocks(df)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms >> np.uint64(44)] = True

    @staticmethod
    def _parts(item_id: int, text: str, words: np.ndarray) -> Item:
        """Question and answer: what stands before and after the last question mark, or the
        two halves of an item without one. A shingle with a word of the answer is the answer's."""
        n = min(SHINGLE_WORDS, len(words))
        grams = _grams(words, n)
        before = text.rpartition("?")[0].encode()
        asked = next((len(w) for _, w, _ in _words([before])), 0) if before else 0
        cut = asked if 0 < asked < len(words) else len(words) // 2
        cut = max(0, cut - n + 1)
        return Item(item_id, n, np.unique(grams[:cut]), np.unique(grams[cut:]))

    def _build_blocks(self, df: np.ndarray) -> None:
        """Per block the largest weight of each rarer word, and the most that common words bring."""
        common = np.zeros(len(self.terms), bool)
        brought = np.zeros(len(self.items))
        holders: dict[int, list[tuple[int, float]]] = {}
        for i, (terms, weights) in enumerate(self.weights):
            for t, w in zip(terms.tolist(), weights.tolist()):
                holders.setdefault(t, []).append((i, w))
        for t in np.argsort(-df, kind="stable").tolist():
            where, w = (np.array(x) for x in zip(*holders[t]))
            if (brought[where] + w).max() > COMMON:
                break
            brought[where] += w
            common[t] = True
        self.common = common
        starts = np.arange(0, len(self.items), BLOCK_ITEMS)
        self.base = np.maximum.reduceat(brought, starts) if len(starts) else brought
        best: dict[tuple[int, int], float] = {}
        for t, rows in holders.items():
            if not common[t]:
                for i, w in rows:
                    key = (t, i // BLOCK_ITEMS)
                    best[key] = max(best.get(key, 0), w)
        keys = sorted(best)
        self.block = np.array([b for _, b in keys], np.int64)
        self.most = np.array([best[k] for k in keys])
        self.first = np.searchsorted(np.array([t for t, _ in keys], np.int64), np.arange(len(self.terms) + 1))

    def leaks(self, texts: list[bytes | None]) -> Iterator[tuple[int, int, float, float, float]]:
        """``(text number, item_id, score, question overlap, answer overlap)`` of every leak."""
        step = self.passage // 2
        for first, words, offsets in _words(texts):
            at = np.flatnonzero(self.maybe[words >> np.uint64(44)])
            term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
            real = self.terms[term] == words[at]
            at, term = at[real], term[real]
            owner = np.searchsorted(offsets, at, "right") - 1
            # half-passages are numbered through all texts; a passage is one half and the next
            halves = np.concatenate([[0], np.cumsum(-(-np.diff(offsets) // step) + 1)])
            half = halves[owner] + 1 + (at - offsets[owner]) // step
            found: dict[tuple[int, int], tuple[float, float, float]] = {}
            for passage, block in zip(*self._open(half, term)):
                text = int(np.searchsorted(halves, passage, "right") - 1)
                start = int(offsets[text] + max(0, passage - halves[text] - 1) * step)
                inside = words[start:min(start + self.passage, int(offsets[text + 1]))]
                present = np.zeros(len(self.terms), bool)
                present[term[np.searchsorted(at, start):np.searchsorted(at, start + len(inside))]] = True
                for i in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                    terms, weights = self.weights[i]
                    score = float(weights[present[terms]].sum())
                    if score >= THRESHOLD and (hit := self._verified(self.items[i], inside)):
                        key = (first + text, self.items[i].item_id)
                        found[key] = max(found.get(key, (0, 0, 0)), (score, *hit))
            for (text, item), values in sorted(found.items()):
                yield text, item, *values

    def _open(self, half: np.ndarray, term: np.ndarray) -> tuple[list[int], list[int]]:
        """Passages and blocks whose largest weights reach the threshold."""
        rare = ~self.common[term]
        half, term = half[rare], term[rare]
        size = len(self.terms)
        pairs = np.unique(np.concatenate([half * size + term, (half - 1) * size + term]))
        passage, term = pairs // size, pairs % size
        counts = self.first[term + 1] - self.first[term]
        row = np.repeat(np.arange(len(term)), counts)
        posting = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[term][row]
        key, place = np.unique(passage[row] * len(self.base) + self.block[posting], return_inverse=True)
        bound = np.bincount(place, self.most[posting], len(key)) + self.base[key % len(self.base)]
        key = key[bound >= THRESHOLD - 1e-9]
        return (key // len(self.base)).tolist(), (key % len(self.base)).tolist()

    @staticmethod
    def _verified(item: Item, words: np.ndarray) -> tuple[float, float] | None:
        grams = _grams(words, item.n)
        share = [float(np.isin(part, grams).mean()) if len(part) else 1.0 for part in (item.question, item.answer)]
        return (share[0], share[1]) if min(share) >= OVERLAP else None


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all of ``item_id, text``, each of bounded size."""
    parts = -(-benchmark.count() // INDEX_ITEMS)
    for k in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).select("item_id", "text").collect()
        index = ItemIndex([r[0] for r in rows], [r[1] for r in rows])
        if index.items:
            yield index


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every test item found in every document.

    ``documents`` needs ``doc_id, text``, ``benchmark`` needs ``item_id, text``; other
    columns are ignored. Returns ``doc_id, item_id, score, question_overlap,
    answer_overlap``; clean documents have no row. Items and texts that are null or without
    words match nothing. An item of fewer than five words must occur as it stands. Repeated
    rows are reported once each.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    out = documents.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark):
        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.leaks(batch.column(1).to_pylist()))
                ids = batch.column(0).take(pa.array([f[0] for f in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([f[1] for f in found], pa.int64()), *[pa.array([f[k] for f in found], pa.float64()) for k in (2, 3, 4)]],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        out = out.union(rows.mapInArrow(search, schema))
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no test item is found, with all their columns."""
    for index in item_indexes(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[f[0] for f in index.leaks(batch.column("text").cast(pa.binary()).to_pylist())]] = False
                yield batch.filter(pa.array(keep))
        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test items of the benchmark table found in the table of documents."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
