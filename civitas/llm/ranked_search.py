"""The best documents for each of many queries, scored together.

Queries, such as the items of a benchmark, share many of their terms. Their sums are
therefore planned together: terms that stand side by side in several queries are added up
once, and such sums are added up again, until each query is one node of a graph of sums. A
document fills in the weights of its terms and runs through the graph once, whatever the
number of queries that use a node.

The first pass over the texts counts documents and terms, the second one scores. Each task
keeps the best documents of each query, and these meet in one ranking.

A term is a run of ASCII letters, digits and any characters beyond ASCII, with A to Z in lower
case. A null text has no terms. Rows of queries that share an ``item_id`` are one query. Every
row of documents ranks for itself, repeated or not; rows without ``doc_id`` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.llm.wordhash import hashed_words
from civitas.sources.tables import read_table

BEST = 10
#: Queries planned at once. More queries take further passes; each query's result is the same.
BLOCK_QUERIES = 4096
#: Numbers held at once while documents run through the graph.
_CELLS = 1 << 22

_BYTES = np.arange(256)
_NOT_TERM = ~((_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)))


class SumGraph(NamedTuple):
    """``terms`` (sorted hashes) are nodes 0 to n-1. Each step adds two earlier nodes for each of
    its new nodes; ``results`` has the node of each query."""

    terms: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]
    results: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.terms) + sum(len(a) for a, _ in self.steps)


def shared_sums(queries: list[np.ndarray]) -> SumGraph:
    """Plan the sums of ``queries``, each an array of distinct term hashes, none of them empty.

    The terms of a query are put in order, those of most queries first, so that shared terms
    become neighbours. Each round replaces neighbours that occur together in several queries
    by their sum, and joins what is left only when no such pair remains.
    """
    terms, node, holders = np.unique(np.concatenate(queries), return_inverse=True, return_counts=True)
    query = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    order = np.lexsort((node, -holders[node], query))
    node, query = node[order], query[order]
    steps, count = [], len(terms)
    while len(node) > len(queries):
        side_by_side = query[1:] == query[:-1]
        pair = node[:-1] * count + node[1:]
        _, which, uses = np.unique(pair, return_inverse=True, return_counts=True)
        wanted = side_by_side & (uses[which] > 1)
        if not wanted.any():
            wanted = side_by_side
        # of a run of wanted pairs every second one is taken, as they overlap
        at = np.arange(len(wanted))
        start = np.maximum.accumulate(np.where(wanted & ~np.concatenate([[False], wanted[:-1]]), at, 0))
        taken = np.flatnonzero(wanted & ((at - start) % 2 == 0))
        sums, new = np.unique(pair[taken], return_inverse=True)
        steps.append((sums // count, sums % count))
        node[taken] = count + new
        count += len(sums)
        node, query = np.delete(node, taken + 1), np.delete(query, taken + 1)
    return SumGraph(terms, steps, node)


def _term_counts(texts: list[bytes | None], terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(first, lengths, text, term, times)``: the number of words of each text from ``first``
    on, and how many times a text holds which of ``terms``."""
    for first, _, words, offsets in hashed_words(texts, blank=_NOT_TERM):
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        known = np.flatnonzero(terms[at] == words)
        text = np.searchsorted(offsets, known, side="right") - 1
        pairs, times = np.unique(text * len(terms) + at[known], return_counts=True)
        yield first, np.diff(offsets), pairs // len(terms), pairs % len(terms), times


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _counter(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and term the number of documents; term -1 stands for documents and words of all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, lengths, _, term, _ in _term_counts(_texts(batch), terms):
                holders += np.bincount(term, minlength=len(terms))
                documents += int(np.count_nonzero(lengths))
                total += int(lengths.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({
            "term": np.append(held, -1), "documents": np.append(holders[held], documents), "words": np.append(np.zeros(len(held), np.int64), total)})
    return count


def _best(score: np.ndarray, doc: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores of each query; of equal scores the smaller ``doc_id``."""
    order = np.lexsort((doc, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _scorer(graph: SumGraph, weights: np.ndarray, documents: int, total: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, _CELLS // graph.nodes)
        top = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.ones(len(graph.results), np.int64)  # score from which a document may still enter
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, lengths, text, term, times in _term_counts(_texts(batch), graph.terms):
                damping = np.array([8 * (10 + 90 * n * documents // total) if n else 1 for n in lengths.tolist()], np.int64)
                value = weights[term] * (1_000_000_000 * times // (1000 * times + damping[text]))
                for a in range(0, len(lengths), at_once):
                    here = slice(*np.searchsorted(text, [a, a + at_once]))
                    sums = np.zeros((graph.nodes, min(at_once, len(lengths) - a)), np.int64)
                    sums[term[here], text[here] - a] = value[here]
                    done = len(graph.terms)
                    for left, right in graph.steps:
                        np.add(sums[left], sums[right], out=sums[done:done + len(left)])
                        done += len(left)
                    scores = sums[graph.results]
                    query, column = np.nonzero(scores >= least[:, None])
                    if len(query):
                        found = scores[query, column], ids[first + a + column], query
                        top = tuple(np.concatenate(pair) for pair in zip(top, found))
                        best = _best(*top, k)
                        top = tuple(x[best] for x in top)
                        full = np.flatnonzero(np.bincount(top[2], minlength=len(least)) == k)
                        least[full] = top[0][np.searchsorted(top[2], full, side="right") - 1]
        yield pa.RecordBatch.from_pydict(dict(zip(("score", "doc_id", "query"), top)))
    return search


def _ranked_block(texts: DataFrame, ids: list[int | None], queries: list[np.ndarray], k: int) -> DataFrame:
    graph = shared_sums(queries)
    counts = texts.select("text").mapInArrow(_counter(graph.terms), "term long, documents long, words long")
    counts = {r.term: r for r in counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()}
    documents, total = (counts[-1].documents, counts[-1].words) if -1 in counts else (0, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * (counts[t].documents if t in counts else 0) + 1)))
                        for t in range(len(graph.terms))], np.int64)
    found = texts.mapInArrow(_scorer(graph, weights, documents, total, k), "score long, doc_id long, query long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    # one row per query of the block
    names = texts.sparkSession.createDataFrame(list(enumerate(ids)), "query long, item_id long")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``documents`` (``doc_id, text``) for each
    of ``items`` (``item_id, text``).

    Only scores above 0 count, so an item may have fewer documents, or none if it has no terms.
    Equal scores rank by ``doc_id``. Statistics cover all documents.
    """
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    rows = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws("\n", F.collect_set("text")).alias("text")).toLocalIterator()
    out = texts.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while block := list(islice(rows, BLOCK_QUERIES)):
        ids, queries = [], []
        for first, last, words, offsets in hashed_words([r.text.encode() for r in block], blank=_NOT_TERM):
            for row, a, b in zip(block[first:last], offsets[:-1], offsets[1:]):
                if b > a:
                    ids.append(row.item_id)
                    queries.append(np.unique(words[a:b]))
        if queries:
            out = out.union(_ranked_block(texts, ids, queries, k))
    return out


def documents_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for each item of the benchmark."""
    return ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
