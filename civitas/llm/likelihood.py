"""Pseudo-likelihood of documents under a masked word model.

A small network predicts each word from the three words on either side. The sum of the
logarithms of these predictions, over all words, scores a document: fluent text scores
higher than word salad of the same length.

The network predicts word classes: each of the most frequent words is one, all others share
one. The probability of a word is that of its class times the word's share of the class, so
a rare word scores by its own count in the whole corpus.

The network is trained with numpy inside Spark tasks: in each round every task starts from
the same weights, learns the words of some of its documents, each from its neighbours, and
the weights of all tasks are averaged. After the last round every word has been learned once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.wordhash import hashed_words
from civitas.operators.ordering import frozen
from civitas.sources.tables import read_table

#: Word classes: the most frequent words, and one class for all others.
WORDS = 256
SIDE = 3
HIDDEN = 16
#: Each round learns one document in so many, and the next round others.
ROUNDS = 2
#: At most so many words have their counts sent to every task; the others are joined.
COMMON = 1 << 16
RATE = 0.1
_STEEP = 80  # scores up to this size have finite exponentials
_ROWS = 1024  # words predicted at once: their working arrays stay in the cache
_SHAPES = {"seen": (WORDS + 1, HIDDEN), "place": (2 * SIDE, HIDDEN), "out": (HIDDEN, WORDS), "bias": (WORDS,)}

Weights = dict[str, np.ndarray]


def _flat(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in _SHAPES])


def _shaped(flat: np.ndarray) -> Weights:
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES.values()])
    return {k: part.reshape(s).astype(np.float32) for (k, s), part in zip(_SHAPES.items(), np.split(flat, ends[:-1]))}


def first_weights(counts: np.ndarray) -> Weights:
    """Weights that predict every word by its frequency alone."""
    random = np.random.default_rng(71)
    weights = {k: random.normal(0, 0.1, s).astype(np.float32) for k, s in _SHAPES.items()}
    weights["place"] += 1
    weights["bias"] = np.log((counts + 1) / (counts + 1).sum()).astype(np.float32)
    return weights


def _found(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return at, table[at] == words


class Reader:
    """Turns texts into word classes with the neighbours of each word.

    ``vocabulary`` has the words with a class of their own.
    """

    def __init__(self, vocabulary: np.ndarray):
        self.order = np.argsort(vocabulary)
        self.sorted = vocabulary[self.order]

    def classes(self, words: np.ndarray) -> np.ndarray:
        at, known = _found(self.sorted, words)
        return np.where(known, self.order[at] + 1, 0) if len(self.sorted) else np.zeros(len(words), np.int64)

    def read(self, texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``first text, words, classes with gaps between texts, place of each word, offsets``."""
        for first, _, words, offsets in hashed_words(texts):
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            place = np.arange(len(words)) + SIDE * (owner + 1)
            padded = np.full(len(words) + SIDE * len(offsets), WORDS)
            padded[place] = self.classes(words)
            yield first, words, padded, place, offsets


_AROUND = np.array([k for k in range(-SIDE, SIDE + 1) if k])


def _predict(w: Weights, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer with a last column of ones, and the score of each class, from the classes on both sides."""
    hidden = np.ones((len(near), HIDDEN + 1), np.float32)
    hidden[:, :HIDDEN] = np.tanh(sum(w["seen"].take(near[:, k], 0) * w["place"][k] for k in range(2 * SIDE)))
    scores = hidden @ np.vstack([w["out"], w["bias"] - w["bias"].max()])
    if np.abs(w["out"]).sum(axis=0).max() > _STEEP:
        scores -= scores.max(axis=1, keepdims=True)
    return hidden, scores


_ONES = np.ones(WORDS, np.float32)


def log_probabilities(w: Weights, padded: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log-probability of the class of the word at each place."""
    out = np.empty(len(place))
    for at in range(0, len(place), _ROWS):
        here = place[at:at + _ROWS]
        _, scores = _predict(w, padded[here[:, None] + _AROUND])
        own = scores[np.arange(len(here)), padded[here]]
        out[at:at + _ROWS] = own - np.log(np.exp(scores, out=scores) @ _ONES)
    return out


def learn(w: Weights, past: Weights, padded: np.ndarray, place: np.ndarray) -> None:
    """Adjust the weights to the words at ``place``; ``past`` sums squared gradients."""
    for at in range(0, len(place), _ROWS):
        here = place[at:at + _ROWS]
        near = padded[here[:, None] + _AROUND]
        hidden, scores = _predict(w, near)
        error = np.exp(scores, out=scores)
        error *= (1 / (error @ _ONES * len(here)))[:, None]
        error[np.arange(len(here)), padded[here]] -= np.float32(1 / len(here))
        back = (error @ w["out"].T) * (1 - hidden[:, :HIDDEN] ** 2)
        out = hidden.T @ error
        cells = (near[:, :, None] * HIDDEN + np.arange(HIDDEN)).ravel()
        seen = np.zeros(w["seen"].size, np.float32)
        np.add.at(seen, cells, (back[:, None] * w["place"]).ravel())
        change = {"out": out[:HIDDEN], "bias": out[HIDDEN], "seen": seen.reshape(w["seen"].shape),
                  "place": np.stack([np.einsum("ij,ij->j", back, w["seen"].take(near[:, k], 0)) for k in range(2 * SIDE)])}
        for name, g in change.items():
            past[name] += g * g
            w[name] -= RATE * g / np.sqrt(past[name] + 1e-8)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words, _ in hashed_words(batch.column(0).to_pylist()):
            word, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def _trained(weights: Weights, reader: Reader, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = {k: v.copy() for k, v in weights.items()}
        past = {k: np.full_like(v, 1e-4) for k, v in w.items()}
        learned = 0
        for batch in batches:
            for _, _, padded, place, _ in reader.read(batch.column(0).to_pylist()[turn::ROUNDS]):
                learn(w, past, padded, place)
                learned += len(place)
        if learned:
            yield pa.RecordBatch.from_arrays([pa.array([float(learned)]), pa.array([_flat(w).astype(float).tolist()])], names=["n", "w"])
    return run


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each word (its hash) occurs in the binary column of ``texts``."""
    return frozen(texts.mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def train(texts: DataFrame, counts: DataFrame) -> tuple[Weights, np.ndarray]:
    """Weights and vocabulary (word hashes) learned from the binary column of ``texts``."""
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS - 1).collect()
    total = counts.agg(F.sum("n")).first()[0] or 0
    vocabulary = np.array([r.word for r in top], np.int64).view(np.uint64)
    known = np.zeros(WORDS)
    known[1:len(top) + 1] = [r.n for r in top]
    known[0] = total - known.sum()
    weights, reader = first_weights(known), Reader(vocabulary)
    for turn in range(ROUNDS):
        parts = texts.mapInArrow(_trained(weights, reader, turn), "n double, w array<double>")
        sums = (parts.select("n", F.posexplode("w").alias("k", "x")).groupBy("k")
                .agg((F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("x")).collect())  # one row for each weight
        if sums:
            weights = _shaped(np.array([x for _, x in sorted(sums)]))
    return weights, vocabulary


def _common(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, sorted, and their counts: at most COMMON, down to a power of two."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    least, words = 63, 0
    for power, size in sorted(sizes, reverse=True):
        words += size
        if words > COMMON:
            break
        least = power
    table = counts.where(F.floor(F.log2("n")) >= least).toArrow()
    word = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)
    return word[order], table["n"].to_numpy()[order]


def score(rows: DataFrame, counts: DataFrame, weights: Weights, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, per_token`` of rows of ``doc_id`` and binary ``text``.

    A word that ``counts`` lacks scores as one that occurs once.
    """
    reader = Reader(vocabulary)
    common, times = _common(counts)
    own = vocabulary.view(np.int64).tolist()
    others = counts.where(~F.col("word").isin(own)).agg(F.sum("n")).first()[0] or 1
    shares = np.log(times / others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, padded, place, offsets in reader.read(batch.column(1).to_pylist()):
                logs = log_probabilities(weights, padded, place)
                shared = np.flatnonzero(padded[place] == 0)
                at, known = _found(common, words[shared])
                logs[shared[known]] += shares[at[known]]
                rare = shared[~known]
                sums = np.concatenate([[0], np.cumsum(logs)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(offsets) - 1), pa.array(np.diff(offsets), pa.int64()),
                     pa.array(sums[offsets[1:]] - sums[offsets[:-1]]),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, offsets), pa.int32()), pa.array(words[rare].view(np.int64)))],
                    names=["doc_id", "n_tokens", "logs", "rare"])

    scored = rows.mapInArrow(run, "doc_id long, n_tokens long, logs double, rare array<long>")
    scored = frozen(scored.withColumn("row", F.monotonically_increasing_id()))
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(1)) / F.lit(float(others)))).alias("rest")))
    total = F.col("logs") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood"), F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("per_token"))


def pseudo_likelihoods(documents: DataFrame) -> DataFrame:
    """Train on all documents and score each of them.

    ``documents`` needs ``doc_id, text``; other columns are ignored. Returns a row per input
    row: ``doc_id, n_tokens, log_likelihood`` (sum over all words) and ``per_token``. A text
    without words, or null, has a likelihood of 0 and a null per_token.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counts = word_counts(rows.select("text"))
    return score(rows, counts, *train(rows.select("text"), counts))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every row of the table of documents."""
    return pseudo_likelihoods(read_table(spark, sf_dir, "documents"))
