"""Spelling variants: words one edit apart, grouped under their common form.

Words are points: their length and how often they hold each letter. One edit changes at most
two of these letter counts by one each, so near words lie close together and a k-d tree finds
them: a box of the tree is searched only if it is near enough to the word. For each length,
words of the same length may differ by 2, words one letter longer by 1. What the boxes hold is
then compared letter by letter.

A coarse tree, fitted to a sample of the words, deals all words out to cells. A word goes to
its own cell and, to search there, to every other cell near enough. Each cell is one group of
bounded size with a finer tree of its own. No pair of near words is missed, whatever the
sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.columns import lower_ascii
from civitas.operators.ordering import frozen

LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A near word that occurs so many times as often is the word's form.
FORM_RATIO = 10
#: Words to which the coarse tree is fitted, and about how many words a cell gets.
SAMPLE_WORDS, CELL_WORDS = 100_000, 32_768
_LEAF, _QUERIES, _CELLS = 128, 8192, 1 << 22

#: a to z count by themselves, the letters beyond ASCII in six classes.
_CLASS = np.concatenate([np.full(97, 26), np.arange(26), np.full(69, 26), 26 + np.arange(64) % 6]).astype(np.int64)
_CLASSES = 32


class Words(NamedTuple):
    letters: np.ndarray  # one byte each (Latin-1), word after word
    start: np.ndarray
    length: np.ndarray

    def rows(self, which: np.ndarray, length: int) -> np.ndarray:
        return self.letters[self.start[which][:, None] + np.arange(length)]


def _words(texts: list[str]) -> Words:
    length = np.array([len(t) for t in texts], np.int64)
    return Words(np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.cumsum(length) - length, length)


def letter_counts(words: Words) -> np.ndarray:
    """Letter counts of each word in 64 bits: for each class, whether it occurs once, and twice.

    The number of differing bits is at most the sum of the differences of all letter counts.
    """
    n = len(words.length)
    owner = np.repeat(np.arange(n), words.length)
    counts = np.bincount(owner * _CLASSES + _CLASS[words.letters], minlength=n * _CLASSES).reshape(n, _CLASSES)
    return np.packbits(np.hstack([counts >= 1, counts >= 2]), axis=1).view(np.uint64)[:, 0]


class Box(NamedTuple):
    """Words with letter counts and lengths between two bounds."""

    shortest: int
    longest: int
    low: np.uint64
    high: np.uint64
    rows: np.ndarray  # words of a box that isn't divided further
    parts: tuple[Box, ...]


def tree(counts: np.ndarray, length: np.ndarray, leaf: int, tight: bool) -> Box:
    """Boxes over words, divided down to ``leaf`` words of one length.

    Boxes are halved by length while it varies, then at the letter count that halves them
    best. They enclose just their words if ``tight``; otherwise they leave no gap, and every
    possible word lies in one undivided box.
    """
    def divide(rows: np.ndarray, box: Box) -> Box:
        here, long = counts[rows], length[rows]
        if tight:
            box = Box(int(long.min()), int(long.max()), np.bitwise_and.reduce(here), np.bitwise_or.reduce(here), rows, ())
        mixed = len(rows) > 1 and long.min() < long.max()
        if len(rows) <= (1 if tight and mixed else leaf):
            return box._replace(rows=rows)
        if mixed:
            at = min(int(np.median(long)), int(long.max()) - 1)
            below = long <= at
            left, right = box._replace(longest=at), box._replace(shortest=at + 1)
        else:
            share = np.unpackbits(here.view(np.uint8).reshape(-1, 8), axis=1).mean(axis=0)
            place = np.packbits(np.arange(64) == np.argmin(np.abs(share - 0.5))).view(np.uint64)[0]
            below = (here & place) == 0
            if below.all() or not below.any():  # all have the same counts
                return box._replace(rows=rows)
            left, right = box._replace(high=box.high & ~place), box._replace(low=box.low | place)
        return box._replace(rows=rows[:0], parts=(divide(rows[below], left), divide(rows[~below], right)))

    return divide(np.arange(len(counts)), Box(0, 1 << 62, np.uint64(0), ~np.uint64(0), np.arange(0), ()))


def boxes_near(top: Box, counts: np.ndarray, length: np.ndarray, distance: int) -> Iterator[tuple[Box, np.ndarray]]:
    """Undivided boxes that may hold words of that ``length`` with letter counts within ``distance``."""
    todo = [(top, np.arange(len(counts)), True)]
    while todo:
        box, which, mixed = todo.pop()
        if mixed:
            which = which[(length[which] >= box.shortest) & (length[which] <= box.longest)]
        here = counts[which]
        which = which[np.bitwise_count((box.low & ~here) | (here & ~box.high)) <= distance]
        if len(which):
            if box.parts:
                todo += [(part, which, box.shortest < box.longest) for part in box.parts]
            else:
                yield box, which


def _ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last letters of each word, as many as half of the shortest one, four at most.

    One edit leaves one of the two ends as it is.
    """
    n = min(4, int(words.length.min()) // 2)
    place = 256 ** np.arange(n)
    first = words.start[:, None] + np.arange(n)
    return words.letters[first] @ place, words.letters[first + words.length[:, None] - n] @ place


def _one_edit(short: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows are one edit apart; ``other`` has words of the same length, or one letter longer."""
    n = short.shape[1]
    if other.shape[1] == n:
        return np.count_nonzero(short != other, axis=1) == 1
    before = np.logical_and.accumulate(short == other[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == other[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= n


def near_pairs(words: Words, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(word, near word)``, the second one of ``home``: all of the same length, and those one letter longer."""
    counts = letter_counts(words)
    heads, tails = _ends(words)
    top = tree(counts[home], words.length[home], _LEAF, tight=True)
    for first in range(0, len(counts), _QUERIES):
        asked = slice(first, first + _QUERIES)
        for longer, distance in ((0, 2), (1, 1)):
            for box, which in boxes_near(top, counts[asked], words.length[asked] + longer, distance):
                which, rows = which + first, home[box.rows]
                for k in range(0, len(which), max(1, _CELLS // len(rows))):
                    part = which[k:k + max(1, _CELLS // len(rows))]
                    a, b = np.nonzero(np.bitwise_count(counts[part][:, None] ^ counts[rows]) <= distance)
                    a, b = part[a], rows[b]
                    alike = (heads[a] == heads[b]) | (tails[a] == tails[b])
                    a, b = a[alike], b[alike]
                    for c in range(0, len(a), step := max(1, _CELLS // box.longest)):
                        x, y = a[c:c + step], b[c:c + step]
                        near = _one_edit(words.rows(x, box.longest - longer), words.rows(y, box.longest))
                        yield x[near], y[near]


def _dealer(top: Box) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each word to its own cell (``home``) and to all others that may hold near words."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch.column("word").to_pylist())
            counts, pairs = letter_counts(words), []
            for longer, distance in ((0, 0), (0, 2), (1, 1)):
                for box, which in boxes_near(top, counts, words.length + longer, distance):
                    pairs.append(np.column_stack([which, np.full(len(which), box.rows[0]), np.full(len(which), distance > 0)]))
            # of several reasons to go to a cell the first one, being at home there, counts
            pairs = np.concatenate(pairs or [np.empty((0, 3), np.int64)])
            _, first = np.unique(pairs[:, 0] * SAMPLE_WORDS + pairs[:, 1], return_index=True)
            which, cell, guest = pairs[first].T
            yield pa.RecordBatch.from_pydict({"cell": cell, "home": pa.array(guest == 0), **{c: batch.column(c).take(pa.array(which)) for c in ("word", "n")}})
    return deal


def _search(cell: pa.Table) -> pa.Table:
    """Per word of a cell the number of near words at home there, and the most frequent one."""
    texts, n, home = cell["word"].to_pylist(), cell["n"].to_numpy(), cell["home"].to_numpy()
    found, best = np.zeros(len(texts), np.int64), np.full(len(texts), len(texts))
    ranked = np.array(sorted(range(len(texts)), key=lambda i: (-n[i], texts[i])), np.int64)
    rank = np.argsort(ranked)
    words = _words(texts)
    for a, b in near_pairs(words, np.flatnonzero(home)) if home.any() else ():
        both = words.length[a] != words.length[b]  # a pair of two lengths is met once, from the shorter word
        a, b = np.concatenate([a, b[both]]), np.concatenate([b, a[both]])
        found += np.bincount(a, minlength=len(texts))
        np.minimum.at(best, a, rank[b])
    told = np.flatnonzero(home | (found > 0))
    near = pa.array(np.append(ranked, 0)[best[told]], mask=found[told] == 0)
    return pa.table({"word": cell["word"].take(told), "n": cell["n"].take(told), "n_near": found[told], "near": cell["word"].take(near), "near_n": cell["n"].take(near)})


def lower_words(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id, word`` for each run of letters (A to Z and U+00C0 to U+00FF) of at least that length.

    Only A to Z are put in lower case. A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\u00C0-\u00FF]{{{least_letters},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def near_words(counted: DataFrame) -> DataFrame:
    """``word, n, n_near, near, near_n`` for each row of ``counted`` (distinct ``word``, ``n``).

    ``n_near`` is the number of words one inserted, deleted or replaced letter away, ``near``
    the most frequent of these (of several the first in the order of letters), or null.
    """
    counted = frozen(counted)
    total = counted.count()
    # an even share of the words, chosen by their hash, so that the tasks return no more than the sample
    drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 40)) * max(total, SAMPLE_WORDS) < F.lit(SAMPLE_WORDS << 40).cast("decimal(38,0)")
    sample = [r.word for r in counted.where(drawn).select("word").collect()]
    words = _words(sample)
    top = tree(letter_counts(words), words.length, max(8, len(sample) * CELL_WORDS // max(total, 1)), tight=False)
    dealt = counted.mapInArrow(_dealer(top), "cell long, home boolean, word string, n long")
    found = dealt.groupBy("cell").applyInArrow(_search, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    return found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at ``word`` ends.

    Each round doubles the length of the steps. A form is ten times as frequent as its word,
    so that chains are short and never closed.
    """
    steps = frozen(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = frozen(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the distinct words in ``words``, one row per occurrence.

    Words with fewer letters or occurrences (``n``) are left out, as are nulls. A word's
    ``form`` is its most frequent near word if that occurs ten times as often; ``root`` is the
    end of the chain of forms, the word itself if it has none.
    """
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    rare = F.col("near_n") >= FORM_RATIO * F.col("n")
    found = frozen(near_words(counted).select("word", F.when(rare, F.col("near")).alias("form"), "n", "n_near", F.when(rare, F.col("near_n")).alias("form_n")))
    return found.join(_last_forms(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
