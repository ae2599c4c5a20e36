"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. A trigram's vector is the
product of its letters' vectors, each rotated by its place, so different trigrams are
nearly at right angles. A document is the sum of its trigrams' vectors, a language the sum
of its documents' unit vectors, and a document is given the language at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.wordhash import mix
from civitas.sources.tables import read_table

DIMENSIONS = 512
UNKNOWN = "und"
#: A language's texts are as close to it as all but this share of its labelled documents.
STRAY = 0.002
#: Texts with fewer letters may be of any language.
SHORT_LETTERS = 40
_SYMBOLS = 256
#: Characters bundled at once; a longer text is the sum of its pieces.
_BLOCK = 1 << 18
_PIECES = 256

_LETTERS = np.random.default_rng(31).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))
_PLACED = [np.roll(_LETTERS, 2 - place, axis=1) for place in range(3)]


def _symbols() -> np.ndarray:
    """Symbol of each character: 0 for all that isn't a letter, 1 to 255 for letters, case
    folded. Letters beyond Latin share symbols by their hash."""
    letters = np.array([code for code in range(0x110000) if chr(code).isalpha()])
    low = np.array([ord(chr(code).lower()[0]) for code in letters.tolist()], np.uint64)
    table = np.zeros(0x110000, np.uint8)
    table[letters] = np.where((low >= 97) & (low <= 122), low - np.uint64(96), np.uint64(27) + mix(low) % np.uint64(229))
    return table


_SYMBOL = _symbols()


def _bundle(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row i: the sum of the trigram vectors of piece i; and which pieces have a letter.

    A trigram counts by the square root of its number. A run of other characters is one
    blank, so trigrams also tell how words begin and end.
    """
    codes = np.frombuffer("".join(f" {p} " for p in pieces).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(pieces), dtype=np.uint32), [len(p) + 2 for p in pieces])
    s = _SYMBOL[codes]
    keep = s > 0
    keep[1:] |= (s[:-1] > 0) | (owner[1:] != owner[:-1])
    keep[:1] = True
    s, owner = s[keep].astype(np.uint32), owner[keep]
    keys = (owner[2:] << 24 | s[:-2] << 16 | s[1:-1] << 8 | s[2:])[owner[2:] == owner[:-2]]
    keys, counts = np.unique(keys, return_counts=True)
    grams, column = np.unique(keys & 0xFFFFFF, return_inverse=True)
    weights = np.zeros((len(pieces), len(grams)), np.float32)
    weights[keys >> 24, column] = np.sqrt(counts)
    bound = _PLACED[0][grams >> 16] * _PLACED[1][grams >> 8 & 255] * _PLACED[2][grams & 255]
    return weights @ bound.astype(np.float32), np.bincount(owner, s > 0, len(pieces)) > 0


def document_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vector of each text; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    letters = np.zeros(len(texts), bool)
    pieces: list[str] = []
    owners: list[int] = []
    size = 0

    def add() -> None:
        vectors, found = _bundle(pieces)
        np.add.at(out, owners, vectors)
        np.logical_or.at(letters, owners, found)

    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), _BLOCK):
            piece = text[at:at + _BLOCK]
            if pieces and (size + len(piece) > _BLOCK or len(pieces) == _PIECES):
                add()
                pieces, owners, size = [], [], 0
            pieces.append(piece)
            owners.append(i)
            size += len(piece)
    if pieces:
        add()
    out[~letters] = 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the vectors of a task's documents by language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        vectors = document_vectors(batch.column(0).to_pylist())
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in set(langs):
            sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
    for lang, v in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([v.tolist()])], names=["lang", "v"])


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype of each language from all rows of ``text, lang``.

    Each task sends one vector for each language it saw, and Spark adds them up. Rows
    without a language or without letters teach nothing.
    """
    parts = labelled.where("lang IS NOT NULL").select("text", "lang").mapInArrow(_bundled, "lang string, v array<double>")
    sums = parts.select("lang", F.posexplode("v").alias("k", "x")).groupBy("lang", "k").agg(F.sum("x").alias("x"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, k, x in sums.collect():  # DIMENSIONS rows for each language
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[k] = x
    return {lang: v / max(np.linalg.norm(v), 1e-12) for lang, v in sorted(prototypes.items())}


class Classifier:
    """Compares texts with the prototypes of languages."""

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.names = np.array([*prototypes, UNKNOWN], object)
        self.matrix = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32)

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine of each text; "und" and 0 for a text without letters."""
        vectors = document_vectors(texts)
        cosines = vectors @ self.matrix.T
        cosines[vectors.any(axis=1), -1] = -2 if len(self.names) > 1 else 0
        cosines[~vectors.any(axis=1), :-1] = -2
        best = cosines.argmax(axis=1)
        return self.names[best], np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)


def identify_languages(rows: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Replace the column ``text`` by ``lang_pred`` and ``score``; other columns stay.

    ``score`` is the cosine with the language's prototype, at least 0. A text without
    letters, or a model without languages, gives "und" and 0.
    """
    classifier = Classifier(prototypes)
    others = [c for c in rows.columns if c != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = classifier.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(langs, pa.string()), pa.array(scores)],
                                             names=[*others, "lang_pred", "score"])

    schema = rows.select(*others).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(predict, schema)


def least_scores(labelled: DataFrame, prototypes: dict[str, np.ndarray]) -> dict[str, float]:
    """For each language the score that all but a few of its own documents reach."""
    long_enough = F.col("text").rlike(rf"(?s)(?:\p{{L}}\P{{L}}*+){{{SHORT_LETTERS}}}")
    scored = identify_languages(labelled.where(long_enough & F.col("lang").isNotNull()).select("text", "lang"), prototypes)
    return {r[0]: r[1] for r in scored.where("lang = lang_pred").groupBy("lang").agg(F.percentile_approx("score", STRAY)).collect()}


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents written in one of the languages of the column ``lang``, with all columns.

    The languages are learned from the documents' own labels. A text goes if it has no
    letters, or if it is less like its nearest language than nearly all documents of that
    language are; its own label doesn't matter. Texts too short to tell stay. Without any
    label nothing can be told apart, and all texts with letters stay. Null texts go, repeated
    rows are judged alike, and of several languages equally near the first by name counts.
    """
    labelled = documents.select("text", F.col("lang").cast("string").alias("lang"))
    prototypes = learn_languages(labelled)
    if not prototypes:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    classifier, least = Classifier(prototypes), least_scores(labelled, prototypes)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([
                lang != UNKNOWN and (score >= least.get(lang, 0) or sum(map(str.isalpha, text)) < SHORT_LETTERS)
                for text, lang, score in zip(texts, *classifier.predict(texts))], pa.bool_()))

    return documents.mapInArrow(known, documents.schema)


def held_out() -> Column:
    """A quarter of the documents, by doc_id, that no prototype learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and predict all.

    Returns ``doc_id, held_out, lang_pred, score`` for every input row. Predictions use
    the text alone. Rows without a doc_id are never held out.
    """
    rows = documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang"), held_out().alias("held_out"))
    prototypes = learn_languages(rows.where("NOT held_out"))
    return identify_languages(rows.select("doc_id", "text", "held_out"), prototypes)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every row of the table of documents."""
    return predicted_languages(read_table(spark, sf_dir, "documents"))
