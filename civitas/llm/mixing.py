"""Mixing of sources, languages and topics to target shares.

Iterative proportional fitting scales a weight for each combination of source, language
and topic until the tokens of the weighted corpus have the wanted share in each of the
three. A document is then kept with a probability in proportion to its weight, but at most
for certain: where that would ask for more than there is, the others are scaled again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.ordering import frozen
from civitas.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
#: Share of all tokens that sampling keeps.
KEEP = 1 / 3
#: The weights of up to so many combinations are sent to every executor; beyond, the documents are dealt out to
#: them. The weights are the same.
LOCAL_CELLS = 1 << 17
#: Default targets flatten the corpus: shares are raised to this power and scaled to one.
FLATTEN = {"source": 0.5, "lang": 0.7, "topic": 1.0}
OTHER = "(other)"
_LARGEST = 1e100


def text_form() -> Column:
    """A coarse topic from the form of ``text``: figures, lists or prose."""
    text = F.coalesce("text", F.lit(""))
    share = lambda keep: (F.length(text) - F.length(F.translate(text, keep, ""))) / F.greatest(F.length(text), F.lit(1))
    return F.when(share("0123456789") > 0.05, "figures").when(share("\n") > 0.01, "lists").otherwise("prose")


def _level(sums: Callable[[float], tuple[float, float]], keep: float) -> float:
    """The factor for targets at which ``keep`` of the tokens stay, though no value gives more than it has.

    ``sums`` tells for a factor the tokens of the values that it uses up, and the targets of the others.
    """
    level = 0.0
    while True:
        used, free = sums(level)
        higher = (keep - used) / free if free > 0 else 0.0
        if higher <= level * (1 + 1e-9):
            return level
        level = higher


def _goal(have: np.ndarray, target: np.ndarray, keep: float | None) -> np.ndarray:
    """The share of all tokens that each value of a margin should get; ``have`` is what it has."""
    goal = np.where(have > 0, target, 0)
    goal = goal / max(goal.sum(), 1e-300)
    if keep is None:
        return goal
    return np.minimum(have, goal * _level(lambda x: (have[have <= x * goal].sum(), goal[have > x * goal].sum()), keep))


def _fitted(goals: list[np.ndarray], sums: Callable[[int, list[np.ndarray]], np.ndarray],
            sweeps: int, tolerance: float) -> list[np.ndarray]:
    """A factor for each value of each margin, so that the weighted tokens meet ``goals``.

    ``sums`` tells for a margin and all factors the weighted share of each of its values.
    """
    factors = [np.ones(len(goal)) for goal in goals]
    for _ in range(sweeps):
        worst = 0.0
        for k, goal in enumerate(goals):
            now = sums(k, factors)
            factors[k] = np.minimum(factors[k] * np.divide(goal, now, out=np.ones_like(now), where=now > 0), _LARGEST)
            worst = max(worst, np.abs(goal - now).max(initial=0))
        if worst < tolerance:
            break
    return factors


def _product(places: list[np.ndarray], factors: list[np.ndarray], keep: float | None) -> np.ndarray:
    """The weight of each cell from the factors of its values."""
    weights = np.full(places[0].shape, 1.0 if keep is None else keep)
    for place, factor in zip(places, factors):
        weights = weights * factor[place]
    return weights


def rake(tokens: np.ndarray, targets: list[np.ndarray], keep: float | None = None,
         sweeps: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Weights for the cells of ``tokens`` so that each axis has its target shares.

    With ``keep``, weights are sampling probabilities for that share of the tokens, and
    those above 1 count as 1. Targets of values without any tokens are spread over the
    others. Where targets contradict each other, the last sweep's weights are returned.
    """
    share = tokens / max(tokens.sum(), 1)
    places = [*np.indices(tokens.shape)]
    summed = lambda k, x: np.bincount(places[k].ravel(), x.ravel(), len(targets[k])).astype(float)
    most = np.inf if keep is None else 1.0
    goals = [_goal(summed(k, share), target, keep) for k, target in enumerate(targets)]
    factors = _fitted(goals, lambda k, now: summed(k, share * np.minimum(_product(places, now, keep), most)), sweeps, tolerance)
    return (share > 0) * _product(places, factors, keep)


def _places(batch: pa.RecordBatch, keys: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(key, batch.column(f"{m}_key").to_numpy()) for m, key in zip(MARGINS, keys)]


def raked_cells(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], keep: float,
                sweeps: int = 200, tolerance: float = 1e-9) -> DataFrame:
    """``rake`` for a table: ``cells`` has the margins and ``tokens``, above 0; gives the margins and ``weight``.

    ``cells`` is read several times in each sweep, so it should be written before. Spark
    sums the weighted cells. The driver only holds numbers for each source, language and
    topic, not for their combinations.
    """
    cells = cells.select(*MARGINS, *[F.xxhash64(m).alias(f"{m}_key") for m in MARGINS], "tokens")
    keys, goals, total = [], [], 1
    for m in MARGINS:
        found = cells.groupBy(f"{m}_key").agg(F.sum("tokens").alias("tokens")).toArrow().sort_by(f"{m}_key")
        keys.append(found[f"{m}_key"].to_numpy())
        tokens = found["tokens"].to_numpy()
        total = max(int(tokens.sum()), 1)
        target = (tokens / total) ** FLATTEN[m]
        if m in targets:
            wanted = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in targets[m].items()], "value string, target double")
            shares = {r.key: r.target for r in wanted.select(F.xxhash64("value").alias("key"), "target").collect()}
            target = np.array([shares.get(key, 0.0) for key in keys[-1].tolist()])
        goals.append(_goal(tokens / total, target, keep))

    def sums(k: int, factors: list[np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = _places(batch, keys)
                share = batch.column("tokens").to_numpy() / total * np.minimum(_product(places, factors, keep), 1.0)
                here, at = np.unique(places[k], return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(here, pa.int64()), pa.array(np.bincount(at, share, len(here)), pa.float64())], names=["place", "share"])
        found = cells.mapInArrow(run, "place long, share double").groupBy("place").agg(F.sum("share").alias("share")).toArrow()
        now = np.zeros(len(goals[k]))
        now[found["place"].to_numpy()] = found["share"].to_numpy()
        return now
    factors = _fitted(goals, sums, sweeps, tolerance)

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = pa.array(_product(_places(batch, keys), factors, keep), pa.float64())
            yield pa.RecordBatch.from_arrays([*[batch.column(m) for m in MARGINS], weight], names=[*MARGINS, "weight"])
    return cells.mapInArrow(weighted, "source string, lang string, topic string, weight double")


def mixing_weights(documents: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
                   topic: Column | None = None, keep: float = KEEP) -> DataFrame:
    """Add ``mix_tokens``, ``mix_weight``, ``mix_probability`` and ``mix_kept`` to every document.

    ``targets`` gives the wanted share of tokens by source, language or topic; a margin
    that it leaves out is flattened. ``topic`` is an expression over ``documents``; by
    default the form of the text. ``keep`` is the share of all tokens to keep: the
    probability is ``keep`` times the weight, at most 1. A value with fewer tokens than its
    target asks for is kept whole, and the others make up for it in proportion to theirs.
    The draw depends on doc_id and text: a rerun keeps the same documents, and repeated
    rows stay or go together. Nulls count as "(other)", and so do values that given targets
    don't name; a text without words has no tokens and the weight of its combination, or 0
    if that has none. Columns of ``documents`` whose names start with ``mix_`` are replaced.
    """
    targets = targets or {}

    def label(m: str, value: Column) -> Column:
        value = value.cast("string")
        named = value.isin([*targets[m]]) if m in targets else value.isNotNull()
        return F.when(named, value).otherwise(OTHER).alias(m)

    own = [c for c in documents.columns if not c.startswith("mix_")]
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"),
        label("source", F.col("source")), label("lang", F.col("lang")), label("topic", text_form() if topic is None else topic),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64("doc_id", "text").alias("draw"))
    cells = frozen(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    table = raked_cells(cells, targets, keep)
    if cells.count() <= LOCAL_CELLS:
        table = F.broadcast(table)
    uniform = (F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53)))
    weight = F.coalesce("weight", F.lit(0.0))
    mixed = rows.join(table, list(MARGINS), "left").select(
        "row.*", F.col("tokens").alias("mix_tokens"), (weight / keep).alias("mix_weight"),
        F.least(weight, F.lit(1.0)).alias("mix_probability"), uniform.alias("mix_draw"))
    return mixed.withColumn("mix_kept", F.col("mix_draw") < F.col("mix_probability")).drop("mix_draw")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight and sampling decision of every row of the table of documents."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixing_weights(documents).select(
        "doc_id", "source", "lang", F.col("mix_tokens").alias("n_tokens"), F.col("mix_weight").alias("weight"),
        F.col("mix_probability").alias("probability"), F.col("mix_kept").alias("sampled"))
