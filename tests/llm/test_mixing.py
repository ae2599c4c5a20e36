"""Mixing: raked shares, sampled shares and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from civitas.llm import mixing
from civitas.llm.mixing import mixing_weights, rake


def test_raked_tokens_have_the_target_shares():
    tokens = np.random.default_rng(1).integers(1, 1000, (4, 3, 2)).astype(float)
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.3, 0.2]), np.array([0.6, 0.4])]
    mixed = tokens / tokens.sum() * rake(tokens, targets)
    for axis, target in enumerate(targets):
        assert np.allclose(mixed.sum(axis=tuple(k for k in range(3) if k != axis)), target)


def test_kept_tokens_come_near_the_targets(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words of document"), "id").alias("text"),
        F.when(F.col("id") % 10 < 8, "web").otherwise("books").alias("source"), F.when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"))
    kept = mixing_weights(docs, {"source": {"web": 0.5, "books": 0.5}}).where("mix_kept")
    share = {r.source: r.n for r in kept.groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()}
    assert abs(share["web"] / sum(share.values()) - 0.5) < 0.02
    assert mixing_weights(docs, {"source": {"web": 0.5, "books": 0.5}}).where("mix_kept").count() == kept.count()


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, "a b", None, "en", 1), (1, "a b", None, "en", 1), (2, None, "x", None, 2), (3, "", "", "", 3), (None, "a", "x", "en", 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    got = mixing_weights(table)
    assert got.columns == [*table.columns, "mix_tokens", "mix_weight", "mix_probability", "mix_kept"]
    found = got.collect()
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, rows))
    assert all(0 <= r.mix_probability <= 1 for r in found)
    assert mixing_weights(table.limit(0)).count() == 0


def test_a_tiny_source_does_not_decide_how_much_stays(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words of document"), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") == 0, "tiny").when(F.col("id") % 4 == 0, "books").otherwise("web").alias("source"))
    got = mixing_weights(docs, keep=0.4)
    assert abs(got.where("mix_kept").count() / 20_000 - 0.4) < 0.02
    assert got.where("source = 'tiny'").first().mix_probability > 0.99


def test_every_source_has_its_own_target(spark, monkeypatch):
    docs = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"), F.lit("en").alias("lang"),
        F.concat(F.lit("s"), F.col("id") % 600).alias("source"))
    found = {r.source: r.mix_weight for r in mixing_weights(docs).collect()}
    assert len(found) == 600 and max(found.values()) - min(found.values()) < 1e-6
    mixed = docs.withColumn("source", F.concat(F.lit("s"), F.floor(F.sqrt("doc_id")))).withColumn("lang", F.when(F.col("doc_id") % 3 == 0, "de"))
    here = {r.doc_id: r.mix_probability for r in mixing_weights(mixed).collect()}
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    spread = {r.doc_id: r.mix_probability for r in mixing_weights(mixed).collect()}
    assert len(spread) == 6_000 and max(abs(here[i] - spread[i]) for i in here) < 0.01


def test_weights_do_not_depend_on_the_number_of_combinations(spark, monkeypatch):
    docs = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.lit("four words of text").alias("text"), F.concat(F.lit("s"), F.floor(F.sqrt(F.col("id") / 30))).alias("source"),
        F.when((F.col("id") % 3 == 0) | (F.col("id") % 1000 < 300), "de").otherwise("en").alias("lang"))
    few = {r.doc_id: r.mix_weight for r in mixing_weights(docs).collect()}
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    many = {r.doc_id: r.mix_weight for r in mixing_weights(docs).collect()}
    assert len(many) == 3_000 and max(abs(few[i] - many[i]) for i in few) < 1e-9
