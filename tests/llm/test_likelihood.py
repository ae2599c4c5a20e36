"""Pseudo-likelihood: text in its usual order scores above the same words shuffled."""

import numpy as np
import pyarrow as pa

from civitas.llm import likelihood
from civitas.llm.likelihood import pseudo_likelihoods


def test_usual_order_scores_higher(spark):
    r = np.random.default_rng(9)
    phrases = ["the cat sat on the mat", "a dog ran over the hill", "we read long books at night", "rain falls on the old town"]
    texts = [" ".join(r.choice(phrases, 40)) for _ in range(400)]
    shuffled = [" ".join(r.permutation(t.split())) for t in texts[:50]]
    rows = [(i, t, 1) for i, t in enumerate(texts + shuffled)] + [(900, None, 1), (901, " \n", 1), (902, "word", 1), (None, "a dog", 1), (0, texts[0], 1)]
    got = pseudo_likelihoods(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").coalesce(2)).collect()
    assert len(got) == len(rows)
    by_id = {row.doc_id: row for row in got}
    better = [by_id[i].log_likelihood > by_id[400 + i].log_likelihood for i in range(50)]
    assert np.mean(better) > 0.95
    assert all(row.n_tokens == len((t or "").split()) for (i, t, _) in rows for row in [by_id[i]])
    assert (by_id[900].log_likelihood, by_id[901].per_token) == (0, None) and by_id[902].log_likelihood < 0


def test_no_rows_and_no_words(spark):
    table = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert pseudo_likelihoods(table.limit(0)).count() == 0
    assert tuple(pseudo_likelihoods(table).first()) == (1, 0, 0.0, None)


def test_rare_words_score_by_their_own_count(spark, monkeypatch):
    r = np.random.default_rng(4)
    usual = [f"w{k}" for k in range(300)]
    texts = [" ".join(r.choice(usual, 60)) for _ in range(300)]
    texts += [" ".join(["seldom"] * 20), " ".join(f"zq{k}x" for k in range(20))]  # the last text is made up for the test
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    got = {row.doc_id: row.per_token for row in pseudo_likelihoods(table).collect()}
    assert got[301] < min(got[i] for i in range(301)) - 1
    monkeypatch.setattr(likelihood, "COMMON", 100)  # most counts are joined
    joined = {row.doc_id: row.per_token for row in pseudo_likelihoods(table).collect()}
    assert all(abs(got[i] - joined[i]) < 1e-3 for i in got)


def test_every_word_is_learned_once(monkeypatch):
    learned = []
    monkeypatch.setattr(likelihood, "learn", lambda w, past, padded, place: learned.extend(padded[place].tolist()))
    weights = likelihood.first_weights(np.ones(likelihood.WORDS))
    texts = [b"a b c d e", b"f g", b"h i j k l m n o p", None, b"q"]
    words = np.concatenate([w for _, _, w, _ in likelihood.hashed_words(texts)])
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    for turn in range(likelihood.ROUNDS):
        list(likelihood._trained(weights, likelihood.Reader(words), turn)(iter([batch])))
    assert sorted(learned) == list(range(1, len(words) + 1))
