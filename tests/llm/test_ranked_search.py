"""Ranked search against a plain score of every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from civitas.llm import ranked_search
from civitas.llm.ranked_search import ranked_documents, shared_sums

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "text string, doc_id long, score int", "item_id long, text string"


def terms(text):
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]


def plainly(docs, items, k):
    counted = [(doc, Counter(terms(text))) for text, doc in docs if doc is not None]
    n_docs, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    queries, out = {}, []
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    for item, query in queries.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, c in counted if t in c) + 1))) for t in query}
        scores = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * n_docs // total if c else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in query if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [4096, 7])
def test_same_as_scoring_each_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", block)
    r = np.random.default_rng(4)
    words = [f"w{i}" for i in range(80)] + ["Été", "été", "字", "x1Y"]
    share = 1 / np.arange(1, len(words) + 1)
    draw = lambda n: " ".join(r.choice(words, n, p=share / share.sum()))
    docs = [(draw(int(n)), i) for i, n in enumerate(r.integers(1, 60, 400))]
    docs += [(docs[0][0], i) for i in range(1000, 1030)] + [(None, 500), ("", 501), ("--", 502), (docs[1][0], 1), (docs[2][0], None), (draw(200_000), 503)]
    items = [(i, draw(12)) for i in range(25)] + [(3, draw(3)), (30, None), (31, "?!"), (32, "unheard of"), (33, "w0 W0,w0"), (None, "w5 w6"), (34, draw(5000))]
    got = ranked_documents(spark.createDataFrame([(*d, 1) for d in docs], DOCS), spark.createDataFrame(items, ITEMS))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plainly(docs, items, 10)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([("a", 1, 1)], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert ranked_documents(docs.limit(0), items).count() == ranked_documents(docs, items.limit(0)).count() == 0


def test_shared_terms_are_added_once():
    common, own = np.arange(1, 33, dtype=np.uint64), np.arange(100, 140, dtype=np.uint64)
    graph = shared_sums([np.append(common, x) for x in own])
    assert sum(len(a) for a, _ in graph.steps) == 31 + len(own)
