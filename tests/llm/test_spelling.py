"""Spelling variants against a comparison of all words."""

import re
from collections import Counter

import numpy as np
import pytest

from civitas.llm import spelling
from civitas.llm.spelling import lower_words, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plainly(words):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in best.items()}
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("sample,cell", [(100_000, 32_768), (300, 40)])
def test_same_as_comparing_all(spark, monkeypatch, sample, cell):
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    r = np.random.default_rng(8)
    words = ["".join(r.choice(list("abcé"), n)) for n in r.integers(6, 10, 900)]
    words = [w for w in words for _ in range(int(r.choice([1, 2, 3, 25, 400], p=[0.2, 0.4, 0.3, 0.08, 0.02])))]
    long = "ab" * 20_000
    words += ["receive"] * 3000 + ["receeive"] * 200 + ["receeeive"] * 15 + ["rreceeeive", "Ärecei\u00ff"] * 2 + [long, long + "a"] * 2 + [None, None]
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = sorted(map(tuple, got.collect()))
    assert got == plainly(words)
    assert ("rreceeeive", None, "rreceeeive", 2, 1, None) in got and ("receeeive", "receeive", "receive", 15, 2, 200) in got


def test_words_of_texts(spark):
    texts = ["Straßenbahn ÄPFELSAFT x1Abcdefg2 short", None, "", "abcdefgh" * 9000 + " \u0178bcdefgh"]
    got = lower_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    runs = [(i, "".join(c.lower() if c < "\x80" else c for c in w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-z\u00C0-\u00FF]{7,}", t or "")]
    assert sorted(map(tuple, got)) == sorted(runs)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("abcdefg",)], "word string")).count() == 0
