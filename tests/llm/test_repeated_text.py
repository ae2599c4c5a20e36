"""Removal of repeated passages against a plain count of all windows."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from civitas.llm.repeated_text import documents_without_repeats, remaining_texts, without_repeats

LENGTH = 60


def plainly(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    r = np.random.default_rng(3)
    word = lambda: "".join(r.choice(list("abcdeé \n"), r.integers(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(40)
    rows = [text(60) for _ in range(10)] + [text(20) + shared[:r.integers(50, 150)] + text(20) for _ in range(30)]
    rows += [rows[0], rows[0], rows[1][:100] + "x" + rows[1][100:], "", None, "short", "ab" * 100, "z" * 300, text(5) + text(20) * 2]
    return rows


@pytest.mark.parametrize("anchor_stretches", [20_000, 1])
def test_same_as_counting_all_windows(spark, anchor_stretches):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, start string, anchor int")
    got = {r.doc_id: tuple(r)[1:] for r in without_repeats(rows, LENGTH, anchor_stretches).collect()}
    assert [got[i] for i in range(len(texts))] == plainly(texts)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_remaining_text_is_returned(spark, tmp_path):
    shared = "".join(f"passage {i} " for i in range(60))
    texts = ["before " + shared + "after", "é" + shared, "alone", None, shared[:399] + "x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in documents_without_repeats(spark, str(tmp_path)).collect()}
    assert [got[i].text for i in range(5)] == ["before after", "é", "alone", "", shared[:399] + "x"]
    assert [got[i].n_bytes - got[i].n_removed for i in range(5)] == [12, 2, 5, 0, 400]


def test_spans_and_bytes_when_a_character_is_cut(spark):
    tail = "".join(f"{i} " for i in range(40))
    # é and ũ end in the same byte, so the repeat starts inside both
    rows = spark.createDataFrame([(1, "aé" + tail), (2, "bũ" + tail)], "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.spans]) for r in remaining_texts(rows, LENGTH).collect()}
    assert got == {1: (b"a\xc3", [(2, 3 + len(tail))]), 2: (b"b\xc5", [(2, 3 + len(tail))])}
