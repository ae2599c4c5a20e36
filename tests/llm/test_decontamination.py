"""Leaked test items against a search for every item in every text."""

import re

import numpy as np

from civitas.llm.decontamination import find_leaks, without_leaks


def made_up_tables():
    r = np.random.default_rng(4)
    words = [f"word{i}" for i in range(600)]
    sentence = lambda n: " ".join(r.choice(words, n))
    items = [(i, f"{sentence(r.integers(8, 30))}? {sentence(r.integers(8, 20))}") for i in range(40)]
    items += [(40, None), (41, ""), (42, "?!"), (43, "solitary pair"), (1, items[1][1])]
    texts = [sentence(r.integers(1, 900)) for _ in range(60)]
    for i in range(30):
        texts.append(f"{sentence(r.integers(0, 900))} {items[i][1].upper() if i % 3 else items[i][1]} {sentence(r.integers(0, 300))}")
    texts += [items[30][1].partition("?")[0], None, "", "a solitary, pair here", sentence(100_000) + " " + items[31][1]]
    return list(enumerate(texts)), items


def test_whole_items_are_found_and_clean_texts_are_not(spark):
    docs, items = made_up_tables()
    flat = lambda t: " " + " ".join(re.findall(r"[a-z0-9]+", (t or "").lower())) + " "
    want = {(d, i) for d, t in docs for i, item in items if flat(item).strip() and flat(item) in flat(t)}
    documents = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert len(want) >= 32
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == want
    kept = without_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_an_item_with_a_changed_word_is_found(spark):
    docs, items = made_up_tables()
    words = items[3][1].split()
    words[2] = "other"
    benchmark = spark.createDataFrame([(i, t) for i, t in items if len((t or "").split()) > 30 or i == 3], "item_id long, text string")
    table = spark.createDataFrame([(1, " ".join(words * 2))], "doc_id long, text string")
    long_enough = len(items[3][1].partition("?")[0].split()) >= 20
    assert find_leaks(table, benchmark).count() == int(long_enough)


def test_no_rows(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = lambda t: t.withColumnRenamed("doc_id", "item_id")
    assert find_leaks(none, items(some)).count() == 0 and find_leaks(some, items(none)).count() == 0
    assert without_leaks(some, items(none)).count() == 1
