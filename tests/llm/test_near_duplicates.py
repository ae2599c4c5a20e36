"""Near-duplicate groups against a comparison of all pairs."""

import re

import numpy as np

from civitas.llm import near_duplicates as module
from civitas.llm.near_duplicates import near_duplicates, one_of_each_group


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {i: (len(s), g, i == g) for (i, _), s, g in zip(rows, sets, group)}


def made_up_rows():
    r = np.random.default_rng(8)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = r.choice(words, r.integers(30, 200)).tolist()
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 4, 8):
            copy = list(base)
            for at in r.integers(0, len(copy), changes):
                copy[at] = "changed"
            texts.append(" \n".join(copy).upper() if changes == 1 else "\t".join(copy))
    texts += ["", None, "  \n", "one", "ONE", "one two three", "one two  three", "é é é é é é", " ", "x" * 600_000]
    return [(1000 - 3 * i, t) for i, t in enumerate(texts)]


def test_same_groups_as_comparing_all_pairs(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, node int, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table).collect()}
    assert got == plain_groups(rows)


def test_one_row_of_each_group_stays_whole(spark):
    rows = [(5, "a b c d e f", "x"), (3, "A b c d e f", "y"), (3, "A b c d e f", "y"), (9, None, None), (None, "no id but its own words", "z"),
            (None, "a b c d e f", "no id")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, _row string"))
    assert kept.columns == ["doc_id", "text", "_row"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0 and one_of_each_group(empty).count() == 0


def test_pages_of_one_template_find_their_like(spark, monkeypatch):
    monkeypatch.setattr(module, "BAND_NODES", 1)  # every shared band is too large
    words = lambda name, n: [f"{name}x{k}" for k in range(n)]
    rows = [(2 * i + j, " ".join(words("all", 844) + words(f"both{i}", 35) + words(f"own{i}and{j}", 121))) for i in range(40) for j in (0, 1)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain_groups(rows)


def test_a_band_of_several_hundred_does_not_compare_all_pairs(spark, monkeypatch):
    crowds = []
    by_rarest = module._pairs_by_rarest
    monkeypatch.setattr(module, "_pairs_by_rarest", lambda crowded, *rest: crowds.append(crowded.count()) or by_rarest(crowded, *rest))
    words = lambda name, n: [f"{name}x{k}" for k in range(n)]
    rows = [(2 * i + j, " ".join(words("all", 844) + words(f"both{i}", 35) + words(f"own{i}and{j}", 121))) for i in range(400) for j in (0, 1)]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert crowds and crowds[0] > 200
    assert got == {i: i - i % 2 for i, _ in rows}


def test_pages_of_one_template_do_not_all_meet(spark):
    for pages in (30, 120):
        rows = [(i, [*range(844), *range(1000 * (i + 1), 1000 * (i + 1) + 156)]) for i in range(pages)]
        sets = spark.createDataFrame(rows, "node long, shingles array<long>")
        assert module._meetings(sets, sets.selectExpr("node", "node AS component"), 75).count() == 0


def test_sets_of_different_size_meet(spark):
    rows = [(1, [*range(100)]), (2, [*range(75)]), (3, [*range(74)]), (4, [*range(12, 112)]), (5, [*range(500, 504)]), (6, [*range(500, 503)])]
    sets = spark.createDataFrame(rows, "node long, shingles array<long>")
    met = {tuple(sorted(r)) for r in module._meetings(sets, sets.selectExpr("node", "node AS component"), 75).collect()}
    alike = {(a, b) for a, x in rows for b, y in rows if a < b and 100 * len({*x} & {*y}) >= 75 * len({*x} | {*y})}
    assert alike <= met and (1, 3) not in met


def test_pages_around_a_large_group_do_not_meet_it(spark):
    # every page lacks another part of the template and has as many shingles of its own
    page = lambda i, own: [*((i + k) % 146 for k in range(146 - own)), *range(1000 * (i + 1), 1000 * (i + 1) + own)]
    rows = [(i, page(i, 15), 0) for i in range(146)] + [(i, page(i, 30), i) for i in range(146, 292)]
    table = spark.createDataFrame(rows, "node long, shingles array<long>, component long")
    assert module._meetings(table.drop("component"), table.drop("shingles"), 75).count() == 0


def test_all_alike_sets_of_different_groups_meet(spark):
    r = np.random.default_rng(5)
    rows = []
    for i in range(150):
        kept = r.permutation(100)[:r.integers(80, 101)].tolist()
        rows.append((i, [*kept, *range(1000 * (i + 1), 1000 * (i + 1) + int(r.integers(0, 12)))], int(r.integers(0, 3)) * i))
    table = spark.createDataFrame(rows, "node long, shingles array<long>, component long")
    met = {tuple(sorted(x)) for x in module._meetings(table.drop("component"), table.drop("shingles"), 75).collect()}
    alike = {(a, b) for a, x, g in rows for b, y, h in rows if a < b and g != h and 100 * len({*x} & {*y}) >= 75 * len({*x} | {*y})}
    assert len(alike) > 100 and alike <= met and all(rows[a][2] != rows[b][2] for a, b in met)
