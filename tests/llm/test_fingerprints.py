"""Fingerprints: equality, located edits, and how much two texts share."""

import pytest

from civitas.llm.fingerprints import changed_paragraphs, likeness, with_fingerprint


def test_changed_paragraphs_are_found(spark):
    lines = [f"line {i}" for i in range(30)]
    other = [*lines[:11], "changed", *lines[12:29]]
    rows = with_fingerprint(with_fingerprint(spark.createDataFrame([("\n".join(lines), "\n".join(other))], "x string, y string"), "x", "a"), "y", "b")
    row = rows.select(changed_paragraphs("a", "b").alias("found"), changed_paragraphs("a", "a").alias("same"), likeness("a", "b").alias("near")).first()
    assert row.found == [11, 29] and row.same == [] and 0.9 < row.near < 1


def near(spark, a, b):
    rows = spark.createDataFrame([(a, b)], "x string, y string")
    return with_fingerprint(with_fingerprint(rows, "x", "a"), "y", "b").select(likeness("a", "b")).first()[0]


@pytest.mark.parametrize("text,other,low,high", [
    ("Lines of six words, more here", "Lines of six words xyz qqqq r", 0.4, 0.8),  # an unchanged first half
    ("字" * 9 + "末尾的十個字都不同啊哈", "字" * 9 + "這裡全部換成別的內容了", 0.3, 0.8),
    ("a paragraph keeps its words " * 9, "!a paragraph keeps its words " * 9, 0.7, 1),  # a letter put in front
    ("nothing in common", "entirely other text", 0, 0), ("", "some", 0, 0), (None, "", 1, 1), (" ", "  ", 0, 0),
    ("long text " * 100_000, "long text " * 100_000 + "end", 0.7, 1),
])
def test_likeness_is_the_share_of_common_words(spark, text, other, low, high):
    assert low <= near(spark, text, other) <= high and near(spark, text, text) == 1
