"""Repeated lines against a plain count of all lines."""

import pytest

from civitas.llm import repeated_lines
from civitas.llm.repeated_lines import without_repeated_lines

BLANK = " \t\n\x0b\x0c\r"
COMMON = "All rights reserved."
ROWS = [
    (5, f"{COMMON}\nfirst text\n  {COMMON.upper()}\t"), (3, f"\n{COMMON}\n\nshort\nshort"), (9, f"short\n{COMMON}\r"), (7, None), (8, ""), (None, COMMON),
    (10, "ÄPFEL und Birnen\nÄpfel und Birnen"), (11, "äpfel und Birnen\nÄPFEL UND birnen "), (12, COMMON), (12, COMMON),
    (13, "said twice here\nsaid twice here"), (13, "said twice here"), (14, "𝒳𝒴𝒵 is nine\n𝒳𝒴𝒵 is ten!\n nine chars"),
    (15, "𝒳𝒴𝒵 is nine\n𝒳𝒴𝒵 is ten!\n nine chars\n"), (16, "\n".join(f"line number {i % 5000}" for i in range(60_000))), (17, "line number 7\nline number 7777")]


def plainly(rows, least=2):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders.get(key(x), ())) < least or min(holders[key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least,common", [(2, 1000), (3, 1000), (2, 3)])
def test_same_as_a_plain_count(spark, monkeypatch, least, common):
    monkeypatch.setattr(repeated_lines, "COMMON_DOCUMENTS", common)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert sorted((tuple(r) for r in without_repeated_lines(docs, least_documents=least).collect()), key=str) == plainly(ROWS, least)


def test_other_columns_stay_and_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", None)], "doc_id long, text string, `a.key` string")
    assert sorted(map(tuple, without_repeated_lines(docs).collect())) == [(1, "a", "x", 1, 0), (2, "b", None, 1, 0)]
    assert without_repeated_lines(docs.limit(0)).count() == 0
