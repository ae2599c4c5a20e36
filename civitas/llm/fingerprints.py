"""Merkle-tree fingerprints of documents, built from Spark SQL functions alone.

A text is cut into paragraphs at line ends, eight paragraphs make a section, and the
sections make the document. Each digest covers the digests below it, so equal roots mean
equal texts, and where two roots differ only the differing branches need a look. Checksums of the
words, long ones in pieces, tell how much two texts share, wherever it stands.

The fingerprint is one string: the root, then for each section ``|`` and its digest, for
each of its paragraphs ``;`` and its digest, and for each piece ``,`` and its checksum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_PARAGRAPHS = 8
PIECE_CHARS = 8
_ROOT = 64
_SHORT = 16
_CHECK = 5


def _paragraph(text: Column) -> Column:
    # one more than 32 bits, so that leading zeros stay
    check = lambda piece: F.right(F.hex(F.crc32(piece.cast("binary")) + F.lit(1 << 32)), F.lit(_CHECK))
    pieces = F.transform(F.regexp_extract_all(text, F.lit(f"\\S{{1,{PIECE_CHARS}}}"), F.lit(0)), check)
    return F.struct(F.sha2(text, 256).alias("digest"), F.array_join(F.concat(F.array(F.lit("")), pieces), ",").alias("pieces"))


def _section(paragraphs: Column) -> Column:
    lines = F.transform(paragraphs, lambda p: F.concat(F.lit(";"), F.substring(p["digest"], 1, _SHORT), p["pieces"]))
    digest = F.sha2(F.array_join(F.transform(paragraphs, lambda p: p["digest"]), ""), 256)
    return F.struct(digest.alias("digest"), F.array_join(lines, "").alias("lines"))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of the column ``text``; a null counts as empty."""
    step = F.lit(SECTION_PARAGRAPHS)
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _paragraph)
    rows = rows.withColumn("_paragraphs", paragraphs)
    starts = F.sequence(F.lit(1), F.size("_paragraphs"), step)
    rows = rows.withColumn("_sections", F.transform(starts, lambda at: _section(F.slice("_paragraphs", at, step))))
    root = F.sha2(F.array_join(F.transform("_sections", lambda s: s["digest"]), ""), 256)
    lines = F.transform("_sections", lambda s: F.concat(F.lit("|"), F.substring(s["digest"], 1, _SHORT), s["lines"]))
    return rows.withColumn(name, F.concat(root, F.array_join(lines, ""))).drop("_paragraphs", "_sections")


def likeness(a: str, b: str) -> Column:
    """Share of pieces that two fingerprints have in common: 1 for equal texts, 0 for none."""
    pieces = [F.array_distinct(F.regexp_extract_all(x, F.lit(f",([0-9A-F]{{{_CHECK}}})"), F.lit(1))) for x in (a, b)]
    total = F.size(pieces[0]) + F.size(pieces[1])
    return (F.when(F.substring(a, 1, _ROOT) == F.substring(b, 1, _ROOT), 1.0).when(total == 0, 0.0)
            .otherwise(2.0 * F.size(F.array_intersect(*pieces)) / total))


def changed_paragraphs(a: str, b: str) -> Column:
    """Numbers (from 0) of the paragraphs in which two fingerprints differ.

    Only sections whose digests differ are opened. A paragraph that one text lacks differs.
    """
    sections = [F.slice(F.split(x, r"\|"), 2, 1 << 30) for x in (a, b)]
    most = F.greatest(*[F.size(s) for s in sections])

    def opened(section: Column, k: Column) -> Column:
        lines = [F.split(F.coalesce(x, F.lit("")), ";") for x in (section["a"], section["b"])]
        numbers = F.sequence(F.lit(1), F.greatest(F.size(lines[0]), F.size(lines[1])) - 1)
        differ = F.filter(numbers, lambda i: ~F.get(lines[0], i).eqNullSafe(F.get(lines[1], i)))
        found = F.transform(differ, lambda i: k * SECTION_PARAGRAPHS + i - 1)
        return F.when(section["a"].eqNullSafe(section["b"]), F.array().cast("array<int>")).otherwise(found)

    pairs = F.transform(F.sequence(F.lit(0), most - 1), lambda k: F.struct(
        F.get(sections[0], k).alias("a"), F.get(sections[1], k).alias("b")))
    return F.when(F.substring(a, 1, _ROOT) == F.substring(b, 1, _ROOT), F.array().cast("array<int>")).otherwise(
        F.flatten(F.transform(pairs, opened)))
