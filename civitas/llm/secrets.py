"""Secrets in versioned texts, scanned once per content by a ledger of blobs.

Every version of a text is addressed by its SHA-256. The ledger lists which rule, in which
version, has already been run over which blob. A scan reads only pairs that the ledger
lacks, each blob once however many documents hold it, and the findings are joined back to
all documents. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.sources.tables import read_table


class Rule(NamedTuple):
    """``group`` of a match must have at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("pem", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("webtoken", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
#: The kinds that every scan reports; the others add to them.
BASE_KINDS = ("assign", "access", "hex")


def _matches(rule: Rule) -> Column:
    """For each match in ``text``: characters before it since the last one, its own, and of its group.

    Splitting a text at a pattern gives what lies between the matches, in the same order.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", rule.pattern), lambda x: F.length(x))
    whole = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda x: F.length(x))
    group = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda x: F.length(x)) if rule.group else whole
    return F.arrays_zip(F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), group.alias("kept"))


def scan(blobs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of all (blob, rule version) pairs that ``ledger`` lacks.

    ``blobs`` has distinct ``blob`` addresses with their ``text``; ``ledger`` has ``blob,
    kind, version``. Returns ``blob, kind, version, start, end`` in characters, end
    exclusive. Matches of a rule don't overlap.
    """
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "kind", "version")).alias("done"))
        blobs = blobs.join(done, "blob", "left")
    else:
        blobs = blobs.withColumn("done", F.lit(None).cast("array<string>"))
    unseen = lambda r: ~F.coalesce(F.array_contains("done", f"{r.kind}@{r.version}"), F.lit(False))
    runs = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(r.least).alias("least"),
                              F.when(unseen(r) & F.col("text").rlike(r.pattern), _matches(r)).alias("found")) for r in rules])
    rows = (blobs.select("blob", F.explode(runs).alias("run")).where("run.found IS NOT NULL")
            .select("blob", "run.kind", "run.version", "run.least", F.posexplode("run.found").alias("at", "m")))
    so_far = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("end", F.sum(F.col("m.gap") + F.col("m.whole")).over(so_far)).where("m.kept >= least")
            .select("blob", "kind", "version", (F.col("end") - F.col("m.whole")).alias("start"), "end"))


def scanned_pairs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows to add once the findings of a scan are stored."""
    pairs = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    return blobs.select("blob", F.explode(pairs).alias("pair")).select("blob", "pair.*")


def addressed(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with the address of each text; a null text counts as empty."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))


def distinct_blobs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("blob").agg(F.first("text").alias("text"))


def document_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Join findings back to every document: one row per input row.

    Returns ``doc_id``, the number of findings of each base kind, ``base_sha256`` (SHA-256
    of the base findings as text) and ``spans`` (all findings as ``kind:start:end``, by
    start, then in the order of the rules, joined by commas; empty if there are none).
    """
    order = F.array_position(F.array(*[F.lit(r.kind) for r in RULES]), F.col("kind"))
    per_blob = findings.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("rank"), "kind", "end"))).alias("found"))
    found = F.coalesce("found", F.array().cast(per_blob.schema["found"].dataType))
    listed = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter(found, lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    return documents.select("doc_id", "blob").join(per_blob, "blob", "left").select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(found).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the table of documents, starting from an empty ledger."""
    rows = addressed(read_table(spark, sf_dir, "documents"))
    return document_findings(rows, scan(distinct_blobs(rows)))
