"""Lines that many documents share, kept once.

Every line becomes a key: its text without blanks at both ends, with A to Z in lower case.
Keys go through the shuffle as a 128-bit hash. A key that enough documents hold is dropped
everywhere but in the document with the smallest ``doc_id``, and the lines that stay are put
together again by position. Everything is built from Spark SQL functions.

A document is a ``doc_id``: rows that repeat one count once, and each is cleaned by itself. A
null text is an empty line. A row without ``doc_id`` keeps all its lines and doesn't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.columns import lower_ascii
from civitas.sources.tables import read_table

#: Shorter keys, such as headings, brackets and empty lines, never count as repeated.
LEAST_CHARS = 10
LEAST_DOCUMENTS = 2
#: The most common keys, at most so many, are looked up where the lines are read.
COMMON_KEYS, COMMON_DOCUMENTS = 1000, 1000


def _lines(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id, version, position, key, key2`` of each line whose key is long enough.

    ``version`` tells rows apart that have the same ``doc_id`` but different texts.
    """
    rows = documents.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    keys = rows.withColumn("line", lower_ascii(F.btrim("line", F.lit(" \t\n\x0b\f\r"))))
    return keys.where(F.char_length("line") >= least_chars).select(
        "doc_id", "version", "position", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"))


def repeated_keys(lines: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``key, key2, keeper, n_lines`` of the keys in at least that many documents; the keeper is the smallest."""
    found = [F.min("doc_id").alias("keeper"), F.count("*").alias("n_lines")]
    if least_documents == 2:  # two documents are enough: no need to tell apart all of them
        shared = lines.groupBy("key", "key2").agg(*found, F.max("doc_id").alias("last")).where("keeper < last")
    else:
        shared = lines.groupBy("key", "key2").agg(*found, F.countDistinct("doc_id").alias("n")).where(F.col("n") >= least_documents)
    # n_lines is always above 1 here; reading it everywhere lets all uses share one shuffle
    return shared.where("n_lines > 1").select("key", "key2", "keeper", "n_lines")


def dropped_lines(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose key another document keeps.

    A key may stand in a third of all documents. The lines of the most common keys are told
    from a short list and dealt out by their place, so that no task gets all of one key.
    """
    common = (shared.where(F.col("n_lines") >= COMMON_DOCUMENTS).orderBy(F.desc("n_lines"), "key", "key2").limit(COMMON_KEYS)
              .select("key", "key2", F.col("keeper").alias("common_keeper")))
    told = lines.join(F.broadcast(common), ["key", "key2"], "left")
    spread = F.when(F.col("common_keeper").isNull(), F.col("key")).otherwise(F.xxhash64("doc_id", "version", "position"))
    found = told.withColumn("key", spread).join(shared.drop("n_lines"), ["key", "key2"], "left")
    return found.where(F.col("doc_id") > F.coalesce("common_keeper", "keeper"))


def without_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS,
                           least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """All rows and columns of ``documents`` with the cleaned ``text``, ``n_lines`` and ``n_dropped``."""
    lines = line_keys(documents, least_chars)
    dropped = (dropped_lines(lines, repeated_keys(lines, least_documents))
               .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
               .agg(F.collect_set("position").alias("_dropped")))
    rows = documents.withColumn("_lines", _lines(F.col("text")))
    rows = rows.join(dropped, (rows["doc_id"] == dropped["_doc"]) & (F.xxhash64(rows["text"]) == dropped["_version"]), "left")
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    stay = F.transform(F.array_except(places, "_dropped"), lambda i: F.get("_lines", i))
    kept = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(stay, "\n"))
    return rows.select(*[kept.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns],
                       F.size("_lines").cast("long").alias("n_lines"),
                       F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What cleaning leaves of each document: counts of lines and the SHA-256 of the text."""
    cleaned = without_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
