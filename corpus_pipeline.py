"""From raw documents to training shards.

Each stage takes (spark, documents, tables folder) and returns what it keeps of the
documents, with their columns; the last one adds the shard. Between stages the documents
are written as Parquet to the shared checkpoint folder and read again, so a lost executor
costs no more than the stage it was working on. Each copy is deleted once the next is complete.

Every stage keeps the columns it gets, whatever their names; the last one replaces a column
called ``shard``. Stages treat nulls, empty texts and repeated rows as their operators do: texts
without letters go first, and of repeated rows one stays. A table without rows gives none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import decontamination, language, mixing, near_duplicates, sharding
from civitas.session import checkpoint_dir, delete_folder
from civitas.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or unlike any language of the corpus."""
    return language.in_known_language(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources and languages get their target shares."""
    rows = docs.withColumn("_row", F.struct("*"))  # keeps the caller's columns, whatever their names
    return mixing.mixing_weights(rows).where("mix_kept").select("_row.*")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents into shards of near equal size."""
    return sharding.sharded(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_copies),
    ("decontamination", without_test_items),
    ("mixing", mixed),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    docs, before = read_table(spark, sf_dir, "documents"), None
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            delete_folder(spark, before)
        before = path
    return docs
