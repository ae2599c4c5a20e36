"""Catalogue pages ingested as a stream, with a dead-letter side output.

Each micro-batch parses and validates its pages, routes the records and computes
their fingerprints, and writes three idempotent per-batch outputs: dead letters,
routed records and fingerprinted records. The version log is derived from the
accumulated records with the same rules as the batch crawl (earliest page of a
new (dataset, version) wins, labels already recorded are skipped), so pages that
arrive late or twice change nothing beyond the batch result, and no micro-batch
recomputes the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans import ingest, params
from civitas.sources.tables import SCHEMAS, read_table
from civitas.streaming.sinks import file_stream, run_available, write_batch


def run_metadata_stream(spark: SparkSession, root: str, source_dir: str, checkpoint: str,
                        out_dir: str, as_of: str = params.AS_OF,
                        files_per_batch: int = 1) -> DataFrame:
    """Process landed page files; return the newly recorded versions so far."""
    pages = file_stream(spark, source_dir, SCHEMAS["landed_pages"], files_per_batch)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        rows, rejected = ingest.ingest_pages(df)
        write_batch(ingest.dead_letters(rejected).withColumn(
            "error_kind", F.when(F.col("message") == "http_status", "fetch")
            .otherwise(F.lit("decode"))), f"{out_dir}/dead_letters", batch_id)
        write_batch(ingest.route_records(spark, root, rows), f"{out_dir}/routed", batch_id)
        write_batch(ingest.fingerprint(rows), f"{out_dir}/fingerprints", batch_id)

    run_available(pages, checkpoint, on_batch, "append")
    return recorded_versions(spark, root, out_dir, as_of)


def _accumulated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


def recorded_versions(spark: SparkSession, root: str, out_dir: str,
                      as_of: str = params.AS_OF) -> DataFrame:
    routed = _accumulated(spark, f"{out_dir}/routed")
    fps = _accumulated(spark, f"{out_dir}/fingerprints")
    catalogue = ingest.upsert(read_table(spark, root, "datasets"),
                              ingest.latest_changes(routed), as_of)
    v = ingest.new_versions(read_table(spark, root, "dataset_versions"), fps, catalogue)
    return v.select("dataset_id", "version", "page_id", "fetched_at")


def dead_letter_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return _accumulated(spark, f"{out_dir}/dead_letters")
