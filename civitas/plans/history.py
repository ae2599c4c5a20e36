"""History of every record over the versions of a dataset.

Most records stay the same from one version to the next. The history holds a record once for
each run of versions that share it, so it grows with what changes. Any version can be restored
from it, and any two compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.operators.ordering import frozen
from civitas.plans.contents import dataset_content_load
from civitas.sources.tables import read_table


def _counted_records(spark: SparkSession, root: str) -> DataFrame:
    """``version_id, record, copies``: a record is its columns with their values, by name and without nulls."""
    files = read_table(spark, root, "dataset_files").select(F.col("id").alias("file_id"), F.col("dataset_version_id").alias("version_id"))
    filled = F.map_filter("values", lambda name, value: value.isNotNull())
    return (dataset_content_load(spark, root).join(files, "file_id")
            .groupBy("version_id", F.array_sort(F.map_entries(filled)).alias("record")).agg(F.count(F.lit(1)).alias("copies")))


def _ordered_versions(spark: SparkSession, root: str, counted: DataFrame) -> DataFrame:
    """``dataset_id, version_id, place`` of each version with records, from place 1."""
    # one row per version: bounded by how often a dataset is published
    by_time = Window.partitionBy("dataset_id").orderBy("fetched_at", "id")
    return (read_table(spark, root, "dataset_versions").join(counted.select(F.col("version_id").alias("id")).distinct(), "id", "left_semi")
            .select("dataset_id", F.col("id").alias("version_id"), F.row_number().over(by_time).alias("place")))


def _runs(counted: DataFrame, versions: DataFrame) -> DataFrame:
    """Longest runs of consecutive versions that hold a record equally often."""
    # one row per version that holds the record, however many copies it has there
    same = Window.partitionBy("dataset_id", "record", "copies").orderBy("place")
    runs = (counted.join(versions, "version_id").withColumn("run", F.col("place") - F.row_number().over(same))
            .groupBy("dataset_id", "record", "copies", "run").agg(F.min("place").alias("first"), (F.max("place") + 1).alias("after")))
    start = versions.select("dataset_id", F.col("place").alias("first"), F.col("version_id").alias("from_version"))
    end = versions.select("dataset_id", F.col("place").alias("after"), F.col("version_id").alias("to_version"))
    return (runs.join(start, ["dataset_id", "first"]).join(end, ["dataset_id", "after"], "left")
            .select("dataset_id", F.map_from_entries("record").alias("values"), "copies", "from_version", "to_version"))


def content_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Each record of each dataset with the versions between which it stays the same.

    ``to_version`` is the first version that no longer holds the record ``copies`` times, null if
    the newest one still does. A record that leaves and returns has a row for each stay.
    """
    counted = frozen(_counted_records(spark, root))
    return _runs(counted, _ordered_versions(spark, root, counted))


def run_content_history(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write ``history`` and ``history_versions`` (the order of versions) below ``out_dir``; return the history."""
    counted = frozen(_counted_records(spark, root))
    versions = _ordered_versions(spark, root, counted)
    versions.write.mode("overwrite").parquet(f"{out_dir}/history_versions")
    _runs(counted, versions).write.mode("overwrite").parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def _held(history: DataFrame, versions: DataFrame, version_id: str) -> DataFrame:
    """``record, copies`` of one version."""
    wanted = versions.where(F.col("version_id") == version_id).select("dataset_id", F.col("place").alias("_at"))
    first = versions.select(F.col("version_id").alias("from_version"), F.col("place").alias("_first"))
    after = versions.select(F.col("version_id").alias("to_version"), F.col("place").alias("_after"))
    return (history.join(wanted, "dataset_id").join(first, "from_version").join(after, "to_version", "left")
            .where((F.col("_first") <= F.col("_at")) & (F.col("_after").isNull() | (F.col("_at") < F.col("_after"))))
            .select(F.array_sort(F.map_entries("values")).alias("record"), "copies"))


def restored_version(history: DataFrame, versions: DataFrame, version_id: str) -> DataFrame:
    """``values`` of every record of a version, copies included, from the tables of :func:`run_content_history`."""
    return (_held(history, versions, version_id).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.map_from_entries("record").alias("values")))


def version_changes(history: DataFrame, versions: DataFrame, before: str, after: str) -> DataFrame:
    """``values, added, removed``: the records that ``after`` holds more or less often than ``before``."""
    change = (_held(history, versions, after).unionByName(_held(history, versions, before).withColumn("copies", -F.col("copies")))
              .groupBy("record").agg(F.sum("copies").alias("n")).where("n != 0"))
    return change.select(F.map_from_entries("record").alias("values"), F.greatest("n", F.lit(0)).alias("added"),
                         F.greatest(-F.col("n"), F.lit(0)).alias("removed"))
