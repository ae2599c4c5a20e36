"""What is in the datasets: records, columns, and how both change between versions.

The landed files are parsed where they lie, one record at a time. Column types come from the
lowest and the highest kind among the values, which partial aggregates merge in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.operators.ordering import frozen
from civitas.plans import params
from civitas.plans.catalog import latest_version_files, materialize_format_choice
from civitas.plans.tiering import hot_candidates, usage
from civitas.sources.contents import records
from civitas.sources.tables import append_missing, read_table

# ---------------------------------------------------------------- records


def _parsed(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """Good and bad records of all landed files, or of those in ``wanted`` (``file_id``)."""
    landed = read_table(spark, root, "landed_files").where("body IS NOT NULL").select("file_id", "body")
    formats = read_table(spark, root, "dataset_files").select(F.col("id").alias("file_id"), "format")
    if wanted is not None:
        formats = formats.join(wanted.select("file_id").distinct(), "file_id", "left_semi")
    return records(landed.join(formats, "file_id"))


def _good(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    return _parsed(spark, root, wanted).where("reason IS NULL").select("file_id", "row_no", "values")


def dataset_content_load(spark: SparkSession, root: str) -> DataFrame:
    """Every good record of the landed csv, json and jsonl files as a map from column to text."""
    return _good(spark, root)


def run_content_load(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the records and, apart from them, what doesn't parse; return the counts per file."""
    parsed = frozen(_parsed(spark, root))
    parsed.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(f"{out_dir}/records")
    parsed.where("reason IS NOT NULL").drop("values").write.mode("overwrite").parquet(f"{out_dir}/record_rejects")
    return parsed.groupBy("file_id").agg(F.count_if(F.col("reason").isNull()).alias("good"),
                                         F.count_if(F.col("reason").isNotNull()).alias("bad"))


# ---------------------------------------------------------------- columns and types

_KINDS = ("bigint", "double", "date", "string")


def _kind(value: Column) -> Column:
    """0 to 3: the first of the kinds that ``value`` can be; null for null."""
    date = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    return (F.when(value.isNull(), F.lit(None)).when(value.rlike(r"^-?[0-9]{1,18}\z"), 0)
            .when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), 1).when(date, 2).otherwise(3))


def _column_type(value: Column) -> Column:
    """Aggregate: the type that fits all values, ``unknown`` if all are null."""
    low, high = F.min(_kind(value)), F.max(_kind(value))
    fits = F.when(high < 2, high).when((low == 2) & (high == 2), 2).otherwise(3)
    return F.when(high.isNull(), "unknown").otherwise(F.get(F.array(*map(F.lit, _KINDS)), fits))


def _version_columns(spark: SparkSession, root: str) -> DataFrame:
    """``version_id, name, type`` of each version with records; a null name marks records without columns."""
    versions = read_table(spark, root, "dataset_files").select(F.col("id").alias("file_id"), F.col("dataset_version_id").alias("version_id"))
    cells = _good(spark, root).join(versions, "file_id").select("version_id", F.explode_outer("values").alias("name", "value"))
    return cells.groupBy("version_id", "name").agg(_column_type(F.col("value")).alias("type"))


def schema_drift_log(spark: SparkSession, root: str) -> DataFrame:
    """Columns that each version of a dataset adds, drops or changes in type."""
    columns = frozen(_version_columns(spark, root))
    # one row per version: bounded by how often a dataset is published
    by_time = Window.partitionBy("dataset_id").orderBy("fetched_at", "id")
    pairs = (read_table(spark, root, "dataset_versions").join(columns.select(F.col("version_id").alias("id")).distinct(), "id")
             .select("dataset_id", F.col("id").alias("version_id"), F.lag("id").over(by_time).alias("previous_version_id"))
             .where("previous_version_id IS NOT NULL"))
    known = columns.where("name IS NOT NULL")
    earlier = known.join(pairs.select("version_id", F.col("previous_version_id").alias("before")), known["version_id"] == F.col("before"))
    sides = known.select("version_id", "name", F.col("type").alias("now"), F.lit(None).cast("string").alias("then")).union(
        earlier.select(pairs["version_id"], "name", F.lit(None).cast("string"), "type"))
    changed = F.col("now").isNotNull() & F.col("then").isNotNull() & (F.col("now") != F.col("then")) & (F.col("now") != "unknown") & (F.col("then") != "unknown")
    listed = lambda which: F.sort_array(F.collect_list(F.when(which, F.col("name"))))
    changes = sides.groupBy("version_id", "name").agg(F.max("now").alias("now"), F.max("then").alias("then")).groupBy("version_id").agg(
        listed(F.col("then").isNull()).alias("added"), listed(F.col("now").isNull()).alias("dropped"), listed(changed).alias("retyped"))
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("added", "dropped", "retyped")]
    return pairs.join(changes, "version_id", "left").select("dataset_id", "version_id", "previous_version_id", *lists)


def run_schema_drift(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the version log with the difference of each version in ``schema_diff``; return the differences."""
    drift = frozen(schema_drift_log(spark, root))
    diffs = drift.select(F.col("version_id").alias("id"), F.to_json(F.struct("added", "dropped", "retyped")).alias("_diff"))
    versions = read_table(spark, root, "dataset_versions")
    (versions.join(diffs, "id", "left").withColumn("schema_diff", F.coalesce("_diff", "schema_diff"))
     .select(versions.columns).write.mode("overwrite").parquet(f"{out_dir}/dataset_versions"))
    return drift


def dataset_data_dictionary(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Type, nulls and exact number of values of each column in the newest content of ``dataset``.

    ``dataset`` is an id or a slug; by default every dataset is described.
    """
    catalogue = read_table(spark, root, "datasets").select(F.col("id").alias("dataset_id"), "slug")
    if dataset is not None:
        catalogue = catalogue.where((F.col("dataset_id") == dataset) | (F.col("slug") == dataset))
    files = latest_version_files(spark, root).select("dataset_id", "file_id").join(catalogue, "dataset_id")
    # besides its columns each record gives one entry without a name, which counts the records
    mark = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    cells = _good(spark, root, files).join(files, "file_id").select(
        "dataset_id", "slug", F.inline(F.concat(F.map_entries("values"), mark)).alias("column_name", "value"))
    values = cells.groupBy("dataset_id", "slug", "column_name", "value").agg(F.count("*").alias("n"))
    columns = values.groupBy("dataset_id", "slug", "column_name").agg(
        _column_type(F.col("value")).alias("type"), F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"), F.count("value").alias("distinct_values"))
    # a window over the columns of one dataset
    total = F.max(F.when(F.col("column_name").isNull(), F.col("n"))).over(Window.partitionBy("dataset_id"))
    return columns.withColumn("records", total).where("column_name IS NOT NULL").select(
        "dataset_id", "slug", "column_name", "type", "records", (F.col("records") - F.col("filled")).alias("nulls"), "distinct_values")


# ---------------------------------------------------------------- materialisation

def run_materialize(spark: SparkSession, root: str, out_dir: str, as_of: str,
                    requested: str | None = None) -> DataFrame:
    """Write the chosen file's records of each dataset in the requested format; return the choices.

    ``out_dir/materialised`` has one row per record. Its ``values`` are a map in parquet (the
    default) and json, and JSON text in csv. Files whose content hasn't been landed as csv, json
    or jsonl have no records. ``out_dir/usage`` gets one row per file and ``as_of``, however often
    the job runs.
    """
    chosen = frozen(materialize_format_choice(spark, root, requested))
    fmt = requested if requested in ("csv", "json", "parquet") else "parquet"
    content = _good(spark, root, chosen).join(chosen.select("dataset_id", "file_id"), "file_id").select("dataset_id", "file_id", "row_no", "values")
    if fmt == "csv":
        content = content.withColumn("values", F.to_json("values", {"ignoreNullFields": "false"}))
    content.write.mode("overwrite").option("header", True).format(fmt).save(f"{out_dir}/materialised")
    now = F.to_timestamp(F.lit(as_of))
    append_missing(chosen.select(
        F.sha2(F.concat_ws("|", F.lit("materialize"), "dataset_id", "file_id", F.lit(as_of)), 256).alias("id"),
        "dataset_id", F.lit(None).cast("string").alias("dataset_version_id"), F.lit("materialize_dataset").alias("tool"), "format",
        F.lit("api_key").alias("principal_kind"), F.lit("etl-worker").alias("principal_id"), F.lit(None).cast("long").alias("byte_size"),
        now.alias("requested_at"), now.alias("received_at"), F.lit(None).cast("string").alias("request_params")), f"{out_dir}/usage")
    return chosen


# ---------------------------------------------------------------- cache

def cache_promote_run(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """The file that each hot dataset is cached from, with its number of records.

    A csv file of the newest version comes first, then the one with the smallest id; files
    without a good record don't count.
    """
    hot = hot_candidates(read_table(spark, root, "datasets"), usage(spark, root), as_of).select("id")
    files = latest_version_files(spark, root).join(hot, F.col("dataset_id") == hot["id"], "left_semi").select("dataset_id", "file_id", "format")
    counts = _good(spark, root, files).groupBy("file_id").agg(F.count("*").alias("n"))
    best = files.join(counts, "file_id").groupBy("dataset_id").agg(
        F.min(F.struct((F.col("format") != "csv").alias("other"), "file_id", "n")).alias("best"))
    return hot.join(best, hot["id"] == best["dataset_id"], "left").select(
        "id", F.col("best.file_id").alias("file_id"), F.coalesce("best.n", F.lit(0)).alias("rows_written"), F.col("best").isNotNull().alias("cached"))


def write_cached_content(spark: SparkSession, root: str, out_dir: str, promoted: DataFrame) -> None:
    """Write the records of each chosen file below ``out_dir/content``, in a folder of its dataset.

    Only these folders are replaced; what earlier runs have cached stays.
    """
    chosen = promoted.where("cached").select(F.col("id").alias("dataset_id"), "file_id")
    (_good(spark, root, chosen).join(chosen, "file_id").select("dataset_id", "row_no", "values").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id").parquet(f"{out_dir}/content"))


def run_cache_promote(spark: SparkSession, root: str, out_dir: str, as_of: str = params.AS_OF) -> DataFrame:
    """Write the content of hot datasets, then the catalogue that marks them as cached.

    The catalogue is written last: a run that stops before leaves no dataset marked whose
    content is missing, and can be repeated.
    """
    promoted = frozen(cache_promote_run(spark, root, as_of))
    write_cached_content(spark, root, out_dir, promoted)
    datasets = read_table(spark, root, "datasets")
    done = promoted.where("cached").select("id", F.concat(F.lit(f"{out_dir}/content/dataset_id="), "id").alias("_path"))
    (datasets.join(done, "id", "left").withColumn("cached", F.col("_path").isNotNull() | F.col("cached"))
     .withColumn("cache_path", F.coalesce("_path", "cache_path")).select(datasets.columns)
     .write.mode("overwrite").parquet(f"{out_dir}/datasets"))
    return promoted
