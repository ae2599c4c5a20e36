"""Readers for the catalogue hub's tables.

Every fixed table is read with an explicit schema (no footer inference drift, and
column pruning and filter pushdown still reach the Parquet scan). User datasets of
unknown shape go through :func:`read_dataset`, which infers like the catalogue's
own dataset engine: Parquet footer, CSV header probe, or newline-delimited JSON.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.session import path_exists

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()
I18N = T.MapType(S, S)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ITEM = T.StructType([T.StructField("target_kind", S, True), T.StructField("target_id", S, True), T.StructField("added_at", TS, True)])
POINT = T.StructType([T.StructField("lat", D, True), T.StructField("lon", D, True)])

SCHEMAS: dict[str, T.StructType] = {
    "domains": _schema(("domain_id", I), ("slug", S), ("kind", S), ("sort_order", I),
                       ("name_i18n", I18N)),
    "districts": _schema(("district_code", S), ("county_code", S), ("county_name", S),
                         ("county_alias", S), ("district_name", S), ("population", L),
                         ("area_km2", D), ("boundary", T.ArrayType(POINT))),
    "datasets": _schema(("id", S), ("source", S), ("source_id", S), ("slug", S),
                        ("domain_id", I), ("title_i18n", I18N), ("description_i18n", I18N),
                        ("tier", S), ("tier_override", S), ("tier_score", T.DecimalType(4, 3)),
                        ("license", S), ("publisher", S), ("update_frequency", S),
                        ("original_url", S), ("schema_json", S), ("row_count_estimate", L),
                        ("cached", B), ("cache_path", S), ("first_seen_at", TS),
                        ("last_modified_at", TS)),
    "dataset_versions": _schema(("id", S), ("dataset_id", S), ("version", S),
                                ("fetched_at", TS), ("checksum", S), ("row_count", L),
                                ("schema_diff", S)),
    "dataset_files": _schema(("id", S), ("dataset_version_id", S), ("format", S), ("uri", S),
                             ("byte_size", L), ("checksum", S)),
    "landed_pages": _schema(("page_id", L), ("source", S), ("page_no", I), ("fetched_at", TS),
                            ("http_status", I), ("etag", S), ("body", S)),
    "usage_records": _schema(("id", S), ("dataset_id", S), ("dataset_version_id", S),
                             ("tool", S), ("format", S), ("principal_kind", S),
                             ("principal_id", S), ("byte_size", L), ("requested_at", TS),
                             ("received_at", TS), ("request_params", S)),
    "member_actions": _schema(("action_id", L), ("user_id", S), ("action", S),
                              ("target_kind", S), ("target_id", S), ("score", I),
                              ("acted_at", TS), ("account_created_at", TS)),
    "report_events": _schema(("event_id", L), ("event_kind", S), ("reporter_id", S),
                             ("target_kind", S), ("target_id", S), ("reason_category", S),
                             ("body", S), ("moderator_id", S), ("action_taken", S),
                             ("resolution_note", S), ("occurred_at", TS)),
    "companies": _schema(("snapshot_month", DT), ("tax_id", S), ("name", S), ("address", S),
                         ("representative_id", S), ("phone", S), ("capital_ntd", L),
                         ("status", S), ("established_roc", S), ("lat", D), ("lon", D)),
    "procurement_awards": _schema(("award_id", L), ("agency_code", S), ("agency_name", S),
                                  ("vendor_tax_id", S), ("vendor_name", S),
                                  ("tender_method", S), ("category", S), ("award_date", DT),
                                  ("announced_at", S), ("amount_ntd", D)),
    "property_trades": _schema(("trade_id", L), ("county_code", S), ("address", S),
                               ("trade_date_roc", S), ("total_price_ntd", L), ("area_ping", D),
                               ("price_per_ping", D), ("building_type", S), ("floor_text", S),
                               ("lat", D), ("lon", D)),
    "landed_files": _schema(("file_id", S), ("source", S), ("job_kind", S), ("attempts", I),
                            ("landed_at", TS), ("http_status", I), ("body", S), ("error_kind", S),
                            ("error_message", S), ("resolved_at", TS), ("resolution_note", S)),
    "comments": _schema(("comment_id", S), ("target_kind", S), ("target_id", S), ("parent_id", S),
                        ("user_id", S), ("body_md", S), ("depth", I), ("created_at", TS), ("deleted_at", TS)),
    "collections": _schema(("collection_id", S), ("user_id", S), ("name", S), ("description", S),
                           ("anchor_slugs", T.ArrayType(S)), ("created_at", TS), ("items", T.ArrayType(ITEM))),
    "tool_inputs": _schema(("input_id", L), ("tool", S), ("argument", S), ("value", S), ("name", S),
                           ("aliases", T.ArrayType(S))),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the hub's tables from ``root`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def append_missing(df: DataFrame, path: str, key: str = "id") -> None:
    """Append the rows of ``df`` whose ``key`` the Parquet table at ``path`` lacks.

    A repeated run therefore adds nothing. The table is created on first use.
    """
    if path_exists(df.sparkSession, path):
        known = df.sparkSession.read.schema(df.schema).parquet(path).select(key)
        df = df.join(known, key, "left_anti").select(df.columns)
    df.write.mode("append").parquet(path)


class DatasetNotFound(LookupError):
    """No catalogue row matches, or the dataset has no cached copy to read yet."""


def resolve_dataset(spark: SparkSession, root: str, dataset_id: str | None = None,
                    slug: str | None = None) -> tuple[str, str]:
    """(id, cache_path) of a catalogue dataset given exactly one of id or slug.

    An uncached dataset cannot be read; it has to be materialised first.
    """
    if (dataset_id is None) == (slug is None):
        raise ValueError("give exactly one of dataset_id or slug")
    ds = read_table(spark, root, "datasets")
    match = ds.where(F.col("id") == dataset_id) if dataset_id else ds.where(F.col("slug") == slug)
    rows = match.select("id", "cached", "cache_path").limit(2).collect()
    if not rows:
        raise DatasetNotFound(f"no dataset {dataset_id or slug}")
    row = rows[0]
    if not row["cached"] or not row["cache_path"]:
        raise DatasetNotFound(f"dataset {row['id']} is not cached; materialise it first")
    return row["id"], row["cache_path"]


def read_dataset(spark: SparkSession, path: str, fmt: str | None = None,
                 columns: list[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Open a user dataset (parquet, csv or newline-delimited json) lazily.

    ``columns`` projects right after the scan; an unknown name fails at plan time
    (AnalysisException), before any data is read.
    """
    fmt = (fmt or os.path.splitext(path)[1].lstrip(".") or "parquet").lower()
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "csv":
        reader = reader.option("header", True)
        if schema is None:
            reader = reader.option("inferSchema", True)
        df = reader.csv(path)
    elif fmt in ("json", "ndjson", "jsonl"):
        df = reader.json(path)
    else:
        raise ValueError(f"unsupported dataset format: {fmt}")
    if columns is not None:
        df = df.select(*columns)
    return df
