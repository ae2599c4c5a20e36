"""Integrity rules of the catalogue tables and checks of its schema documents.

Every rule is a filter or an anti-join producing (rule_id, table_name, row_key);
all violations are one union, so one job lists them and one aggregation summarises
them. Schema documents are parsed once as Variant; types are checked with
``schema_of_variant`` on the small sub-values only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import parse_json
from civitas.plans.usage import usage_rule_failures
from civitas.sources.tables import read_table

SOURCES = ["data_gov_tw", "twse", "moea", "cwa", "fishery_moa", "user_contrib"]
TIERS = ["platinum", "gold", "silver", "bronze"]
FORMATS = ["csv", "json", "jsonl", "parquet", "xml", "pdf", "zip"]
COLUMN_TYPES = ["string", "int64", "float64", "date", "bool"]


def _not_in(c: Column, values: list[str]) -> Column:
    return ~F.coalesce(c.isin(values), F.lit(False))


def _violations(df: DataFrame, rule: str, table: str, cond: Column, key: Column) -> DataFrame:
    return df.where(cond).select(F.lit(rule).alias("rule_id"), F.lit(table).alias("table_name"),
                                 key.cast("string").alias("row_key"))


def quality_violations(spark: SparkSession, root: str) -> DataFrame:
    ds = read_table(spark, root, "datasets")
    vs = read_table(spark, root, "dataset_versions")
    fs = read_table(spark, root, "dataset_files")
    dom = read_table(spark, root, "domains")
    use = read_table(spark, root, "usage_records")
    rid = F.col("id")
    parts = [
        _violations(ds, "G1", "datasets",
                    _not_in(F.col("source"), SOURCES) | _not_in(F.col("tier"), TIERS)
                    | (F.col("tier_override").isNotNull() & _not_in(F.col("tier_override"), TIERS)),
                    rid),
        _violations(fs, "G1", "dataset_files", _not_in(F.col("format"), FORMATS), rid),
        _violations(ds, "G2", "datasets",
                    ~F.coalesce(F.map_contains_key("title_i18n", F.lit("zh-TW")), F.lit(False))
                    | (F.col("description_i18n").isNotNull()
                       & ~F.map_contains_key("description_i18n", F.lit("zh-TW"))), rid),
        _violations(ds, "G3", "datasets",
                    ~F.coalesce(F.col("tier_score").between(0, 1), F.lit(False))
                    | (F.col("row_count_estimate") < 0), rid),
        _violations(vs, "G3", "dataset_versions", F.col("row_count") < 0, rid),
        _violations(fs, "G3", "dataset_files", F.col("byte_size") < 0, rid),
        _duplicates(ds, "datasets", ["slug"]),
        _duplicates(ds, "datasets", ["source", "source_id"]),
        _duplicates(vs, "dataset_versions", ["dataset_id", "version"]),
        ds.join(dom.select("domain_id"), "domain_id", "left_anti")
          .select(F.lit("G6").alias("rule_id"), F.lit("datasets").alias("table_name"),
                  rid.alias("row_key")),
        vs.join(ds.select(F.col("id").alias("dataset_id")), "dataset_id", "left_anti")
          .select(F.lit("G6").alias("rule_id"), F.lit("dataset_versions").alias("table_name"),
                  rid.alias("row_key")),
        fs.join(vs.select(F.col("id").alias("dataset_version_id")), "dataset_version_id",
                "left_anti")
          .select(F.lit("G6").alias("rule_id"), F.lit("dataset_files").alias("table_name"),
                  rid.alias("row_key")),
        _violations(ds, "G7", "datasets",
                    F.col("original_url").isNotNull()
                    & ~F.startswith(F.col("original_url"), F.lit("http://"))
                    & ~F.startswith(F.col("original_url"), F.lit("https://")), rid),
        _violations(use.dropDuplicates(["id"]), "G4", "usage_records",
                    F.size(usage_rule_failures(use)) > 0, rid),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _duplicates(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    key = F.concat_ws("|", *[F.col(c) for c in cols])
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(F.lit("G5").alias("rule_id"), F.lit(table).alias("table_name"),
                    key.alias("row_key")))


def catalog_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the catalogue's integrity rules as (rule, table, key)."""
    return quality_violations(spark, root)


def quality_summary(violations: DataFrame) -> DataFrame:
    """Violation counts per rule and table (a bounded report)."""
    return violations.groupBy("rule_id", "table_name").agg(F.count(F.lit(1)).alias("violations"))


CATALOG_QUALITY_RULES_SQL = """
WITH u AS (SELECT DISTINCT ON (id) * FROM usage_records),
v AS (
 SELECT 'G1' AS rule_id, 'datasets' AS table_name, id AS row_key FROM datasets
  WHERE coalesce(source NOT IN ('data_gov_tw','twse','moea','cwa','fishery_moa','user_contrib'), true)
     OR coalesce(tier NOT IN ('platinum','gold','silver','bronze'), true)
     OR (tier_override IS NOT NULL AND tier_override NOT IN ('platinum','gold','silver','bronze'))
 UNION ALL SELECT 'G1', 'dataset_files', id FROM dataset_files WHERE coalesce(format NOT IN ('csv','json','jsonl','parquet','xml','pdf','zip'), true)
 UNION ALL SELECT 'G2', 'datasets', id FROM datasets
  WHERE NOT coalesce(map_contains(title_i18n, 'zh-TW'), false) OR (description_i18n IS NOT NULL AND NOT map_contains(description_i18n, 'zh-TW'))
 UNION ALL SELECT 'G3', 'datasets', id FROM datasets WHERE NOT coalesce(tier_score BETWEEN 0 AND 1, false) OR row_count_estimate < 0
 UNION ALL SELECT 'G3', 'dataset_versions', id FROM dataset_versions WHERE row_count < 0
 UNION ALL SELECT 'G3', 'dataset_files', id FROM dataset_files WHERE byte_size < 0
 UNION ALL SELECT 'G5', 'datasets', slug FROM datasets GROUP BY slug HAVING count(*) > 1
 UNION ALL SELECT 'G5', 'datasets', concat_ws('|', source, source_id) FROM datasets GROUP BY source, source_id HAVING count(*) > 1
 UNION ALL SELECT 'G5', 'dataset_versions', concat_ws('|', dataset_id, version) FROM dataset_versions GROUP BY dataset_id, version HAVING count(*) > 1
 UNION ALL SELECT 'G6', 'datasets', id FROM datasets d WHERE NOT EXISTS (SELECT 1 FROM domains m WHERE m.domain_id = d.domain_id)
 UNION ALL SELECT 'G6', 'dataset_versions', id FROM dataset_versions v WHERE NOT EXISTS (SELECT 1 FROM datasets d WHERE d.id = v.dataset_id)
 UNION ALL SELECT 'G6', 'dataset_files', id FROM dataset_files f WHERE NOT EXISTS (SELECT 1 FROM dataset_versions v WHERE v.id = f.dataset_version_id)
 UNION ALL SELECT 'G7', 'datasets', id FROM datasets WHERE original_url IS NOT NULL AND NOT starts_with(original_url, 'http://') AND NOT starts_with(original_url, 'https://')
 UNION ALL SELECT 'G4', 'usage_records', id FROM u
  WHERE tool IS NULL OR tool NOT IN ('get_dataset', 'query_rows', 'materialize_dataset')
     OR (format IS NOT NULL AND format NOT IN ('csv','json','jsonl','parquet','xml','pdf','zip'))
     OR principal_kind IS NULL OR principal_kind NOT IN ('anonymous','user','api_key')
     OR (principal_kind = 'anonymous' AND principal_id IS NOT NULL)
     OR (principal_kind IN ('user','api_key') AND (principal_id IS NULL OR principal_id = ''))
     OR byte_size < 0 OR dataset_id IS NULL OR requested_at IS NULL)
SELECT DISTINCT rule_id, table_name, row_key FROM v
"""


# ---------------------------------------------------------------- schema documents

def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _vstr(v: Column, path: str) -> Column:
    return F.when(_vtype(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def parsed_schemas(datasets: DataFrame) -> DataFrame:
    return (datasets.where(F.col("schema_json").isNotNull())
            .select("id", "schema_json", parse_json("schema_json").alias("v")))


def schema_json_paths(spark: SparkSession, root: str) -> DataFrame:
    """Declared column names and types ($.columns[*].name / .type) per dataset."""
    p = parsed_schemas(read_table(spark, root, "datasets"))
    cols = F.try_variant_get(F.col("v"), "$.columns", "array<variant>")
    e = p.where(F.col("v").isNotNull()).select("id", F.posexplode(cols).alias("ordinal", "c"))
    return e.select("id", F.col("ordinal").cast("int"), _vstr(F.col("c"), "$.name").alias("name"),
                    _vstr(F.col("c"), "$.type").alias("type"))


def schema_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose schema document is not valid JSON (the quarantine)."""
    p = parsed_schemas(read_table(spark, root, "datasets"))
    return p.where(F.col("v").isNull()).select("id", "schema_json",
                                               F.lit("invalid_json").alias("reason"))


SCHEMA_JSON_PATHS_SQL = """
WITH d AS (SELECT id, schema_json::JSON AS j FROM datasets WHERE schema_json IS NOT NULL AND json_valid(schema_json)
             AND json_type(schema_json) = 'OBJECT' AND json_type(schema_json, '$.columns') = 'ARRAY'),
e AS (SELECT id, j, unnest(range(json_array_length(j, '$.columns')::BIGINT)) AS i FROM d)
SELECT id, i::INT AS ordinal,
  CASE WHEN json_type(j, '$.columns[' || i || '].name') = 'VARCHAR' THEN json_extract_string(j, '$.columns[' || i || '].name') END AS name,
  CASE WHEN json_type(j, '$.columns[' || i || '].type') = 'VARCHAR' THEN json_extract_string(j, '$.columns[' || i || '].type') END AS type
FROM e
"""


def schema_violations(datasets: DataFrame) -> DataFrame:
    """(id, pointer, message) for every rule a schema document breaks."""
    p = parsed_schemas(datasets)
    v = F.col("v")
    invalid = p.where(v.isNull()).select("id", F.lit("").alias("pointer"),
                                         F.lit("invalid_json").alias("message"))
    ok = p.where(v.isNotNull())
    cols_t = _vtype(v, "$.columns")
    cols = F.try_variant_get(v, "$.columns", "array<variant>")
    root_rules = ok.select("id", F.explode(F.array(
        F.when(cols_t.isNull(), F.struct(F.lit("/columns").alias("pointer"),
                                         F.lit("required").alias("message"))),
        F.when(cols_t.isNotNull() & cols.isNull(),
               F.struct(F.lit("/columns").alias("pointer"), F.lit("type").alias("message"))),
    )).alias("x")).where(F.col("x").isNotNull()).select("id", "x.pointer", "x.message")

    elems = ok.select("id", "v", F.posexplode(cols).alias("i", "c"))
    c = F.col("c")
    base = F.concat(F.lit("/columns/"), F.col("i").cast("string"))
    is_obj = F.coalesce(F.startswith(F.schema_of_variant(c), F.lit("OBJECT")), F.lit(False))
    name_t, type_t = _vtype(c, "$.name"), _vtype(c, "$.type")
    type_v = _vstr(c, "$.type")
    elem_rules = elems.select("id", F.explode(F.array(
        F.when(~is_obj, F.struct(base.alias("pointer"), F.lit("type").alias("message"))),
        F.when(is_obj & name_t.isNull(), F.struct(F.concat(base, F.lit("/name")).alias("pointer"),
                                                  F.lit("required").alias("message"))),
        F.when(is_obj & name_t.isNotNull() & (name_t != "STRING"),
               F.struct(F.concat(base, F.lit("/name")).alias("pointer"),
                        F.lit("type").alias("message"))),
        F.when(is_obj & type_t.isNull(), F.struct(F.concat(base, F.lit("/type")).alias("pointer"),
                                                  F.lit("required").alias("message"))),
        F.when(is_obj & type_t.isNotNull() & ~F.coalesce(type_v.isin(COLUMN_TYPES), F.lit(False)),
               F.struct(F.concat(base, F.lit("/type")).alias("pointer"),
                        F.lit("enum").alias("message"))),
    )).alias("x")).where(F.col("x").isNotNull()).select("id", "x.pointer", "x.message")

    names = F.filter(F.transform(F.coalesce(cols, F.array().cast("array<variant>")),
                                 lambda e: _vstr(e, "$.name")), lambda n: n.isNotNull())
    pk_t = _vtype(v, "$.primary_key")
    pk = F.try_variant_get(v, "$.primary_key", "array<variant>")
    pk_strings = F.transform(F.coalesce(pk, F.array().cast("array<variant>")),
                             lambda e: F.when(F.schema_of_variant(e) == "STRING",
                                              F.variant_get(e, "$", "string")))
    pk_bad_type = pk_t.isNotNull() & (pk.isNull() | F.exists(pk_strings, lambda s: s.isNull()))
    pk_unknown = pk.isNotNull() & F.exists(pk_strings, lambda s: s.isNotNull()
                                           & ~F.array_contains(names, s))
    pk_rules = ok.select("id", F.explode(F.array(
        F.when(pk_bad_type, F.struct(F.lit("/primary_key").alias("pointer"),
                                     F.lit("type").alias("message"))),
        F.when(~pk_bad_type & pk_unknown, F.struct(F.lit("/primary_key").alias("pointer"),
                                                   F.lit("unknown_column").alias("message"))),
    )).alias("x")).where(F.col("x").isNotNull()).select("id", "x.pointer", "x.message")
    return invalid.unionByName(root_rules).unionByName(elem_rules).unionByName(pk_rules).distinct()


def schema_json_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the schema-document rules with JSON pointers."""
    return schema_violations(read_table(spark, root, "datasets"))
