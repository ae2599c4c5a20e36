"""Catalogue crawl: landed result pages -> metadata rows -> domains -> catalogue and
version log, with dead letters for rejected pages and unrouted records.

Pages are parsed once as Variant; page validity is decided per
row with higher-order functions over the parsed ``results`` array, so rejecting a
page for one bad record needs no shuffle. Every id the crawl creates is derived
from its natural key by SHA-256, so a stopped run restarted over the same input
produces the same catalogue, versions and counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.ids import trim_ws
from civitas.functions.text import parse_json
from civitas.plans import params
from civitas.session import path_exists
from civitas.sources.tables import read_table

SOURCE = params.DATA_GOV_SOURCE
NUL = "\u0000"
PAYLOAD_CHARS = 1000


# ---------------------------------------------------------------- variant helpers

def _at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _type(v: Column, path: str) -> Column:
    return F.schema_of_variant(_at(v, path))


def _text(v: Column, path: str) -> Column:
    """String at ``path`` when it is a JSON string, else null."""
    x = _at(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))


def _str(v: Column, path: str) -> Column:
    """Like :func:`_text`, but empty strings count as missing."""
    return F.nullif(_text(v, path), F.lit(""))


def _has_str(v: Column, path: str) -> Column:
    return F.coalesce(_type(v, path) == "STRING", F.lit(False))


def key_uuid(*parts: Column) -> Column:
    """A stable UUID-shaped id from a natural key (SHA-256 of the parts)."""
    h = F.sha2(F.concat_ws("|", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


# ---------------------------------------------------------------- page ingest

def classify_pages(pages: DataFrame) -> DataFrame:
    """Adds ``_records`` (array<variant>) and ``reason`` (null when the page is valid).

    304 pages get reason ``not_modified``: they yield nothing and are not quarantined.
    """
    pages, v = pages.withColumn("_json", parse_json("body")), F.col("_json")
    result_obj = F.try_variant_get(v, "$.result", "map<string,variant>")
    results_t = _type(v, "$.result.results")
    records = F.try_variant_get(v, "$.result.results", "array<variant>")
    success = F.coalesce((_type(v, "$.success") == "BOOLEAN")
                         & F.try_variant_get(v, "$.success", "boolean"), F.lit(False))
    bad_record = F.exists(records, lambda r: ~(_has_str(r, "$.id") & _has_str(r, "$.name")
                                               & _has_str(r, "$.title")))
    reason = (F.when(F.col("http_status") == 304, F.lit("not_modified"))
              .when(~F.col("http_status").eqNullSafe(200), F.lit("http_status"))
              .when(v.isNull(), F.lit("invalid_json"))
              .when(~success, F.lit("not_successful"))
              .when(result_obj.isNull(), F.lit("missing_result"))
              .when(results_t.isNotNull() & (results_t != "VOID") & records.isNull(),
                    F.lit("results_not_array"))
              .when(F.coalesce(bad_record, F.lit(False)), F.lit("record_missing_id_name_title")))
    return (pages.withColumn("_records", F.coalesce(records, F.array().cast("array<variant>")))
            .withColumn("reason", reason).drop("_json"))


def _timestamp(text: Column) -> Column:
    """RFC 3339 with offset, or naive ISO text read as UTC; anything else null."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                    r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
    return F.when(ok, text.try_cast("timestamp"))


def _i18n(zh: Column, en: Column) -> Column:
    entries = F.array(F.when(zh.isNotNull(), F.struct(F.lit("zh-TW").alias("key"), zh.alias("value"))),
                      F.when(en.isNotNull(), F.struct(F.lit("en").alias("key"), en.alias("value"))))
    kept = F.filter(entries, lambda e: e.isNotNull())
    return F.when(F.size(kept) > 0, F.map_from_entries(kept))


def extract_records(valid_pages: DataFrame) -> DataFrame:
    """One metadata row per record of a valid page, in the catalogue's field model."""
    rec = valid_pages.select("page_id", "source", "fetched_at",
                             F.posexplode("_records").alias("position", "r"))
    r = F.col("r")
    groups = F.coalesce(F.try_variant_get(r, "$.groups", "array<variant>"),
                        F.array().cast("array<variant>"))
    categories = F.filter(F.transform(groups, lambda g: F.coalesce(
        _str(g, "$.title"), _str(g, "$.display_name"), _str(g, "$.name"))),
        lambda c: c.isNotNull())
    title = _i18n(_text(r, "$.title"), _str(r, "$.title_en"))
    description = _i18n(_str(r, "$.notes"), _str(r, "$.notes_en"))
    return rec.select(
        "page_id", F.col("position").cast("int"), "source", "fetched_at",
        _text(r, "$.id").alias("source_id"), _text(r, "$.name").alias("slug"),
        title.alias("title_i18n"), description.alias("description_i18n"),
        F.coalesce(_str(r, "$.license_title"), _str(r, "$.license_id"),
                   F.lit("unspecified")).alias("license"),
        F.coalesce(_str(r, "$.organization.title"), _str(r, "$.organization.name"))
        .alias("publisher"),
        _str(r, "$.frequency").alias("update_frequency"),
        _timestamp(_str(r, "$.metadata_modified")).alias("last_modified_at"),
        categories.alias("upstream_categories"))


def ingest_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(metadata rows, quarantined pages with page_id, source, reason)."""
    c = classify_pages(pages)
    rows = extract_records(c.where(F.col("reason").isNull()))
    rejected = (c.where(F.col("reason").isNotNull() & (F.col("reason") != "not_modified"))
                .select("page_id", "source", "fetched_at", "reason", "body"))
    return rows, rejected


INGEST_COLUMNS = ["page_id", "position", "source_id", "slug", "title_i18n", "description_i18n",
                  "license", "publisher", "update_frequency", "last_modified_at",
                  "upstream_categories"]


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def catalog_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per upstream record of every valid landed page."""
    return ingest_pages(pages(spark, root))[0].select(*INGEST_COLUMNS)


CATALOG_PAGE_INGEST_SQL = r"""
WITH p AS (SELECT page_id, body FROM landed_pages
           WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.success') = 'BOOLEAN' AND json_extract(body, '$.success')::BOOLEAN
             AND json_type(body, '$.result') = 'OBJECT'),
r AS (SELECT page_id, coalesce(json_extract(body, '$.result.results[*]'), []) AS recs FROM p
      WHERE coalesce(json_type(body, '$.result.results'), 'NULL') IN ('ARRAY', 'NULL')),
ok AS (SELECT * FROM r WHERE NOT list_bool_or(list_transform(recs, lambda x:
         coalesce(json_type(x, '$.id') <> 'VARCHAR'
                  OR json_type(x, '$.name') <> 'VARCHAR'
                  OR json_type(x, '$.title') <> 'VARCHAR', true)))
         OR len(recs) = 0),
e AS (SELECT page_id, unnest(recs) AS x, unnest(range(len(recs))) AS position FROM ok),
f AS (SELECT page_id, position, x,
        CASE WHEN json_type(x, '$.title_en') = 'VARCHAR' AND json_extract_string(x, '$.title_en') <> '' THEN json_extract_string(x, '$.title_en') END AS title_en,
        CASE WHEN json_type(x, '$.notes') = 'VARCHAR' AND json_extract_string(x, '$.notes') <> '' THEN json_extract_string(x, '$.notes') END AS notes,
        CASE WHEN json_type(x, '$.notes_en') = 'VARCHAR' AND json_extract_string(x, '$.notes_en') <> '' THEN json_extract_string(x, '$.notes_en') END AS notes_en,
        CASE WHEN json_type(x, '$.metadata_modified') = 'VARCHAR' THEN json_extract_string(x, '$.metadata_modified') END AS modified
      FROM e)
SELECT page_id, position::INT AS position, json_extract_string(x, '$.id') AS source_id,
  json_extract_string(x, '$.name') AS slug,
  map_from_entries(list_filter([{'key': 'zh-TW', 'value': json_extract_string(x, '$.title')}, {'key': 'en', 'value': title_en}],
                   lambda y: y.value IS NOT NULL)) AS title_i18n,
  CASE WHEN notes IS NOT NULL OR notes_en IS NOT NULL THEN
    map_from_entries(list_filter([{'key': 'zh-TW', 'value': notes}, {'key': 'en', 'value': notes_en}], lambda y: y.value IS NOT NULL)) END AS description_i18n,
  coalesce(CASE WHEN json_type(x, '$.license_title') = 'VARCHAR' THEN nullif(json_extract_string(x, '$.license_title'), '') END,
           CASE WHEN json_type(x, '$.license_id') = 'VARCHAR' THEN nullif(json_extract_string(x, '$.license_id'), '') END,
           'unspecified') AS license,
  coalesce(CASE WHEN json_type(x, '$.organization.title') = 'VARCHAR' THEN nullif(json_extract_string(x, '$.organization.title'), '') END,
           CASE WHEN json_type(x, '$.organization.name') = 'VARCHAR' THEN nullif(json_extract_string(x, '$.organization.name'), '') END) AS publisher,
  CASE WHEN json_type(x, '$.frequency') = 'VARCHAR' THEN nullif(json_extract_string(x, '$.frequency'), '') END AS update_frequency,
  CASE WHEN regexp_full_match(modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
       THEN try_cast(modified AS TIMESTAMPTZ) END AS last_modified_at,
  list_filter(list_transform(coalesce(json_extract(x, '$.groups[*]'), []), lambda g: coalesce(
      CASE WHEN json_type(g, '$.title') = 'VARCHAR' THEN nullif(json_extract_string(g, '$.title'), '') END,
      CASE WHEN json_type(g, '$.display_name') = 'VARCHAR' THEN nullif(json_extract_string(g, '$.display_name'), '') END,
      CASE WHEN json_type(g, '$.name') = 'VARCHAR' THEN nullif(json_extract_string(g, '$.name'), '') END)),
    lambda c: c IS NOT NULL) AS upstream_categories
FROM f
"""


# ---------------------------------------------------------------- domain routing

def _trimmed(values: Column) -> Column:
    return F.filter(F.transform(values, trim_ws), lambda x: x != "")


def route_records(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Add ``domain_id``, the first domain with a name that contains, or is contained in,
    a category of the record, and ``routed``, whether there is one.

    The table of domains reaches the rows as one array in order of (sort_order,
    domain_id); names and categories are trimmed, and empty ones match nothing.
    """
    ordered = read_table(spark, root, "domains").agg(F.array_sort(F.collect_list(F.struct(
        "sort_order", "domain_id", _trimmed(F.map_values("name_i18n")).alias("names")))))
    matching = F.filter("_domains", lambda d: F.exists(d["names"], lambda n: F.exists(
        "_categories", lambda c: F.contains(c, n) | F.contains(n, c))))
    return (rows.withColumn("_domains", ordered.scalar())
            .withColumn("_categories", _trimmed(F.col("upstream_categories")))
            .withColumn("domain_id", F.get(matching, 0)["domain_id"])
            .withColumn("routed", F.col("domain_id").isNotNull())
            .drop("_domains", "_categories"))


def catalog_domain_routing(spark: SparkSession, root: str) -> DataFrame:
    """Domain of every ingested record, or routed = false."""
    rows = ingest_pages(pages(spark, root))[0]
    return route_records(spark, root, rows).select("page_id", "position", "source_id",
                                                   "domain_id", "routed")


CATALOG_DOMAIN_ROUTING_SQL = ("WITH ing AS (" + CATALOG_PAGE_INGEST_SQL + """),
d AS (SELECT domain_id, sort_order,
        list_filter(list_transform(map_values(name_i18n), lambda v: trim(v)), lambda v: v <> '') AS names
      FROM domains),
c AS (SELECT page_id, position, source_id,
        list_filter(list_transform(coalesce(upstream_categories, []), lambda x: trim(x)), lambda x: x <> '') AS cats
      FROM ing),
m AS (SELECT c.page_id, c.position, arg_min(d.domain_id, (d.sort_order, d.domain_id)) AS domain_id
      FROM c JOIN d ON coalesce(list_bool_or(list_transform(c.cats, lambda cc: list_bool_or(
          list_transform(d.names, lambda n: contains(cc, n) OR contains(n, cc))))), false)
      GROUP BY ALL)
SELECT c.page_id, c.position::INT AS position, c.source_id, m.domain_id, m.domain_id IS NOT NULL AS routed
FROM c LEFT JOIN m ON m.page_id = c.page_id AND m.position = c.position
""")


METADATA_FINGERPRINT_SQL = ("WITH ing AS (" + CATALOG_PAGE_INGEST_SQL + """),
r AS (SELECT *, epoch_us(last_modified_at) % 1000000 AS us,
        CASE WHEN last_modified_at IS NOT NULL THEN strftime(last_modified_at, '%Y-%m-%dT%H:%M:%S') END AS base
      FROM ing),
v AS (SELECT *, CASE WHEN base IS NOT NULL THEN base ||
        CASE WHEN us = 0 THEN '' WHEN us % 1000 = 0 THEN '.' || lpad((us // 1000)::VARCHAR, 3, '0')
             ELSE '.' || lpad(us::VARCHAR, 6, '0') END || '+00:00' END AS rendered FROM r),
t AS (SELECT *, 'sha256:' || sha256(
        'source_id' || chr(0) || coalesce(source_id, '') || chr(0)
        || 'slug' || chr(0) || coalesce(slug, '') || chr(0)
        || 'title_i18n' || chr(0) || coalesce(array_to_string(list_transform(list_sort(map_entries(title_i18n)),
             lambda e: e.key || chr(0) || coalesce(e.value, '') || chr(0)), ''), '')
        || 'description_i18n' || chr(0) || coalesce(array_to_string(list_transform(list_sort(map_entries(description_i18n)),
             lambda e: e.key || chr(0) || coalesce(e.value, '') || chr(0)), ''), '')
        || 'license' || chr(0) || coalesce(license, '') || chr(0)
        || 'publisher' || chr(0) || coalesce(publisher, '') || chr(0)
        || 'update_frequency' || chr(0) || coalesce(update_frequency, '') || chr(0)
        || 'original_url' || chr(0) || 'https://data.gov.tw/dataset/' || coalesce(slug, '') || chr(0)
        || 'last_modified_at' || chr(0) || coalesce(rendered, '') || chr(0)) AS checksum FROM v)
SELECT page_id, position, source_id, checksum,
  CASE WHEN rendered IS NOT NULL THEN rendered || '#' || checksum ELSE checksum END AS version FROM t
""")


DEAD_LETTER_OPEN_LIST_SQL = """
WITH c AS (SELECT *, CASE
    WHEN http_status <> 200 THEN 'http_status'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
    WHEN NOT coalesce(json_type(body, '$.success') = 'BOOLEAN' AND json_extract(body, '$.success')::BOOLEAN, false)
      THEN 'not_successful'
    WHEN coalesce(json_type(body, '$.result'), '') <> 'OBJECT' THEN 'missing_result'
    WHEN coalesce(json_type(body, '$.result.results'), 'NULL') NOT IN ('ARRAY', 'NULL') THEN 'results_not_array'
    WHEN coalesce(list_bool_or(list_transform(coalesce(json_extract(body, '$.result.results[*]'), []), lambda x:
         coalesce(json_type(x, '$.id') <> 'VARCHAR'
                  OR json_type(x, '$.name') <> 'VARCHAR'
                  OR json_type(x, '$.title') <> 'VARCHAR', true))), false)
      THEN 'record_missing_id_name_title' END AS reason
  FROM landed_pages WHERE http_status <> 304)
SELECT page_id AS id, source, 'crawl' AS job_kind, 1 AS attempts, 'decode' AS error_kind, reason AS message,
  left(body, 1000) AS payload, fetched_at AS created_at
FROM c WHERE reason IS NOT NULL ORDER BY id DESC LIMIT 50
"""


def unrouted_letters(routed: DataFrame) -> DataFrame:
    """Quarantine rows for records without a domain (reason no_mapping)."""
    return (routed.where(~F.col("routed"))
            .select("page_id", "position", "source", "source_id",
                    F.lit("no_mapping").alias("reason")))


# ---------------------------------------------------------------- upsert

DATASET_COLUMNS = ["id", "source", "source_id", "slug", "domain_id", "title_i18n",
                   "description_i18n", "tier", "tier_override", "tier_score", "license",
                   "publisher", "update_frequency", "original_url", "schema_json",
                   "row_count_estimate", "cached", "cache_path", "first_seen_at",
                   "last_modified_at"]
CHANGED = ["slug", "title_i18n", "description_i18n", "license", "publisher",
           "update_frequency", "domain_id"]


def latest_changes(routed: DataFrame, source: str = SOURCE) -> DataFrame:
    """Per source_id, the routed record of the latest page (ties: page_id, position)."""
    r = routed.where(F.col("routed") & (F.col("source") == source))
    payload = F.struct(*CHANGED, "last_modified_at")
    order = F.struct("fetched_at", "page_id", "position")
    return (r.groupBy("source_id").agg(F.max_by(payload, order).alias("_c"))
            .select(F.lit(source).alias("source"), "source_id",
                    *[F.col(f"_c.{c}").alias(f"new_{c}") for c in CHANGED],
                    F.col("_c.last_modified_at").alias("new_last_modified_at")))


def upsert(datasets: DataFrame, changes: DataFrame, as_of: str,
           base_url: str = params.DATA_GOV_BASE_URL) -> DataFrame:
    """Merge changes into the catalogue by (source, source_id); adds ``action``."""
    old = datasets.select(*DATASET_COLUMNS).withColumn("_old", F.lit(True))
    j = old.join(changes, ["source", "source_id"], "full")
    matched = F.col("_old").isNotNull() & F.col("new_slug").isNotNull()
    inserted = F.col("_old").isNull()
    ts = F.to_timestamp(F.lit(as_of))

    def pick(c: str) -> Column:
        if c == "original_url":
            return F.when(inserted | matched, F.concat(F.lit(base_url), F.col("new_slug"))).otherwise(F.col(c))
        if c in CHANGED:
            return F.when(F.col("_old").isNull() | matched, F.col(f"new_{c}")).otherwise(F.col(c))
        if c == "last_modified_at":
            return (F.when(inserted, F.coalesce("new_last_modified_at", ts))
                    .when(matched, F.coalesce("new_last_modified_at", "last_modified_at"))
                    .otherwise(F.col(c)))
        defaults = {
            "id": key_uuid(F.lit("dataset"), F.col("source"), F.col("source_id")),
            "tier": F.lit("bronze"),
            "tier_score": F.lit(0).cast("decimal(4,3)"),
            "cached": F.lit(False),
            "first_seen_at": ts,
        }
        if c in defaults:
            return F.when(inserted, defaults[c]).otherwise(F.col(c))
        return F.col(c)

    action = (F.when(inserted, F.lit("inserted")).when(matched, F.lit("updated"))
              .otherwise(F.lit("kept")))
    return j.select(*[pick(c).alias(c) for c in DATASET_COLUMNS], action.alias("action"))


def upserted_catalogue(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    rows = ingest_pages(pages(spark, root))[0]
    routed = route_records(spark, root, rows)
    return upsert(read_table(spark, root, "datasets"), latest_changes(routed), as_of)


def catalog_upsert(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """The catalogue after merging the freshly ingested, routed records."""
    return upserted_catalogue(spark, root, as_of)


# ---------------------------------------------------------------- fingerprints

def _render_ts(ts: Column) -> Column:
    micros = F.unix_micros(ts) % 1_000_000
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = (F.when(micros == 0, F.lit(""))
            .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("int")
                                                                  .cast("string"), 3, "0")))
            .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.when(ts.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def _field(label: str, value: Column) -> Column:
    return F.concat(F.lit(label + NUL), F.coalesce(value, F.lit("")), F.lit(NUL))


def _map_field(label: str, m: Column) -> Column:
    entries = F.array_sort(F.coalesce(F.map_entries(m), F.array().cast(
        "array<struct<key:string,value:string>>")))
    body = F.aggregate(entries, F.lit(""), lambda acc, e: F.concat(
        acc, e["key"], F.lit(NUL), F.coalesce(e["value"], F.lit("")), F.lit(NUL)))
    return F.concat(F.lit(label + NUL), body)


def fingerprint(rows: DataFrame, base_url: str = params.DATA_GOV_BASE_URL) -> DataFrame:
    """Adds ``checksum`` (sha256 of the labelled fields) and ``version``."""
    rendered = _render_ts(F.col("last_modified_at"))
    text = F.concat(
        _field("source_id", F.col("source_id")), _field("slug", F.col("slug")),
        _map_field("title_i18n", F.col("title_i18n")),
        _map_field("description_i18n", F.col("description_i18n")),
        _field("license", F.col("license")), _field("publisher", F.col("publisher")),
        _field("update_frequency", F.col("update_frequency")),
        _field("original_url", F.concat(F.lit(base_url), F.coalesce("slug", F.lit("")))),
        _field("last_modified_at", rendered))
    checksum = F.concat(F.lit("sha256:"), F.sha2(text, 256))
    return (rows.withColumn("checksum", checksum)
            .withColumn("version", F.when(rendered.isNotNull(),
                                          F.concat(rendered, F.lit("#"), F.col("checksum")))
                        .otherwise(F.col("checksum"))))


def metadata_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Content checksum and version label of every ingested record."""
    rows = ingest_pages(pages(spark, root))[0]
    return fingerprint(rows).select("page_id", "position", "source_id", "checksum", "version")


# ---------------------------------------------------------------- version log

def new_versions(existing: DataFrame, fingerprinted: DataFrame, catalogue: DataFrame,
                 source: str = SOURCE) -> DataFrame:
    """Version rows for (dataset, version) pairs not yet recorded; earliest page wins."""
    ids = catalogue.where(F.col("source") == source).select(
        F.col("id").alias("dataset_id"), "source_id")
    changes = fingerprinted.where(F.col("source") == source).join(ids, "source_id")
    first = (changes.groupBy("dataset_id", "version")
             .agg(F.min(F.struct("fetched_at", "page_id", "position", "checksum")).alias("_f")))
    known = existing.select("dataset_id", "version").distinct()
    fresh = first.join(known, ["dataset_id", "version"], "left_anti")
    return fresh.select(key_uuid(F.lit("version"), F.col("dataset_id"), F.col("version")).alias("id"),
                        "dataset_id", "version", F.col("_f.fetched_at").alias("fetched_at"),
                        F.col("_f.checksum").alias("checksum"),
                        F.col("_f.page_id").alias("page_id"))


def version_record_if_changed(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """Version rows the crawl appends: new (dataset, version) pairs only."""
    rows = ingest_pages(pages(spark, root))[0]
    routed = route_records(spark, root, rows)
    catalogue = upsert(read_table(spark, root, "datasets"), latest_changes(routed), as_of)
    v = new_versions(read_table(spark, root, "dataset_versions"), fingerprint(rows), catalogue)
    return v.select("id", "dataset_id", "version", "fetched_at", "checksum")


# ---------------------------------------------------------------- crawl

def crawl_counters(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """Counters of one crawl over the landed pages, one row per source."""
    p = pages(spark, root)
    rows, rejected = ingest_pages(p)
    routed = route_records(spark, root, rows)
    catalogue = upsert(read_table(spark, root, "datasets"), latest_changes(routed), as_of)
    versions = new_versions(read_table(spark, root, "dataset_versions"), fingerprint(rows),
                            catalogue)
    classified = classify_pages(p)
    per_source = classified.groupBy("source").agg(
        F.count_if(F.col("reason").isNull()).alias("pages"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "not_modified"))
        .alias("rejected_pages"))
    skipped = routed.groupBy("source").agg(F.count_if(~F.col("routed")).alias("skipped_no_domain"))
    up = (catalogue.where(F.col("action").isin("inserted", "updated")).groupBy("source")
          .agg(F.count(F.lit(1)).alias("upserted")))
    ver = (versions.join(catalogue.select(F.col("id").alias("dataset_id"), "source"), "dataset_id")
           .groupBy("source").agg(F.count(F.lit(1)).alias("versions_recorded")))
    out = per_source.join(skipped, "source", "left").join(up, "source", "left") \
        .join(ver, "source", "left")
    return out.select("source", F.col("pages").cast("long"),
                      F.coalesce("upserted", F.lit(0)).cast("long").alias("upserted"),
                      F.coalesce("skipped_no_domain", F.lit(0)).cast("long").alias("skipped_no_domain"),
                      F.coalesce("versions_recorded", F.lit(0)).cast("long").alias("versions_recorded"),
                      F.col("rejected_pages").cast("long"))


def catalog_crawl_run(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """Counters of a whole crawl: pages, upserted, skipped, versions, rejected pages."""
    return crawl_counters(spark, root, as_of)


def _done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def landed_state(p: DataFrame, as_of: str) -> str:
    """A name for the landed pages as they are now: other pages give another name."""
    digest = F.sum(F.xxhash64(*p.columns).cast("decimal(38,0)"))
    return p.select(F.sha2(F.concat_ws("|", F.lit(as_of), F.count("*"), digest), 256)).first()[0][:16]


def run_crawl(spark: SparkSession, root: str, out_dir: str, as_of: str = params.AS_OF,
              run_id: str | None = None) -> DataFrame:
    """Run the crawl and write every output; a restart resumes after the last stage.

    Each stage writes a table under ``out_dir/<run_id>`` and later stages read it back,
    which also cuts the lineage. Without a ``run_id`` the landed pages and ``as_of`` name
    the run, so a stopped run is resumed and newly landed pages start another. A stage whose table is complete (``_SUCCESS``) is not
    recomputed; ids are derived from natural keys, so recomputing a stage gives the
    same rows. The per-source state is written last, only after every other output.
    """
    p = pages(spark, root)
    stages = f"{out_dir}/{run_id or landed_state(p, as_of)}"

    def stage(name: str, build) -> DataFrame:
        path = f"{stages}/{name}"
        if not _done(spark, path):
            build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    rows = stage("records", lambda: ingest_pages(p)[0])
    rejected = stage("rejected_pages", lambda: ingest_pages(p)[1])
    routed = stage("routed", lambda: route_records(spark, root, rows))
    catalogue = stage("catalogue", lambda: upsert(read_table(spark, root, "datasets"),
                                                  latest_changes(routed), as_of))
    versions = stage("new_versions", lambda: new_versions(
        read_table(spark, root, "dataset_versions"), fingerprint(rows), catalogue))
    stage("dead_letters", lambda: dead_letters(rejected).unionByName(
        unrouted_letters(routed).select(
            F.col("page_id").alias("id"), "source", F.lit("route").alias("job_kind"),
            F.lit(1).alias("attempts"), F.lit("no_mapping").alias("error_kind"),
            F.col("reason").alias("message"),
            F.concat_ws(":", F.col("source_id"), F.col("position").cast("string")).alias("payload"),
            F.lit(None).cast("timestamp").alias("created_at"),
            F.lit(None).cast("timestamp").alias("resolved_at"))))
    counters = stage("counters", lambda: _counters_from(rows, rejected, routed, catalogue,
                                                        versions, p))
    stage("source_state", lambda: source_state(p))
    return counters


def _counters_from(rows: DataFrame, rejected: DataFrame, routed: DataFrame,
                   catalogue: DataFrame, versions: DataFrame, p: DataFrame) -> DataFrame:
    """Crawl counters from the stage tables already written by :func:`run_crawl`."""
    valid = (classify_pages(p).where(F.col("reason").isNull()).groupBy("source")
             .agg(F.count(F.lit(1)).alias("pages")))
    rej = rejected.groupBy("source").agg(F.count(F.lit(1)).alias("rejected_pages"))
    skipped = routed.groupBy("source").agg(F.count_if(~F.col("routed")).alias("skipped_no_domain"))
    up = (catalogue.where(F.col("action").isin("inserted", "updated")).groupBy("source")
          .agg(F.count(F.lit(1)).alias("upserted")))
    ver = (versions.join(catalogue.select(F.col("id").alias("dataset_id"), "source"), "dataset_id")
           .groupBy("source").agg(F.count(F.lit(1)).alias("versions_recorded")))
    sources = p.select("source").distinct()
    out = (sources.join(valid, "source", "left").join(up, "source", "left")
           .join(skipped, "source", "left").join(ver, "source", "left").join(rej, "source", "left"))
    return out.select("source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                  ("pages", "upserted", "skipped_no_domain", "versions_recorded",
                                   "rejected_pages")])


# ---------------------------------------------------------------- source state

def source_state(p: DataFrame) -> DataFrame:
    ok = F.col("http_status") == 200
    return p.groupBy("source").agg(
        F.max("fetched_at").alias("last_seen_at"),
        F.max(F.when(ok & F.col("etag").isNotNull(), F.struct("fetched_at", "page_id", "etag")))
        .alias("_e"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("_m"),
        F.count_if(F.col("http_status") == 304).alias("unchanged_pages")
    ).select("source", F.col("_e.etag").alias("etag"), "last_seen_at",
             F.col("_m.page_id").alias("last_modified_page"),
             F.col("unchanged_pages").cast("long"))


def crawl_source_state(spark: SparkSession, root: str) -> DataFrame:
    """Per source: latest etag, last seen time, latest changed page, unchanged count."""
    return source_state(pages(spark, root))


CRAWL_SOURCE_STATE_SQL = """
SELECT source, arg_max(etag, (fetched_at, page_id)) FILTER (WHERE http_status = 200 AND etag IS NOT NULL) AS etag,
  max(fetched_at) AS last_seen_at,
  arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE http_status = 200) AS last_modified_page,
  count(*) FILTER (WHERE http_status = 304) AS unchanged_pages
FROM landed_pages GROUP BY source
"""


# ---------------------------------------------------------------- dead letters

def dead_letters(rejected: DataFrame) -> DataFrame:
    return rejected.select(
        F.col("page_id").alias("id"), "source", F.lit("crawl").alias("job_kind"),
        F.lit(1).alias("attempts"), F.lit("decode").alias("error_kind"),
        F.col("reason").alias("message"),
        F.substring(F.col("body"), 1, PAYLOAD_CHARS).alias("payload"),
        F.col("fetched_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"))


def dead_letter_open_list(spark: SparkSession, root: str, before: int | None = None,
                          limit: int = 50) -> DataFrame:
    """Open dead letters newest first, one keyset page (id < before) at a time."""
    d = dead_letters(ingest_pages(pages(spark, root))[1]).where(F.col("resolved_at").isNull())
    if before is not None:
        d = d.where(F.col("id") < before)
    return (d.orderBy(F.col("id").desc()).limit(limit)
            .select("id", "source", "job_kind", "attempts", "error_kind", "message", "payload",
                    "created_at"))


# ---------------------------------------------------------------- retry of dead letters

def open_letters(spark: SparkSession, root: str) -> DataFrame:
    """Failed pages of the crawl that nobody has resolved, as landed."""
    return read_table(spark, root, "landed_files").where("resolved_at IS NULL AND job_kind = 'crawl_pass'")


def retried_letters(letters: DataFrame, as_of: str) -> DataFrame:
    """Judge each letter as a page again: its columns with ``passed``, ``records`` and the new
    ``attempts`` and ``resolved_at``. A letter without a body, or one unchanged page, doesn't pass."""
    judged = classify_pages(letters)
    passed = F.col("reason").isNull()
    return (judged.withColumn("passed", passed).withColumn("records", F.when(passed, F.size("_records")).otherwise(0).cast("long"))
            .withColumn("attempts", F.col("attempts") + 1).withColumn("resolved_at", F.when(passed, F.to_timestamp(F.lit(as_of)))))


def crawl_dead_letter_retry(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """The verdict on each open dead letter of the crawl after another try."""
    return retried_letters(open_letters(spark, root), as_of).select("file_id", "passed", "attempts", "records", "resolved_at")


def run_dead_letter_retry(spark: SparkSession, root: str, out_dir: str, as_of: str = params.AS_OF,
                          letters: DataFrame | None = None) -> DataFrame:
    """Bring recovered pages into the catalogue and the version log, then write the letters back.

    ``letters`` are the open ones of ``root``, or those that an earlier run wrote back. The
    letters come last: a run that stops before leaves them open, and a repeated run gives the
    same tables, as ids come from natural keys and known versions aren't added again.
    """
    letters = letters if letters is not None else open_letters(spark, root)
    retried = retried_letters(letters.where("resolved_at IS NULL"), as_of)
    rows = extract_records(retried.where("passed").withColumnsRenamed({"file_id": "page_id", "landed_at": "fetched_at"}))
    rows.write.mode("overwrite").parquet(f"{out_dir}/recovered_records")
    rows = spark.read.parquet(f"{out_dir}/recovered_records")
    routed = route_records(spark, root, rows)
    unrouted_letters(routed).write.mode("overwrite").parquet(f"{out_dir}/unrouted_records")
    upsert(read_table(spark, root, "datasets"), latest_changes(routed), as_of).drop("action").write.mode("overwrite").parquet(f"{out_dir}/datasets.parquet")
    log = read_table(spark, root, "dataset_versions")
    fresh = new_versions(log, fingerprint(rows), spark.read.parquet(f"{out_dir}/datasets.parquet")).drop("page_id")
    log.unionByName(fresh, allowMissingColumns=True).write.mode("overwrite").parquet(f"{out_dir}/dataset_versions.parquet")
    retried.select(letters.columns).write.mode("overwrite").parquet(f"{out_dir}/letters")
    return retried.select("file_id", "passed", "attempts", "records", "resolved_at")
