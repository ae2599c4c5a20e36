"""Catalogue views: counts, facets, version files, nested details, search, export.

The catalogue (``datasets``) is a dimension of tens of thousands of rows, while
versions and files grow with every crawl. Per-dataset nests are bounded by one
dataset's versions and files; ordering numbers use the distributed
:func:`civitas.operators.ordering.global_position`, never a single-partition window.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civitas.operators.ordering import frozen, global_position
from civitas.sources.tables import read_table

TIER_ORDER = ["platinum", "gold", "silver", "bronze"]
FORMAT_ORDER = ["csv", "json", "jsonl", "parquet", "xml", "pdf", "zip"]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def effective_tier() -> Column:
    return F.coalesce(F.col("tier_override"), F.col("tier"))


def order_index(c: Column, values: list[str]) -> Column:
    """Position of ``c`` in ``values`` (0-based), len(values) for anything else."""
    expr = F.lit(len(values))
    for i, v in reversed(list(enumerate(values))):
        expr = F.when(c == v, F.lit(i)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- domain counts

def domain_dataset_counts(spark: SparkSession, root: str, locale: str = "en") -> DataFrame:
    """Every domain with its localised name and number of catalogue datasets."""
    dom = _table(spark, root, "domains")
    counts = (_table(spark, root, "datasets").groupBy("domain_id")
              .agg(F.count(F.lit(1)).alias("dataset_count")))
    name = F.coalesce(F.try_element_at("name_i18n", F.lit(locale)),
                      F.try_element_at("name_i18n", F.lit("zh-TW")))
    return (dom.join(counts, "domain_id", "left")
            .select("domain_id", "slug", "kind", "sort_order", name.alias("name"),
                    F.coalesce("dataset_count", F.lit(0)).cast("long").alias("dataset_count")))


DOMAIN_DATASET_COUNTS_SQL = """
SELECT dm.domain_id, dm.slug, dm.kind, dm.sort_order,
  coalesce(dm.name_i18n['en'], dm.name_i18n['zh-TW']) AS name,
  (SELECT count(*) FROM datasets d WHERE d.domain_id = dm.domain_id) AS dataset_count
FROM domains dm
"""


# ---------------------------------------------------------------- license groups

def license_groups(spark: SparkSession, root: str) -> DataFrame:
    """Datasets per license with distinct publishers, first slug and size rank."""
    g = (_table(spark, root, "datasets").groupBy("license")
         .agg(F.count(F.lit(1)).alias("dataset_count"),
              F.count_distinct("publisher").alias("publisher_count"),
              F.min("slug").alias("first_slug")))
    # one row per license: a small table
    w = Window.orderBy(F.col("dataset_count").desc(), F.col("license").asc_nulls_last())
    return g.withColumn("rank", F.row_number().over(w).cast("long"))


LICENSE_GROUPS_SQL = """
SELECT license, count(*) AS dataset_count, count(DISTINCT publisher) AS publisher_count,
  min(slug) AS first_slug,
  row_number() OVER (ORDER BY count(*) DESC, license ASC NULLS LAST) AS rank
FROM datasets GROUP BY license
"""


# ---------------------------------------------------------------- facets

def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Filter values for tier, format and license with dataset counts and order."""
    ds = _table(spark, root, "datasets")
    tiers = (ds.groupBy(effective_tier().alias("value"))
             .agg(F.count(F.lit(1)).alias("count"))
             .withColumn("facet", F.lit("tier"))
             .withColumn("_o", order_index(F.col("value"), TIER_ORDER)))
    versions = _table(spark, root, "dataset_versions").select(
        F.col("id").alias("dataset_version_id"), "dataset_id")
    files = _table(spark, root, "dataset_files").select("dataset_version_id", "format")
    offered = (files.join(versions, "dataset_version_id")
               .join(ds.select(F.col("id").alias("dataset_id")), "dataset_id")
               .groupBy(F.col("format").alias("value"))
               .agg(F.count_distinct("dataset_id").alias("count"))
               .withColumn("facet", F.lit("format"))
               .withColumn("_o", order_index(F.col("value"), FORMAT_ORDER)))
    licenses = (ds.where(F.col("license").isNotNull()).groupBy(F.col("license").alias("value"))
                .agg(F.count(F.lit(1)).alias("count"))
                .withColumn("facet", F.lit("license")).withColumn("_o", F.lit(0)))
    allf = tiers.unionByName(offered).unionByName(licenses)
    # a facet holds few values; the window per facet is small
    w = Window.partitionBy("facet").orderBy("_o", F.col("value").asc_nulls_last())
    return allf.select("facet", "value", F.row_number().over(w).alias("position"), "count")


FACET_VALUES_SQL = """
WITH t AS (SELECT 'tier' AS facet, coalesce(tier_override, tier) AS value, count(*) AS count,
             CASE coalesce(tier_override, tier) WHEN 'platinum' THEN 0 WHEN 'gold' THEN 1 WHEN 'silver' THEN 2 WHEN 'bronze' THEN 3 ELSE 4 END AS o
           FROM datasets GROUP BY 2),
f AS (SELECT 'format' AS facet, f.format AS value, count(DISTINCT v.dataset_id) AS count,
        CASE f.format WHEN 'csv' THEN 0 WHEN 'json' THEN 1 WHEN 'jsonl' THEN 2 WHEN 'parquet' THEN 3 WHEN 'xml' THEN 4 WHEN 'pdf' THEN 5 WHEN 'zip' THEN 6 ELSE 7 END AS o
      FROM dataset_files f JOIN dataset_versions v ON f.dataset_version_id = v.id JOIN datasets d ON d.id = v.dataset_id GROUP BY 2),
l AS (SELECT 'license' AS facet, license AS value, count(*) AS count, 0 AS o FROM datasets WHERE license IS NOT NULL GROUP BY 2),
a AS (SELECT * FROM t UNION ALL SELECT * FROM f UNION ALL SELECT * FROM l)
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY o, value COLLATE "C" NULLS LAST)::INT AS position, count FROM a
"""


# ---------------------------------------------------------------- versions and files

def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of each dataset: greatest fetched_at, ties by greatest id.

    A max over a struct is an ordinary partial aggregate, so a dataset with very
    many versions still costs one partial row per task.
    """
    newest = (versions.groupBy("dataset_id")
              .agg(F.max(F.struct("fetched_at", "id", "version")).alias("_v")))
    return newest.select("dataset_id", F.col("_v.id").alias("version_id"),
                         F.col("_v.version").alias("version"),
                         F.col("_v.fetched_at").alias("fetched_at"))


def latest_version_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of each dataset's newest version, ranked by format then id."""
    newest = newest_versions(_table(spark, root, "dataset_versions"))
    files = _table(spark, root, "dataset_files").select(
        F.col("id").alias("file_id"), F.col("dataset_version_id").alias("version_id"),
        "format", "uri", "byte_size")
    j = newest.join(files, "version_id")
    # one window per version: bounded by the files of one version
    w = Window.partitionBy("version_id").orderBy("format", "file_id")
    return j.select("dataset_id", "version_id", "version", "file_id", "format", "uri",
                    "byte_size", F.row_number().over(w).alias("file_rank"))


LATEST_VERSION_FILES_SQL = """
WITH n AS (SELECT dataset_id, arg_max(id, (fetched_at, id)) AS version_id, arg_max(version, (fetched_at, id)) AS version
           FROM dataset_versions GROUP BY dataset_id)
SELECT n.dataset_id, n.version_id, n.version, f.id AS file_id, f.format, f.uri, f.byte_size,
  row_number() OVER (PARTITION BY n.version_id ORDER BY f.format, f.id)::INT AS file_rank
FROM n JOIN dataset_files f ON f.dataset_version_id = n.version_id
"""


def choose_materialisation(versions: DataFrame, files: DataFrame,
                           requested: str | None = None) -> DataFrame:
    """Per dataset, the newest version's file in the requested, parquet or csv format."""
    newest = newest_versions(versions)
    f = files.select(F.col("id").alias("file_id"), F.col("dataset_version_id").alias("version_id"),
                     "format", "uri")
    prio = F.lit(3)
    for i, fmt in reversed(list(enumerate([requested, "parquet", "csv"]))):
        if fmt is not None:
            prio = F.when(F.col("format") == fmt, F.lit(i)).otherwise(prio)
    best = (newest.join(f, "version_id").groupBy("dataset_id")
            .agg(F.min(F.struct(prio.alias("p"), "file_id", "format", "uri")).alias("_b")))
    return best.select("dataset_id", F.col("_b.file_id").alias("file_id"),
                       F.col("_b.format").alias("format"), F.col("_b.uri").alias("uri"))


def materialize_format_choice(spark: SparkSession, root: str,
                              requested: str | None = None) -> DataFrame:
    """The file each dataset would be materialised from (requested > parquet > csv > any)."""
    return choose_materialisation(_table(spark, root, "dataset_versions"),
                                  _table(spark, root, "dataset_files"), requested)


MATERIALIZE_FORMAT_CHOICE_SQL = """
WITH n AS (SELECT dataset_id, arg_max(id, (fetched_at, id)) AS version_id FROM dataset_versions GROUP BY dataset_id),
c AS (SELECT n.dataset_id, f.id AS file_id, f.format, f.uri,
        CASE f.format WHEN 'parquet' THEN 1 WHEN 'csv' THEN 2 ELSE 3 END AS p
      FROM n JOIN dataset_files f ON f.dataset_version_id = n.version_id)
SELECT dataset_id, arg_min(file_id, (p, file_id)) AS file_id, arg_min(format, (p, file_id)) AS format,
  arg_min(uri, (p, file_id)) AS uri FROM c GROUP BY dataset_id
"""


FILE_T = T.StructType([T.StructField("id", T.StringType()), T.StructField("format", T.StringType()),
                       T.StructField("uri", T.StringType()), T.StructField("byte_size", T.LongType())])


def dataset_detail_nest(spark: SparkSession, root: str) -> DataFrame:
    """One nested record per dataset: versions newest first, each with its files."""
    ds = _table(spark, root, "datasets").select("id", "slug")
    versions = _table(spark, root, "dataset_versions")
    files = _table(spark, root, "dataset_files")
    per_version = (files.groupBy("dataset_version_id")
                   .agg(F.sort_array(F.collect_list(F.struct("format", "id", "uri", "byte_size")))
                        .alias("_f"))
                   .select("dataset_version_id",
                           F.transform("_f", lambda x: F.struct(
                               x["id"].alias("id"), x["format"].alias("format"),
                               x["uri"].alias("uri"), x["byte_size"].alias("byte_size")))
                           .alias("files")))
    v = (versions.join(per_version, versions["id"] == per_version["dataset_version_id"], "left")
         .select("dataset_id", F.struct(
             versions["id"].alias("id"), "version", "fetched_at", "checksum", "row_count",
             F.coalesce("files", F.array().cast(T.ArrayType(FILE_T))).alias("files")).alias("v")))

    def newest_first(a: Column, b: Column) -> Column:
        return (F.when(a["fetched_at"] > b["fetched_at"], -1)
                .when(a["fetched_at"] < b["fetched_at"], 1)
                .when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0))

    nested = (v.groupBy("dataset_id")
              .agg(F.array_sort(F.collect_list("v"), newest_first).alias("versions")))
    out = ds.join(nested, ds["id"] == nested["dataset_id"], "left")
    vt = nested.schema["versions"].dataType
    return out.select("id", "slug", F.coalesce("versions", F.array().cast(vt)).alias("versions"))


DATASET_DETAIL_NEST_SQL = """
WITH f AS (SELECT dataset_version_id, list({'id': id, 'format': format, 'uri': uri, 'byte_size': byte_size} ORDER BY format, id) AS files
           FROM dataset_files GROUP BY dataset_version_id),
v AS (SELECT v.dataset_id, list({'id': v.id, 'version': v.version, 'fetched_at': v.fetched_at, 'checksum': v.checksum,
             'row_count': v.row_count, 'files': coalesce(f.files, [])} ORDER BY v.fetched_at DESC, v.id) AS versions
      FROM dataset_versions v LEFT JOIN f ON f.dataset_version_id = v.id GROUP BY v.dataset_id)
SELECT d.id, d.slug, coalesce(v.versions, []) AS versions FROM datasets d LEFT JOIN v ON v.dataset_id = d.id
"""


# ---------------------------------------------------------------- search

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits of the lower-cased text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), TOKEN_SPLIT), lambda t: t != ""))


def catalogue_search(spark: SparkSession, root: str, q: str | None = "land",
                     domain_id: int | None = None, tier: str | None = None,
                     license: str | None = None) -> DataFrame:
    """Free-text search with optional filters, ranked by field-weighted token hits.

    Title tokens weigh 1.0, description 0.4, publisher 0.2 per distinct query token.
    A dataset also matches when the whole trimmed query is a substring of its text; that is
    the only way to match a query without letters and digits, such as ``%``.
    """
    ds = _table(spark, root, "datasets")
    if domain_id is not None:
        ds = ds.where(F.col("domain_id") == domain_id)
    if tier is not None:
        ds = ds.where(F.col("tier") == tier)
    if license is not None:
        ds = ds.where(F.col("license") == license)

    def both(m: str) -> Column:
        return F.concat_ws(" ", F.coalesce(F.try_element_at(m, F.lit("zh-TW")), F.lit("")),
                           F.coalesce(F.try_element_at(m, F.lit("en")), F.lit("")))

    t_text, d_text = both("title_i18n"), both("description_i18n")
    p_text = F.coalesce(F.col("publisher"), F.lit(""))
    qt = (q or "").strip()
    cols = ds.select("id", "slug", "last_modified_at", tokens(t_text).alias("_t"),
                     tokens(d_text).alias("_d"), tokens(p_text).alias("_p"),
                     F.lower(F.concat_ws(" ", t_text, d_text, p_text)).alias("_all"))
    if not qt:
        hits = cols.withColumn("score", F.lit(0.0))
    else:
        qtok = tokens(F.lit(qt))
        every = F.forall(qtok, lambda t: F.array_contains("_t", t) | F.array_contains("_d", t)
                         | F.array_contains("_p", t))
        substring = F.contains(F.col("_all"), F.lower(F.lit(qt)))
        weight = F.aggregate(qtok, F.lit(0.0), lambda acc, t: acc + F.when(
            F.array_contains("_t", t), 1.0).when(F.array_contains("_d", t), 0.4)
            .when(F.array_contains("_p", t), 0.2).otherwise(0.0))
        hits = cols.where(((F.size(qtok) > 0) & every) | substring).withColumn("score", weight)
    ranked = global_position(hits, [F.col("score").desc(), F.col("last_modified_at").desc(),
                                    F.col("id").asc()], "position")
    return ranked.select("id", "slug", "score", "position")


CATALOGUE_SEARCH_SQL = r"""
WITH d AS (SELECT id, slug, last_modified_at,
   coalesce(title_i18n['zh-TW'], '') || ' ' || coalesce(title_i18n['en'], '') AS t,
   coalesce(description_i18n['zh-TW'], '') || ' ' || coalesce(description_i18n['en'], '') AS de,
   coalesce(publisher, '') AS p FROM datasets),
k AS (SELECT *, list_filter(regexp_split_to_array(lower(t), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS tt,
        list_filter(regexp_split_to_array(lower(de), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS dt,
        list_filter(regexp_split_to_array(lower(p), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS pt FROM d),
m AS (SELECT *, CASE WHEN list_contains(tt, 'land') THEN 1.0 WHEN list_contains(dt, 'land') THEN 0.4
                     WHEN list_contains(pt, 'land') THEN 0.2 ELSE 0.0 END AS score
      FROM k WHERE list_contains(tt, 'land') OR list_contains(dt, 'land') OR list_contains(pt, 'land')
         OR contains(lower(t || ' ' || de || ' ' || p), 'land'))
SELECT id, slug, score, row_number() OVER (ORDER BY score DESC, last_modified_at DESC, id) AS position FROM m
"""


# ---------------------------------------------------------------- export

def export_lines(datasets: DataFrame, domains: DataFrame) -> DataFrame:
    """One markdown line per dataset with a known domain."""
    title = F.coalesce(F.try_element_at("title_i18n", F.lit("zh-TW")),
                       F.try_element_at("title_i18n", F.lit("en")), F.col("slug"))
    dom = domains.select("domain_id", F.col("slug").alias("domain_slug"))
    line = F.concat(F.lit("- "), title, F.lit(" ("), F.col("slug"), F.lit(") | "),
                    F.col("domain_slug"), F.lit(" | "), F.col("tier"), F.lit(" | "),
                    F.col("license"), F.lit(" | "), F.coalesce(F.col("publisher"), F.lit("-")))
    return (datasets.join(dom, "domain_id")
            .select("id", "slug", "domain_slug", line.alias("line"))
            .withColumn("line_bytes", (F.octet_length("line") + 1).cast("long")))


PAGE_BUDGET = 4_500_000


def _pack_pages(budget: int):
    """Number pages along lines that come by domain and in order; only the page's state is kept."""
    def pack(batches):
        domain, page, used = None, 1, 0
        for pdf in batches:
            pages = []
            for slug, size in zip(pdf["domain_slug"], pdf["line_bytes"]):
                if slug != domain:
                    domain, page, used = slug, 1, 0
                elif used + size > budget:
                    page, used = page + 1, 0
                used += size
                pages.append(page)
            yield pdf.assign(page=pages)
    return pack


def _packed_lines(datasets: DataFrame, domains: DataFrame, budget: int) -> DataFrame:
    """Export lines with their pages. Spark sorts each domain, then its lines stream through one task."""
    lines = export_lines(datasets, domains)
    ordered = lines.repartition("domain_slug").sortWithinPartitions("domain_slug", "slug", "id")
    return ordered.mapInPandas(_pack_pages(budget), "id string, slug string, domain_slug string, line string, line_bytes long, page int")


def catalog_export_pages(spark: SparkSession, root: str, budget: int = PAGE_BUDGET) -> DataFrame:
    """Lines packed greedily into byte-budgeted pages per domain."""
    return export_pages(_table(spark, root, "datasets"), _table(spark, root, "domains"), budget)


def export_pages(datasets: DataFrame, domains: DataFrame, budget: int = PAGE_BUDGET) -> DataFrame:
    return _packed_lines(datasets, domains, budget).select("id", "domain_slug", "page", "line", "line_bytes")


def run_catalog_export(spark: SparkSession, root: str, out_dir: str,
                       budget: int = PAGE_BUDGET) -> None:
    """Write one text file per (domain, page), lines in slug, id order."""
    (_packed_lines(_table(spark, root, "datasets"), _table(spark, root, "domains"), budget)
     .repartition("domain_slug", "page").sortWithinPartitions("domain_slug", "page", "slug", "id")
     .select("domain_slug", "page", "line")
     .write.mode("overwrite").partitionBy("domain_slug", "page").text(out_dir))


def _joined_lines(batches):
    """One piece of the document for each batch of sorted lines."""
    for place, pdf in enumerate(batches):
        yield pd.DataFrame({"part": pdf["part"][:1], "place": [place], "text": ["\n".join(pdf["line"]) + "\n"]})


def _digest(batches):
    digest = hashlib.sha256()
    for pdf in batches:
        for text in pdf["text"]:
            digest.update(text.encode())
    yield pd.DataFrame({"fingerprint": [digest.hexdigest()[:16]]})


def snapshot_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """First 8 bytes of SHA-256 over the ordered export document, plus counts.

    The lines are sorted in many tasks and joined to long pieces there. A digest is
    sequential: one task puts the few pieces in order and reads them one after another.
    """
    lines = frozen(_packed_lines(_table(spark, root, "datasets"), _table(spark, root, "domains"), PAGE_BUDGET))
    ordered = lines.orderBy("domain_slug", "page", "slug", "id").select(F.spark_partition_id().alias("part"), "line")
    pieces = ordered.mapInPandas(_joined_lines, "part int, place int, text string")
    digest = pieces.repartition(1).sortWithinPartitions("part", "place").mapInPandas(_digest, "fingerprint string")
    # pages are numbered from 1 in each domain
    counts = lines.groupBy("domain_slug").agg(F.max("page").alias("pages"), F.count("*").alias("lines")).agg(F.sum("pages").alias("pages"), F.sum("lines").alias("lines"))
    return digest.select("fingerprint", *[F.coalesce(counts.select(c).scalar(), F.lit(0)).alias(c) for c in ("pages", "lines")])


# ---------------------------------------------------------------- collections

def broken_anchors(collections: DataFrame, datasets: DataFrame) -> DataFrame:
    """Collection entries whose dataset slug is not in the catalogue.

    ``collections`` has collection_id, position and slug; the check is one anti-join
    on the slug, so it scales with both the collections and the catalogue.
    """
    slugs = datasets.select("slug").where(F.col("slug").isNotNull()).distinct()
    return collections.join(slugs, "slug", "left_anti").select("collection_id", "position", "slug")


def anchor_report(collections: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per collection: anchors listed and anchors broken."""
    broken = broken_anchors(collections, datasets).groupBy("collection_id") \
        .agg(F.count(F.lit(1)).alias("broken"))
    listed = collections.groupBy("collection_id").agg(F.count(F.lit(1)).alias("anchors"))
    return listed.join(broken, "collection_id", "left").select(
        "collection_id", "anchors", F.coalesce("broken", F.lit(0)).cast("long").alias("broken"))


def collection_anchor_check(spark: SparkSession, root: str) -> DataFrame:
    """Datasets that the editors' collections name but the catalogue no longer has."""
    curated = _table(spark, root, "collections").where("user_id IS NULL").select("collection_id", F.posexplode("anchor_slugs").alias("at", "slug"))
    return broken_anchors(curated.withColumn("position", F.col("at") + 1), _table(spark, root, "datasets"))


COLLECTION_ANCHOR_CHECK_SQL = """
WITH c AS (SELECT collection_id, unnest(anchor_slugs) AS slug, unnest(range(1, len(anchor_slugs) + 1))::INT AS position FROM collections WHERE user_id IS NULL)
SELECT collection_id, position, slug FROM c WHERE NOT EXISTS (SELECT 1 FROM datasets d WHERE d.slug = c.slug)
"""


# ---------------------------------------------------------------- browsing

def catalogue_browse(spark: SparkSession, root: str, domain: str | None = None, tier: str | None = None, license: str | None = None,
                     format: str | None = None, offset: int = 0, limit: int = 50) -> DataFrame:
    """One page of the datasets that meet all given filters, by domain, slug and id, with their total.

    ``format`` asks for a file of that format in the newest version. ``limit`` is brought into 1 to 200.
    """
    limit = min(max(limit, 1), 200)
    domains = _table(spark, root, "domains").select("domain_id", F.col("slug").alias("domain"))
    formats = latest_version_files(spark, root).groupBy(F.col("dataset_id").alias("id")).agg(F.sort_array(F.collect_set("format")).alias("formats"))
    datasets = _table(spark, root, "datasets").join(domains, "domain_id", "left").join(formats, "id", "left")
    datasets = datasets.withColumn("formats", F.coalesce("formats", F.array().cast("array<string>")))
    for column, wanted in ((F.col("domain"), domain), (effective_tier(), tier), (F.col("license"), license)):
        if wanted is not None:
            datasets = datasets.where(column == wanted)
    if format is not None:
        datasets = datasets.where(F.array_contains("formats", format))
    placed = global_position(datasets.select("id", "slug", "domain", "formats"), [F.col("domain").asc_nulls_last(), F.col("slug"), F.col("id")])
    total = placed.select(F.count("*")).scalar()
    return placed.where((F.col("position") > offset) & (F.col("position") <= offset + limit)).select(
        "id", "slug", "domain", "formats", F.col("position").cast("long"), total.alias("total"))


CATALOGUE_BROWSE_SQL = "WITH f AS (" + LATEST_VERSION_FILES_SQL + """),
g AS (SELECT dataset_id, list_sort(list(DISTINCT format)) AS formats FROM f GROUP BY ALL),
m AS (SELECT d.id, d.slug, dm.slug AS domain, coalesce(g.formats, []) AS formats,
        row_number() OVER (ORDER BY dm.slug NULLS LAST, d.slug, d.id) AS position, count(*) OVER () AS total
      FROM datasets d LEFT JOIN domains dm USING (domain_id) LEFT JOIN g ON g.dataset_id = d.id)
SELECT * FROM m WHERE position <= 50
"""
