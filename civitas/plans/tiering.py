"""Nightly tier scoring and the cache maintenance tick.

Scores are computed in decimal arithmetic so the strict thresholds (> 0.85, > 0.70,
> 0.50) compare exactly: a score of exactly 0.85 is gold, never platinum by a
rounding error. Usage is reduced to one row per dataset before it meets the
catalogue, so the skew of the usage log never reaches a join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.ordering import global_position
from civitas.plans import params
from civitas.plans.catalog import effective_tier, order_index
from civitas.plans.usage import in_window, query_hits, usage
from civitas.sources.tables import read_table

# update_frequency -> score
FREQUENCY_SCORES = {"daily": "1.0", "weekly": "0.8", "monthly": "0.6", "quarterly": "0.4",
                    "yearly": "0.2"}
# publisher authority rules, first match wins; no match scores 0.4, no publisher 0
AUTHORITY_RULES = [("行政院", "1.0"), ("部", "0.9"), ("署", "0.9"), ("委員會", "0.8"),
                   ("立法院", "0.8"), ("司法院", "0.8"), ("政府", "0.6")]
AUTHORITY_DEFAULT = "0.4"
# file format -> machine-readability score; others 0
FORMAT_SCORES = {"parquet": "1.0", "csv": "1.0", "json": "1.0", "jsonl": "1.0",
                 "geojson": "0.9", "xml": "0.7", "xlsx": "0.6", "zip": "0.4", "pdf": "0.2"}
WEIGHTS = {"frequency": "0.4", "authority": "0.3", "format": "0.2", "access": "0.1"}
ACCESS_CAP = 50
THRESHOLDS = [("platinum", "0.85"), ("gold", "0.70"), ("silver", "0.50")]
DEC = "decimal(12,6)"


def _d(x: str) -> Column:
    return F.lit(Decimal(x)).cast(DEC)


def _lookup(c: Column, table: dict[str, str]) -> Column:
    expr = _d("0")
    for key, score in reversed(list(table.items())):
        expr = F.when(c == key, _d(score)).otherwise(expr)
    return expr


def authority_score(publisher: Column) -> Column:
    expr = _d(AUTHORITY_DEFAULT)
    for text, score in reversed(AUTHORITY_RULES):
        expr = F.when(F.contains(publisher, F.lit(text)), _d(score)).otherwise(expr)
    return F.when(publisher.isNull(), _d("0")).otherwise(expr)


def tier_of(score: Column) -> Column:
    expr = F.lit("bronze")
    for tier, bound in reversed(THRESHOLDS):
        expr = F.when(score > _d(bound), F.lit(tier)).otherwise(expr)
    return expr


def score_tiers(datasets: DataFrame, versions: DataFrame, files: DataFrame,
                usage_log: DataFrame, as_of: str) -> DataFrame:
    """Score every dataset; adds access_count, score, computed_tier, new_tier, changed."""
    access = (usage_log.where(in_window(F.col("requested_at"), as_of, 7))
              .groupBy("dataset_id").agg(F.count_distinct("id").alias("access_count")))
    best_format = (files.select("dataset_version_id", "format").distinct()
                   .join(versions.select(F.col("id").alias("dataset_version_id"), "dataset_id"),
                         "dataset_version_id")
                   .groupBy("dataset_id")
                   .agg(F.max(_lookup(F.col("format"), FORMAT_SCORES)).alias("m")))
    d = (datasets.join(access, datasets["id"] == access["dataset_id"], "left").drop("dataset_id")
         .join(best_format, datasets["id"] == best_format["dataset_id"], "left").drop("dataset_id"))
    c = F.coalesce(F.col("access_count"), F.lit(0)).cast("long")
    access_term = (F.least(c, F.lit(ACCESS_CAP)).cast(DEC) / F.lit(ACCESS_CAP)).cast(DEC)
    score = (_d(WEIGHTS["frequency"]) * _lookup(F.col("update_frequency"), FREQUENCY_SCORES)
             + _d(WEIGHTS["authority"]) * authority_score(F.col("publisher"))
             + _d(WEIGHTS["format"]) * F.coalesce(F.col("m"), _d("0"))
             + _d(WEIGHTS["access"]) * access_term)
    scored = d.withColumn("access_count", c).withColumn("_score", score)
    computed = tier_of(F.col("_score"))
    return (scored.withColumn("computed_tier", computed)
            .withColumn("new_tier", F.when(F.col("tier_override").isNull(), F.col("computed_tier"))
                        .otherwise(F.col("tier")))
            .withColumn("changed", F.col("tier_override").isNull()
                        & (F.col("computed_tier") != F.col("tier")))
            .withColumn("score", F.col("_score").cast("double")))


def tier_scoring_tick(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """Tier score of every catalogue dataset from frequency, authority, format, access."""
    scored = score_tiers(read_table(spark, root, "datasets"),
                         read_table(spark, root, "dataset_versions"),
                         read_table(spark, root, "dataset_files"),
                         usage(spark, root), as_of)
    return scored.select("id", "access_count", "score", "computed_tier", "new_tier", "changed")


def run_tier_tick(spark: SparkSession, root: str, out_path: str,
                  as_of: str = params.AS_OF) -> dict:
    """Write the re-tiered catalogue and return scanned, per-tier and changed counts."""
    ds = read_table(spark, root, "datasets")
    scored = score_tiers(ds, read_table(spark, root, "dataset_versions"),
                         read_table(spark, root, "dataset_files"), usage(spark, root), as_of)
    updated = scored.select(*[F.col("new_tier").alias("tier") if c == "tier"
                              else F.when(F.col("tier_override").isNull(),
                                          F.col("_score").cast("decimal(4,3)"))
                              .otherwise(F.col("tier_score")).alias("tier_score")
                              if c == "tier_score" else F.col(c) for c in ds.columns]
                            + ["computed_tier", "changed"])
    updated.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    report = written.agg(F.count(F.lit(1)).alias("scanned"),
                         F.count_if("changed").alias("changed"),
                         *[F.count_if(F.col("computed_tier") == t).alias(t)
                           for t in ("platinum", "gold", "silver", "bronze")]).first()
    return report.asDict()


TIER_SCORING_TICK_SQL = """
WITH u AS (SELECT dataset_id, count(DISTINCT id) AS c FROM usage_records
           WHERE requested_at BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00'
           GROUP BY dataset_id),
m AS (SELECT v.dataset_id, max(CASE f.format WHEN 'parquet' THEN 1.0 WHEN 'csv' THEN 1.0 WHEN 'json' THEN 1.0 WHEN 'jsonl' THEN 1.0
        WHEN 'geojson' THEN 0.9 WHEN 'xml' THEN 0.7 WHEN 'xlsx' THEN 0.6 WHEN 'zip' THEN 0.4 WHEN 'pdf' THEN 0.2 ELSE 0 END) AS m
      FROM dataset_files f JOIN dataset_versions v ON f.dataset_version_id = v.id GROUP BY v.dataset_id),
s AS (SELECT d.id, d.tier, d.tier_override, coalesce(u.c, 0) AS access_count,
  (0.4 * CASE d.update_frequency WHEN 'daily' THEN 1.0 WHEN 'weekly' THEN 0.8 WHEN 'monthly' THEN 0.6 WHEN 'quarterly' THEN 0.4 WHEN 'yearly' THEN 0.2 ELSE 0 END
   + 0.3 * CASE WHEN d.publisher IS NULL THEN 0 WHEN contains(d.publisher, '行政院') THEN 1.0 WHEN contains(d.publisher, '部') THEN 0.9
                WHEN contains(d.publisher, '署') THEN 0.9 WHEN contains(d.publisher, '委員會') THEN 0.8 WHEN contains(d.publisher, '立法院') THEN 0.8
                WHEN contains(d.publisher, '司法院') THEN 0.8 WHEN contains(d.publisher, '政府') THEN 0.6 ELSE 0.4 END
   + 0.2 * coalesce(m.m, 0) + 0.1 * least(1, coalesce(u.c, 0) / 50::DECIMAL(12,6)))::DECIMAL(12,6) AS score
  FROM datasets d LEFT JOIN u ON u.dataset_id = d.id LEFT JOIN m ON m.dataset_id = d.id),
t AS (SELECT *, CASE WHEN score > 0.85 THEN 'platinum' WHEN score > 0.70 THEN 'gold' WHEN score > 0.50 THEN 'silver' ELSE 'bronze' END AS computed_tier FROM s)
SELECT id, access_count, score::DOUBLE AS score, computed_tier,
  CASE WHEN tier_override IS NULL THEN computed_tier ELSE tier END AS new_tier,
  tier_override IS NULL AND computed_tier <> tier AS changed
FROM t
"""


# ---------------------------------------------------------------- cache tick

TOP_TIERS = ["platinum", "gold"]


def hot_candidates(datasets: DataFrame, usage_log: DataFrame, as_of: str,
                   days: int = params.HOT_WINDOW_DAYS,
                   threshold: int = params.HOT_HIT_THRESHOLD) -> DataFrame:
    hits = query_hits(usage_log, as_of, days)
    d = (datasets.where(~F.col("cached"))
         .join(hits, datasets["id"] == hits["dataset_id"], "left")
         .select("id", "slug", effective_tier().alias("tier"),
                 F.coalesce("hits", F.lit(0)).cast("long").alias("query_hits")))
    hot = d.where(F.col("tier").isin(TOP_TIERS) | (F.col("query_hits") >= threshold))
    order = [order_index(F.col("tier"), ["platinum", "gold", "silver"]).asc(),
             F.col("query_hits").desc(), F.col("slug").asc(), F.col("id").asc()]
    return global_position(hot, order, "rank")


def cache_hot_candidates(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """Uncached datasets worth caching, ranked by tier, recent query hits and slug."""
    return hot_candidates(read_table(spark, root, "datasets"), usage(spark, root), as_of) \
        .select("id", "slug", "tier", "query_hits", "rank")


CACHE_HOT_CANDIDATES_SQL = """
WITH h AS (SELECT dataset_id, count(DISTINCT id) AS hits FROM usage_records
           WHERE tool = 'query_rows' AND requested_at BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00'
           GROUP BY dataset_id),
d AS (SELECT d.id, d.slug, coalesce(d.tier_override, d.tier) AS tier, coalesce(h.hits, 0) AS query_hits
      FROM datasets d LEFT JOIN h ON h.dataset_id = d.id WHERE NOT d.cached)
SELECT id, slug, tier, query_hits,
  row_number() OVER (ORDER BY CASE tier WHEN 'platinum' THEN 0 WHEN 'gold' THEN 1 WHEN 'silver' THEN 2 ELSE 3 END,
                     query_hits DESC, slug, id) AS rank
FROM d WHERE tier IN ('platinum', 'gold') OR query_hits >= 50
"""


def cold_candidates(datasets: DataFrame, usage_log: DataFrame, as_of: str,
                    days: int = params.COLD_WINDOW_DAYS) -> DataFrame:
    recent = (usage_log.where((F.col("tool") == "query_rows")
                              & in_window(F.col("requested_at"), as_of, days))
              .select("dataset_id").distinct())
    d = datasets.where(F.col("cached") & ~F.coalesce(effective_tier().isin(TOP_TIERS), F.lit(False)))
    return (d.join(recent, d["id"] == recent["dataset_id"], "left_anti")
            .select("id", "slug", effective_tier().alias("tier"),
                    F.lit(0).cast("long").alias("query_hits")))


def cache_cold_candidates(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """Cached datasets below gold with no query call in the inactivity window."""
    return cold_candidates(read_table(spark, root, "datasets"), usage(spark, root), as_of)


CACHE_COLD_CANDIDATES_SQL = """
SELECT id, slug, coalesce(tier_override, tier) AS tier, 0::BIGINT AS query_hits FROM datasets d
WHERE cached AND coalesce(tier_override, tier) NOT IN ('platinum', 'gold')
  AND NOT EXISTS (SELECT 1 FROM usage_records u WHERE u.dataset_id = d.id AND u.tool = 'query_rows'
    AND u.requested_at BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00')
"""


def demote(datasets: DataFrame, usage_log: DataFrame, as_of: str,
           days: int = params.COLD_WINDOW_DAYS) -> DataFrame:
    """The catalogue with cold candidates un-cached, plus a ``demoted`` flag."""
    cold = cold_candidates(datasets, usage_log, as_of, days).select(
        F.col("id").alias("_cold_id"))
    j = datasets.join(cold, datasets["id"] == cold["_cold_id"], "left")
    is_cold = F.col("_cold_id").isNotNull()
    return (j.withColumn("cached", F.when(is_cold, F.lit(False)).otherwise(F.col("cached")))
            .withColumn("cache_path", F.when(is_cold, F.lit(None).cast("string"))
                        .otherwise(F.col("cache_path")))
            .withColumn("demoted", is_cold).drop("_cold_id"))


def cache_demote(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """Every catalogue row after clearing the cache of cold candidates."""
    return demote(read_table(spark, root, "datasets"), usage(spark, root), as_of) \
        .select("id", "cached", "cache_path", "demoted")


CACHE_DEMOTE_SQL = """
WITH c AS (SELECT id FROM datasets d
  WHERE cached AND coalesce(tier_override, tier) NOT IN ('platinum', 'gold')
    AND NOT EXISTS (SELECT 1 FROM usage_records u WHERE u.dataset_id = d.id AND u.tool = 'query_rows'
      AND u.requested_at BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00'))
SELECT d.id, CASE WHEN c.id IS NOT NULL THEN false ELSE d.cached END AS cached,
  CASE WHEN c.id IS NOT NULL THEN NULL ELSE d.cache_path END AS cache_path, c.id IS NOT NULL AS demoted
FROM datasets d LEFT JOIN c ON c.id = d.id
"""


def hit_ratio(datasets: DataFrame, usage_log: DataFrame, as_of: str,
              days: int = params.HIT_RATIO_WINDOW_DAYS) -> DataFrame:
    per_ds = query_hits(usage_log, as_of, days)
    j = per_ds.join(datasets.select("id", "cached"), per_ds["dataset_id"] == F.col("id"))
    agg = j.agg(F.sum(F.when(F.col("cached"), F.col("hits")).otherwise(0)).alias("hits"),
                F.sum("hits").alias("total"))
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("long")
    return agg.select(hits.alias("hits"), total.alias("total"),
                      F.when(total > 0, hits / total).alias("ratio"))


def cache_hit_ratio(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """Share of recent query calls that hit a cached dataset."""
    return hit_ratio(read_table(spark, root, "datasets"), usage(spark, root), as_of)


CACHE_HIT_RATIO_SQL = """
WITH u AS (SELECT DISTINCT id, dataset_id FROM usage_records WHERE tool = 'query_rows'
  AND requested_at BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00'),
j AS (SELECT d.cached FROM u JOIN datasets d ON d.id = u.dataset_id)
SELECT count(*) FILTER (WHERE cached) AS hits, count(*) AS total,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE cached)) / count(*) END AS ratio FROM j
"""


def cache_tick_run(spark: SparkSession, root: str, as_of: str = params.AS_OF) -> DataFrame:
    """One report row: hot candidates, demoted datasets and the hit ratio before demotion."""
    ds, u = read_table(spark, root, "datasets"), usage(spark, root)
    hot = hot_candidates(ds, u, as_of).select(F.count(F.lit(1))).scalar()
    demoted = demote(ds, u, as_of).where("demoted").select(F.count(F.lit(1))).scalar()
    ratio = hit_ratio(ds, u, as_of)
    return ratio.select(hot.alias("hot"), demoted.alias("demoted"), "hits", "total", "ratio")


def run_cache_tick(spark: SparkSession, root: str, out_dir: str,
                   as_of: str = params.AS_OF) -> dict:
    """Write the hot list and the demoted catalogue; return the tick report."""
    ds, u = read_table(spark, root, "datasets"), usage(spark, root)
    ratio = hit_ratio(ds, u, as_of).first().asDict()
    hot_candidates(ds, u, as_of).write.mode("overwrite").parquet(f"{out_dir}/hot_candidates")
    demote(ds, u, as_of).write.mode("overwrite").parquet(f"{out_dir}/datasets")
    hot = spark.read.parquet(f"{out_dir}/hot_candidates").count()
    demoted = spark.read.parquet(f"{out_dir}/datasets").where("demoted").count()
    return {"hot": hot, "demoted": demoted, **ratio}


CACHE_TICK_RUN_SQL = """
WITH h AS (SELECT dataset_id, count(DISTINCT id) AS hits FROM usage_records
           WHERE tool = 'query_rows' AND requested_at BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00'
           GROUP BY dataset_id),
hot AS (SELECT count(*) AS n FROM datasets d LEFT JOIN h ON h.dataset_id = d.id
        WHERE NOT d.cached AND (coalesce(d.tier_override, d.tier) IN ('platinum', 'gold') OR coalesce(h.hits, 0) >= 50)),
cold AS (SELECT count(*) AS n FROM datasets d WHERE cached AND coalesce(tier_override, tier) NOT IN ('platinum', 'gold')
    AND NOT EXISTS (SELECT 1 FROM usage_records u WHERE u.dataset_id = d.id AND u.tool = 'query_rows'
      AND u.requested_at BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00')),
r AS (SELECT coalesce(sum(CASE WHEN d.cached THEN h.hits ELSE 0 END), 0)::BIGINT AS hits, coalesce(sum(h.hits), 0)::BIGINT AS total
      FROM h JOIN datasets d ON d.id = h.dataset_id)
SELECT hot.n AS hot, cold.n AS demoted, r.hits, r.total, CASE WHEN r.total > 0 THEN r.hits / r.total END AS ratio FROM hot, cold, r
"""
