"""Procurement awards: clean load, vendor and agency rankings, series, profiles and
the generic join tools instantiated on awards x company register.

One national vendor takes a large share of all awards. Totals per vendor are
partial aggregates (map-side combined), and the year-over-year comparison joins two
per-(vendor, year) aggregates on (vendor, year + 1), so the hot vendor never
gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions.dates import to_utc_instant
from civitas.operators import joins, ordering
from civitas.operators.stats import join_null_safe
from civitas.plans import params
from civitas.plans.registry import snapshot
from civitas.sources.tables import read_table

SOURCE_ZONE = "Asia/Taipei"


def awards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "procurement_awards")


def amount_total() -> Column:
    """Sum of non-null amounts, 0 when there are none."""
    return F.coalesce(F.sum("amount_ntd"), F.lit(0.0))


# ---------------------------------------------------------------- times and load

def timezone_normalise(spark: SparkSession, root: str, source_zone: str = SOURCE_ZONE) -> DataFrame:
    """UTC instant of every award announcement, or a rejection reason."""
    instant, reason = to_utc_instant(F.col("announced_at"), source_zone)
    return awards(spark, root).select("award_id", instant.alias("announced_utc"),
                                      reason.alias("reason"))


def timezone_rejects(spark: SparkSession, root: str, source_zone: str = SOURCE_ZONE) -> DataFrame:
    instant, reason = to_utc_instant(F.col("announced_at"), source_zone)
    return (awards(spark, root).select("award_id", F.col("announced_at").alias("raw"),
                                       reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


_TZ_SQL = r"""
WITH t AS (SELECT *, regexp_replace(announced_at, '^\s+|\s+$', '', 'g') AS s FROM procurement_awards),
u AS (SELECT *, CASE
   WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN try_cast(s AS TIMESTAMPTZ)
   WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN timezone('Asia/Taipei', try_cast(s AS TIMESTAMP))
   END AS announced_utc FROM t)
"""

TIMEZONE_NORMALISE_SQL = _TZ_SQL + """
SELECT award_id, announced_utc,
  CASE WHEN s IS NULL OR s = '' THEN 'missing' WHEN announced_utc IS NULL THEN 'bad_format' END AS reason FROM u
"""


def load_awards(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(clean awards, quarantined rows with reason)."""
    a = awards(spark, root)
    reason = (F.when(F.col("vendor_tax_id").isNull(), F.lit("missing_vendor"))
              .when(F.col("amount_ntd").isNull() | F.isnan("amount_ntd"), F.lit("missing_amount"))
              .when(F.col("amount_ntd") < 0, F.lit("negative_amount")))
    instant, _ = to_utc_instant(F.col("announced_at"), SOURCE_ZONE)
    a = a.withColumn("reason", reason)
    clean = a.where(F.col("reason").isNull()).select(
        "award_id", "agency_code", "vendor_tax_id", "award_date",
        instant.alias("announced_utc"), "amount_ntd")
    rejects = a.where(F.col("reason").isNotNull()).select("award_id", "reason")
    return clean, rejects


def procurement_awards_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean awards with a vendor, a non-negative amount and UTC announcement time."""
    return load_awards(spark, root)[0]


def run_procurement_awards_load(spark: SparkSession, root: str, out_dir: str) -> None:
    clean, rejects = load_awards(spark, root)
    clean.write.mode("overwrite").parquet(f"{out_dir}/procurement_awards_clean")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/procurement_awards_rejects")


PROCUREMENT_AWARDS_LOAD_SQL = _TZ_SQL + """
SELECT award_id, agency_code, vendor_tax_id, award_date, announced_utc, amount_ntd FROM u
WHERE vendor_tax_id IS NOT NULL AND amount_ntd >= 0
"""


# ---------------------------------------------------------------- rankings

def awarded_in(year: int) -> Column:
    """A range of dates, which the Parquet scan can use."""
    return F.col("award_date").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))


def vendor_year_totals(a: DataFrame) -> DataFrame:
    return (a.where(F.col("vendor_tax_id").isNotNull())
            .groupBy("vendor_tax_id", F.year("award_date").alias("year"))
            .agg(amount_total().alias("total"), F.count(F.lit(1)).alias("award_count")))


def top_vendors(spark: SparkSession, root: str, year: int = params.AWARD_YEAR,
                k: int = 10) -> DataFrame:
    """Top vendors of a year by awarded amount, with a bar width in 5 % steps of the leader."""
    t = vendor_year_totals(awards(spark, root).where(awarded_in(year)))
    top = ordering.top_k(t, [F.col("total").desc(), F.col("vendor_tax_id").asc()], k, "rank")
    leader = F.max("total").over(Window.partitionBy())  # at most k rows
    bar = F.when(leader > 0, (F.floor(F.col("total") / leader * 20 + 0.5) * 5).cast("int"))
    return top.select(F.col("rank").cast("int"), "vendor_tax_id", "total", "award_count",
                      bar.alias("bar_pct"))


TOP_VENDORS_SQL = """
WITH t AS (SELECT vendor_tax_id, coalesce(sum(amount_ntd), 0.0) AS total, count(*) AS award_count
           FROM procurement_awards WHERE vendor_tax_id IS NOT NULL AND year(award_date) = 2024 GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY total DESC, vendor_tax_id) AS rank, * FROM t)
SELECT rank::INT AS rank, vendor_tax_id, total, award_count,
  CASE WHEN max(total) OVER () > 0 THEN (floor(total / max(total) OVER () * 20 + 0.5) * 5)::INT END AS bar_pct
FROM r WHERE rank <= 10
"""


def agency_totals_backfill(spark: SparkSession, root: str, year: int = params.AWARD_YEAR) -> DataFrame:
    """Totals per agency in a year; every agency ever seen is listed, zero if idle."""
    a = awards(spark, root)
    agencies = a.select("agency_code").distinct()
    t = (a.where(awarded_in(year)).groupBy("agency_code")
         .agg(amount_total().alias("total"), F.count(F.lit(1)).alias("award_count")))
    return (agencies.join(t, "agency_code", "left")
            .select("agency_code", F.coalesce("total", F.lit(0.0)).alias("total"),
                    F.coalesce("award_count", F.lit(0)).cast("long").alias("award_count")))


AGENCY_TOTALS_BACKFILL_SQL = """
SELECT g.agency_code, coalesce(t.total, 0.0) AS total, coalesce(t.n, 0) AS award_count
FROM (SELECT DISTINCT agency_code FROM procurement_awards) g
LEFT JOIN (SELECT agency_code, coalesce(sum(amount_ntd), 0.0) AS total, count(*) AS n FROM procurement_awards
           WHERE year(award_date) = 2024 GROUP BY 1) t USING (agency_code)
"""


def yoy_spike_vendors(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Vendors whose yearly total is at least ``threshold`` times the previous year's."""
    t = vendor_year_totals(awards(spark, root)).select("vendor_tax_id", "year", "total")
    prev = t.select("vendor_tax_id", (F.col("year") + 1).alias("year"),
                    F.col("total").alias("prev_total"))
    j = t.join(prev, ["vendor_tax_id", "year"])
    ratio = F.col("total") / F.col("prev_total")
    return (j.where((F.col("prev_total") > 0) & (ratio >= threshold))
            .select("vendor_tax_id", F.col("year").cast("int"), "prev_total", "total",
                    ratio.alias("ratio")))


YOY_SPIKE_VENDORS_SQL = """
WITH t AS (SELECT vendor_tax_id, year(award_date)::INT AS year, coalesce(sum(amount_ntd), 0.0) AS total
           FROM procurement_awards WHERE vendor_tax_id IS NOT NULL GROUP BY 1, 2)
SELECT c.vendor_tax_id, c.year, p.total AS prev_total, c.total, c.total / p.total AS ratio
FROM t c JOIN t p ON p.vendor_tax_id = c.vendor_tax_id AND p.year = c.year - 1
WHERE p.total > 0 AND c.total / p.total >= 5
"""


def yearly_series_grouping(spark: SparkSession, root: str, year_from: int | None = None,
                           year_to: int | None = None) -> DataFrame:
    """Yearly totals overall, per tender method and per category, dense over the years.

    Every award is exploded into its three series (total, method, category) and one
    aggregation counts them all; members are then spread over the year range and
    missing years filled with zero.
    """
    a = awards(spark, root).withColumn("year", F.year("award_date"))
    if year_from is not None and year_to is not None:
        year_from, year_to = sorted((year_from, year_to))
    lo = a.select(F.min("year")).scalar() if year_from is None else F.lit(year_from)
    hi = a.select(F.max("year")).scalar() if year_to is None else F.lit(year_to)
    series = F.array(
        F.struct(F.lit("total").alias("grouping"), F.lit(None).cast("string").alias("member")),
        F.struct(F.lit("tender_method").alias("grouping"), F.col("tender_method").alias("member")),
        F.struct(F.lit("category").alias("grouping"), F.col("category").alias("member")))
    exploded = a.select("year", "amount_ntd", F.explode(series).alias("s")).select(
        "year", "amount_ntd", F.col("s.grouping").alias("grouping"),
        F.col("s.member").alias("member"))
    members = exploded.select("grouping", "member").distinct()
    sums = (exploded.where(F.col("year").between(lo, hi)).groupBy("grouping", "member", "year")
            .agg(F.coalesce(F.sum("amount_ntd"), F.lit(0.0)).alias("amount"),
                 F.count(F.lit(1)).alias("awards")))
    dense = members.select("grouping", "member", F.explode(F.sequence(lo, hi)).alias("year"))
    keys = ["grouping", "member", "year"]
    filled = (join_null_safe(dense, sums, keys, "left")
              .select("grouping", "member", F.col("year").cast("int"),
                      F.coalesce("amount", F.lit(0.0)).alias("amount"),
                      F.coalesce("awards", F.lit(0)).cast("long").alias("awards")))
    # one row per member of a grouping: a window per grouping holds its members only
    size = F.sum("amount").over(Window.partitionBy("grouping", "member"))
    ranked = filled.withColumn("_size", size)
    rank_w = Window.partitionBy("grouping").orderBy(F.col("_size").desc(),
                                                     F.col("member").asc_nulls_last())
    return ranked.withColumn("series_rank", F.dense_rank().over(rank_w).cast("int")).drop("_size")


YEARLY_SERIES_GROUPING_SQL = """
WITH a AS (SELECT year(award_date)::INT AS year, amount_ntd, tender_method, category FROM procurement_awards),
e AS (SELECT 'total' AS grouping, NULL::VARCHAR AS member, year, amount_ntd FROM a
      UNION ALL SELECT 'tender_method', tender_method, year, amount_ntd FROM a
      UNION ALL SELECT 'category', category, year, amount_ntd FROM a),
m AS (SELECT DISTINCT grouping, member FROM e),
y AS (SELECT unnest(range((SELECT min(year) FROM a), (SELECT max(year) FROM a) + 1)) AS year),
s AS (SELECT grouping, member, year, coalesce(sum(amount_ntd), 0.0) AS amount, count(*) AS awards FROM e GROUP BY ALL),
f AS (SELECT m.grouping, m.member, y.year::INT AS year, coalesce(s.amount, 0.0) AS amount, coalesce(s.awards, 0) AS awards
      FROM m CROSS JOIN y LEFT JOIN s ON s.grouping = m.grouping AND s.member IS NOT DISTINCT FROM m.member AND s.year = y.year),
r AS (SELECT *, sum(amount) OVER (PARTITION BY grouping, member) AS size FROM f)
SELECT grouping, member, year, amount, awards,
  dense_rank() OVER (PARTITION BY grouping ORDER BY size DESC, member ASC NULLS LAST)::INT AS series_rank FROM r
"""


# ---------------------------------------------------------------- entity profile

def entity_360(spark: SparkSession, root: str,
               snapshot_month: str = params.SNAPSHOT_MONTH) -> DataFrame:
    """One nested profile per register row: register fields plus its awards in order."""
    c = snapshot(spark, root, snapshot_month).select(
        "tax_id", "name", "status", "address", "capital_ntd")
    a = awards(spark, root).where(F.col("vendor_tax_id").isNotNull())
    nested = (a.groupBy(F.col("vendor_tax_id").alias("tax_id"))
              .agg(F.sort_array(F.collect_list(F.struct("award_date", "award_id", "agency_code",
                                                        "amount_ntd"))).alias("_a"),
                   F.count(F.lit(1)).alias("award_count"),
                   amount_total().alias("award_total")))
    item = F.transform("_a", lambda x: F.struct(
        x["award_id"].alias("award_id"), x["agency_code"].alias("agency_code"),
        x["award_date"].alias("award_date"), x["amount_ntd"].alias("amount_ntd")))
    j = c.join(nested, "tax_id", "left")
    empty = F.array().cast("array<struct<award_id:bigint,agency_code:string,"
                           "award_date:date,amount_ntd:double>>")
    return j.select("tax_id", "name", "status", "address", "capital_ntd",
                    F.coalesce(item, empty).alias("awards"),
                    F.coalesce("award_count", F.lit(0)).cast("long").alias("award_count"),
                    F.coalesce("award_total", F.lit(0.0)).alias("award_total"))


ENTITY_360_SQL = """
WITH n AS (SELECT vendor_tax_id AS tax_id,
             list({'award_id': award_id, 'agency_code': agency_code, 'award_date': award_date, 'amount_ntd': amount_ntd} ORDER BY award_date, award_id) AS awards,
             count(*) AS award_count, coalesce(sum(amount_ntd), 0.0) AS award_total
           FROM procurement_awards WHERE vendor_tax_id IS NOT NULL GROUP BY 1)
SELECT c.tax_id, c.name, c.status, c.address, c.capital_ntd, coalesce(n.awards, []) AS awards,
  coalesce(n.award_count, 0) AS award_count, coalesce(n.award_total, 0.0) AS award_total
FROM companies c LEFT JOIN n USING (tax_id) WHERE c.snapshot_month = DATE '2025-06-01'
"""


# ---------------------------------------------------------------- join tools

def join_sides(spark: SparkSession, root: str, snapshot_month: str) -> tuple[DataFrame, DataFrame]:
    left = awards(spark, root).select("award_id", "vendor_tax_id", "amount_ntd")
    right = snapshot(spark, root, snapshot_month).select(
        F.col("tax_id").alias("vendor_tax_id"), "name", "status")
    return left, right


def join_datasets(spark: SparkSession, root: str, how: str = "inner",
                  snapshot_month: str = params.SNAPSHOT_MONTH) -> DataFrame:
    """Awards joined to one register snapshot on the business number."""
    left, right = join_sides(spark, root, snapshot_month)
    return joins.join_tables(left, right, ["vendor_tax_id"], how)


JOIN_DATASETS_SQL = """
SELECT vendor_tax_id, a.award_id, a.amount_ntd, c.name, c.status
FROM (SELECT award_id, vendor_tax_id, amount_ntd FROM procurement_awards) a
JOIN (SELECT tax_id AS vendor_tax_id, name, status FROM companies WHERE snapshot_month = DATE '2025-06-01') c USING (vendor_tax_id)
"""


def join_size_guard(spark: SparkSession, root: str, how: str = "inner",
                    snapshot_month: str = params.SNAPSHOT_MONTH,
                    cap: int = 1_000_000) -> DataFrame:
    """Exact output size of the awards x register join and whether it exceeds the cap."""
    left, right = join_sides(spark, root, snapshot_month)
    size = joins.join_size(left, right, ["vendor_tax_id"], how)
    return size.select("rows", (F.col("rows") > cap).alias("exceeded"))


JOIN_SIZE_GUARD_SQL = """
SELECT count(*) AS rows, count(*) > 1000000 AS exceeded
FROM procurement_awards a JOIN companies c ON c.tax_id = a.vendor_tax_id AND c.snapshot_month = DATE '2025-06-01'
"""


def paged_join(spark: SparkSession, root: str, how: str = "inner",
               snapshot_month: str = params.SNAPSHOT_MONTH, page: int = 1,
               page_size: int = 100) -> DataFrame:
    """One page of the awards x register join in a total order, with totals."""
    if page_size > 1000:
        raise ValueError("page_size is at most 1000")
    j = join_datasets(spark, root, how, snapshot_month)
    order = [F.col(c).asc_nulls_first() for c in
             ("award_id", "vendor_tax_id", "name", "status", "amount_ntd")]
    p = ordering.page(j, order, page, page_size, "row_no")
    return p.select("row_no", "vendor_tax_id", "award_id", "amount_ntd", "name", "status",
                    "total_rows", "total_pages")


PAGED_JOIN_SQL = """
WITH j AS (SELECT vendor_tax_id, a.award_id, a.amount_ntd, c.name, c.status
  FROM (SELECT award_id, vendor_tax_id, amount_ntd FROM procurement_awards) a
  JOIN (SELECT tax_id AS vendor_tax_id, name, status FROM companies WHERE snapshot_month = DATE '2025-06-01') c USING (vendor_tax_id)),
n AS (SELECT row_number() OVER (ORDER BY award_id NULLS FIRST, vendor_tax_id NULLS FIRST, name NULLS FIRST,
        status NULLS FIRST, amount_ntd NULLS FIRST) AS row_no, * FROM j)
SELECT row_no, vendor_tax_id, award_id, amount_ntd, name, status, (SELECT count(*) FROM j) AS total_rows,
  greatest(1, ceil((SELECT count(*) FROM j) / 100))::BIGINT AS total_pages
FROM n WHERE row_no BETWEEN 1 AND 100
"""
