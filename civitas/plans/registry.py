"""Company register: identifier checks, snapshot load and snapshot comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import dates, ids
from civitas.plans import params
from civitas.sources.tables import read_table

COMPARED = ["name", "address", "representative_id", "phone", "capital_ntd", "status",
            "established_roc", "lat", "lon"]


def companies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "companies")


def snapshot(spark: SparkSession, root: str, month: str) -> DataFrame:
    return companies(spark, root).where(F.col("snapshot_month") == F.to_date(F.lit(month)))


# ---------------------------------------------------------------- identifiers

def tax_id_values(spark: SparkSession, root: str) -> DataFrame:
    c = companies(spark, root).select(F.col("tax_id").alias("value"))
    a = read_table(spark, root, "procurement_awards").select(F.col("vendor_tax_id").alias("value"))
    return c.unionByName(a).where(F.col("value").isNotNull()).distinct()


def tax_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Shape, strict and legacy-aware checksum verdict of every business number seen."""
    shape, strict, valid = ids.tax_id_parts(F.col("value"))
    return tax_id_values(spark, root).select("value", shape.alias("shape_ok"),
                                             strict.alias("strict_valid"), valid.alias("valid"))


def tax_id_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid business numbers per register snapshot month."""
    _, _, valid = ids.tax_id_parts(F.col("tax_id"))
    return (companies(spark, root).groupBy("snapshot_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid"))
            .withColumn("pass_rate", F.col("valid") / F.col("rows")))


_TAX_SQL = r"""
WITH v AS (SELECT DISTINCT value FROM (SELECT tax_id AS value FROM companies UNION ALL SELECT vendor_tax_id FROM procurement_awards) WHERE value IS NOT NULL),
t AS (SELECT value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS s FROM v),
w AS (SELECT value, s, regexp_full_match(s, '[0-9]{8}') AS shape_ok FROM t),
p AS (SELECT *, CASE WHEN shape_ok THEN
  list_sum([(s[i]::INT * [1,2,1,2,1,2,4,1][i]) // 10 + (s[i]::INT * [1,2,1,2,1,2,4,1][i]) % 10 for i in range(1, 9)]) END AS total FROM w),
r AS (SELECT value, shape_ok, coalesce(shape_ok AND total % 10 = 0, false) AS strict_valid,
        coalesce(shape_ok AND (total % 10 = 0 OR (s[7] = '7' AND (total + 1) % 10 = 0)), false) AS valid FROM p)
"""

TAX_ID_CHECK_SQL = _TAX_SQL + "SELECT value, shape_ok, strict_valid, valid FROM r"


def national_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Kind, gender and checksum validity of every representative id."""
    v = companies(spark, root).select(F.col("representative_id").alias("value")) \
        .where(F.col("value").isNotNull()).distinct()
    kind, gender, valid = ids.national_id_parts(F.col("value"))
    return v.select("value", kind.alias("kind"), gender.alias("gender"), valid.alias("valid"))


_NID_SQL = r"""
WITH v AS (SELECT DISTINCT representative_id AS value FROM companies WHERE representative_id IS NOT NULL),
t AS (SELECT value, upper(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS s FROM v),
k AS (SELECT *, regexp_full_match(s, '[A-Z][1289][0-9]{8}') AS modern, regexp_full_match(s, '[A-Z]{2}[0-9]{8}') AS legacy,
        [10,11,12,13,14,15,16,17,34,18,19,20,21,22,35,23,24,25,26,27,28,29,32,30,31,33][ascii(s[1]) - 64] AS code FROM t),
c AS (SELECT *, CASE WHEN modern THEN code // 10 + (code % 10) * 9
        + list_sum([s[i]::INT * (10 - i) for i in range(2, 10)]) + s[10]::INT END AS total FROM k)
SELECT value,
  CASE WHEN modern AND s[2] IN ('1','2') THEN 'citizen' WHEN modern AND s[2] IN ('8','9') THEN 'resident'
       WHEN legacy THEN 'legacy_resident' END AS kind,
  CASE WHEN modern AND s[2] IN ('1','8') THEN 'male' WHEN modern AND s[2] IN ('2','9') THEN 'female' END AS gender,
  CASE WHEN modern THEN total % 10 = 0 ELSE false END AS valid
FROM c
"""

NATIONAL_ID_CHECK_SQL = _NID_SQL


def id_auto_routing(spark: SparkSession, root: str) -> DataFrame:
    """Kind (national id, passport, business number, unknown) and validity per identifier."""
    c = companies(spark, root)
    v = (c.select(F.col("representative_id").alias("value"))
         .unionByName(c.select(F.col("tax_id").alias("value")))
         .where(F.col("value").isNotNull()).distinct())
    kind, valid = ids.id_kind_and_validity(F.col("value"))
    return v.select("value", kind.alias("kind"), valid.alias("valid"))


def id_kind_counts(routed: DataFrame) -> DataFrame:
    """Counts of identifiers and valid identifiers per detected kind."""
    return routed.groupBy("kind").agg(F.count(F.lit(1)).alias("values"),
                                      F.count_if("valid").alias("valid"))


def phone_format_check(spark: SparkSession, root: str) -> DataFrame:
    """Compact form and domestic-shape validity of every company phone number."""
    v = companies(spark, root).select(F.col("phone").alias("value")) \
        .where(F.col("value").isNotNull()).distinct()
    return v.select("value", ids.phone_compact(F.col("value")).alias("compact"),
                    ids.phone_valid(F.col("value")).alias("valid"))


PHONE_FORMAT_CHECK_SQL = r"""
WITH v AS (SELECT DISTINCT phone AS value FROM companies WHERE phone IS NOT NULL),
c AS (SELECT value, regexp_replace(value, '[\s\-()]', '', 'g') AS compact FROM v)
SELECT value, compact, regexp_full_match(compact, '(\+886|0)(9[0-9]{8}|[2-8][0-9]{7,8}|(37|49|82|83|89|26|92)[0-9]{5,7})') AS valid FROM c
"""


# ---------------------------------------------------------------- snapshot load

def load_snapshot(spark: SparkSession, root: str,
                  month: str = params.SNAPSHOT_MONTH) -> tuple[DataFrame, DataFrame]:
    """(clean snapshot, quarantined rows with an invalid business number)."""
    s = snapshot(spark, root, month)
    _, _, valid = ids.tax_id_parts(F.col("tax_id"))
    s = s.withColumn("_valid", valid)
    clean = s.where("_valid").select(
        "tax_id", "name", F.lower(ids.trim_ws(F.col("status"))).alias("status"),
        dates.roc_register_date(F.col("established_roc")).alias("established"),
        "capital_ntd", "address")
    rejects = s.where(~F.col("_valid")).select("snapshot_month", "tax_id",
                                               F.lit("invalid_tax_id").alias("reason"))
    return clean, rejects


def registry_snapshot_load(spark: SparkSession, root: str,
                           month: str = params.SNAPSHOT_MONTH) -> DataFrame:
    """One monthly register snapshot with valid business numbers and calendar dates."""
    return load_snapshot(spark, root, month)[0]


REGISTRY_SNAPSHOT_LOAD_SQL = r"""
WITH c AS (SELECT *, regexp_replace(tax_id, '^\s+|\s+$', '', 'g') AS s,
             regexp_replace(established_roc, '^\s+|\s+$', '', 'g') AS e
           FROM companies WHERE snapshot_month = DATE '2025-06-01'),
p AS (SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN
  list_sum([(s[i]::INT * [1,2,1,2,1,2,4,1][i]) // 10 + (s[i]::INT * [1,2,1,2,1,2,4,1][i]) % 10 for i in range(1, 9)]) END AS total,
  CASE WHEN regexp_full_match(e, '[0-9]{3}/[0-9]{2}/[0-9]{2}') THEN [e[1:3], e[5:6], e[8:9]]
       WHEN regexp_full_match(e, '[0-9]{7}') THEN [e[1:3], e[4:5], e[6:7]]
       WHEN regexp_full_match(e, '[0-9]{1,3}年[0-9]{1,2}月[0-9]{1,2}日')
         THEN [regexp_extract(e, '^([0-9]+)年', 1), regexp_extract(e, '年([0-9]+)月', 1), regexp_extract(e, '月([0-9]+)日', 1)] END AS ymd
  FROM c)
SELECT tax_id, name, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
  CASE WHEN ymd[1]::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', ymd[1]::INT + 1911, ymd[2]::INT, ymd[3]::INT) AS DATE) END AS established,
  capital_ntd, address
FROM p WHERE total % 10 = 0 OR (s[7] = '7' AND (total + 1) % 10 = 0)
"""


def run_registry_snapshot_load(spark: SparkSession, root: str, out_dir: str,
                               month: str = params.SNAPSHOT_MONTH) -> None:
    clean, rejects = load_snapshot(spark, root, month)
    clean.write.mode("overwrite").parquet(f"{out_dir}/companies_{month}")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/companies_rejects_{month}")


# ---------------------------------------------------------------- compare

def compare_snapshots(old: DataFrame, new: DataFrame, key: str = "tax_id",
                      compared: list[str] = COMPARED) -> DataFrame:
    """Keys added, removed or changed between two snapshots, with changed columns.

    Each side is reduced to one row per key (row count, sorted row texts as the
    multiset, and the row itself), then a full outer join on the key compares them.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in compared])
        return (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias(f"n_{tag}"),
                     F.sort_array(F.collect_list(F.to_json(row))).alias(f"ms_{tag}"),
                     F.first(row).alias(f"row_{tag}")))

    j = side(old, "old").join(side(new, "new"), key, "full")
    change = (F.when(F.col("n_old").isNull(), F.lit("added"))
              .when(F.col("n_new").isNull(), F.lit("removed"))
              .when(F.col("ms_old") != F.col("ms_new"), F.lit("changed")))
    differing = F.array(*[F.when(~F.col(f"row_old.{c}").eqNullSafe(F.col(f"row_new.{c}")),
                                 F.lit(c)) for c in compared])
    cols = (F.when(change.isin("added", "removed"), F.array().cast("array<string>"))
            .when((F.col("n_old") == 1) & (F.col("n_new") == 1),
                  F.array_sort(F.filter(differing, lambda x: x.isNotNull()))))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(key, "change", cols.alias("changed_columns")))


def registry_version_compare(spark: SparkSession, root: str,
                             old_month: str = params.PREVIOUS_SNAPSHOT_MONTH,
                             new_month: str = params.SNAPSHOT_MONTH) -> DataFrame:
    """Business numbers added, removed or changed between two register snapshots."""
    return compare_snapshots(snapshot(spark, root, old_month), snapshot(spark, root, new_month))


REGISTRY_VERSION_COMPARE_SQL = """
WITH o AS (SELECT * FROM companies WHERE snapshot_month = DATE '2025-05-01' AND tax_id IS NOT NULL),
n AS (SELECT * FROM companies WHERE snapshot_month = DATE '2025-06-01' AND tax_id IS NOT NULL),
os AS (SELECT tax_id, count(*) AS c, list_sort(list(to_json(struct_pack(name, address, representative_id, phone, capital_ntd, status, established_roc, lat, lon)))) AS ms,
              first(struct_pack(name, address, representative_id, phone, capital_ntd, status, established_roc, lat, lon)) AS r FROM o GROUP BY tax_id),
ns AS (SELECT tax_id, count(*) AS c, list_sort(list(to_json(struct_pack(name, address, representative_id, phone, capital_ntd, status, established_roc, lat, lon)))) AS ms,
              first(struct_pack(name, address, representative_id, phone, capital_ntd, status, established_roc, lat, lon)) AS r FROM n GROUP BY tax_id),
j AS (SELECT coalesce(os.tax_id, ns.tax_id) AS tax_id, os.c AS oc, ns.c AS nc, os.ms AS oms, ns.ms AS nms, os.r AS o, ns.r AS n
      FROM os FULL JOIN ns ON os.tax_id = ns.tax_id),
k AS (SELECT *, CASE WHEN oc IS NULL THEN 'added' WHEN nc IS NULL THEN 'removed' WHEN oms <> nms THEN 'changed' END AS change FROM j)
SELECT tax_id, change,
  CASE WHEN change IN ('added', 'removed') THEN []::VARCHAR[]
       WHEN oc = 1 AND nc = 1 THEN list_sort(list_filter([
         CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
         CASE WHEN o.address IS DISTINCT FROM n.address THEN 'address' END,
         CASE WHEN o.representative_id IS DISTINCT FROM n.representative_id THEN 'representative_id' END,
         CASE WHEN o.phone IS DISTINCT FROM n.phone THEN 'phone' END,
         CASE WHEN o.capital_ntd IS DISTINCT FROM n.capital_ntd THEN 'capital_ntd' END,
         CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
         CASE WHEN o.established_roc IS DISTINCT FROM n.established_roc THEN 'established_roc' END,
         CASE WHEN o.lat IS DISTINCT FROM n.lat THEN 'lat' END,
         CASE WHEN o.lon IS DISTINCT FROM n.lon THEN 'lon' END], lambda x: x IS NOT NULL)) END AS changed_columns
FROM k WHERE change IS NOT NULL
"""
