"""Summary reports that accompany the cleaning and validation jobs.

Each is one small aggregation over a job's output (one row per county, rule, kind,
reason or month), the figure an operator looks at after a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans import community, params, quality, registry, text_jobs, trades, usage
from civitas.plans.catalog import effective_tier
from civitas.sources.tables import read_table


def address_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed county of the trade feed: rows and how many have each address part."""
    return trades.address_completeness(trades.address_standardise(spark, root))


def tax_id_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid business numbers per company-register snapshot month."""
    return registry.tax_id_pass_rate(spark, root)


TAX_ID_PASS_RATE_SQL = r"""
WITH c AS (SELECT snapshot_month, regexp_replace(tax_id, '^\s+|\s+$', '', 'g') AS s FROM companies),
p AS (SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN
  list_sum([(s[i]::INT * [1,2,1,2,1,2,4,1][i]) // 10 + (s[i]::INT * [1,2,1,2,1,2,4,1][i]) % 10 for i in range(1, 9)]) END AS total FROM c)
SELECT snapshot_month, count(*) AS rows,
  count(*) FILTER (WHERE total % 10 = 0 OR (s[7] = '7' AND (total + 1) % 10 = 0)) AS valid,
  (count(*) FILTER (WHERE total % 10 = 0 OR (s[7] = '7' AND (total + 1) % 10 = 0))) / count(*) AS pass_rate
FROM p GROUP BY snapshot_month
"""


def id_kind_report(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers of the company register per detected kind, and how many are valid."""
    return registry.id_kind_counts(registry.id_auto_routing(spark, root))


def big5_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue texts that Big5 cannot represent, counted per column."""
    return text_jobs.big5_counts(text_jobs.big5_roundtrip_check(spark, root))


def quality_violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Integrity-rule violations counted per rule and table."""
    return quality.quality_summary(quality.catalog_quality_rules(spark, root))


QUALITY_VIOLATION_SUMMARY_SQL = ("SELECT rule_id, table_name, count(*) AS violations FROM ("
                                 + quality.CATALOG_QUALITY_RULES_SQL + ") GROUP BY ALL")


def usage_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Landed usage calls that fail validation, counted per failed rule."""
    v = usage.usage_validate_append(spark, root)
    return (v.where(~F.col("valid")).select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("calls")))


USAGE_REJECT_REASONS_SQL = ("SELECT reason, count(*) AS calls FROM (SELECT unnest(reasons) AS reason FROM ("
                            + usage.USAGE_VALIDATE_APPEND_SQL + ") WHERE NOT valid) GROUP BY reason")


def usage_tier_report(spark: SparkSession, root: str, as_of: str = params.AS_OF,
                      days: int = 30) -> DataFrame:
    """Calls and distinct signed-in callers per effective tier and tool in a window.

    Calls are filtered to the window and deduplicated by id before they meet the
    catalogue; callers are counted with a two-level distinct aggregation, so a dataset
    or caller with very many calls is reduced map-side.
    """
    u = usage.usage(spark, root).where(usage.in_window(F.col("requested_at"), as_of, days))
    u = usage.distinct_calls(u.select("id", "dataset_id", "tool", "principal_id", "requested_at"))
    tiers = read_table(spark, root, "datasets").select(
        F.col("id").alias("dataset_id"), effective_tier().alias("tier"))
    caller = F.when(F.col("principal_id") != "", F.col("principal_id"))
    return (u.join(tiers, "dataset_id", "left")
            .groupBy("tier", "tool")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct(caller).alias("callers")))


USAGE_TIER_REPORT_SQL = """
WITH u AS (SELECT DISTINCT ON (id) * FROM usage_records
           WHERE requested_at BETWEEN TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-12-31 00:00:00+00')
SELECT coalesce(d.tier_override, d.tier) AS tier, u.tool, count(*) AS calls,
  count(DISTINCT CASE WHEN u.principal_id <> '' THEN u.principal_id END) AS callers
FROM u LEFT JOIN datasets d ON d.id = u.dataset_id GROUP BY ALL
"""


def rating_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rating events that are ignored, with the reason."""
    return community.rejected_rating_events(spark, root)
