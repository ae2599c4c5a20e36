"""Jobs over the usage log (one row per tool call).

The usage log is the largest table and is skewed: one dataset can hold a large share
of all calls. Every job here filters first (pushed into the Parquet scan), then
aggregates with Spark's partial aggregation, so a hot dataset adds one partial row
per task to the shuffle. Repeated deliveries of a call (same id, identical row) are
counted once by counting distinct ids or by ``dropDuplicates(["id"])``, which
shuffles on the id hash and is therefore even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.aggregate import aggregate
from civitas.operators import stats
from civitas.plans import params
from civitas.sources.tables import append_missing, read_table

KNOWN_TOOLS = ["get_dataset", "query_rows", "materialize_dataset"]
KNOWN_FORMATS = ["csv", "json", "jsonl", "parquet", "xml", "pdf", "zip"]
PRINCIPAL_KINDS = ["anonymous", "user", "api_key"]


def usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_records")


def distinct_calls(df: DataFrame) -> DataFrame:
    """One row per call id (copies of a call are identical rows)."""
    return df.dropDuplicates(["id"])


def in_window(ts: Column, as_of: str, days: int) -> Column:
    end = F.to_timestamp(F.lit(as_of))
    return (ts >= end - F.make_interval(days=F.lit(days))) & (ts <= end)


# ---------------------------------------------------------------- aggregate tool

def aggregate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Generic group-and-aggregate, here byte_size statistics per (tool, format)."""
    specs = [("byte_size", fn) for fn in ("sum", "mean", "count", "median", "min", "max", "std")]
    return aggregate(usage(spark, root), ["tool", "format"], specs)


AGGREGATE_DATASET_SQL = """
SELECT tool, format, sum(byte_size) AS byte_size_sum, avg(byte_size) AS byte_size_mean,
  count(byte_size) AS byte_size_count, median(byte_size)::DOUBLE AS byte_size_median,
  min(byte_size) AS byte_size_min, max(byte_size) AS byte_size_max,
  stddev_samp(byte_size) AS byte_size_std
FROM usage_records GROUP BY tool, format
"""


# ---------------------------------------------------------------- usage windows

def query_hits(df: DataFrame, as_of: str, days: int) -> DataFrame:
    """Distinct query_rows calls per dataset in [as_of - days, as_of]."""
    return (df.where((F.col("tool") == "query_rows") & in_window(F.col("requested_at"), as_of, days))
            .groupBy("dataset_id").agg(F.count_distinct("id").alias("hits")))


def usage_hits_window(spark: SparkSession, root: str, as_of: str = params.AS_OF,
                      days: int = params.HOT_WINDOW_DAYS) -> DataFrame:
    """Query calls per dataset inside the lookback window ending at ``as_of``."""
    return query_hits(usage(spark, root), as_of, days)


USAGE_HITS_WINDOW_SQL = """
SELECT dataset_id, count(DISTINCT id) AS hits FROM usage_records
WHERE tool = 'query_rows' AND requested_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 7 DAY
  AND requested_at <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
GROUP BY dataset_id
"""


def usage_daily_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls, bytes and datasets per (domain, tool).

    The usage log is aggregated per (day, dataset, tool) first; only that much smaller
    result meets the catalogue and the small table of domains.
    """
    u = distinct_calls(usage(spark, root).select("id", "dataset_id", "tool", "byte_size",
                                                 "requested_at"))
    per_ds = (u.groupBy(F.to_date("requested_at").alias("day"), "dataset_id", "tool")
              .agg(F.count(F.lit(1)).alias("calls"),
                   F.sum(F.when(F.col("byte_size") >= 0, F.col("byte_size"))).alias("bytes")))
    ds = read_table(spark, root, "datasets").select(F.col("id").alias("dataset_id"), "domain_id")
    # datasets ids are unique, so the join keeps one row per (day, dataset, tool)
    dom = read_table(spark, root, "domains").select(F.col("domain_id").alias("known_domain"))
    joined = (per_ds.join(ds, "dataset_id", "left")
              .join(dom, F.col("domain_id") == F.col("known_domain"), "left"))
    return (joined.groupBy("day", F.col("known_domain").alias("domain_id"), "tool")
            .agg(F.sum("calls").alias("calls"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
                 F.count_distinct("dataset_id").alias("datasets")))


USAGE_DAILY_BY_DOMAIN_SQL = """
WITH u AS (SELECT DISTINCT ON (id) * FROM usage_records),
j AS (SELECT CAST(timezone('UTC', u.requested_at) AS DATE) AS day, dm.domain_id, u.tool, u.byte_size, u.dataset_id
      FROM u LEFT JOIN datasets d ON u.dataset_id = d.id LEFT JOIN domains dm ON d.domain_id = dm.domain_id)
SELECT day, domain_id, tool, count(*) AS calls,
  coalesce(sum(CASE WHEN byte_size >= 0 THEN byte_size END), 0)::BIGINT AS bytes,
  count(DISTINCT dataset_id) AS datasets
FROM j GROUP BY day, domain_id, tool
"""


def distinct_callers_approx(spark: SparkSession, root: str, exact: bool = True,
                            rsd: float = 0.02) -> DataFrame:
    """Distinct callers and calls per dataset and day.

    Calls are deduplicated by id first (a shuffle on the id hash, even under skew).
    Callers are then counted with a single distinct aggregate, which Spark runs as a
    two-level aggregation keyed by (dataset, day, caller): exact, so small counts are
    exact, and no group's values meet in one task. ``exact=False`` switches to a
    HyperLogLog++ sketch with relative error ``rsd`` for very large groups.
    """
    u = distinct_calls(usage(spark, root).select("id", "dataset_id", "principal_id",
                                                 "requested_at"))
    pid = F.when(F.col("principal_id") != "", F.col("principal_id"))
    callers = F.count_distinct(pid) if exact else F.approx_count_distinct(pid, rsd)
    return (u.groupBy("dataset_id", F.to_date("requested_at").alias("day"))
            .agg(callers.cast("double").alias("callers_approx"),
                 F.count(F.lit(1)).alias("calls")))


DISTINCT_CALLERS_APPROX_SQL = """
SELECT dataset_id, CAST(timezone('UTC', requested_at) AS DATE) AS day,
  count(DISTINCT CASE WHEN principal_id <> '' THEN principal_id END)::DOUBLE AS callers_approx,
  count(DISTINCT id) AS calls
FROM usage_records GROUP BY ALL
"""


def byte_size_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of delivered bytes per tool."""
    u = distinct_calls(usage(spark, root).select("id", "tool", "byte_size"))
    u = u.where(F.col("byte_size") >= 0)
    return stats.approx_quantiles(u, ["tool"], "byte_size", [0.5, 0.9, 0.99],
                                  ["p50", "p90", "p99"], accuracy=10000)


# ---------------------------------------------------------------- rate limiting

def caller_key() -> Column:
    return (F.when(F.col("principal_kind") == "anonymous", F.lit("anonymous"))
            .otherwise(F.concat(F.col("principal_kind"), F.lit(":"), F.col("principal_id"))))


def rate_limit_minute_counter(spark: SparkSession, root: str, limit: int = 60) -> DataFrame:
    """Fixed one-minute counters per caller with allowed/rejected split.

    Calls are numbered in (requested_at, id) order inside a window and the first
    ``limit`` are allowed, so per window allowed = min(calls, limit); no per-row
    ordering is needed, only a count per (caller, minute).
    """
    u = distinct_calls(usage(spark, root).select("id", "principal_kind", "principal_id",
                                                 "requested_at"))
    counts = (u.groupBy(caller_key().alias("caller_key"),
                        F.date_trunc("minute", "requested_at").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("calls")))
    lim = F.lit(limit).cast("long")
    return counts.select("caller_key", "window_start", "calls",
                         F.least("calls", lim).alias("allowed"),
                         (F.col("calls") - F.least("calls", lim)).alias("rejected"),
                         F.greatest(F.lit(0).cast("long"), lim - F.col("calls")).alias("remaining"))


RATE_LIMIT_MINUTE_COUNTER_SQL = """
WITH u AS (SELECT DISTINCT ON (id) * FROM usage_records),
c AS (SELECT CASE WHEN principal_kind = 'anonymous' THEN 'anonymous' ELSE principal_kind || ':' || principal_id END AS caller_key,
             date_trunc('minute', requested_at) AS window_start, count(*) AS calls FROM u GROUP BY ALL)
SELECT caller_key, window_start, calls, least(calls, 60) AS allowed, calls - least(calls, 60) AS rejected,
  greatest(0, 60 - calls) AS remaining FROM c
"""


# ---------------------------------------------------------------- validation

def usage_rule_failures(df: DataFrame) -> Column:
    """Sorted distinct names of the failed validation rules of a usage row."""
    kind, pid = F.col("principal_kind"), F.col("principal_id")
    rules = [
        ("bad_tool", ~F.coalesce(F.col("tool").isin(KNOWN_TOOLS), F.lit(False))),
        ("bad_format", F.col("format").isNotNull() & ~F.col("format").isin(KNOWN_FORMATS)),
        ("bad_principal_kind", ~F.coalesce(kind.isin(PRINCIPAL_KINDS), F.lit(False))),
        ("principal_mismatch",
         ((kind == "anonymous") & pid.isNotNull())
         | (kind.isin("user", "api_key") & (pid.isNull() | (pid == "")))),
        ("negative_size", F.coalesce(F.col("byte_size") < 0, F.lit(False))),
        ("missing_field", F.col("dataset_id").isNull() | F.col("requested_at").isNull()),
    ]
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.array_sort(F.filter(failed, lambda x: x.isNotNull()))


def validate_usage(df: DataFrame) -> DataFrame:
    """Every distinct call with its failed-rule list (empty when valid)."""
    return distinct_calls(df).withColumn("reasons", usage_rule_failures(df))


def usage_validate_append(spark: SparkSession, root: str) -> DataFrame:
    """Validity verdict and reasons per distinct usage id."""
    v = validate_usage(usage(spark, root))
    valid = F.size("reasons") == 0
    return v.select("id", valid.alias("valid"),
                    F.when(valid, F.array().cast("array<string>")).otherwise(F.col("reasons"))
                    .alias("reasons"))


def run_usage_validate_append(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Append valid calls to ``out_dir/usage``, rejects to ``out_dir/usage_rejects``.

    Calls that either table already holds are not appended again, so a repeated run adds
    nothing. Returns the rejects of this run's calls per reason, one row per rule.
    """
    v = validate_usage(usage(spark, root))
    valid = F.size("reasons") == 0
    append_missing(v.where(valid).drop("reasons"), f"{out_dir}/usage")
    rejects = v.where(~valid).select("id", "reasons")
    append_missing(rejects, f"{out_dir}/usage_rejects")
    summary = rejects.select(F.explode("reasons").alias("reason")).groupBy("reason").count()
    return {r["reason"]: r["count"] for r in summary.collect()}


USAGE_VALIDATE_APPEND_SQL = """
WITH u AS (SELECT DISTINCT ON (id) * FROM usage_records),
r AS (SELECT id, list_sort(list_filter([
   CASE WHEN tool IS NULL OR tool NOT IN ('get_dataset', 'query_rows', 'materialize_dataset') THEN 'bad_tool' END,
   CASE WHEN format IS NOT NULL AND format NOT IN ('csv','json','jsonl','parquet','xml','pdf','zip') THEN 'bad_format' END,
   CASE WHEN principal_kind IS NULL OR principal_kind NOT IN ('anonymous','user','api_key') THEN 'bad_principal_kind' END,
   CASE WHEN (principal_kind = 'anonymous' AND principal_id IS NOT NULL)
          OR (principal_kind IN ('user','api_key') AND (principal_id IS NULL OR principal_id = '')) THEN 'principal_mismatch' END,
   CASE WHEN byte_size < 0 THEN 'negative_size' END,
   CASE WHEN dataset_id IS NULL OR requested_at IS NULL THEN 'missing_field' END], lambda x: x IS NOT NULL)) AS reasons FROM u)
SELECT id, len(reasons) = 0 AS valid, reasons FROM r
"""


def principal_pseudonymise(spark: SparkSession, root: str) -> DataFrame:
    """Copy of the usage log with principal_id replaced by its SHA-256 digest."""
    u = usage(spark, root)
    return u.select("id", "dataset_id", "tool", "principal_kind",
                    F.sha2(F.col("principal_id"), 256).alias("principal_hash"), "requested_at")


def run_principal_pseudonymise(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the pseudonymised copy of the full usage log (all columns but the id)."""
    u = usage(spark, root)
    (u.withColumn("principal_hash", F.sha2(F.col("principal_id"), 256)).drop("principal_id")
     .write.mode("overwrite").parquet(out_path))


PRINCIPAL_PSEUDONYMISE_SQL = """
SELECT id, dataset_id, tool, principal_kind, sha256(principal_id) AS principal_hash, requested_at FROM usage_records
"""


# ---------------------------------------------------------------- expired counters

def latest_counters(spark: SparkSession, root: str) -> DataFrame:
    """The store of rate-limit counters: the latest window of each caller."""
    counters = rate_limit_minute_counter(spark, root)
    return counters.groupBy("caller_key").agg(F.max(F.struct("window_start", "calls")).alias("_c")).select("caller_key", "_c.*")


def rate_counter_sweep(spark: SparkSession, root: str, cutoff: str = params.AS_OF) -> DataFrame:
    """The counters that are left once those with a window before ``cutoff`` are removed."""
    return latest_counters(spark, root).where(F.col("window_start") >= F.to_timestamp(F.lit(cutoff)))


def run_rate_counter_sweep(spark: SparkSession, root: str, out_dir: str, cutoff: str = params.AS_OF) -> int:
    """Write the remaining store; return the number of removed counters."""
    rate_counter_sweep(spark, root, cutoff).write.mode("overwrite").parquet(f"{out_dir}/rate_counters")
    return latest_counters(spark, root).count() - spark.read.parquet(f"{out_dir}/rate_counters").count()


RATE_COUNTER_SWEEP_SQL = "WITH m AS (" + RATE_LIMIT_MINUTE_COUNTER_SQL + """)
SELECT caller_key, max(window_start) AS window_start, arg_max(calls, window_start) AS calls FROM m
GROUP BY caller_key HAVING max(window_start) >= TIMESTAMPTZ '2025-12-31 00:00:00+00'
"""
