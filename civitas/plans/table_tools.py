"""The generic table tools (sample, profile, restricted SQL) on the usage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators import profile, restricted_sql, sample
from civitas.plans.usage import usage

ORDER_KEY = ["received_at", "id"]
DEFAULT_SQL = ("SELECT tool, count(*) AS calls, sum(byte_size) AS bytes "
               "FROM current_dataset WHERE byte_size >= 0 GROUP BY tool ORDER BY calls DESC, tool")


def sample_head(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First n usage rows by (received_at, id)."""
    u = usage(spark, root).select("id", "dataset_id", "received_at")
    h = sample.head(u, [F.col(c).asc() for c in ORDER_KEY], n, "ord")
    return h.select("ord", "id", "dataset_id", "received_at")


SAMPLE_HEAD_SQL = """
SELECT row_number() OVER (ORDER BY received_at, id)::INT AS ord, id, dataset_id, received_at
FROM usage_records ORDER BY received_at, id LIMIT 10
"""


def sample_random(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly n uniformly drawn usage rows, reproducible for the seed."""
    s = sample.random_sample(usage(spark, root), n, seed)
    return s.select("id", "dataset_id", "requested_at")


def sample_stratified(spark: SparkSession, root: str, n: int = 20, seed: int = 42) -> DataFrame:
    """n usage rows spread evenly over the first tools to appear."""
    s = sample.stratified_sample(usage(spark, root), "tool",
                                 [F.col(c) for c in ORDER_KEY], n, seed)
    return s.select("stratum_rank", "tool", "id", "received_at")


def describe_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every usage-log column with samples in (received_at, id) order."""
    return profile.describe(usage(spark, root), ORDER_KEY)


def query_rows_sql(spark: SparkSession, root: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """A checked caller SELECT over the usage log, limit clamped, truncated flag added."""
    return restricted_sql.query_rows(spark, usage(spark, root), sql)
