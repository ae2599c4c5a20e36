"""Monthly archive of the usage log.

A call belongs to the UTC month in which it was made, however late it was received. Each run
rewrites the months that get new calls, each from the log itself, so that it never reads a
folder that it replaces: a run that stops halfway is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.ordering import frozen
from civitas.plans.usage import distinct_calls, usage


def _after(since: str | None) -> Column:
    """Whether a call isn't in the archive yet."""
    return F.lit(True) if since is None else F.col("received_at") > F.to_timestamp(F.lit(since))


def _received(spark: SparkSession, root: str, until: str | None) -> DataFrame:
    """The log up to ``until`` with the first day of each call's month; calls may be repeated."""
    calls = usage(spark, root)
    if until is not None:
        calls = calls.where(F.col("received_at") <= F.to_timestamp(F.lit(until)))
    return calls.withColumn("month", F.trunc(F.col("requested_at").cast("date"), "month"))


def usage_month_archive(spark: SparkSession, root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Months that get calls received after ``since`` and up to ``until``, with their totals afterwards.

    Without ``since`` the archive is empty before the run. Repeated deliveries of a call count once.
    """
    calls = distinct_calls(_received(spark, root, until).select("id", "month", "received_at", "byte_size"))
    size = F.when(F.col("byte_size") >= 0, F.col("byte_size"))
    return calls.groupBy("month").agg(
        F.count_if(_after(since)).alias("added"), F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).where("added > 0")


USAGE_MONTH_ARCHIVE_SQL = """
WITH calls AS (SELECT DISTINCT ON (id) id, requested_at, byte_size FROM usage_records)
SELECT date_trunc('month', requested_at)::DATE AS month, count(*) AS added, count(*) AS calls,
  coalesce(sum(byte_size) FILTER (WHERE byte_size >= 0), 0)::BIGINT AS bytes
FROM calls GROUP BY 1
"""


def run_usage_archive(spark: SparkSession, root: str, out_dir: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Write whole calls below ``out_dir/usage_archive``, in a folder for each month; return the report.

    Months without new calls aren't touched. The log has to hold all calls of the others.
    """
    report = frozen(usage_month_archive(spark, root, since, until))
    span = report.agg(F.min("month"), F.max("month")).first()
    if span[0] is not None:
        # the range reaches the scan, the join then leaves out months in between
        made = F.col("requested_at")
        calls = _received(spark, root, until).where((made >= F.lit(span[0])) & (made < F.add_months(F.lit(span[1]), 1)))
        (distinct_calls(calls.join(report.select("month"), "month", "left_semi")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{out_dir}/usage_archive"))
    return report
