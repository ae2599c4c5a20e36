"""Usage-log streams: per-caller minute counters and seven-day sliding query hits.

The usage log arrives as files in arrival (received_at) order.

* Minute counters use event-time windows on requested_at with a watermark of
  ``lateness``: state for a minute is dropped once the watermark passes it, and rows
  arriving later than that are not counted (the documented trade-off of a limiter).
* Sliding hits must not lose late rows, so the stream keeps no state and no watermark:
  each micro-batch writes the ids of its calls by dataset and day, and the seven-day
  windows count distinct ids. Late files and repeated deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.plans.usage import caller_key
from civitas.sources.tables import SCHEMAS
from civitas.streaming.sinks import (file_stream, latest_per_key, read_batches, run_available,
                                     write_batch)

USAGE_SCHEMA = SCHEMAS["usage_records"]


def minute_counts(stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    s = stream.withWatermark("requested_at", lateness).dropDuplicatesWithinWatermark(["id"])
    return (s.groupBy(caller_key().alias("caller_key"),
                      F.window("requested_at", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .select("caller_key", F.col("w.start").alias("window_start"), "calls"))


def run_rate_limit_stream(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                          lateness: str = "10 minutes", files_per_batch: int = 1) -> DataFrame:
    """Maintain per-caller minute counters over the landed usage files; return them."""
    counts = minute_counts(file_stream(spark, source_dir, USAGE_SCHEMA, files_per_batch), lateness)
    run_available(counts, checkpoint, lambda df, bid: write_batch(df, out_dir, bid), "update")
    return rate_limit_result(spark, out_dir)


def rate_limit_result(spark: SparkSession, out_dir: str) -> DataFrame:
    b = read_batches(spark, out_dir, "caller_key string, window_start timestamp, calls long")
    return latest_per_key(b, ["caller_key", "window_start"], "calls")


def run_rolling_usage_stream(spark: SparkSession, source_dir: str, checkpoint: str,
                             out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Land the query calls of each micro-batch; return the 7-day sliding counts."""
    calls = file_stream(spark, source_dir, USAGE_SCHEMA, files_per_batch).where(F.col("tool") == "query_rows")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select("dataset_id", F.to_date("requested_at").alias("day"), "id").distinct(),
                    out_dir, batch_id)

    run_available(calls, checkpoint, on_batch, "append")
    return rolling_result(spark, out_dir)


def rolling_result(spark: SparkSession, out_dir: str, days: int = 7) -> DataFrame:
    """Seven-day windows [s, s + 7 days) for every UTC midnight s holding a call."""
    calls = read_batches(spark, out_dir, "dataset_id string, day date, id string")
    daily = (calls.select("dataset_id", "day", "id").distinct()
             .groupBy("dataset_id", "day").agg(F.count(F.lit(1)).alias("hits")))
    spread = daily.select("dataset_id", "hits", F.explode(F.sequence(
        F.date_sub("day", days - 1), F.col("day"))).alias("start"))
    return (spread.groupBy("dataset_id", "start").agg(F.sum("hits").alias("hits"))
            .select("dataset_id", F.to_timestamp("start").alias("window_start"),
                    F.col("hits").cast("long")))
