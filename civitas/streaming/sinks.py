"""Idempotent micro-batch sinks and stream runners.

Every sink writes a micro-batch to its own folder named by the batch id, replacing
whatever a failed attempt of the same batch left there. After a restart from the
checkpoint a replayed batch rewrites the same folder, so no row is counted twice;
readers combine the folders (latest batch wins for updated aggregates).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitas.session import list_names


def batch_path(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch_id={batch_id}")


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All batch folders of a sink with their ``batch_id`` (empty when none yet)."""
    if not any(n.startswith("batch_id=") for n in list_names(spark, out_dir)):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.schema(schema + ", batch_id long").parquet(out_dir)


def run_available(stream: DataFrame, checkpoint: str,
                  on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "update") -> StreamingQuery:
    """Process everything available now (in several micro-batches) and stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def file_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``source_dir`` (and below), oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(source_dir))


def latest_per_key(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For update-mode sinks: the value written by the latest batch per key."""
    return df.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
