"""Caller sessions with an idle timeout and an absolute lifetime.

A session starts at a call; a later call joins it when it comes at most ``idle``
after the previous call and strictly before start + ``absolute``.

1. Calls are deduplicated by id and collapsed to distinct (caller, instant) with a
   call count, so a burst at one instant is one row.
2. Idle islands: any gap longer than ``idle`` ends an island. Instants are grouped
   into time buckets of width ``idle``; a gap longer than ``idle`` can only lie
   between buckets, so islands follow from per-bucket (min, max) summaries, a table
   of at most span / idle rows per caller. This is exact, and no caller's calls
   are ever gathered in one place.
3. Inside an island only the lifetime ends a session: the next session starts at
   the first instant at or after start + absolute. Rows are hash-partitioned by
   (caller, island), sorted, and scanned once per partition as a stream of Arrow
   batches; the chain of starts is found with binary-search jumps per island and a
   session still open at the end of a batch is carried into the next one, so
   memory stays bounded even for a caller with a very long island.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.plans.usage import usage

DAY_US = 86_400_000_000
OUT_SCHEMA = "principal_id string, started_us long, last_us long, calls long"


def _chain(absolute_us: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: list | None = None            # [principal, island, start, last, calls]
        closed: list[tuple] = []
        for pdf in batches:
            if pdf.empty:
                continue
            p = pdf["principal_id"].to_numpy(dtype=object)
            isl = pdf["island"].to_numpy(dtype=np.int64)
            t = pdf["t_us"].to_numpy(dtype=np.int64)
            c = pdf["calls"].to_numpy(dtype=np.int64)
            change = np.ones(len(t), dtype=bool)
            change[1:] = (p[1:] != p[:-1]) | (isl[1:] != isl[:-1])
            starts = np.flatnonzero(change)
            for a, b in zip(starts, np.append(starts[1:], len(t))):
                ts, cs = t[a:b], c[a:b]
                if carry is None or (carry[0], carry[1]) != (p[a], isl[a]):
                    if carry is not None:
                        closed.append(tuple(carry))
                    carry = [p[a], int(isl[a]), int(ts[0]), int(ts[0]), 0]
                cuts, s = [], carry[2]
                while True:
                    j = int(np.searchsorted(ts, s + absolute_us, side="left"))
                    if j >= len(ts):
                        break
                    cuts.append(j)
                    s = int(ts[j])
                bounds = [0] + cuts + [len(ts)]
                for k in range(len(bounds) - 1):
                    lo, hi = bounds[k], bounds[k + 1]
                    if k > 0:
                        closed.append(tuple(carry))
                        carry = [p[a], int(isl[a]), int(ts[lo]), int(ts[lo]), 0]
                    if hi > lo:
                        carry[3] = int(ts[hi - 1])
                        carry[4] += int(cs[lo:hi].sum())
            if closed:
                yield _frame(closed)
                closed = []
        if carry is not None:
            yield _frame([tuple(carry)])
    return run


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame({"principal_id": [r[0] for r in rows],
                         "started_us": [r[2] for r in rows],
                         "last_us": [r[3] for r in rows],
                         "calls": [r[4] for r in rows]})


def sessions(calls: DataFrame, idle_days: float = 14, absolute_days: float = 14) -> DataFrame:
    """Sessions of (principal_id, requested_at) calls; one row per session."""
    idle_us, absolute_us = int(idle_days * DAY_US), int(absolute_days * DAY_US)
    instants = (calls.groupBy("principal_id", F.unix_micros("requested_at").alias("t_us"))
                .agg(F.count(F.lit(1)).alias("calls"))
                .withColumn("bucket", F.floor(F.col("t_us") / F.lit(max(idle_us, 1)))))
    buckets = (instants.groupBy("principal_id", "bucket")
               .agg(F.min("t_us").alias("lo"), F.max("t_us").alias("hi")))
    w = Window.partitionBy("principal_id").orderBy("bucket")
    gap = F.col("lo") - F.lag("hi").over(w)
    islands = (buckets.withColumn("_new", F.coalesce(gap > idle_us, F.lit(True)).cast("int"))
               .withColumn("island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .select("principal_id", "bucket", "island"))
    tagged = instants.join(islands, ["principal_id", "bucket"])
    n = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (tagged.select("principal_id", "island", "t_us", "calls")
               .repartition(n, "principal_id", "island")
               .sortWithinPartitions("principal_id", "island", "t_us"))
    split = ordered.mapInPandas(_chain(absolute_us), OUT_SCHEMA)
    per_caller = Window.partitionBy("principal_id").orderBy("started_us")
    return split.select(
        "principal_id", F.row_number().over(per_caller).cast("int").alias("session_no"),
        F.timestamp_micros("started_us").alias("started_at"),
        F.timestamp_micros("last_us").alias("last_at"), "calls",
        F.least(F.timestamp_micros(F.col("last_us") + idle_us),
                F.timestamp_micros(F.col("started_us") + absolute_us)).alias("expires_at"))


def signed_in_calls(u: DataFrame) -> DataFrame:
    """Distinct calls of signed-in callers (user or api key with a non-empty id)."""
    return (u.where(F.col("principal_kind").isin("user", "api_key")
                    & F.col("principal_id").isNotNull() & (F.col("principal_id") != ""))
            .dropDuplicates(["id"]).select("principal_id", "requested_at"))


def caller_sessions(spark: SparkSession, root: str, idle_days: float = 14,
                    absolute_days: float = 14) -> DataFrame:
    """Sessions of every signed-in caller with idle and absolute expiry."""
    return sessions(signed_in_calls(usage(spark, root)), idle_days, absolute_days)
