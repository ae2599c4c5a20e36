"""Caller sessions maintained over the usage log read as a stream.

Calls arrive in arrival order, not in call order, so the state keeps each caller's calls
not yet covered by the watermark (on requested_at) plus the open session. Once the
watermark passes a call it can no longer be preceded by a later arrival, so buffered
calls are applied in order of requested_at with the same rule as the batch job: a call
joins the open session when it is at most ``idle`` after the previous call and strictly
before start + ``absolute``. A session is emitted once the watermark shows it can no
longer grow. Calls older than the watermark when they arrive are not counted (the
stream's lateness allowance decides how late is too late).

Callers share a fixed number of buckets, and each bucket has one state. Most callers have
few calls in a micro-batch, so a state for each of them would cost far more than its calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

from civitas.plans.sessions import DAY_US
from civitas.sources.tables import SCHEMAS
from civitas.streaming.sinks import file_stream, read_batches, run_available, write_batch

SESSION_SCHEMA = "principal_id string, started_us long, last_us long, calls long"
STATE_SCHEMA = ("pending_caller array<string>, pending_us array<long>, open_caller array<string>, "
                "started_us array<long>, last_us array<long>, calls array<long>")
#: Groups of callers that share a state. A stream keeps its number over restarts.
BUCKETS = 1024


def _sessions(idle_us: int, absolute_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending, open_ = [], {}
        if state.exists:
            callers, times, open_callers, *sessions = state.get
            pending = list(zip(callers, times))
            open_ = {who: list(session) for who, *session in zip(open_callers, *sessions)}
        watermark = state.getCurrentWatermarkMs() * 1000
        if not state.hasTimedOut:
            for pdf in batches:
                # a call already behind the watermark arrived too late to be ordered
                pdf = pdf[pdf["t_us"] > watermark]
                pending.extend(zip(pdf["principal_id"].tolist(), pdf["t_us"].tolist()))
        ready = sorted(p for p in pending if p[1] <= watermark)
        pending = [p for p in pending if p[1] > watermark]
        out = []
        for who, t in ready:
            session = open_.get(who)
            if session is not None and t - session[1] <= idle_us and t < session[0] + absolute_us:
                session[1], session[2] = t, session[2] + 1
            else:
                if session is not None:
                    out.append((who, *session))
                open_[who] = [t, t, 1]
        ended = [who for who, s in open_.items() if watermark - s[1] > idle_us or watermark >= s[0] + absolute_us]
        out += [(who, *open_.pop(who)) for who in ended]
        if pending or open_:
            state.update(([p[0] for p in pending], [p[1] for p in pending], list(open_),
                          *[[s[k] for s in open_.values()] for k in range(3)]))
            horizon = min([p[1] for p in pending] + [min(s[1] + idle_us, s[0] + absolute_us) for s in open_.values()])
            state.setTimeoutTimestamp(max(horizon // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        yield pd.DataFrame(out, columns=["principal_id", "started_us", "last_us", "calls"])
    return step


def session_stream(stream: DataFrame, idle_days: float = 14, absolute_days: float = 14,
                   lateness: str = "30 days") -> DataFrame:
    calls = (stream.where(F.col("principal_kind").isin("user", "api_key")
                          & F.col("principal_id").isNotNull() & (F.col("principal_id") != ""))
             .withWatermark("requested_at", lateness)
             .dropDuplicatesWithinWatermark(["id"])
             .select("principal_id", "requested_at", F.unix_micros("requested_at").alias("t_us"),
                     F.pmod(F.xxhash64("principal_id"), F.lit(BUCKETS)).alias("bucket")))
    return (calls.groupBy("bucket")
            .applyInPandasWithState(_sessions(int(idle_days * DAY_US), int(absolute_days * DAY_US)),
                                    SESSION_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def run_session_stream(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                       idle_days: float = 14, absolute_days: float = 14,
                       lateness: str = "30 days", files_per_batch: int = 1) -> DataFrame:
    """Emit closed sessions over the landed usage files; return every session emitted."""
    s = file_stream(spark, source_dir, SCHEMAS["usage_records"], files_per_batch)
    run_available(session_stream(s, idle_days, absolute_days, lateness), checkpoint,
                  lambda df, bid: write_batch(df, out_dir, bid), "append")
    return session_result(spark, out_dir, idle_days, absolute_days)


def session_result(spark: SparkSession, out_dir: str, idle_days: float = 14,
                   absolute_days: float = 14) -> DataFrame:
    """Every emitted session, numbered per caller (sessions per caller are bounded by
    the calendar span over the shorter expiry)."""
    idle_us, absolute_us = int(idle_days * DAY_US), int(absolute_days * DAY_US)
    b = read_batches(spark, out_dir, SESSION_SCHEMA).drop("batch_id").distinct()
    per_caller = Window.partitionBy("principal_id").orderBy("started_us")
    return b.select(
        "principal_id", F.row_number().over(per_caller).cast("int").alias("session_no"),
        F.timestamp_micros("started_us").alias("started_at"),
        F.timestamp_micros("last_us").alias("last_at"), "calls",
        F.least(F.timestamp_micros(F.col("last_us") + idle_us),
                F.timestamp_micros(F.col("started_us") + absolute_us)).alias("expires_at"))
