"""Auto-hide alerts over report events read as a stream in occurred_at order.

State is kept per reported target with ``applyInPandasWithState``: each reporter's
report (created, resolved) and whether the target already alerted. A target alerts
once, at the first report creation at whose time at least three of its reports are
open; replayed or redelivered events cannot alert again because the flag is part of
the checkpointed state and the sink rewrites a replayed batch's folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civitas.plans.community import ACTIONS, AUTO_HIDE_THRESHOLD, REASONS
from civitas.sources.tables import SCHEMAS
from civitas.streaming.sinks import file_stream, read_batches, run_available, write_batch

ALERT_SCHEMA = "target_kind string, target_id string, hidden_at timestamp, trigger_reporter string"
STATE_SCHEMA = "reports string, alerted boolean"


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        reports_json, alerted = state.get
        reports = json.loads(reports_json)
    else:
        reports, alerted = {}, False
    events = pd.concat(list(batches), ignore_index=True)
    events = events[events["reporter_id"].notna()].sort_values(["occurred_at", "event_id"])
    created_now = []
    for e in events.itertuples(index=False):
        t = _micros(e.occurred_at)
        r = reports.get(e.reporter_id)
        if e.event_kind == "filed" and e.reason_category in REASONS:
            if r is None:
                reports[e.reporter_id] = [t, None, e.event_id]
                created_now.append((t, e.reporter_id))
        elif e.event_kind == "resolved" and e.action_taken in ACTIONS:
            if r is not None and r[1] is None and (t, e.event_id) > (r[0], r[2]):
                r[1] = t
    out = []
    if not alerted:
        for t, reporter in sorted(created_now):
            open_now = sum(1 for other, (c, res, _) in reports.items()
                           if (c, other) <= (t, reporter) and (res is None or res > t))
            if open_now >= AUTO_HIDE_THRESHOLD:
                out.append((key[0], key[1], pd.Timestamp(t * 1000, unit="ns", tz="UTC"), reporter))
                alerted = True
                break
    state.update((json.dumps({} if alerted else reports), alerted))  # after its alert a target needs no more than the flag
    yield pd.DataFrame(out, columns=["target_kind", "target_id", "hidden_at", "trigger_reporter"])


def alerts(stream: DataFrame) -> DataFrame:
    return (stream.groupBy("target_kind", "target_id")
            .applyInPandasWithState(_alerts, ALERT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def run_report_threshold_stream(spark: SparkSession, source_dir: str, checkpoint: str,
                                out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Emit alerts over the landed report-event files; return every alert so far."""
    s = file_stream(spark, source_dir, SCHEMAS["report_events"], files_per_batch)
    run_available(alerts(s), checkpoint, lambda df, bid: write_batch(df, out_dir, bid), "append")
    return threshold_result(spark, out_dir)


def threshold_result(spark: SparkSession, out_dir: str) -> DataFrame:
    b = read_batches(spark, out_dir, ALERT_SCHEMA)
    return b.groupBy("target_kind", "target_id").agg(
        F.min(F.struct("hidden_at", "trigger_reporter")).alias("_a")
    ).select("target_kind", "target_id", F.col("_a.hidden_at").alias("hidden_at"),
             F.col("_a.trigger_reporter").alias("trigger_reporter"))
