"""Streams that stop and start again give what a batch job gives over all files.
All calls and reports are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civitas.plans import community, ingest, sessions
from civitas.sources.tables import read_table
from civitas.streaming.metadata_stream import dead_letter_output, run_metadata_stream
from civitas.streaming.report_stream import run_report_threshold_stream
from civitas.streaming.session_stream import run_session_stream
from tests.conftest import data_root
from tests.helpers import rows_of_spark, write_tables

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def restarted(run, tmp_path, parts):
    """Land the parts one by one, run the stream after each, and once more without new files."""
    results = []
    for k, part in enumerate([*parts, None]):
        if part is not None:
            part.coalesce(1).write.parquet(str(tmp_path / "landing" / f"{k}"))
        results.append(run(str(tmp_path / "landing"), str(tmp_path / "checkpoint"), str(tmp_path / "out")))
    assert rows_of_spark(results[-1]) == rows_of_spark(results[-2])
    return results[-1]


def test_sessions_stay_open_over_a_restart(spark, tmp_path):
    days = [(who, n) for who, step in (("ann", 3), ("ben", 9), ("cy", 20)) for n in range(0, 120, step)]
    calls = [{"id": f"{who}{n}", "principal_kind": "user", "principal_id": who, "requested_at": START + dt.timedelta(days=n)} for who, n in days]
    calls.append({"id": "last", "principal_kind": "user", "principal_id": "clock", "requested_at": START + dt.timedelta(days=600)})
    root = write_tables(spark, tmp_path / "tables", usage_records=calls)
    log, cut = read_table(spark, root, "usage_records"), F.lit(START + dt.timedelta(days=50))
    got = restarted(lambda *paths: run_session_stream(spark, *paths), tmp_path,
                    [log.where(F.col("requested_at") < cut), log.where((F.col("requested_at") >= cut) & (F.col("id") != "last")), log.where("id = 'last'")])
    want = sessions.caller_sessions(spark, root).where("principal_id != 'clock'")
    assert rows_of_spark(got) == rows_of_spark(want) and want.count() > 10


def test_callers_share_session_states(spark, tmp_path):
    calls = [{"id": f"{who}-{n}", "principal_kind": "user", "principal_id": f"caller {who}", "requested_at": START + dt.timedelta(days=n * (who % 4 + 5))}
             for who in range(3_000) for n in range(3)]
    root = write_tables(spark, tmp_path / "tables", usage_records=calls)
    log = read_table(spark, root, "usage_records")
    clock = log.limit(1).withColumns({"id": F.lit("last"), "principal_id": F.lit("clock"), "requested_at": F.lit(START + dt.timedelta(days=600))})
    got = restarted(lambda *paths: run_session_stream(spark, *paths), tmp_path, [log, clock])
    assert rows_of_spark(got) == rows_of_spark(sessions.caller_sessions(spark, root))
    states = spark.read.format("statestore").option("operatorId", 0).option("batchId", 0).load(str(tmp_path / "checkpoint"))
    assert 0 < states.count() <= 1024


@pytest.mark.parametrize("cut", [2, 4, 5])
def test_reports_count_on_over_a_restart(spark, tmp_path, cut):
    events = [("filed", "r1", "t"), ("filed", "r2", "t"), ("resolved", "r1", "t"), ("filed", "r3", "t"), ("filed", "r1", "t"), ("filed", "r4", "t"), ("filed", "r5", "t")]
    reasons = sorted(community.REASONS)
    rows = [{"event_id": n, "event_kind": kind, "reporter_id": who, "target_kind": "comment", "target_id": target, "reason_category": reasons[0],
             "action_taken": "keep" if kind == "resolved" else None, "occurred_at": START + dt.timedelta(hours=n)} for n, (kind, who, target) in enumerate(events)]
    root = write_tables(spark, tmp_path / "tables", report_events=rows)
    log = read_table(spark, root, "report_events")
    got = restarted(lambda *paths: run_report_threshold_stream(spark, *paths), tmp_path, [log.where(F.col("event_id") < cut), log.where(F.col("event_id") >= cut)])
    assert rows_of_spark(got) == rows_of_spark(community.report_auto_hide(spark, root).select(got.columns))
    assert [r.trigger_reporter for r in got.collect()] == ["r4"]


def test_pages_are_ingested_once_over_a_restart(spark, tmp_path):
    root = data_root("sf0.001")
    pages = ingest.pages(spark, root)
    got = restarted(lambda *paths: run_metadata_stream(spark, root, *paths), tmp_path, [pages.where("page_id % 2 = 1"), pages.where("page_id % 2 = 0")])
    columns = ["dataset_id", "version", "fetched_at"]
    assert rows_of_spark(got.select(columns)) == rows_of_spark(ingest.version_record_if_changed(spark, root).select(columns))
    letters = dead_letter_output(spark, str(tmp_path / "out"))
    assert letters.count() == letters.select("id").distinct().count() == ingest.ingest_pages(pages)[1].count()
