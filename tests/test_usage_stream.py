"""Sliding usage counts of a stream whose files land late, twice and after a restart."""

from collections import Counter
from datetime import datetime, timedelta

from civitas.streaming.usage_streams import USAGE_SCHEMA, run_rolling_usage_stream


def test_late_and_repeated_files_count_once(spark, tmp_path):
    start = datetime(2025, 3, 1, 12)
    calls = [(f"c{i}", f"d{i % 3}", start + timedelta(hours=7 * i)) for i in range(90)]

    def land(name, part):
        rows = [(i, d, None, "query_rows", None, None, None, None, at, at, None) for i, d, at in part]
        spark.createDataFrame(rows, USAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / name))

    def run():
        found = run_rolling_usage_stream(spark, str(tmp_path / "in"), str(tmp_path / "checkpoint"), str(tmp_path / "out")).collect()
        return {(r.dataset_id, r.window_start.date()): r.hits for r in found}

    land("a", calls[60:])
    land("b", calls[30:60])
    run()
    land("c", calls[:30])  # the oldest calls come last, after a restart
    land("d", calls[20:40])
    want = Counter((d, (at - timedelta(days=k)).date()) for _, d, at in calls for k in range(7))
    assert run() == want
