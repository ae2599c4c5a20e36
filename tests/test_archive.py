"""The archive of the usage log is the same however its runs are cut. All calls are made up."""

import datetime as dt
import os

import pytest

from civitas.plans.archive import run_usage_archive, usage_month_archive
from tests.helpers import rows_of_spark, write_tables

AT = lambda *date: dt.datetime(*date, tzinfo=dt.timezone.utc)
MAY, JUNE, JULY = (dt.date(2025, m, 1) for m in (5, 6, 7))


@pytest.fixture
def log(spark, tmp_path):
    calls = [("a", AT(2025, 5, 31, 23, 59), AT(2025, 6, 1), 5), ("b", AT(2025, 6, 1), AT(2025, 6, 1), -1),
             ("c", AT(2025, 5, 2), AT(2025, 7, 9), None), ("d", AT(2025, 7, 1), AT(2025, 7, 2), 7), ("d", AT(2025, 7, 1), AT(2025, 7, 2), 7)]
    return write_tables(spark, tmp_path / "log", usage_records=[
        {"id": i, "requested_at": made, "received_at": got, "byte_size": size, "dataset_id": "x"} for i, made, got, size in calls])


def test_late_calls_go_to_their_own_month(spark, log):
    whole = usage_month_archive(spark, log)
    assert rows_of_spark(whole) == [(MAY, 2, 2, 5), (JUNE, 1, 1, 0), (JULY, 1, 1, 7)]
    assert rows_of_spark(usage_month_archive(spark, log, "2025-06-01 00:00:00")) == [(MAY, 1, 2, 5), (JULY, 1, 1, 7)]
    assert rows_of_spark(usage_month_archive(spark, log, until="2025-06-01 00:00:00")) == [(MAY, 1, 1, 5), (JUNE, 1, 1, 0)]
    assert usage_month_archive(spark, log, "2025-08-01 00:00:00").count() == 0


def test_cut_and_repeated_runs_give_one_archive(spark, log, tmp_path):
    run_usage_archive(spark, log, str(tmp_path / "whole"))
    cuts = [None, "2025-06-01 00:00:00", "2025-07-02 00:00:00", None]
    june = tmp_path / "cut" / "usage_archive" / f"month={JUNE}"
    files = []
    for since, until in zip(cuts, cuts[1:]):
        for _ in range(2):
            run_usage_archive(spark, log, str(tmp_path / "cut"), since, until)
        files.append(sorted(os.listdir(june)))
    assert files[0] == files[1] == files[2]  # no run after the first brings calls of June
    read = lambda name: spark.read.parquet(str(tmp_path / name / "usage_archive"))
    assert rows_of_spark(read("cut")) == rows_of_spark(read("whole")) and read("whole").count() == 4
    assert run_usage_archive(spark, log, str(tmp_path / "cut"), "2025-08-01 00:00:00").count() == 0
    assert read("cut").count() == 4
