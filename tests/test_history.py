"""The history of records restores every version. All contents are made up."""

import datetime as dt
from collections import Counter

import pytest

from civitas.plans import history
from civitas.plans.contents import dataset_content_load
from civitas.sources.tables import read_table
from tests.conftest import data_root
from tests.helpers import write_tables

FILES = {"f1": ("v1", "csv", "a,b\n1,x\n1,x\n2,\n"), "f2": ("v2", "jsonl", '{"b": "x", "a": 1}\n{"a": 1, "b": "x"}\n{"a": 3}'),
         "f3": ("v3", "pdf", "%PDF"), "f4": ("v4", "json", '[{"a": 2, "c": null}, {"a": 1, "b": "x"}]'),
         "f5": ("v4", "csv", "a\n3\n"), "g1": ("w1", "json", "[{}]")}


@pytest.fixture
def published(spark, tmp_path):
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    return write_tables(
        spark, tmp_path / "tables",
        landed_files=[{"file_id": f, "job_kind": "fetch_data", "body": body} for f, (_, _, body) in FILES.items()],
        dataset_files=[{"id": f, "dataset_version_id": v, "format": kind} for f, (v, kind, _) in FILES.items()],
        dataset_versions=[{"id": v, "dataset_id": d, "fetched_at": day(n)} for v, d, n in
                          [("v2", "D", 1), ("v1", "D", 1), ("v3", "D", 2), ("v4", "D", 3), ("w1", "E", 1)]])


def _plain(values):
    return tuple(sorted(values.items()))


def test_rows_cover_runs_of_equal_versions(spark, published):
    got = {(r.dataset_id, _plain(r["values"]), r.copies, r.from_version, r.to_version) for r in history.content_history_build(spark, published).collect()}
    one = (("a", "1"), ("b", "x"))
    assert got == {("D", one, 2, "v1", "v4"), ("D", one, 1, "v4", None), ("D", (("a", "2"),), 1, "v1", "v2"), ("D", (("a", "2"),), 1, "v4", None),
                   ("D", (("a", "3"),), 1, "v2", None), ("E", (), 1, "w1", None)}


def test_versions_are_compared(spark, published, tmp_path):
    for _ in range(2):
        rows = history.run_content_history(spark, published, str(tmp_path / "out"))
    versions = spark.read.parquet(str(tmp_path / "out" / "history_versions"))
    got = {(_plain(r["values"]), r.added, r.removed) for r in history.version_changes(rows, versions, "v1", "v4").collect()}
    assert got == {((("a", "1"), ("b", "x")), 0, 1), ((("a", "3"),), 1, 0)}
    assert history.version_changes(rows, versions, "v4", "v4").count() == 0


def test_every_version_is_restored(spark, tmp_path):
    root = data_root("sf0.001")
    rows = history.run_content_history(spark, root, str(tmp_path))
    versions = spark.read.parquet(str(tmp_path / "history_versions"))
    held = {f.id: f.dataset_version_id for f in read_table(spark, root, "dataset_files").collect()}
    records = {}
    for r in dataset_content_load(spark, root).collect():
        records.setdefault(held[r.file_id], Counter())[_plain({k: v for k, v in r["values"].items() if v is not None})] += 1
    busiest = versions.groupBy("dataset_id").count().orderBy("count", ascending=False).first().dataset_id
    for version in versions.where(versions.dataset_id == busiest).collect():
        got = Counter(_plain(r["values"]) for r in history.restored_version(rows, versions, version.version_id).collect())
        assert got == records[version.version_id]
