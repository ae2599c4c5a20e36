"""Contents of landed files: records, columns, caching, and another try for failed pages.
All files and pages are made up for the test; some are broken on purpose."""

import datetime as dt
import json

import pytest

from civitas.plans import contents, ingest, tiering
from civitas.sources import contents as source
from tests.conftest import data_root
from tests.helpers import rows_of_spark, write_tables

DAY = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)

BODIES = {
    "bom": ("csv", '﻿a,b,a\r\n1,"x, ""y""\r\nz",2\r\n\r\n3,4\r\n,,\r\n'),
    "quotes": ("csv", 'a,b\n"1"2,3\n4,5\n"6,7\n8,9'),
    "header": ("csv", '"a"b,c\n1,2\n'),
    "empty": ("csv", ""),
    "lines": ("jsonl", '{"a": 1.50, "b": [1, {"c": null}], "a2": "\\u5b57"}\n  \n{"a": NaN}\n[1]\n{"a": true, "a": null}\r\n{"a": "\\ud800"}\n{} x'),
    "array": ("json", ' [ {"a": 1e5} , {"b": {"x" : "y z"}} ] '),
    "none": ("json", "[]"),
    "cut": ("json", '[{"a": 1}, {"a"'),
    "mixed": ("json", '[{"a": 1}, 2]'),
    "after": ("json", '[{"a": 1}] []'),
    "other": ("xml", "<a/>"),
    "missing": ("csv", None),
}
RECORDS = {
    ("bom", 1, (("a", "2"), ("b", 'x, "y"\r\nz')), None), ("bom", 2, None, "number of fields"), ("bom", 3, (("a", None), ("b", None)), None),
    ("quotes", 1, None, "quotes"), ("quotes", 2, (("a", "4"), ("b", "5")), None), ("quotes", 3, None, "quotes"), ("header", None, None, "header"),
    ("lines", 1, (("a", "1.50"), ("a2", "字"), ("b", '[1,{"c":null}]')), None), ("lines", 2, None, "not JSON"), ("lines", 3, None, "not an object"),
    ("lines", 4, (("a", None),), None), ("lines", 5, None, "not JSON"), ("lines", 6, None, "not JSON"),
    ("array", 1, (("a", "1e5"),), None), ("array", 2, (("b", '{"x":"y z"}'),), None),
    *[(name, None, None, "not an array of objects") for name in ("cut", "mixed", "after")],
}


@pytest.mark.parametrize("batch", [4096, 2])
def test_records_of_each_format(spark, monkeypatch, batch):
    monkeypatch.setattr(source, "BATCH_RECORDS", batch)
    files = spark.createDataFrame([(name, *body) for name, body in BODIES.items()], "file_id string, format string, body string")
    got = {(r.file_id, r.row_no, r["values"] and tuple(sorted(r["values"].items())), r.reason) for r in source.records(files).collect()}
    assert got == RECORDS


def test_a_long_file_keeps_its_numbering(spark):
    body = "n,text\n" + "".join(f'{i},"line\n{i}"\n' for i in range(50_000))
    rows = source.records(spark.createDataFrame([("long", "csv", body)], "file_id string, format string, body string"))
    assert rows.where("row_no = int(values['n']) + 1 AND values['text'] = concat('line\n', values['n'])").count() == 50_000


@pytest.fixture
def published(spark, tmp_path):
    """Three versions of one dataset and one of another; the second version has no records."""
    files = {"f1": ("v1", "csv", "code,n,day,gone\n007,1,2024-02-29,x\n8,-2,2024-03-01,\n"), "f2": ("v2", "pdf", "%PDF"),
             "f3": ("v3", "jsonl", '{"code": "7", "n": 1.5, "day": null, "new": "a"}\n{"code": "x", "n": 2, "new": "a"}'),
             "f4": ("v3", "csv", "code,n\n9,3\n9,3\n"), "f5": ("w1", "json", "[{}]"), "f0": ("v3", "csv", "code\n")}
    return write_tables(
        spark, tmp_path,
        datasets=[{"id": i, "slug": slug, "cached": False, "tier": tier} for i, slug, tier in (("d", "trees", "gold"), ("e", "trees", "gold"), ("f", "bare", "gold"), ("g", "cold", "bronze"))],
        dataset_versions=[{"id": v, "dataset_id": d, "version": v, "fetched_at": DAY(t)} for v, d, t in (("v1", "d", 1), ("v2", "d", 2), ("v3", "d", 3), ("w1", "e", 1))],
        dataset_files=[{"id": f, "dataset_version_id": v, "format": kind, "uri": f} for f, (v, kind, _) in files.items()],
        landed_files=[{"file_id": f, "body": body, "job_kind": "fetch_data", "attempts": 1} for f, (_, _, body) in files.items()],
        usage_records=[])


def test_drift_skips_versions_without_records(spark, published, tmp_path):
    got = contents.run_schema_drift(spark, published, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [("d", "v3", "v1", ["new"], ["gone"], ["code", "n"])]
    log = {r.id: r.schema_diff for r in spark.read.parquet(str(tmp_path / "out/dataset_versions")).collect()}
    assert json.loads(log["v3"])["dropped"] == ["gone"] and log["v1"] is None and len(log) == 4


def test_dictionary_describes_the_newest_content(spark, published):
    every = contents.dataset_data_dictionary(spark, published)
    assert sorted(tuple(r)[2:] for r in every.collect()) == [("code", "string", 4, 0, 3), ("day", "unknown", 4, 4, 0), ("n", "double", 4, 0, 3), ("new", "string", 4, 2, 1)]
    for name in ("d", "trees"):
        assert rows_of_spark(contents.dataset_data_dictionary(spark, published, name)) == rows_of_spark(every)
    assert contents.dataset_data_dictionary(spark, published, "Trees").count() == 0


def test_a_stopped_promotion_can_be_repeated(spark, published, tmp_path):
    out = str(tmp_path / "out")
    promoted = contents.cache_promote_run(spark, published)
    assert rows_of_spark(promoted) == [("d", "f4", 2, True), ("e", "f5", 1, True), ("f", None, 0, False)]
    contents.write_cached_content(spark, published, out, promoted)  # the run stops before the catalogue is written
    contents.run_cache_promote(spark, published, out)
    after = {r.id: r for r in spark.read.parquet(f"{out}/datasets").collect()}
    assert {i for i, r in after.items() if r.cached} == {"d", "e"} and len(after) == 4
    assert spark.read.parquet(after["d"].cache_path).count() == 2 and spark.read.parquet(f"{out}/content").count() == 3
    again = tiering.hot_candidates(spark.read.parquet(f"{out}/datasets"), tiering.usage(spark, published), "2025-12-31 00:00:00")
    assert [r.id for r in again.collect()] == ["f"]


def page(*records, **result):
    return json.dumps({"success": True, "result": {"results": list(records), **result}})


def test_letters_that_pass_enter_the_catalogue_once(spark, tmp_path):
    record = lambda i, **more: {"id": i, "name": f"slug-{i}", "title": f"title {i}", "groups": [{"name": "trees"}], **more}
    letter = lambda f, body, status=200, **more: {"file_id": f, "source": "data_gov_tw", "job_kind": "crawl_pass", "attempts": 2, "landed_at": DAY(5), "http_status": status, "body": body} | more
    root = write_tables(
        spark, tmp_path, datasets=[], dataset_versions=[], domains=[{"domain_id": 1, "slug": "trees", "sort_order": 1, "name_i18n": {"en": "trees"}}],
        landed_files=[letter("a", page(record("1"), record("", title=""))), letter("b", page(record("1"), record("", title=""))), letter("c", page()),
                      letter("d", page({"id": "2", "name": "no title"})), letter("e", None, None), letter("f", page(), 304), letter("g", page(record("3")) + " x"),
                      letter("h", page(record("4", groups=[]))), letter("i", page(record("5")), resolved_at=DAY(6)), letter("j", page(record("6")), job_kind="fetch_data")])
    out = str(tmp_path / "out")
    verdicts = {r.file_id: tuple(r)[1:4] for r in ingest.run_dead_letter_retry(spark, root, out).collect()}
    assert verdicts == {"a": (True, 3, 2), "b": (True, 3, 2), "c": (True, 3, 0), "h": (True, 3, 1), **{f: (False, 3, 0) for f in "defg"}}
    tables = ("datasets.parquet", "dataset_versions.parquet", "unrouted_records", "letters")
    first = {t: rows_of_spark(spark.read.parquet(f"{out}/{t}")) for t in tables}
    assert [len(first[t]) for t in tables] == [2, 2, 1, 8]
    ingest.run_dead_letter_retry(spark, root, out)  # as after a stop
    assert {t: rows_of_spark(spark.read.parquet(f"{out}/{t}")) for t in tables} == first

    for name in ("datasets", "dataset_versions"):  # the next run starts from what this one has written
        spark.read.parquet(f"{out}/{name}.parquet").write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    later = ingest.run_dead_letter_retry(spark, root, str(tmp_path / "later"), letters=spark.read.parquet(f"{out}/letters"))
    assert {r.file_id: r.attempts for r in later.collect()} == dict.fromkeys("defg", 4)
    assert [rows_of_spark(spark.read.parquet(f"{tmp_path}/later/{t}")) for t in tables[:2]] == [first[t] for t in tables[:2]]


def test_updated_records_take_the_new_address(spark, tmp_path):
    root = write_tables(
        spark, tmp_path, domains=[{"domain_id": 1, "slug": "trees", "sort_order": 1, "name_i18n": {"en": "trees"}}],
        datasets=[{"id": "x", "source": "data_gov_tw", "source_id": "1", "slug": "old", "original_url": "http://old"}],
        landed_pages=[{"page_id": 1, "source": "data_gov_tw", "http_status": 200, "fetched_at": DAY(1), "body": page({"id": "1", "name": "new", "title": "", "groups": [{"name": "trees"}]})}])
    row = ingest.catalog_upsert(spark, root).first()
    assert (row.id, row.action, row.slug, row.original_url, row.title_i18n) == ("x", "updated", "new", "https://data.gov.tw/dataset/new", {"zh-TW": ""})


def test_whole_tables_against_plain_reading(spark):
    """All records of the sample files, read at once with the standard library."""
    import csv
    import io
    root = data_root("sf0.01")
    formats = {r.id: r.format for r in spark.read.parquet(f"{root}/dataset_files.parquet").collect()}
    want = 0
    for r in spark.read.parquet(f"{root}/landed_files.parquet").where("body IS NOT NULL").collect():
        body, kind = r.body.removeprefix("﻿"), formats.get(r.file_id)
        if kind == "csv":
            rows = [x for x in csv.reader(io.StringIO(body, newline="")) if x]
            want += sum(len(x) == len(rows[0]) for x in rows[1:])
        elif kind in ("json", "jsonl"):
            for text in body.split("\n") if kind == "jsonl" else [body]:
                try:
                    value = json.loads(text)
                except ValueError:
                    continue
                want += len(value) if isinstance(value, list) else kind == "jsonl" and isinstance(value, dict)
    assert contents.dataset_content_load(spark, root).count() == want > 0
