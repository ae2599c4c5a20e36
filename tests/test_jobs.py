"""Catalogue, community and session jobs on hand-built rows with known outcomes."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from civitas.plans import calendar, catalog, community, ingest, sessions, tiering
from civitas.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def page(pid, status, body, fetched=T0):
    return (pid, "data_gov_tw", pid, fetched, status, f"e{pid}", body)


def record(i, **extra):
    r = {"id": f"src-{i}", "name": f"ds-{i}", "title": f"資料{i}"}
    r.update(extra)
    return r


def body(records, success=True):
    return json.dumps({"success": success, "result": {"count": len(records), "results": records}},
                      ensure_ascii=False)


@pytest.fixture
def pages(spark):
    rows = [
        page(1, 200, body([record(1, title_en="Land", notes="", license_title="",
                                  license_id="cc0", organization={"name": "org", "title": "部會"},
                                  groups=[{"name": "g", "title": "", "display_name": "土地"}],
                                  metadata_modified="2024-01-02T03:04:05.5+08:00", extra_key=1),
                          record(2, metadata_modified="not a date")])),
        page(2, 304, None),
        page(3, 200, body([], success=False)),
        page(4, 200, "{truncated"),
        page(5, 200, body([{"id": "x", "name": "y"}])),
        page(6, 500, "<html>error</html>"),
        page(7, 200, json.dumps({"success": True, "result": {}})),
    ]
    return spark.createDataFrame(rows, SCHEMAS["landed_pages"])


def test_page_ingest_and_quarantine(pages):
    rows, rejected = ingest.ingest_pages(pages)
    got = {r["source_id"]: r for r in rows.collect()}
    assert set(got) == {"src-1", "src-2"}
    r1 = got["src-1"]
    assert r1["title_i18n"] == {"zh-TW": "資料1", "en": "Land"} and r1["description_i18n"] is None
    assert r1["license"] == "cc0" and r1["publisher"] == "部會"
    assert r1["upstream_categories"] == ["土地"]
    assert r1["last_modified_at"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 19, 4, 5, 500000)
    assert got["src-2"]["license"] == "unspecified" and got["src-2"]["last_modified_at"] is None
    reasons = {r["page_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {3: "not_successful", 4: "invalid_json", 5: "record_missing_id_name_title",
                       6: "http_status"}


def _py_fingerprint(r, base):
    def field(label, value):
        return label.encode() + b"\0" + (value or "").encode() + b"\0"

    def mapf(label, m):
        out = label.encode() + b"\0"
        for k in sorted((m or {}).keys(), key=lambda s: s.encode()):
            out += k.encode() + b"\0" + (m[k] or "").encode() + b"\0"
        return out
    ts = r["last_modified_at"]
    rendered = ""
    if ts is not None:
        ts = ts.astimezone(dt.timezone.utc)
        rendered = ts.strftime("%Y-%m-%dT%H:%M:%S")
        if ts.microsecond:
            rendered += (f".{ts.microsecond // 1000:03d}" if ts.microsecond % 1000 == 0
                         else f".{ts.microsecond:06d}")
        rendered += "+00:00"
    data = (field("source_id", r["source_id"]) + field("slug", r["slug"])
            + mapf("title_i18n", r["title_i18n"]) + mapf("description_i18n", r["description_i18n"])
            + field("license", r["license"]) + field("publisher", r["publisher"])
            + field("update_frequency", r["update_frequency"])
            + field("original_url", base + (r["slug"] or "")) + field("last_modified_at", rendered))
    checksum = "sha256:" + hashlib.sha256(data).hexdigest()
    return checksum, (rendered + "#" + checksum) if rendered else checksum


def test_fingerprint_matches_python(pages):
    rows, _ = ingest.ingest_pages(pages)
    for r in ingest.fingerprint(rows).collect():
        assert (r["checksum"], r["version"]) == _py_fingerprint(r, ingest.params.DATA_GOV_BASE_URL)


def test_versions_oscillation_keeps_two(spark):
    existing = spark.createDataFrame([], SCHEMAS["dataset_versions"])
    catalogue = spark.createDataFrame([("d1", "data_gov_tw", "s1")], "id string, source string, source_id string")
    fp = spark.createDataFrame(
        [("s1", "data_gov_tw", 1, 0, T0, "A", "c1"), ("s1", "data_gov_tw", 2, 0, T0 + dt.timedelta(1), "B", "c2"),
         ("s1", "data_gov_tw", 3, 0, T0 + dt.timedelta(2), "A", "c1")],
        "source_id string, source string, page_id bigint, position int, fetched_at timestamp, version string, checksum string")
    v = ingest.new_versions(existing, fp, catalogue).collect()
    assert sorted((r["version"], r["page_id"]) for r in v) == [("A", 1), ("B", 2)]
    again = ingest.new_versions(spark.createDataFrame(
        [(r["id"], r["dataset_id"], r["version"], r["fetched_at"], r["checksum"], None, None) for r in v],
        SCHEMAS["dataset_versions"]), fp, catalogue)
    assert again.count() == 0


def test_tier_scores_fixture(spark):
    ds = spark.createDataFrame(
        [("d1", "行政院環保署", "daily", None, "bronze"), ("d2", "Acme Corp", "hourly", None, "gold"),
         ("d3", "交通部", "daily", None, "bronze"), ("d4", "行政院", "daily", "silver", "silver")],
        "id string, publisher string, update_frequency string, tier_override string, tier string")
    versions = spark.createDataFrame([("v1", "d1"), ("v2", "d2"), ("v3", "d3")], "id string, dataset_id string")
    files = spark.createDataFrame([("v1", "csv"), ("v2", "pdf-archive"), ("v3", "pdf"), ("v3", "csv")],
                                  "dataset_version_id string, format string")
    as_of = "2024-06-01 00:00:00"
    calls = [(f"u{d}{i}", d, "get_dataset", dt.datetime(2024, 5, 30, tzinfo=dt.timezone.utc))
             for d, n in (("d1", 60), ("d4", 50)) for i in range(n)]
    usage = spark.createDataFrame(calls, "id string, dataset_id string, tool string, requested_at timestamp")
    got = {r["id"]: r for r in tiering.score_tiers(ds, versions, files, usage, as_of).collect()}
    assert got["d1"]["score"] == pytest.approx(1.0) and got["d1"]["computed_tier"] == "platinum"
    assert got["d2"]["score"] == pytest.approx(0.12) and got["d2"]["computed_tier"] == "bronze"
    assert got["d3"]["score"] == pytest.approx(0.87) and got["d3"]["computed_tier"] == "platinum"
    assert got["d4"]["score"] == pytest.approx(0.80) and got["d4"]["new_tier"] == "silver"
    assert got["d2"]["changed"] and not got["d4"]["changed"]


@pytest.mark.parametrize("score,tier", [("0.85", "gold"), ("0.70", "silver"), ("0.50", "bronze"),
                                        ("0.851", "platinum")])
def test_tier_thresholds_are_strict(spark, score, tier):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal(score),)], "s decimal(12,6)")
    assert df.select(tiering.tier_of(F.col("s")).alias("t")).first()["t"] == tier


def ev(i, kind, reporter, minute, reason="spam", action=None, target="c1"):
    return (i, kind, reporter, "comment", target, reason if kind == "filed" else None, f"b{i}",
            "mod" if kind == "resolved" else None, action, None, T0 + dt.timedelta(minutes=minute))


def test_report_fold_auto_hide_and_state(spark):
    events = spark.createDataFrame([
        ev(1, "filed", "r1", 0), ev(2, "filed", "r1", 1, reason="other"),
        ev(3, "resolved", "r1", 2, action="keep"), ev(4, "filed", "r1", 3, reason="illegal"),
        ev(5, "filed", "r2", 4), ev(6, "filed", "r3", 5, reason="bogus"), ev(7, "filed", "r3", 6),
        ev(8, "filed", "r4", 7), ev(9, "filed", None, 8), ev(10, "resolved", "r2", 9, action="delete"),
    ], SCHEMAS["report_events"])
    reports = {r["reporter_id"]: r for r in community.fold_reports(events).collect()}
    assert reports["r1"]["reason_category"] == "other" and reports["r1"]["action_taken"] == "keep"
    assert reports["r3"]["reason_category"] == "spam" and None not in reports
    hide = community.auto_hide(community.fold_reports(events)).collect()
    assert [(r["trigger_reporter"], r["hidden_at"].minute) for r in hide] == [("r4", 7)]
    state = community.resolution_state(community.fold_reports(events)).first()
    assert state["state"] == "deleted" and state["open_reports"] == 2


def test_of_reports_made_together_the_third_hides(spark):
    together = [ev(i, "filed", r, 5) for i, r in enumerate(("r4", "r2", "r9", "r3"), 10)]
    hide = lambda events: [r["trigger_reporter"] for r in community.auto_hide(community.fold_reports(spark.createDataFrame(events, SCHEMAS["report_events"]))).collect()]
    assert hide(together) == ["r4"]
    assert hide([ev(1, "filed", "r8", 0), *together]) == ["r3"]
    # a report resolved at that instant is open no longer
    assert hide([ev(1, "filed", "r8", 0), ev(2, "resolved", "r8", 5, action="keep"), *together]) == ["r4"]
    assert hide([*together[:3], ev(20, "resolved", "r2", 5, action="keep")]) == []


def act(i, user, action, minute, score=None, kind="dataset", age_days=30):
    at = T0 + dt.timedelta(minutes=minute)
    return (i, user, action, kind, "t1", score, at, at - dt.timedelta(days=age_days))


def test_rating_fold_latest_valid_wins(spark):
    a = spark.createDataFrame([
        act(1, "u1", "rate", 0, 4), act(2, "u1", "rate", 1, 9), act(3, "u1", "rate", 2, 2),
        act(3, "u1", "rate", 2, 2), act(4, "u2", "rate", 0, 5), act(5, "u2", "unrate", 1),
        act(6, "u3", "rate", 0, 3, age_days=0), act(7, "u4", "rate", 0, 3, kind="Dataset"),
    ], SCHEMAS["member_actions"]).dropDuplicates(["action_id"])
    got = {r["user_id"]: r for r in community.fold_ratings(a).collect()}
    assert set(got) == {"u1"} and got["u1"]["score"] == 2
    assert got["u1"]["first_rated_at"] == T0.replace(tzinfo=None)


def test_sessions_idle_and_absolute(spark):
    times = [0, 1, 5, 13.9, 14.2, 40, 41, 80.5]
    calls = spark.createDataFrame([("p", T0 + dt.timedelta(days=d)) for d in times] + [("p", T0)],
                                  "principal_id string, requested_at timestamp")
    got = [(r["session_no"], r["calls"]) for r in
           sessions.sessions(calls, 14, 14).orderBy("session_no").collect()]
    assert got == [(1, 5), (2, 1), (3, 2), (4, 1)]


def test_export_packing_never_splits_lines(spark):
    dom = spark.createDataFrame([(1, "land")], "domain_id int, slug string")
    ds = spark.createDataFrame(
        [(f"id{i}", f"s{i:02d}", 1, {"zh-TW": "題" * n}, "gold", "CC0", None)
         for i, n in enumerate([10, 10, 40, 5, 5])],
        "id string, slug string, domain_id int, title_i18n map<string,string>, tier string, "
        "license string, publisher string")
    out = {r["id"]: r for r in catalog.export_pages(ds, dom, budget=100).collect()}
    assert out["id0"]["line"].endswith("| land | gold | CC0 | -")
    pages = [out[f"id{i}"]["page"] for i in range(5)]
    assert pages == sorted(pages) and pages[0] == 1 and max(pages) >= 3


def test_calendar_known_days(spark):
    cal = {r["date"]: r for r in calendar.calendar_dimension(spark).where(
        F.col("date").isin("2024-02-10", "2024-06-21", "2025-07-25", "2027-02-06")).collect()}
    assert cal[dt.date(2024, 2, 10)]["holiday"] == "春節" and cal[dt.date(2024, 2, 10)]["lunar_day"] == 1
    assert cal[dt.date(2024, 6, 21)]["solar_term"] == "夏至"
    assert cal[dt.date(2025, 7, 25)]["lunar_leap"] and cal[dt.date(2025, 7, 25)]["lunar_month"] == 6
    assert cal[dt.date(2027, 2, 6)]["lunar_year"] == 2027
    assert calendar.calendar_dimension(spark).count() == 1461


def test_lunar_dates_agree_with_the_festivals(spark):
    days = calendar.calendar_dimension(spark).collect()
    assert all(r.lunar_day for r in days)
    on = lambda month, day: {r.date for r in days if (r.lunar_month, r.lunar_day, r.lunar_leap) == (month, day, False)}
    feast = lambda name: {r.date for r in days if r.holiday == name}
    assert on(1, 1) == feast("春節") and on(5, 5) == feast("端午節") and on(8, 15) == feast("中秋節")


def test_a_dataset_with_very_many_calls_is_scored(spark, root):
    read = lambda name: read_table(spark, root, name)
    busiest = read("datasets").first().id
    calls = spark.range(1_200_000).select(F.col("id").cast("string"), F.lit(busiest).alias("dataset_id"),
                                          F.lit("2025-12-30 10:00:00").cast("timestamp").alias("requested_at"))
    scored = tiering.score_tiers(read("datasets"), read("dataset_versions"), read("dataset_files"), calls, "2025-12-31 00:00:00")
    assert scored.where(F.col("id") == busiest).first().access_count == 1_200_000


def test_viewer_row_and_pair_membership(spark):
    anchors = spark.createDataFrame([("dataset", "t1"), ("dataset", "t2")], "target_kind string, target_id string")
    aggs = spark.createDataFrame([("dataset", "t1", 4.0, 2)], "target_kind string, target_id string, avg_score double, rating_count long")
    ratings = spark.createDataFrame([("u1", "dataset", "t1", 5)], "user_id string, target_kind string, target_id string, score int")
    got = {r["target_id"]: r for r in community.ratings_with_viewer(anchors, aggs, ratings, "u1").collect()}
    assert (got["t1"]["avg_score"], got["t1"]["my_score"]) == (4.0, 5)
    assert (got["t2"]["rating_count"], got["t2"]["my_score"]) == (0, None)
    marks = spark.createDataFrame([("u1", "dataset", "t2", T0)], "user_id string, target_kind string, target_id string, bookmarked_at timestamp")
    assert [r["target_id"] for r in community.bookmarked_among(marks, "u1", anchors).collect()] == ["t2"]
    assert [r["target_id"] for r in community.rated_among(aggs, anchors).collect()] == ["t1"]


def test_crawl_restart_gives_same_outputs(spark, tmp_path):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "crawl")
    first = sorted(map(tuple, ingest.run_crawl(spark, root, out).collect()))
    again = sorted(map(tuple, ingest.run_crawl(spark, root, out).collect()))
    assert first == again
    assert first == sorted(map(tuple, ingest.catalog_crawl_run(spark, root).collect()))


def test_schema_conformance_rules(spark):
    from civitas.plans import quality
    docs = {
        "ok": '{"columns": [{"name": "a", "type": "string"}], "primary_key": ["a"]}',
        "bad_json": '{"columns": [',
        "no_columns": '{"other": 1}',
        "columns_not_array": '{"columns": {"a": 1}}',
        "element_issues": '{"columns": [1, {"type": "int64"}, {"name": 5, "type": "money"}, {"name": "b"}]}',
        "pk_type": '{"columns": [{"name": "a", "type": "date"}], "primary_key": "a"}',
        "pk_unknown": '{"columns": [{"name": "a", "type": "bool"}], "primary_key": ["a", "zz"]}',
    }
    df = spark.createDataFrame(list(docs.items()) + [("null_doc", None)], "id string, schema_json string")
    got = sorted((r["id"], r["pointer"], r["message"]) for r in quality.schema_violations(df).collect())
    assert got == sorted([
        ("bad_json", "", "invalid_json"),
        ("no_columns", "/columns", "required"),
        ("columns_not_array", "/columns", "type"),
        ("element_issues", "/columns/0", "type"),
        ("element_issues", "/columns/1/name", "required"),
        ("element_issues", "/columns/2/name", "type"),
        ("element_issues", "/columns/2/type", "enum"),
        ("element_issues", "/columns/3/type", "required"),
        ("pk_type", "/primary_key", "type"),
        ("pk_unknown", "/primary_key", "unknown_column"),
    ])


def test_catalogue_upsert_actions_and_preserved_fields(spark):
    as_of = "2025-01-01 00:00:00"
    old = spark.createDataFrame(
        [("id-1", "data_gov_tw", "s1", "old-slug", 1, {"zh-TW": "舊"}, None, "gold", None,
          None, "CC0", "p", "daily", "https://x/old", "{}", 10, True, "/cache/1", T0, T0),
         ("id-2", "twse", "s1", "other", 2, {"zh-TW": "別"}, None, "bronze", None, None, "CC0",
          None, None, None, None, None, False, None, T0, T0)],
        SCHEMAS["datasets"])
    changes = spark.createDataFrame(
        [("data_gov_tw", "s1", "new-slug", {"zh-TW": "新"}, None, "CC-BY", "q", "weekly", 3, None),
         ("data_gov_tw", "s9", "brand-new", {"zh-TW": "另"}, None, "CC0", None, None, 4, None)],
        "source string, source_id string, new_slug string, new_title_i18n map<string,string>, "
        "new_description_i18n map<string,string>, new_license string, new_publisher string, "
        "new_update_frequency string, new_domain_id int, new_last_modified_at timestamp")
    got = {(r["source"], r["source_id"]): r for r in ingest.upsert(old, changes, as_of).collect()}
    upd = got[("data_gov_tw", "s1")]
    assert upd["action"] == "updated" and upd["id"] == "id-1" and upd["slug"] == "new-slug"
    assert (upd["tier"], upd["cached"], upd["cache_path"], upd["domain_id"]) == ("gold", True, "/cache/1", 3)
    assert upd["last_modified_at"] == T0.replace(tzinfo=None)
    assert got[("twse", "s1")]["action"] == "kept" and got[("twse", "s1")]["slug"] == "other"
    new = got[("data_gov_tw", "s9")]
    assert new["action"] == "inserted" and new["tier"] == "bronze" and not new["cached"]
    assert float(new["tier_score"]) == 0.0 and str(new["first_seen_at"]).startswith("2025-01-01")
    again = {(r["source"], r["source_id"]): r["id"] for r in ingest.upsert(old, changes, as_of).collect()}
    assert again[("data_gov_tw", "s9")] == new["id"]
