"""Jobs that write tables leave the same tables when they run twice."""

import os

import pytest

from civitas.plans import catalog, contents, ingest, params, procurement, registry, text_jobs, tiering, trades, usage
from tests.helpers import rows_of_spark

CASES = {
    "tier tick": (lambda s, r, o: tiering.run_tier_tick(s, r, f"{o}/datasets"), ["datasets"]),
    "cache tick": (tiering.run_cache_tick, ["hot_candidates", "datasets"]),
    "register": (registry.run_registry_snapshot_load,
                 [f"companies_{params.SNAPSHOT_MONTH}", f"companies_rejects_{params.SNAPSHOT_MONTH}"]),
    "trades": (trades.run_property_trades_load, ["property_trades_clean", "property_trades_rejects"]),
    "awards": (procurement.run_procurement_awards_load, ["procurement_awards_clean", "procurement_awards_rejects"]),
    "materialise": (lambda s, r, o: contents.run_materialize(s, r, o, params.AS_OF), ["materialised", "usage"]),
    "usage": (usage.run_usage_validate_append, ["usage", "usage_rejects"]),
    "contents": (contents.run_content_load, ["records", "record_rejects"]),
    "paths": (text_jobs.run_json_path_extract, ["path_matches", "path_rejects"]),
    "decoded": (text_jobs.run_encoded_value_decode, ["decoded_values", "decoding_rejects"]),
    "counters": (usage.run_rate_counter_sweep, ["rate_counters"]),
    "pseudonyms": (lambda s, r, o: usage.run_principal_pseudonymise(s, r, f"{o}/usage"), ["usage"]),
}


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", CASES)
def test_second_run_changes_nothing(spark, small, tmp_path, name):
    job, tables = CASES[name]

    def run():
        report = job(spark, small, str(tmp_path))
        report = rows_of_spark(report) if hasattr(report, "collect") else report
        return report, {t: rows_of_spark(spark.read.parquet(f"{tmp_path}/{t}")) for t in tables}

    first = run()
    assert first[1][tables[0]]
    assert run() == first


def test_export_writes_every_line_once(spark, small, tmp_path):
    for _ in range(2):
        catalog.run_catalog_export(spark, small, str(tmp_path / "export"))
    written = spark.read.text(str(tmp_path / "export")).select("value")
    assert rows_of_spark(written) == rows_of_spark(catalog.catalog_export_pages(spark, small).select("line"))


def test_usage_rejects_are_those_of_this_run(spark, small, tmp_path):
    counts = usage.run_usage_validate_append(spark, small, str(tmp_path))
    reasons = [x for r in usage.usage_validate_append(spark, small).collect() for x in r["reasons"]]
    assert counts == {r: reasons.count(r) for r in set(reasons)}


def test_new_pages_start_a_new_crawl(spark, small, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("datasets", "dataset_versions", "domains"):
        os.symlink(f"{small}/{name}.parquet", root / f"{name}.parquet")
    pages = ingest.pages(spark, small)
    pages.where("page_id % 2 = 0").write.parquet(str(root / "landed_pages.parquet"))
    first = ingest.run_crawl(spark, str(root), str(tmp_path / "out")).collect()
    pages.where("page_id % 2 = 1").write.mode("append").parquet(str(root / "landed_pages.parquet"))
    second = ingest.run_crawl(spark, str(root), str(tmp_path / "out"))
    assert rows_of_spark(second) != sorted(map(tuple, first))
    assert rows_of_spark(second) == rows_of_spark(ingest.catalog_crawl_run(spark, small))
