"""Table tools on the usage log, checked against DuckDB computations of their rules."""

import math

import pytest

from civitas.plans import table_tools, usage
from tests.conftest import data_root
from tests.helpers import duck


@pytest.fixture(scope="module")
def con():
    return duck(data_root("sf0.01"))


def test_byte_size_quantiles_within_one_percent_of_rank(spark, con):
    got = {r["tool"]: r for r in usage.byte_size_quantiles_approx(spark, data_root("sf0.01")).collect()}
    values = {}
    for tool, size in con.execute(
            "SELECT tool, byte_size FROM (SELECT DISTINCT ON (id) * FROM usage_records) "
            "WHERE byte_size >= 0 ORDER BY tool, byte_size").fetchall():
        values.setdefault(tool, []).append(size)
    assert set(got) == set(values)
    for tool, vals in values.items():
        n = len(vals)
        assert got[tool]["values"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = math.ceil(p * n)
            v = got[tool][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)


def test_stratified_counts_follow_the_rule(spark, con):
    n = 20
    got = {}
    for r in table_tools.sample_stratified(spark, data_root("sf0.01"), n=n, seed=7).collect():
        got[(r["stratum_rank"], r["tool"])] = got.get((r["stratum_rank"], r["tool"]), 0) + 1
    strata = con.execute("SELECT tool, count(*) FROM usage_records GROUP BY tool "
                         "ORDER BY min((received_at, id))").fetchall()
    k = min(len(strata), n)
    q = math.ceil(n / k)
    want, left = {}, n
    for rank, (tool, size) in enumerate(strata[:k], start=1):
        take = min(q, size, left)
        if take:
            want[(rank, tool)] = take
        left -= take
    assert got == want


def test_profile_samples_and_distinct(spark, con):
    prof = {r["column_name"]: r for r in
            table_tools.describe_schema_profile(spark, data_root("sf0.01")).collect()}
    for col in ("dataset_id", "tool", "principal_id", "byte_size"):
        first = [str(v) for (v,) in con.execute(
            f"SELECT {col} FROM usage_records WHERE {col} IS NOT NULL ORDER BY received_at, id LIMIT 5"
        ).fetchall()]
        assert prof[col]["samples"] == first
        exact = con.execute(f"SELECT count(DISTINCT {col}) FROM usage_records").fetchone()[0]
        assert abs(prof[col]["distinct_approx"] - exact) <= 0.05 * exact
        nulls = con.execute(f"SELECT count(*) FILTER (WHERE {col} IS NULL) FROM usage_records").fetchone()[0]
        assert prof[col]["null_count"] == nulls and prof[col]["nullable"] == (nulls > 0)


def test_random_sample_is_exact_size_and_from_the_table(spark, con):
    rows = table_tools.sample_random(spark, data_root("sf0.01"), n=50, seed=11).collect()
    assert len(rows) == 50
    ids = {i for (i,) in con.execute("SELECT id FROM usage_records").fetchall()}
    assert all(r["id"] in ids for r in rows)
    other = {r["id"] for r in table_tools.sample_random(spark, data_root("sf0.01"), n=50, seed=12).collect()}
    assert other != {r["id"] for r in rows}
