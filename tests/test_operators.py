"""Operators on small hand-built inputs with known answers, including odd rows
(nulls, repeated keys, constant groups, NaN and infinity, empty inputs)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.operators import joins, ordering, profile, restricted_sql, sample, series
from civitas.operators.aggregate import AggregateSpecError, aggregate


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols).collect()]


# ---------------------------------------------------------------- aggregate

def test_aggregate_sums_and_names(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 30.0), ("b", 5.0), ("b", 7.0),
                                ("b", 9.0), (None, None)], "region string, amount double")
    out = aggregate(df, ["region"], [("amount", "sum"), ("amount", "count"), ("amount", "std")])
    assert out.columns == ["region", "amount_sum", "amount_count", "amount_std"]
    got = {r["region"]: (r["amount_sum"], r["amount_count"]) for r in out.collect()}
    assert got == {"a": (60.0, 3), "b": (21.0, 3), None: (None, 0)}


@pytest.mark.parametrize("specs", [[("amount", "nope")], [("missing", "sum")],
                                   [("amount", "sum"), ("amount", "sum")]])
def test_aggregate_rejects_bad_specs(spark, specs):
    df = spark.createDataFrame([("a", 1.0)], "region string, amount double")
    with pytest.raises(AggregateSpecError):
        aggregate(df, ["region"], specs)


def test_aggregate_group_guard(spark):
    df = spark.range(10).withColumn("g", F.col("id") % 5)
    with pytest.raises(AggregateSpecError):
        aggregate(df, ["g"], [("id", "sum")], max_groups=4)


# ---------------------------------------------------------------- statistics


# ---------------------------------------------------------------- series

def _series(spark, values):
    return spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(values)],
                                 "key string, idx int, value double").withColumn(
        "day", F.date_add(F.lit("2024-01-01").cast("date"), F.col("idx")))


def test_moving_averages(spark):
    s = _series(spark, [1, 2, 3, 4, 5])
    assert [r["value"] for r in series.trailing_mean(s, ["key"], 3).orderBy("day").collect()] \
        == [2.0, 3.0, 4.0]
    centred = series.centred_mean(s, ["key"], 3).orderBy("idx").collect()
    assert [r["value"] for r in centred] == [None, 2.0, 3.0, 4.0, None]


def test_autocorrelation_lag_zero_and_constant(spark):
    s = _series(spark, [1, 3, 2, 5, 4])
    acf = {r["lag"]: r["acf"] for r in series.autocorrelation(s, ["key"], 10).collect()}
    assert acf[0] == pytest.approx(1.0) and max(acf) == 4
    assert series.autocorrelation(_series(spark, [2, 2, 2]), ["key"], 2).count() == 0


def test_seasonal_parts_sum_to_zero(spark):
    s = _series(spark, [i + (i % 4) - 1.5 for i in range(16)])
    out = series.seasonal_decompose(s, ["key"], 4).orderBy("day").collect()
    assert abs(sum(r["seasonal"] for r in out[:4])) < 1e-9
    assert out[0]["trend"] is None and out[0]["residual"] is None


# ---------------------------------------------------------------- joins and pages

@pytest.fixture
def stations_readings(spark):
    """Keys that repeat on both sides, keys of one side only, and null keys."""
    stations = spark.createDataFrame([("N", "mast"), ("N", "buoy"), ("S", "mast"), ("E", "tower"), (None, "unplaced")], "site string, kind string")
    readings = spark.createDataFrame([("N", 1), ("N", 2), ("N", 3), ("E", 4), ("W", 5), ("W", 6), (None, 7), (None, 8)], "site string, level int")
    return stations, readings


@pytest.mark.parametrize("how,n", [("inner", 7), ("left", 9), ("right", 11), ("full", 13)])
def test_join_counts_and_size(spark, stations_readings, how, n):
    out = joins.join_tables(*stations_readings, ["site"], how)
    assert out.count() == n
    assert joins.join_size(*stations_readings, ["site"], how).first()["rows"] == n


def test_join_null_keys_never_match_and_suffix(spark):
    left = spark.createDataFrame([(None, "x"), (1, "y")], "k int, v string")
    right = spark.createDataFrame([(None, "p"), (1, "q")], "k int, v string")
    out = joins.join_tables(left, right, ["k"], "full")
    assert out.columns == ["k", "v", "v_right"] and out.count() == 3
    assert joins.join_size(left, right, ["k"], "full").first()["rows"] == 3


def test_guarded_join_refuses_or_clips(spark, stations_readings):
    with pytest.raises(joins.JoinTooLarge):
        joins.guarded_join(*stations_readings, ["site"], "inner", cap=6)
    out, exceeded = joins.guarded_join(*stations_readings, ["site"], "inner", cap=6, force=True)
    assert exceeded and out.count() == 6
    out, exceeded = joins.guarded_join(*stations_readings, ["site"], "inner", cap=7)
    assert not exceeded and out.count() == 7


def test_global_position_and_pages(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    pos = ordering.global_position(df, [F.col("k").asc()], "pos", partitions=7)
    assert [r["pos"] for r in pos.orderBy("k").collect()] == list(range(1, 1001))
    p = ordering.page(df, [F.col("k").asc()], 3, 100, "row_no").orderBy("row_no").collect()
    assert [r["k"] for r in p] == list(range(200, 300))
    assert p[0]["total_rows"] == 1000 and p[0]["total_pages"] == 10
    assert ordering.page(df, [F.col("k")], 11, 100).count() == 0


# ---------------------------------------------------------------- samples and profile

@pytest.fixture
def sample_table(spark):
    groups = "a b a b b a b b b b".split()
    return spark.createDataFrame([(i + 1, g) for i, g in enumerate(groups)], "id bigint, grp string")


def test_head_random_and_stratified(spark, sample_table):
    head = sample.head(sample_table, [F.col("id")], 3)
    assert rows(head, "ord", "id") == [(1, 1), (2, 2), (3, 3)]
    r1 = sample.random_sample(sample_table, 4, seed=7).collect()
    r2 = sample.random_sample(sample_table, 4, seed=7).collect()
    assert len(r1) == 4 and sorted(r1) == sorted(r2)
    assert sample.random_sample(sample_table, 50, seed=1).count() == 10
    strat = sample.stratified_sample(sample_table, "grp", [F.col("id")], 5, seed=3)
    counts = dict(rows(strat.groupBy("grp").count(), "grp", "count"))
    assert counts == {"a": 3, "b": 2}


def test_profile_counts_nulls_and_samples(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "a", 3.0), (4, "c", 4.0),
                                (5, "d", None), (6, "e", 6.0)],
                               "id bigint, name string, score double")
    p = {r["column_name"]: r for r in profile.describe(df, ["id"]).collect()}
    assert not p["name"]["nullable"] and p["score"]["nullable"]
    assert p["score"]["null_count"] == 3 and p["score"]["samples"] == ["3.0", "4.0", "6.0"]
    assert p["name"]["samples"] == ["a", "b", "a", "c", "d"] and p["id"]["row_count"] == 6
    assert math.isclose(p["name"]["distinct_approx"], 5, rel_tol=0.05)


def test_profile_searches_on_only_for_rare_values(spark):
    rows = spark.range(10_000).withColumn("name", F.concat(F.lit("n"), "id"))
    plan = profile.describe(rows, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") == 1  # the counts; samples come from the first rows
    late = rows.withColumn("rare", F.when(F.col("id").isin(3, 7_000, 9_000), F.col("id")))
    p = {r["column_name"]: r for r in profile.describe(late, ["id"]).collect()}
    assert p["rare"]["samples"] == ["3", "7000", "9000"] and p["rare"]["null_count"] == 9_997
    assert p["name"]["samples"] == ["n0", "n1", "n2", "n3", "n4"]


# ---------------------------------------------------------------- restricted SQL

@pytest.fixture
def people(spark):
    return spark.createDataFrame([(1, "alice", 10.5), (2, "bob", 12.0), (3, "carol", 7.25)],
                                 "id bigint, name string, score double")


@pytest.mark.parametrize("sql,n,truncated", [
    ("SELECT * FROM current_dataset LIMIT 1", 1, True),
    ("SELECT * FROM current_dataset LIMIT 0", 0, False),
    ("SELECT * FROM current_dataset LIMIT 100", 3, False),
    ("SELECT upper(name) AS n FROM current_dataset WHERE score BETWEEN 7 AND 11", 2, False),
])
def test_query_rows_limits(spark, people, sql, n, truncated):
    out = restricted_sql.query_rows(spark, people, sql).collect()
    assert len(out) == n and all(r["truncated"] == truncated for r in out)


@pytest.mark.parametrize("sql", [
    "SELECT 1", "SELECT * FROM other", "DROP TABLE current_dataset",
    "SELECT * FROM (SELECT id FROM current_dataset)", "SELECT * FROM (SELECT id FROM current_dataset) AS x",
    "SELECT current_user FROM current_dataset", "SELECT current_user() FROM current_dataset",
    "SELECT * FROM current_dataset LIMIT '5'", "SELECT * FROM current_dataset LIMIT -1",
    "WITH x AS (SELECT 1) SELECT * FROM x",
    "SELECT id FROM current_dataset UNION SELECT id FROM current_dataset",
    "SELECT * FROM current_dataset WHERE id IN (SELECT id FROM current_dataset)",
    "SELECT explode(array(1)) FROM current_dataset",
    "SELECT * FROM current_dataset LIMIT 1 + 1",
    "SELECT * FROM current_dataset a JOIN current_dataset b ON a.id = b.id",
    "SELECT * FROM current_dataset LIMIT 5 OFFSET 2",
    "SELECT * FROM current_dataset; SELECT 1",
])
def test_query_rows_rejects(spark, sql):
    with pytest.raises(restricted_sql.QueryRejected):
        restricted_sql.check(spark, sql)


def test_group_running_sum_spans_partitions(spark):
    # one hot key spread over many partitions, ties at the same instant, a null key
    data = [("hot", t // 3, 1) for t in range(300)] + [("cold", 5, 2), ("cold", 1, -1), (None, 1, 4)]
    df = spark.createDataFrame(data, "k string, t int, v int")
    out = ordering.group_running_sum(df, ["k"], "t", "v", "run", partitions=7).collect()
    for r in out:
        want = sum(v for k, t, v in data if k == r["k"] and t <= r["t"])
        assert r["run"] == want
    assert len(out) == len(data)


def test_positions_consistent_over_shuffled_input(spark):
    # input produced by shuffles (aggregates and a union), whose row order varies
    base = spark.range(0, 20000).withColumn("g", (F.col("id") * 7919) % 3001)
    parts = [base.where(F.col("id") % 3 == i).groupBy("g").agg(F.sum("id").alias("s"))
             .withColumn("part", F.lit(i)) for i in range(3)]
    df = parts[0].unionByName(parts[1]).unionByName(parts[2])
    pos = ordering.global_position(df, [F.col("part"), F.col("g")], "pos", partitions=9)
    got = sorted((r["part"], r["g"], r["pos"]) for r in pos.collect())
    assert [p for _, _, p in got] == list(range(1, len(got) + 1))
    ranks = ordering.group_rank(df, ["part"], [F.col("g")], "r").collect()
    by = {}
    for r in ranks:
        by.setdefault(r["part"], []).append(r["r"])
    assert all(sorted(v) == list(range(len(v))) for v in by.values())


def test_offset_page_has_more(spark):
    df = spark.range(0, 25)
    rows, nxt = ordering.offset_page(df, [F.col("id")], 20, 10)
    assert [r["id"] for r in rows.orderBy("id").collect()] == list(range(20, 25)) and nxt is None
    rows, nxt = ordering.offset_page(df, [F.col("id")], 0, 10)
    assert rows.count() == 10 and nxt == 10


def test_read_dataset_formats_and_projection(spark, tmp_path):
    from civitas.sources.tables import read_dataset
    df = spark.createDataFrame([(1, "a", 1.5), (2, "b", None)], "id bigint, name string, score double")
    for fmt in ("parquet", "csv", "json"):
        path = str(tmp_path / fmt)
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(path) if fmt == "csv" else writer.format(fmt).save(path))
        got = read_dataset(spark, path, fmt, columns=["name", "id"])
        assert got.columns == ["name", "id"] and got.count() == 2
    with pytest.raises(Exception):
        read_dataset(spark, str(tmp_path / "parquet"), "parquet", columns=["nope"])


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    table = spark.createDataFrame([("copy",)] * 50 + [(f"row {i}",) for i in range(50)], "v string")
    copies = [sample.random_sample(table, 20, seed).where("v = 'copy'").count() for seed in range(12)]
    assert 2 < min(copies) and max(copies) < 18 and 8 < sum(copies) / 12 < 12
