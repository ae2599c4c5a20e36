"""Caller sessions against a plain-Python scan over the given usage tables."""

import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest

from civitas.plans import sessions


def brute_force(path, idle=dt.timedelta(days=14), absolute=dt.timedelta(days=14)):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    calls = con.execute(
        f"SELECT principal_id, requested_at FROM (SELECT DISTINCT ON (id) * FROM '{path}') "
        "WHERE principal_kind IN ('user', 'api_key') AND principal_id IS NOT NULL "
        "AND principal_id <> '' ORDER BY principal_id, requested_at, id").fetchall()
    by = defaultdict(list)
    for p, t in calls:
        by[p].append(t.astimezone(dt.timezone.utc).replace(tzinfo=None))
    out = []
    for p, ts in by.items():
        n, start, prev, cnt = 0, None, None, 0
        for t in ts:
            if start is not None and t - prev <= idle and t < start + absolute:
                prev, cnt = t, cnt + 1
                continue
            if start is not None:
                out.append((p, n, start, prev, cnt))
            n, start, prev, cnt = n + 1, t, t, 1
        if start is not None:
            out.append((p, n, start, prev, cnt))
    return sorted(out)


@pytest.mark.parametrize("sf,batch", [("sf0.01", 10000), ("sf0.01", 3), ("odd", 10000)])
def test_caller_sessions_match_scan(spark, sf, batch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = sorted((r["principal_id"], r["session_no"], r["started_at"], r["last_at"], r["calls"])
                     for r in sessions.caller_sessions(spark, root).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(os.path.join(root, "usage_records.parquet"))
