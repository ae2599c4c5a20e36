"""Compare a Spark result with SQL evaluated by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

os.environ["TZ"] = "UTC"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)


def columns_of_sql(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def assert_same(df, con, sql, check_columns=True):
    if check_columns:
        assert df.columns == columns_of_sql(con, sql)
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)


def write_tables(spark, folder, **tables):
    """Write small tables with their fixed schemas; columns that a row leaves out are null."""
    from civitas.sources.tables import SCHEMAS
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        full = [tuple(row.get(field.name) for field in schema) for row in rows]
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)
