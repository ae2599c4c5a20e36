"""Daily call series per dataset and the series analyses over them.

The series of a dataset is its count of distinct calls per UTC day, from its first to its
last active day, with 0 on days without any. Counting is a skew-safe aggregation; each
series then has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitas.operators import series as ops
from civitas.plans.usage import usage

KEYS = ["dataset_id"]


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    u = usage(spark, root).select("id", "dataset_id", "requested_at")
    return ops.daily_counts(u, KEYS, "requested_at", "id")


def moving_average_trailing(spark: SparkSession, root: str, w: int = 7) -> DataFrame:
    """Trailing w-day mean of each dataset's daily calls."""
    return ops.trailing_mean(daily_series(spark, root), KEYS, w)


def moving_average_centred(spark: SparkSession, root: str, w: int = 7) -> DataFrame:
    """Centred w-day mean of each dataset's daily calls, null near the ends."""
    return ops.centred_mean(daily_series(spark, root), KEYS, w).select("dataset_id", "day", "value")


def autocorrelation(spark: SparkSession, root: str, max_lag: int = 14) -> DataFrame:
    """Autocorrelation of each dataset's daily calls for lags 0..max_lag."""
    return ops.autocorrelation(daily_series(spark, root), KEYS, max_lag)


def seasonal_decomposition(spark: SparkSession, root: str, period: int = 7) -> DataFrame:
    """Trend, weekly seasonal part and residual of each dataset's daily calls."""
    return ops.seasonal_decompose(daily_series(spark, root), KEYS, period)


_SERIES_SQL = """
WITH d AS (SELECT dataset_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(DISTINCT id) AS v FROM usage_records GROUP BY ALL),
b AS (SELECT dataset_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
s AS (SELECT b.dataset_id, g.day::DATE AS day, datediff('day', b.lo, g.day::DATE) AS idx, coalesce(d.v, 0)::DOUBLE AS value
      FROM b, LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(day)
      LEFT JOIN d ON d.dataset_id = b.dataset_id AND d.day = g.day::DATE)
"""

MOVING_AVERAGE_TRAILING_SQL = _SERIES_SQL + """
, m AS (SELECT dataset_id, day, idx, avg(value) OVER (PARTITION BY dataset_id ORDER BY idx ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS value FROM s)
SELECT dataset_id, day, value FROM m WHERE idx >= 6
"""

MOVING_AVERAGE_CENTRED_SQL = _SERIES_SQL + """
, m AS (SELECT dataset_id, day, idx, max(idx) OVER (PARTITION BY dataset_id) + 1 AS n,
          avg(value) OVER (PARTITION BY dataset_id ORDER BY idx ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS a FROM s)
SELECT dataset_id, day, CASE WHEN idx - 3 >= 0 AND idx + 3 <= n - 1 THEN a END AS value FROM m
"""

AUTOCORRELATION_SQL = _SERIES_SQL + """
, st AS (SELECT dataset_id, count(*) AS n, avg(value) AS m, var_pop(value) AS v FROM s GROUP BY ALL),
c AS (SELECT s.dataset_id, s.idx, s.value - st.m AS dv, st.n, st.v FROM s JOIN st USING (dataset_id)),
l AS (SELECT unnest(range(0, 15)) AS lag)
SELECT a.dataset_id, l.lag::INT AS lag, sum(a.dv * b.dv) / any_value(a.n) / any_value(a.v) AS acf
FROM c a JOIN l ON l.lag <= a.n - 1 JOIN c b ON b.dataset_id = a.dataset_id AND b.idx = a.idx + l.lag
WHERE a.v > 0 GROUP BY a.dataset_id, l.lag
"""

SEASONAL_DECOMPOSITION_SQL = _SERIES_SQL + """
, f AS (SELECT *, count(*) OVER (PARTITION BY dataset_id) AS n FROM s),
t AS (SELECT *, CASE WHEN idx - 3 >= 0 AND idx + 3 <= n - 1 THEN
        avg(value) OVER (PARTITION BY dataset_id ORDER BY idx ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend,
        avg(value) OVER (PARTITION BY dataset_id) AS mean FROM f WHERE n >= 14),
dt AS (SELECT *, CASE WHEN trend IS NOT NULL THEN value - trend ELSE value - mean END AS detr, idx % 7 AS phase FROM t),
sj AS (SELECT *, avg(detr) OVER (PARTITION BY dataset_id, phase) AS s FROM dt),
sm AS (SELECT *, avg(CASE WHEN idx < 7 THEN s END) OVER (PARTITION BY dataset_id) AS smean FROM sj)
SELECT dataset_id, day, value, trend, s - smean AS seasonal, value - trend - (s - smean) AS residual FROM sm
"""
