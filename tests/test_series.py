"""Series operators over rows of active days only, against plain calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.operators import series

# made up: 400 series of 1,000 days (more than are handled at once), each with calls on three days
DAYS, ACTIVE = 1_000, lambda k: {0: k % 5 + 1, 300 + k: 7, 999: 2}


@pytest.fixture
def sparse(spark):
    rows = [(f"s{k}", day, float(n)) for k in range(400) for day, n in ACTIVE(k).items()]
    return spark.createDataFrame(rows, "key string, at int, value double").select(
        "key", F.date_add(F.lit("2024-01-01").cast("date"), F.col("at")).alias("day"), "value")


def values(k):
    x = np.zeros(DAYS)
    for day, n in ACTIVE(k).items():
        x[day] = n
    return x


def figures(df, key, column, order="day"):
    return [r[column] for r in df.where(F.col("key") == key).orderBy(order).collect()]


def sorts_no_filled_days(df):
    return "Window" not in df._jdf.queryExecution().executedPlan().toString()


def test_seasonal_parts_of_sparse_series(sparse):
    got = series.seasonal_decompose(sparse, ["key"], 7)
    assert sorts_no_filled_days(got) and got.count() == 400 * DAYS
    for k in (0, 399):
        x = values(k)
        trend = np.convolve(x, np.ones(7) / 7, "valid")
        rest = x - np.concatenate([[x.mean()] * 3, trend, [x.mean()] * 3])
        by_phase = np.array([rest[j::7].mean() for j in range(7)])
        seasonal = (by_phase - by_phase.mean())[np.arange(DAYS) % 7]
        assert figures(got, f"s{k}", "seasonal") == pytest.approx(seasonal)
        found = figures(got, f"s{k}", "residual")
        assert found[:3] == found[-3:] == [None] * 3
        assert found[3:-3] == pytest.approx((x[3:-3] - trend - seasonal[3:-3]))


def test_autocorrelation_of_sparse_series(sparse):
    got = series.autocorrelation(sparse, ["key"], 14)
    assert sorts_no_filled_days(got) and got.count() == 400 * 15
    for k in (0, 399):
        d = values(k) - values(k).mean()
        want = [(d[lag:] * d[:DAYS - lag]).sum() / (d * d).sum() for lag in range(15)]
        assert figures(got, f"s{k}", "acf", "lag") == pytest.approx(want)


def test_moving_averages_of_sparse_series(sparse):
    centred, trailing = series.centred_mean(sparse, ["key"], 4), series.trailing_mean(sparse, ["key"], 4)
    assert sorts_no_filled_days(centred) and sorts_no_filled_days(trailing)
    for k in (0, 399):
        want = np.convolve(values(k), np.ones(4) / 4, "valid")
        found = figures(centred, f"s{k}", "value")
        assert found[:2] == [None] * 2 and found[-1] is None and found[2:-1] == pytest.approx(want)
        assert figures(trailing, f"s{k}", "value") == pytest.approx(want)
