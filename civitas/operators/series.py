"""Keyed series operators: moving averages, autocorrelation, seasonal decomposition.

A series is the rows of one key: ``day`` and ``value``. It runs from its first to its last
day, and days without a row count as 0. Only the given rows are shuffled and gathered, one
list for each key; the quiet days are filled in where the figures are made, for so many
series at a time that memory stays bounded. A series has at most one value for each
calendar day, however many events its key has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Days of all series that are handled together; a longer series is handled alone.
_DAYS = 1 << 18


def daily_counts(events: DataFrame, keys: Sequence[str], ts: str, event_id: str) -> DataFrame:
    """``keys, day, value``: distinct event ids of each key and UTC day that has any."""
    return (events.where(F.col(ts).isNotNull()).groupBy(*keys, F.to_date(ts).alias("day"))
            .agg(F.count_distinct(event_id).cast("double").alias("value")))


@dataclass
class _Block:
    """Whole series one after the other: ``value`` of each day, ``idx`` its place in its
    series and ``series`` the number of that; ``start`` and ``size`` of each series."""

    value: np.ndarray
    idx: np.ndarray
    series: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def sums(self, x: np.ndarray) -> np.ndarray:
        return np.add.reduceat(x, self.start)

    def means(self, before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
        """Mean of the days from ``before`` earlier to ``after`` later, and whether the series has them all."""
        w, n = before + after + 1, len(self.value)
        out = np.zeros(n)
        if n >= w:
            for k in range(w):
                out[before:n - after] += self.value[k:n - w + 1 + k]
        return out / w, (self.idx >= before) & (self.idx + after < self.size[self.series])


#: Makes the columns after the keys, and tells for each row the number of its series.
_Figures = Callable[[_Block, np.ndarray], tuple[np.ndarray, list[pa.Array]]]


def _blocks(days: np.ndarray, values: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, _Block]]:
    """Blocks of series with the numbers of their first and last series and all days filled in."""
    at = np.concatenate([[0], np.cumsum(counts)])
    first = np.minimum.reduceat(days, at[:-1])
    size = np.maximum.reduceat(days, at[:-1]) - first + 1
    ends = np.cumsum(size)
    low = 0
    while low < len(size):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] - size[low] + _DAYS, "right")))
        n = size[low:high]
        start = np.cumsum(n) - n
        series = np.repeat(np.arange(high - low), n)
        idx = np.arange(len(series)) - start[series]
        given = slice(at[low], at[high])
        value = np.zeros(len(series))
        value[np.repeat(start - first[low:high], counts[low:high]) + days[given]] = values[given]
        yield low, high, first[low:high][series] + idx, _Block(value, idx, series, start, n)
        low = high


def _each_series(series: DataFrame, keys: Sequence[str], columns: str, figures: _Figures) -> DataFrame:
    """``keys`` and ``columns``, made by ``figures`` from whole series."""
    gathered = series.groupBy(*keys).agg(F.collect_list(F.struct(F.col("day").cast("date").alias("day"), F.col("value").cast("double").alias("value"))).alias("_points"))
    names = [*keys, *T.StructType.fromDDL(columns).names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch.column(len(keys))
            flat = points.flatten()
            days = flat.field("day").view(pa.int32()).to_numpy(zero_copy_only=False).astype(np.int64)
            counts = points.value_lengths().to_numpy(zero_copy_only=False)
            for low, high, day, block in _blocks(days, flat.field("value").to_numpy(zero_copy_only=False), counts):
                of, made = figures(block, day)
                own = [batch.column(k).slice(low, high - low).take(pa.array(of)) for k in range(len(keys))]
                yield pa.RecordBatch.from_arrays([*own, *made], names=names)
    schema = T.StructType([gathered.schema[k] for k in keys] + T.StructType.fromDDL(columns).fields)
    return gathered.mapInArrow(run, schema)


def _dates(day: np.ndarray) -> pa.Array:
    return pa.array(day.astype(np.int32)).view(pa.date32())


def trailing_mean(series: DataFrame, keys: Sequence[str], w: int) -> DataFrame:
    """Mean of each day and the w-1 before it, from the w-th day on (shorter series give nothing)."""
    if w < 1:
        raise ValueError("window must be >= 1")

    def figures(b: _Block, day: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
        mean, whole = b.means(w - 1, 0)
        return b.series[whole], [_dates(day[whole]), pa.array(mean[whole])]
    return _each_series(series, keys, "day date, value double", figures)


def centred_mean(series: DataFrame, keys: Sequence[str], w: int) -> DataFrame:
    """Mean of idx-floor(w/2)..idx+ceil(w/2)-1 when that range lies inside the series, else null."""
    if w < 1:
        raise ValueError("window must be >= 1")

    def figures(b: _Block, day: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
        mean, whole = b.means(w // 2, (w + 1) // 2 - 1)
        return b.series, [_dates(day), pa.array(b.idx.astype(np.int32)), pa.array(mean, mask=~whole)]
    return _each_series(series, keys, "day date, idx int, value double", figures)


def autocorrelation(series: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """acf(k) for k = 0..min(max_lag, n-1); constant series give no rows."""
    def figures(b: _Block, day: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
        off = b.value - (b.sums(b.value) / b.size)[b.series]
        squares = b.sums(off * off)
        of, lags, acf = [], [], []
        for lag in range(min(max_lag, int(b.size.max()) - 1) + 1):
            product = np.zeros(len(off))
            product[lag:] = off[lag:] * off[:len(off) - lag]
            product[b.idx < lag] = 0  # the earlier day belongs to another series
            has = np.flatnonzero((squares > 0) & (b.size > lag))
            of.append(has)
            lags.append(np.full(len(has), lag, np.int32))
            # population variance v = squares / n, so acf = s / n / v = s / squares
            acf.append(b.sums(product)[has] / squares[has])
        return np.concatenate(of), [pa.array(np.concatenate(lags)), pa.array(np.concatenate(acf))]
    return _each_series(series, keys, "lag int, acf double", figures)


def seasonal_decompose(series: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Additive decomposition into trend (centred mean), seasonal and residual.

    Series with period < 2 or fewer than 2 x period points give no rows.
    """
    def figures(b: _Block, day: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
        trend, whole = b.means(period // 2, (period + 1) // 2 - 1)
        rest = b.value - np.where(whole, trend, (b.sums(b.value) / b.size)[b.series])
        phase = b.series * period + b.idx % period
        n = len(b.size) * period
        by_phase = np.bincount(phase, rest, n) / np.maximum(np.bincount(phase, minlength=n), 1)
        # each phase counts once, however many days it has
        seasonal = by_phase[phase] - by_phase.reshape(-1, period).mean(axis=1)[b.series]
        long = (b.size >= 2 * period)[b.series]
        return b.series[long], [_dates(day[long]), pa.array(b.value[long]), pa.array(trend[long], mask=~whole[long]), pa.array(seasonal[long]),
                                pa.array((b.value - trend - seasonal)[long], mask=~whole[long])]
    return _each_series(series if period >= 2 else series.where(F.lit(False)), keys,
                        "day date, value double, trend double, seasonal double, residual double", figures)
