"""Group-and-aggregate over any table.

``aggregate`` is the generic tool: group by 1..n columns and compute 1..n
(column, function) specs, each named ``<column>_<function>``. Only the referenced
columns are selected, so the Parquet scan reads nothing else. Spark plans a partial
(map-side) aggregate before the shuffle, so a hot group costs one row per task in
the exchange, not its raw rows. Medians are found by rank over range partitions and
joined to the other aggregates, so no task holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.operators.stats import exact_quantiles, join_null_safe

# function name -> builder; count is the non-null count of the column
AGGREGATES = {
    "sum": F.sum,
    "mean": F.avg,
    "count": F.count,
    "median": None,  # by rank, see exact_quantiles
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
}


class AggregateSpecError(ValueError):
    """Raised for an unknown column or function, or a repeated (column, function)."""


def _check_specs(df: DataFrame, group_by: Sequence[str],
                 specs: Sequence[tuple[str, str]]) -> None:
    if not group_by:
        raise AggregateSpecError("group_by needs at least one column")
    if not specs:
        raise AggregateSpecError("at least one aggregate is required")
    columns = set(df.columns)
    for name in list(group_by) + [c for c, _ in specs]:
        if name not in columns:
            raise AggregateSpecError(f"unknown column: {name}")
    seen = set()
    for column, fn in specs:
        if fn not in AGGREGATES:
            raise AggregateSpecError(f"unknown function: {fn}")
        if (column, fn) in seen:
            raise AggregateSpecError(f"duplicate aggregate: {column}_{fn}")
        seen.add((column, fn))


def aggregate(df: DataFrame, group_by: Sequence[str], specs: Sequence[tuple[str, str]],
              max_groups: int | None = None) -> DataFrame:
    """Group ``df`` by ``group_by`` and compute ``specs`` named ``column_function``.

    Nulls in group columns form their own group. ``max_groups`` is an optional guard:
    when set, more groups than that raises instead of truncating.
    """
    _check_specs(df, group_by, specs)
    needed = list(dict.fromkeys(list(group_by) + [c for c, _ in specs]))
    df = df.select(*needed)
    aggs: list[Column] = [AGGREGATES[fn](F.col(c)).alias(f"{c}_{fn}") for c, fn in specs if fn != "median"]
    out = df.groupBy(*group_by).agg(*aggs) if aggs else df.select(*group_by).distinct()
    if max_groups is not None:
        n = out.limit(max_groups + 1).count()
        if n > max_groups:
            raise AggregateSpecError(f"more than {max_groups} groups")
    for c, fn in specs:
        if fn == "median":
            out = join_null_safe(out, exact_quantiles(df, group_by, c, {f"{c}_median": 0.5}), group_by, "left")
    return out.select(*group_by, *[f"{c}_{fn}" for c, fn in specs])
