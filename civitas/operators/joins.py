"""Equi-joins on same-named keys, and the size of a join before it runs.

``join_tables`` keeps SQL semantics: null keys never match but keep their row on a
preserved side; the key appears once (left value, right value for right-only rows);
overlapping non-key columns of the right side get a ``_right`` suffix.
``join_size`` counts the output of a join from per-key counts of both sides, so the
join itself is never executed to learn whether it is too big.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KINDS = {"inner": "inner", "left": "left", "right": "right", "full": "full",
              "outer": "full"}


def _check_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> list[str]:
    keys = [on] if isinstance(on, str) else list(on)
    if not keys or any(not k for k in keys):
        raise ValueError("join keys must be non-empty column names")
    for k in keys:
        if k not in left.columns or k not in right.columns:
            raise ValueError(f"join key {k!r} must exist on both sides")
    return keys


def join_tables(left: DataFrame, right: DataFrame, on: Sequence[str] | str,
                how: str = "inner") -> DataFrame:
    """Join on same-named keys as inner, left, right or full outer join."""
    if how not in JOIN_KINDS:
        raise ValueError(f"unknown join type: {how}")
    keys = _check_keys(left, right, on)
    overlap = [c for c in right.columns if c in left.columns and c not in keys]
    for c in overlap:
        right = right.withColumnRenamed(c, f"{c}_right")
    # USING join: one key column, coalesced for full outer, right value for right joins
    return left.join(right, on=keys, how=JOIN_KINDS[how])


def join_size(left: DataFrame, right: DataFrame, on: Sequence[str] | str,
              how: str = "inner") -> DataFrame:
    """One row: the exact number of rows ``join_tables`` would return.

    Inner = sum over keys of left count x right count; outer kinds add the rows of
    the preserved side whose key has no partner (null keys never have one).
    """
    keys = _check_keys(left, right, on)
    kind = JOIN_KINDS[how]
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    lc = left.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_r"))
    both = lc.join(rc, keys, "full")
    l_, r_ = F.coalesce("_l", F.lit(0)), F.coalesce("_r", F.lit(0))
    total = F.sum(l_ * r_)
    if kind in ("left", "full"):
        total = total + F.sum(F.when(F.col("_r").isNull(), l_).otherwise(0))
    if kind in ("right", "full"):
        total = total + F.sum(F.when(F.col("_l").isNull(), r_).otherwise(0))
    counted = both.agg(F.coalesce(total, F.lit(0)).cast("long").alias("rows"))
    extra = F.lit(0)
    if kind in ("left", "full"):
        extra = extra + left.where(~not_null).select(F.count(F.lit(1))).scalar()
    if kind in ("right", "full"):
        extra = extra + right.where(~not_null).select(F.count(F.lit(1))).scalar()
    return counted.select((F.col("rows") + extra).cast("long").alias("rows"))


class JoinTooLarge(RuntimeError):
    """The join would return more rows than the cap and ``force`` was not set."""


def guarded_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str,
                 how: str = "inner", cap: int = 1_000_000,
                 force: bool = False) -> tuple[DataFrame, bool]:
    """Join after checking its size: refuse above ``cap``, or clip with ``force``.

    Returns (rows, exceeded). The size check reads one number on the driver.
    """
    rows = join_size(left, right, on, how).first()["rows"]
    exceeded = rows > cap
    out = join_tables(left, right, on, how)
    if exceeded and not force:
        raise JoinTooLarge(f"join would return {rows} rows, more than {cap}")
    return (out.limit(cap) if exceeded else out), exceeded
