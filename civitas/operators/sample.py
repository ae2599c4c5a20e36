"""Head, uniform random and stratified samples with explicit, reproducible order.

Storage order means nothing in Spark, so every sampler takes an order key. Random
draws order rows by a seeded 64-bit hash of the whole row, which is reproducible for
a seed regardless of how the input is split into partitions; ``orderBy().limit(n)``
then plans as a per-task top-n, so only n rows per task reach the final merge.
Identical stored copies are numbered and each gets its own hash, so they are drawn
independently; they are interchangeable, so it doesn't matter which copy has which number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.operators.ordering import global_position, top_k
from civitas.operators.stats import join_null_safe

MAX_HEAD = 1000


def head(df: DataFrame, order: Sequence[Column], n: int = 10, name: str = "ord") -> DataFrame:
    """First ``min(n, rows)`` rows in ``order`` numbered from 1 (n in 1..1000)."""
    if not 1 <= n <= MAX_HEAD:
        raise ValueError("n must lie in 1..1000")
    return top_k(df, order, n, name).withColumn(name, F.col(name).cast("int"))


def row_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def with_draw(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_h``, a hash of the row, the seed and the number of the copy."""
    copies = Window.partitionBy("_h").orderBy("_h")
    return df.withColumn("_h", row_hash(df, seed)).withColumn("_h", F.xxhash64("_h", F.row_number().over(copies)))


def random_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducible per seed."""
    if n < 0:
        raise ValueError("n must be >= 0")
    # only hashes are shuffled; the rows themselves are read again for the few that are drawn
    hashed = df.withColumn("_row", row_hash(df, seed))
    copies = hashed.groupBy("_row").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    draws = copies.select("_row", F.explode(F.sequence(F.lit(1), "_n")).alias("_copy")).orderBy(F.xxhash64("_row", "_copy")).limit(n)
    drawn = draws.groupBy("_row").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    rows = hashed.join(drawn, "_row").dropDuplicates(["_row"])
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(df.columns)


def stratified_sample(df: DataFrame, stratum: str, order: Sequence[Column], n: int,
                      seed: int) -> DataFrame:
    """``n`` rows spread over the first ``k = min(strata, n)`` strata by first appearance.

    Each used stratum gives ``min(ceil(n / k), size)`` random rows; any excess over n
    is dropped from the last strata in rank order. The per-stratum top-q filter is
    planned as a window group limit, so each task forwards at most q rows per stratum.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    order_struct = F.struct(*[c for c in order])
    strata = (df.groupBy(stratum).agg(F.min(order_struct).alias("_first"),
                                      F.count(F.lit(1)).alias("_size")))
    ranked = global_position(strata, [F.col("_first").asc()], "stratum_rank")
    k = F.least(F.lit(n), ranked.select(F.count(F.lit(1))).scalar())
    used = ranked.where(F.col("stratum_rank") <= k)
    q = F.ceil(F.lit(n) / k)
    take = F.least(q, F.col("_size"))
    # used strata are at most n rows: their running allocation is a small window
    cum = F.sum(take).over(Window.orderBy("stratum_rank")
                           .rowsBetween(Window.unboundedPreceding, -1))
    alloc = (used.withColumn("_take", take)
             .withColumn("_before", F.coalesce(cum, F.lit(0)))
             .withColumn("_allowed", F.greatest(F.lit(0),
                                                F.least(F.col("_take"),
                                                        F.lit(n) - F.col("_before"))))
             .select(stratum, "stratum_rank", "_allowed"))
    keyed = with_draw(df, seed)
    w = Window.partitionBy(stratum).orderBy("_h")
    limited = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    # at most n used strata by construction
    chosen = join_null_safe(limited, F.broadcast(alloc), [stratum], "inner")
    return (chosen.where(F.col("_rn") <= F.col("_allowed"))
            .drop("_h", "_rn", "_allowed")
            .withColumn("stratum_rank", F.col("stratum_rank").cast("int")))
