"""Total orders, positions, top-k and pages without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here a
position is computed the distributed way: range-partition by the order, sort within
partitions, take each row's index inside its partition, and add the number of rows
of all earlier partitions (a table with one row per partition, broadcast back).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def frozen(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one intermediate result feeds two branches that must agree row for
    row. The folder is ``spark.checkpoint.dir`` (set by the cluster); the written
    copy also cuts the lineage, so a lost executor does not force a recomputation
    that could split the rows differently.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to be
    reproducible. Cost: one range shuffle, one reliable checkpoint and a count per
    partition. The checkpoint freezes which rows landed in which range partition:
    range bounds come from sampling the input, and when the input itself comes from
    a shuffle two executions may sample differently, so the partition counts and the
    row indices must both be read from the same written copy.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    tagged = frozen(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # one row per partition: a running sum over it is tiny
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_cnt")).alias("_offset"))
    # one row per partition
    out = tagged.join(F.broadcast(offsets), "_pid", "inner")
    return (out.withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_mid", "_pid", "_local", "_offset"))


def group_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               name: str = "rank") -> DataFrame:
    """0-based rank of each row within its key group in ``order`` (a total order).

    The rows are numbered globally by (keys, order) with :func:`global_position`, so
    a group much larger than a partition is spread over many range partitions; the
    rank is that number minus the group's first number (a grouped minimum, joined
    back). Null keys form their own group.
    """
    ordered = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    numbered = global_position(df, ordered, "_gpos")
    firsts = numbered.groupBy(*keys).agg(F.min("_gpos").alias("_gfirst"))
    renamed = firsts
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_g_{k}")
    cond = None
    for k in keys:
        c = numbered[k].eqNullSafe(renamed[f"_g_{k}"])
        cond = c if cond is None else cond & c
    joined = numbered.join(renamed, cond, "inner").drop(*[f"_g_{k}" for k in keys])
    return joined.withColumn(name, F.col("_gpos") - F.col("_gfirst")).drop("_gpos", "_gfirst")


def group_running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str,
                      name: str = "running", partitions: int | None = None) -> DataFrame:
    """Per key, the sum of ``value`` over all rows with ``order`` <= this row's.

    Rows are range-partitioned by (keys, order), so one large key spans several
    partitions; equal (keys, order) values always share a partition. Each partition
    sums locally, and the totals of the key's earlier partitions (one row per
    partition and key) are added back.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = frozen(df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys],
                                          F.col(order).asc())
                    .withColumn("_rs_pid", F.spark_partition_id()))
    local_w = (Window.partitionBy("_rs_pid", *keys).orderBy(order)
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_rs_local", F.sum(value).over(local_w))
    totals = ranged.groupBy("_rs_pid", *keys).agg(F.sum(value).alias("_rs_total"))
    # one row per (partition, key): a key spans at most all partitions
    earlier = (Window.partitionBy(*keys).orderBy("_rs_pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(k).alias(f"_rs_{k}") for k in keys],
                            F.col("_rs_pid").alias("_rs_p"),
                            F.coalesce(F.sum("_rs_total").over(earlier), F.lit(0)).alias("_rs_off"))
    cond = F.col("_rs_pid") == F.col("_rs_p")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_rs_{k}"))
    out = local.join(offsets, cond, "inner")
    return (out.withColumn(name, F.col("_rs_local") + F.col("_rs_off"))
            .drop("_rs_pid", "_rs_local", "_rs_p", "_rs_off", *[f"_rs_{k}" for k in keys]))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` numbered from 1.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each task keeps its own
    top k and only k rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # at most k rows
    return top.withColumn(name, F.row_number().over(w))


def page(df: DataFrame, order: Sequence[Column], page_no: int, page_size: int,
         name: str = "row_no") -> DataFrame:
    """Rows ``(page_no-1)*page_size+1 .. page_no*page_size`` of ``order`` plus totals."""
    if page_no < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    numbered = global_position(df, order, name)
    total = df.select(F.count(F.lit(1))).scalar()
    lo, hi = (page_no - 1) * page_size + 1, page_no * page_size
    pages = F.greatest(F.lit(1).cast("long"), F.ceil(total / F.lit(page_size)).cast("long"))
    return (numbered.where(F.col(name).between(lo, hi))
            .withColumn("total_rows", total).withColumn("total_pages", pages))


def offset_page(df: DataFrame, order: Sequence[Column], offset: int, limit: int,
                name: str = "row_no") -> tuple[DataFrame, int | None]:
    """Rows offset+1 .. offset+limit in ``order`` and the next offset (None at the end).

    One more row than asked for is fetched to learn whether a next page exists.
    """
    if offset < 0 or limit < 1:
        raise ValueError("offset must be >= 0 and limit >= 1")
    numbered = global_position(df, order, name)
    rows = numbered.where(F.col(name).between(offset + 1, offset + limit + 1))
    more = rows.where(F.col(name) == offset + limit + 1).limit(1).count() > 0
    return rows.where(F.col(name) <= offset + limit), (offset + limit if more else None)


def total_pages(total_rows: int, page_size: int) -> int:
    return max(1, math.ceil(total_rows / page_size))
