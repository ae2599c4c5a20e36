"""Column profile of any table: type, nulls, approximate distinct count, samples.

All counts come from one aggregation over the table (distinct counts from
HyperLogLog sketches). Sample values come from the first rows of the table. Only a column
with too few values there is searched further, by itself, and each task keeps no more
than the rows that can be samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civitas.operators.ordering import frozen

SAMPLES = 5
#: First rows of the table that are looked through for samples of all columns at once.
FIRST_ROWS = 100


def render(c: Column, dtype: T.DataType) -> Column:
    """Text form of a value: timestamps as ISO 8601 UTC, the rest as Spark casts them."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def _texts(df: DataFrame, keys: Sequence[str], fields: Sequence[T.StructField]) -> DataFrame:
    """``keys, column_name, text`` of all values of ``fields`` that are not null."""
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), render(F.col(f.name), f.dataType).alias("text"))
        for f in fields])).alias("_v")).select(*keys, "_v.*").where(F.col("text").isNotNull())


def _samples(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``column_name, samples``: the first values of each column in ``order``."""
    keys = [f"_o{j}" for j in range(len(order))]
    keyed = df.select("*", *[F.col(o).alias(k) for o, k in zip(order, keys)])
    first = frozen(keyed.orderBy(*keys).limit(FIRST_ROWS))
    texts = _texts(first, keys, df.schema.fields)
    found = {r["column_name"]: r["count"] for r in texts.groupBy("column_name").count().collect()}
    for f in df.schema.fields:
        if found.get(f.name, 0) < SAMPLES:
            own = keyed.where(render(F.col(f.name), f.dataType).isNotNull()).orderBy(*keys).limit(SAMPLES)
            texts = texts.where(F.col("column_name") != f.name).union(_texts(own, keys, [f]))
    w = Window.partitionBy("column_name").orderBy(*keys)  # at most FIRST_ROWS rows
    top = texts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= SAMPLES)
    return (top.groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("_rn", "text"))).alias("_s"))
            .select("column_name", F.transform("_s", lambda x: x["text"]).alias("samples")))


def describe(df: DataFrame, order: Sequence[str], exact: bool = False,
             lg_k: int = 14) -> DataFrame:
    """One row per column in schema order with its profile and the table's row count.

    Distinct counts come from mergeable HyperLogLog sketches (2^lg_k buckets, about
    0.8 % relative error at the default), built per task with no shuffle of the
    values; ``exact=True`` counts distinct values exactly instead.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"_nn{i}"))
        distinct = (F.count_distinct(c) if exact else
                    F.hll_sketch_estimate(F.hll_sketch_agg(render(c, f.dataType), lg_k)))
        aggs.append(distinct.alias(f"_d{i}"))
    counts = df.agg(*aggs)
    per_col = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                 F.col(f"_d{i}").cast("double").alias("distinct_approx"),
                 F.col("_rows").alias("row_count"))
        for i, f in enumerate(fields)])).alias("c")).select("c.*")

    out = per_col.join(_samples(df, order), "column_name", "left")
    return out.select(F.col("position").cast("int"), "column_name", "data_type",
                      (F.col("null_count") > 0).alias("nullable"),
                      F.col("null_count").cast("long"), "distinct_approx",
                      F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
                      F.col("row_count").cast("long"))
