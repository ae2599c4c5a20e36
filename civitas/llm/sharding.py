"""Shards of near equal size by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays in one shard. The groups are sized by
Spark. Only a bounded list of parcels reaches the packing itself: every group that is
large against a shard is a parcel, and all others are gathered into a fixed number of
parcels by their hash. A group larger than a whole shard is dealt out over many
parcels by document, because no shard could hold it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.operators.ordering import frozen
from civitas.sources.tables import read_table

SHARDS = 16
#: A group of at least this part of a shard is a parcel of its own.
LARGE = 1 / 64
#: Parcels that take all smaller groups.
GATHERED = 16_384
#: Parts into which a group larger than a shard is dealt.
PARTS = 1024
#: Each shard is numbered in so many sections at once.
SECTIONS = 256


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each size: largest first, each into the fullest bin that still takes it.

    The open bins are kept sorted by the room they have left. A size over the capacity
    raises ValueError.
    """
    if sizes and max(sizes) > capacity:
        raise ValueError(f"a size of {max(sizes)} exceeds the capacity of {capacity}")
    room: list[tuple[int, int]] = []
    bins = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        left, bins[i] = room.pop(at) if at < len(room) else (capacity, len(room))
        insort(room, (left - sizes[i], bins[i]))
    return bins


def even_bins(sizes: Sequence[int], n: int) -> list[int]:
    """Pack into at most ``n`` bins of the smallest capacity that best fit allows."""
    low = max([-(-sum(sizes) // n), *sizes, 1])
    high = 2 * low + 1
    bins = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried, default=0) < n:
            bins, high = tried, middle
        else:
            low = middle + 1
    return bins


def text_bytes() -> Column:
    """UTF-8 bytes of the column ``text`` and one for the record's end; a null has none."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def with_shards(rows: DataFrame, n: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to n-1) to rows of ``doc_id, text_hash, size``; other columns stay."""
    groups = frozen(rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")))
    shard_bytes = max(1, -(-(groups.agg(F.sum("bytes")).first()[0] or 0) // n))
    least = max(1, int(shard_bytes * LARGE))
    large = groups.where(F.col("bytes") >= least).collect()  # at most n / LARGE groups
    small = (groups.where(F.col("bytes") < least).groupBy(F.pmod("text_hash", F.lit(GATHERED)).alias("parcel"))
             .agg(F.sum("bytes").alias("bytes")).collect())
    over = [r.text_hash for r in large if r.bytes > shard_bytes]  # fewer than n groups
    part = F.when(F.col("text_hash").isin(over), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(-1)
    dealt = (rows.where(F.col("text_hash").isin(over)).groupBy("text_hash", part.alias("part"))
             .agg(F.sum("size").alias("bytes")).collect()) if over else []
    parcels = [(r.parcel, None, -1, r.bytes) for r in small] + [(None, r.text_hash, r.part, r.bytes) for r in dealt]
    parcels += [(None, r.text_hash, -1, r.bytes) for r in large if r.bytes <= shard_bytes]
    packed = [(*p[:3], b) for p, b in zip(parcels, even_bins([p[3] for p in parcels], n))]
    table = rows.sparkSession.createDataFrame(packed, "parcel long, text_hash long, part long, shard int")
    # both tables are bounded by the constants above, whatever the number of documents
    alone = F.broadcast(table.where("text_hash IS NOT NULL").select("text_hash", "part", F.col("shard").alias("alone")))
    gathered = F.broadcast(table.where("parcel IS NOT NULL").select("parcel", F.col("shard").alias("gathered")))
    return (rows.withColumn("part", part).join(alone, ["text_hash", "part"], "left")
            .withColumn("parcel", F.pmod("text_hash", F.lit(GATHERED))).join(gathered, "parcel", "left")
            .withColumn("shard", F.coalesce("alone", "gathered")).drop("parcel", "part", "alone", "gathered"))


def sharded(documents: DataFrame, n: int = SHARDS) -> DataFrame:
    """The documents with all their columns and ``shard``, which replaces one of that name."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "shard"]).alias("row"),
                            "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), text_bytes().alias("size"))
    return with_shards(rows, n).select("row.*", "shard")


def shard_slots(documents: DataFrame, n: int = SHARDS) -> DataFrame:
    """Place every document into one of ``n`` shards of near equal bytes.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row
    per input row: ``doc_id, size, text_crc32, law`` ("bytes"), ``shard``, ``slot`` (0, 1,
    2 ... in each shard) and ``grown_shard`` (null: with another shard, all may move).
    A null text counts as empty. Repeated rows each get their own slot.
    """
    rows = frozen(documents.select(
        "doc_id", text_bytes().alias("size"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")))
    placed = with_shards(rows, n).withColumn("section", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SECTIONS)))
    earlier = Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "section").agg(F.count("*").alias("rows"))
              .select("shard", "section", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "section").orderBy("doc_id", "text_hash"))
    return (placed.withColumn("within", within).join(F.broadcast(starts), ["shard", "section"])  # n * SECTIONS rows
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("within") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every row of the table of documents."""
    return shard_slots(read_table(spark, sf_dir, "documents"))
