"""Near-duplicate documents by b-bit MinHash.

1. One pass over the texts gives each document its number of distinct word shingles and
   32 band keys, each made of the minima of four hash functions over the shingles.
2. Documents with the same shingles become one node.
3. Nodes that share a band key may be alike. They get a packed signature: the low four
   bits of 512 further minima. Counting the differing bits of two signatures, corrected
   for chance agreement, estimates their similarity; only likely pairs go on.
4. Likely pairs are confirmed on the full shingle sets and joined into groups.

Each node is first compared with the smallest node of each of its bands, which already
brings large groups together. Then only nodes that still are in different groups are
compared, so a group of n copies costs about n comparisons. Nodes of a band that very many
share, such as pages made from one template, find each other by their rarest shingles: two
sets that are alike enough always have one of these in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.llm.components import components
from civitas.llm.wordhash import constants, hashed_words, mix, shingles
from civitas.operators.ordering import frozen
from civitas.session import release_shuffle_files
from civitas.sources.tables import read_table

BANDS, BAND_ROWS = 32, 4
LANES, LANE_BITS = 512, 4
#: How far below the threshold an estimate may fall before a pair is given up: three and
#: a half standard deviations of the estimate.
SLACK = 0.07
#: Nodes of one band that are all compared with each other, which takes time with their square; those of a larger
#: band meet by their rarest shingles.
BAND_NODES = 200

_HASHES = constants(2 * (BANDS * BAND_ROWS + LANES), 21).reshape(2, -1)
_BAND_HASHES, _LANE_HASHES = _HASHES[:, :BANDS * BAND_ROWS], _HASHES[:, BANDS * BAND_ROWS:]
_BAND = constants(BANDS * BAND_ROWS, 23).reshape(BANDS, BAND_ROWS)
_SKETCH = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>"


def _minima(sets: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Row i: the minimum of each hash function over set i (no set may be empty)."""
    out = np.empty((len(sets), hashes.shape[1]), np.uint64)
    if not sets:
        return out
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    for k, (times, plus) in enumerate(hashes.T):
        out[:, k] = np.minimum.reduceat(flat * times + plus, starts)
    return out


def _packed(minima: np.ndarray) -> np.ndarray:
    """The low bits of each minimum: word ``w * LANE_BITS + k`` holds bit k of 64 lanes."""
    low = mix(minima).reshape(len(minima), -1, 1, 64)
    bit = (low >> np.arange(LANE_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return (bit << np.arange(64, dtype=np.uint64)).sum(axis=3, dtype=np.uint64).reshape(len(minima), -1)


def _set_key(s: np.ndarray, seed: int) -> int:
    return int(mix(s + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for first, last, words, offsets in hashed_words(texts):
            sets = shingles(words, offsets)
            minima = _minima([s for s in sets if len(s)], _BAND_HASHES).reshape(-1, BANDS, BAND_ROWS)
            keys = mix((minima * _BAND).sum(axis=2, dtype=np.uint64)
                       + np.arange(BANDS, dtype=np.uint64))
            bands = iter(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, last - first),
                batch.column("text_hash").slice(first, last - first),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s, 1) for s in sets], pa.int64()),
                pa.array([_set_key(s, 2) for s in sets], pa.int64()),
                pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the packed signature to texts that have shingles."""
    for batch in batches:
        for first, last, words, offsets in hashed_words(batch.column("text").to_pylist()):
            signature = _packed(_minima(shingles(words, offsets), _LANE_HASHES)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(first, last - first).columns, pa.array(list(signature), pa.list_(pa.int64()))],
                names=[*batch.schema.names, "signature"])


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two signatures from the number of lanes in which they differ."""
    words = [" | ".join(f"({a}[{i}] ^ {b}[{i}])" for i in range(w, w + LANE_BITS))
             for w in range(0, LANES * LANE_BITS // 64, LANE_BITS)]
    differ = " + ".join(f"bit_count({w})" for w in words)
    chance = 2.0 ** -LANE_BITS
    return F.expr(f"(1 - ({differ}) / {LANES}D - {chance}D) / {1 - chance}D")


def _verify(threshold_pct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, key_a, key_b, text_a, text_b = (c.to_pylist() for c in batch.columns)
            sets: dict[bytes, np.ndarray] = {}  # a text in many pairs of the batch is read once
            unique = list({*text_a, *text_b})
            for first, last, words, offsets in hashed_words(unique):
                sets.update(zip(unique[first:last], shingles(words, offsets)))
            ok = []
            for ka, kb, ta, tb in zip(key_a, key_b, text_a, text_b):
                x, y = sets[ta], sets[tb]
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= threshold_pct * (len(x) + len(y) - both)
                          and _set_key(x, 1) == ka and _set_key(y, 1) == kb)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(ok))
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold_pct: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    side = lambda x: texts.select(F.col("node").alias(x), F.col("set_a").alias(f"key_{x}"), F.col("text").alias(f"text_{x}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "key_a", "key_b", "text_a", "text_b").mapInArrow(_verify(threshold_pct), "a long, b long")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose nodes are not yet in one group."""
    for x in ("a", "b"):
        named = groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}"))
        pairs = pairs.join(named, x, "left").withColumn(f"group_{x}", F.coalesce(f"group_{x}", x))
    return pairs.where("group_a != group_b").drop("group_a", "group_b")


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each node, from the text that has its set."""
    for batch in batches:
        nodes, keys, texts = (c.to_pylist() for c in batch.columns)
        for first, last, words, offsets in hashed_words(texts):
            own = [(node, s.view(np.int64)) for node, key, s in zip(nodes[first:last], keys[first:last], shingles(words, offsets))
                   if _set_key(s, 1) == key]
            yield pa.RecordBatch.from_arrays([pa.array([node for node, _ in own], pa.int64()),
                                              pa.array([s for _, s in own], pa.list_(pa.int64()))], names=["node", "shingles"])


def _meetings(sets: DataFrame, crowded: DataFrame, threshold_pct: int) -> DataFrame:
    """Pairs of ``sets`` (``node, shingles``) in different groups that share one of their rarest shingles.

    Sets of x and y shingles with the wanted similarity t share at least t (x + y) / (1 + t). In any
    common order, the first one they share therefore has as many from there on in both sets.
    What all pages of a template share comes last in the order and so doesn't bring them together.

    Only sets of fitting size are compared, and the members of the group that has a shingle
    most often only with others. So neither a large group nor unlike pages around it take
    time with their square.
    """
    rows = sets.join(crowded, "node").select("node", "component", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    counts = (rows.groupBy("shingle", "component").agg(F.count("*").alias("times")).groupBy("shingle").agg(
        F.sum("times").alias("times"), F.count("*").alias("groups"), F.max(F.struct("times", "component"))["component"].alias("main")))
    place = F.row_number().over(Window.partitionBy("node").orderBy("times", "shingle"))
    both = 100 + threshold_pct
    size_class = lambda n: F.floor(F.log(n) * 20)
    least, most = F.expr(f"(n * {threshold_pct} + 99) div 100"), F.expr(f"least(n, {both} * rest div {threshold_pct} - n)")
    first = (rows.join(counts, "shingle").withColumn("rest", F.col("n") - place + 1).where("groups > 1")
             .withColumn("least", least).withColumn("most", most).where("least <= most"))
    small = first.where("most = n").select(
        "shingle", size_class("n").alias("class"), (F.col("component") != F.col("main")).alias("open"), F.struct("n", "node").alias("a"),
        F.col("rest").alias("rest_a"), F.col("component").alias("group_a"))
    large = first.select(
        "shingle", F.explode(F.sequence(size_class("least"), size_class("most"))).alias("class"), F.struct("n", "node").alias("b"),
        F.col("most").alias("most_b"), F.col("least").alias("least_b"), F.col("component").alias("group_b"),
        F.when(F.col("component") == F.col("main"), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False))).alias("open"))
    large = large.withColumn("open", F.explode("open"))
    fits = (F.col("a.n").between(F.col("least_b"), F.col("most_b")) & (threshold_pct * (F.col("a.n") + F.col("b.n")) <= both * F.col("rest_a"))
            & (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")))
    return small.join(large, ["shingle", "class", "open"]).where(fits).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _pairs_by_rarest(crowded: DataFrame, texts: DataFrame, least: float, threshold_pct: int) -> DataFrame:
    """Likely pairs among the nodes of ``crowded`` (``node, component``) that are in different groups."""
    sets = frozen(texts.join(crowded, "node").select("node", "set_a", "text")
                  .mapInArrow(_shingled, "node long, shingles array<long>").dropDuplicates(["node"]))
    pairs = _meetings(sets, crowded, threshold_pct)
    for x in "ab":
        pairs = pairs.join(texts.select(F.col("node").alias(x), F.col("signature").alias(f"sign_{x}")), x)
    return pairs.where(estimated_similarity("sign_a", "sign_b") >= least).select("a", "b")


def _pairs_in_bands(nodes: DataFrame, texts: DataFrame, groups: DataFrame, least: float, threshold_pct: int) -> DataFrame:
    """Likely pairs that share a band but not a group."""
    signed = texts.select("node", "signature").join(nodes.select("node", "bands"), "node")
    rows = (nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            .select("node", "component", F.posexplode("bands").alias("band", "key")))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                    F.max("component").alias("high")).where("low < high").select("key", "size")
    rows = frozen(rows.join(sizes, "key"))
    full = rows.where(F.col("size") <= BAND_NODES).select("key", "node", "component", "band").join(signed, "node")
    left, right = (full.toDF("node", "key", "component", "band", "signature", "bands").toDF(
        f"node_{x}", f"key_{x}", f"group_{x}", f"band_{x}", f"sign_{x}", f"bands_{x}") for x in "ab")
    # a pair with several bands in common comes from the first of them; if that one is large, by its rarest shingles
    alike = ((estimated_similarity("sign_a", "sign_b") >= least)
             & ~F.expr("arrays_overlap(slice(bands_a, 1, band_a), slice(bands_b, 1, band_a))"))
    pairs = (left.join(right, (F.col("key_a") == F.col("key_b")) & (F.col("group_a") < F.col("group_b")) & alike)
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    crowded = rows.where(F.col("size") > BAND_NODES).select("node", "component").distinct()
    if not crowded.isEmpty():
        pairs = pairs.union(_pairs_by_rarest(frozen(crowded), texts, least, threshold_pct))
    return pairs.distinct()


def near_duplicates(documents: DataFrame, threshold_pct: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at
    least ``threshold_pct`` percent, directly or through others.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of the group) and ``kept`` (this is that document). A null or blank
    text has no shingles and is a group of its own; a text of one to four words has one
    shingle. Rows without a doc_id are grouped with no other row and come back with a
    null component and ``kept`` false. Repeated rows give repeated results. ``text_hash`` tells rows with one
    doc_id and different texts apart.
    """
    release_shuffle_files(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    sketches = frozen(docs.mapInArrow(_sketches, _SKETCH))
    named = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = frozen(named.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    least = threshold_pct / 100 - SLACK

    rows = nodes.select("node", F.explode("bands").alias("key"))
    hubs = rows.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub < top")
    shared = frozen(rows.join(hubs, "key").select("node", "hub").distinct())
    wanted = shared.select("node").distinct().join(nodes.select("node", "set_a"), "node")
    texts = frozen(docs.join(wanted, docs["doc_id"] == wanted["node"]).where(F.trim(F.col("text").cast("string")) != "")
                   .select("node", "set_a", "text").mapInArrow(_signed, "node long, set_a long, text binary, signature array<long>"))

    near = shared.where("node > hub").toDF("a", "b")
    for x in ("a", "b"):
        near = near.join(texts.select(F.col("node").alias(x), F.col("signature").alias(f"sign_{x}")), x)
    near = frozen(near.select("a", "b", estimated_similarity("sign_a", "sign_b").alias("alike")).where(F.col("alike") >= least))

    links = frozen(_confirmed(near.groupBy("a").agg(F.max_by("b", "alike").alias("b")), texts, threshold_pct))
    groups = components(links)
    links = frozen(links.union(_confirmed(_apart(near, groups), texts, threshold_pct)))
    groups = components(links)
    links = links.union(_confirmed(_pairs_in_bands(nodes, texts, groups, least, threshold_pct), texts, threshold_pct))
    return _labelled(sketches, nodes, components(links))


def _labelled(sketches: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    label = nodes.join(groups, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return (sketches.select("doc_id", "text_hash", "n_shingles", "set_a", "set_b").join(label, ["set_a", "set_b"], "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
            .select("doc_id", "n_shingles", "component_id", "kept", "text_hash"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents that stand for their near-duplicate group, with all columns.

    A row that is repeated stays once. Rows without a doc_id are compared too, under a
    number made from their text that is larger than any usual doc_id: such a row stays if
    no other document is like it.
    """
    keys = ("_kept_id", "_kept_hash")
    text_hash = F.xxhash64(F.col("text").cast("binary"))
    known = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(text_hash, 2) + F.lit(1 << 62))
    kept = near_duplicates(documents.select(known.alias("doc_id"), "text")).where("kept").select(
        F.col("doc_id").alias(keys[0]), F.col("text_hash").alias(keys[1])).distinct()
    rows = documents.select(F.struct("*").alias("_row"), known.alias(keys[0]), text_hash.alias(keys[1])).join(kept, list(keys), "left_semi")
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    return rows.withColumn("_copy", first).where("_copy = 1").select("_row.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the table of documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
