"""Removal of long repeated passages with suffix arrays.

A byte goes if a 400-byte string that covers it also starts anywhere else in the corpus.

1. Each 400-byte window is assigned to the smallest hash of a short string in it, its
   anchor. Equal windows have equal anchors, so only windows with the same anchor need to
   be compared. Neighbouring windows with one anchor form a stretch of some 600 bytes.
2. A stretch that occurs twice is repeated as a whole; an anchor with a single stretch
   repeats nothing. This takes counts of hashes, not texts.
3. Where one anchor has different stretches, one copy of each goes to a shard by its
   anchor. Each shard sorts its suffixes by induced sorting; suffixes that share 400 bytes
   stand together in the suffix array and are marked.
4. An anchor with too many stretches for one shard has its windows counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.llm.suffixes import common_prefixes, suffix_array
from civitas.llm.wordhash import constants, mix, powers
from civitas.operators.ordering import frozen
from civitas.sources.tables import read_table

LENGTH = 400
_ANCHOR = 24
#: Bytes hashed at once.
_BLOCK = 1 << 19
#: Bytes of stretches whose suffixes are sorted together, and stretches of one anchor up to which they are.
SHARD_BYTES = 1 << 21
ANCHOR_STRETCHES = 20_000

_BYTE = constants(256, 61)
_UP, _DOWN = powers(_BLOCK + 2 * LENGTH)


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


class _Hashes:
    """Hashes of all substrings of a block, from running sums."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * _UP[:len(raw)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * _DOWN[start] + (end - start).astype(np.uint64))


def _blocks(texts: list[bytes | None], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into blocks: ``data``, and per part its text, place in the block and place in the text."""
    parts: list[tuple[bytes, int, int]] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, max(0, len(text or b"") - length + 1), _BLOCK):
            part = text[at:at + _BLOCK + length - 1]
            if parts and size + len(part) > _BLOCK:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((part, i, at))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[bytes, int, int]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    places = np.cumsum([0] + [len(p[0]) for p in parts])
    return b"".join(p[0] for p in parts), np.array([p[1] for p in parts]), places, np.array([p[2] for p in parts])


def _stretches(length: int):
    """Stretches of every text: ``anchor, stretch`` (hashes), ``start, end`` (bytes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, text, places, offset in _blocks(batch.column("text").to_pylist(), length):
                hashes = _Hashes(data)
                at = np.arange(len(data) - _ANCHOR + 1)
                short = (hashes.of(at, at + _ANCHOR) & ~np.uint64((1 << 20) - 1)) | at.astype(np.uint64)
                anchor = (_window_minimum(short, length - _ANCHOR + 1) & np.uint64((1 << 20) - 1)).astype(np.int64)
                start = np.arange(len(anchor))
                part = np.searchsorted(places, start, "right") - 1
                inside = start + length <= places[part + 1]
                start, anchor, part = start[inside], anchor[inside], part[inside]
                first = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])])
                last = np.concatenate([first[1:], [True]])
                begin, end, anchor, part = start[first], start[last] + length, anchor[first], part[first]
                shift = offset[part] - places[part]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_hash").take(pa.array(text[part])),
                     pa.array(hashes.of(anchor, anchor + _ANCHOR).view(np.int64)), pa.array(hashes.of(begin, end).view(np.int64)),
                     pa.array(begin + shift), pa.array(end + shift)],
                    names=["text_hash", "anchor", "stretch", "start", "end"])
    return run


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]


def repeated_windows(pieces: list[bytes], length: int) -> np.ndarray:
    """For each byte of the joined pieces, whether a window that starts there and stays in
    its piece also starts elsewhere in one of the pieces."""
    t = np.frombuffer(b"".join(pieces), np.uint8)
    valid = np.zeros(len(t), bool)
    at = 0
    for p in pieces:
        valid[at:at + max(0, len(p) - length + 1)] = True
        at += len(p)
    order = suffix_array(t)
    group = np.cumsum(common_prefixes(t, order, length)[order] < length)
    ordered = valid[order]
    out = np.zeros(len(t), bool)
    out[order] = ordered & (np.bincount(group, ordered)[group] > 1)
    return out


def _sorted_shards(length: int):
    """Repeated parts of the stretches that occur once; rows come sorted by anchor."""
    schema = ["text_hash", "start", "end"]

    def found(rows: list[tuple]) -> pa.RecordBatch:
        flags = repeated_windows([r[4] for r in rows], length)
        out: list[tuple[int, int, int]] = []
        at = 0
        for _, text_hash, start, single, piece in rows:
            if single:
                a, b = _spans(flags[at:at + len(piece)])
                out += [(text_hash, start + x, start + y - 1 + length) for x, y in zip(a.tolist(), b.tolist())]
            at += len(piece)
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(3)], names=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield found(held)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted stretches out of their texts."""
    for batch in batches:
        hashes, texts, wanted = (c.to_pylist() for c in batch.columns)
        rows = [(w["anchor"], h, w["start"], w["single"], t[w["start"]:w["end"]]) for h, t, ws in zip(hashes, texts, wanted) for w in ws]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], types[k]) for k in range(5)],
                                         names=["anchor", "text_hash", "start", "single", "piece"])


def _each_window(length: int):
    """Hash of every window of the pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_hash, start, single, piece in zip(*[batch.column(c).to_pylist() for c in ("text_hash", "start", "single", "piece")]):
                at = np.arange(len(piece) - length + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), text_hash)), pa.array(at + start), pa.array(np.full(len(at), single)),
                     pa.array(_Hashes(piece).of(at, at + length).view(np.int64))], names=["text_hash", "start", "single", "window"])
    return run


def repeated_parts(rows: DataFrame, texts: DataFrame, length: int = LENGTH,
                   anchor_stretches: int = ANCHOR_STRETCHES) -> DataFrame:
    """``text_hash, start, end`` of the repeated parts of each text; parts may overlap.

    ``rows`` has every document, ``texts`` each text once, both as ``text_hash, text``.
    """
    stretches = frozen(rows.mapInArrow(_stretches(length), "text_hash long, anchor long, stretch long, start long, end long")
                       .groupBy("text_hash", "anchor", "stretch", "start", "end").agg(F.count("*").alias("n")))
    kinds = frozen(stretches.groupBy("anchor", "stretch").agg(
        F.sum("n").alias("n"), F.min(F.struct("text_hash", "start", "end")).alias("at")))
    whole = stretches.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"])
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    wanted = (kinds.join(mixed, "anchor").groupBy("at.text_hash").agg(F.collect_list(F.struct(
        "anchor", "at.start", "at.end", (F.col("n") == 1).alias("single"),
        (F.col("kinds") > anchor_stretches).alias("many"))).alias("wanted")))
    cut = "anchor long, text_hash long, start long, single boolean, piece binary"
    pieces = lambda many: (texts.join(wanted, "text_hash").select(
        "text_hash", "text", F.filter("wanted", lambda w: w["many"] == many).alias("wanted")).mapInArrow(_cut, cut))
    parts = whole.select("text_hash", "start", "end").union(
        pieces(False).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_sorted_shards(length), "text_hash long, start long, end long"))
    if not mixed.where(F.col("kinds") > anchor_stretches).isEmpty():
        windows = pieces(True).mapInArrow(_each_window(length), "text_hash long, start long, single boolean, window long")
        twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
        parts = parts.union(windows.where("single").join(twice, "window")
                            .select("text_hash", "start", (F.col("start") + length).alias("end")))
    return parts


def merged(parts: DataFrame) -> DataFrame:
    """``text_hash, spans`` from ``text_hash, start, end``: parts that overlap or touch become one span."""
    ordered = Window.partitionBy("text_hash").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    numbered = (parts.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
                .withColumn("span", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    spans = numbered.groupBy("text_hash", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remaining_texts(documents: DataFrame, length: int = LENGTH, anchor_stretches: int = ANCHOR_STRETCHES) -> DataFrame:
    """What is left of each text without every byte that lies in a string of ``length`` bytes found more than once.

    ``documents`` needs ``doc_id, text``; other columns are ignored. Returns a row per
    input row: ``doc_id, n_bytes`` of the whole text, ``spans`` (maximal removed runs as
    ``start, end`` in bytes, end exclusive) and ``kept``, the remaining bytes, which may
    begin or end inside a character. A null text counts as empty. Repeats within a text
    count, overlapping ones too, and repeated rows remove each other.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    texts = rows.groupBy("text_hash").agg(F.first("text").alias("text"))
    spans = merged(repeated_parts(rows.select("text_hash", "text"), texts, length, anchor_stretches))
    cut = (texts.join(spans, "text_hash", "left").withColumn("n_bytes", F.octet_length("text").cast("long"))
           .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>"))))
    between = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), "spans.end"), F.concat("spans.start", F.array("n_bytes")),
                         lambda a, b: F.substring("text", (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    kept = cut.select("text_hash", "n_bytes", "spans", F.array_join(between, "").cast("binary").alias("kept"))
    return rows.select("doc_id", "text_hash").join(kept, "text_hash").drop("text_hash")


def _figures() -> list[Column]:
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return [F.col("doc_id"), F.col("n_bytes"), removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256")]


def without_repeats(documents: DataFrame, length: int = LENGTH, anchor_stretches: int = ANCHOR_STRETCHES) -> DataFrame:
    """Figures of ``remaining_texts``: ``doc_id, n_bytes, n_removed, n_spans`` and ``kept_sha256`` of the remaining bytes."""
    return remaining_texts(documents, length, anchor_stretches).select(_figures())


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every row of the table of documents without its repeated passages.

    ``text`` is the remaining text; a character that was cut in two shows as U+FFFD.
    """
    remaining = remaining_texts(read_table(spark, sf_dir, "documents"))
    return remaining.select(*_figures(), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
