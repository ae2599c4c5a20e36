"""WARC archives in seekable Zstandard bundles.

Records are written in groups, each group a Zstandard frame of its own, and a seek table at
the end of the file lists the frames. An index maps each record to its frame and to its
offset inside the decompressed frame, so one record is read by decompressing one frame.
Equal payloads are stored once: later pages revisit the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.ordering import frozen
from civitas.session import checkpoint_dir
from civitas.sources.tables import read_table

#: Decompressed bytes of a frame and compressed bytes of a bundle, from which a new one starts.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Smaller payloads are always stored in full.
REVISIT_BYTES = 100

# the seek table of the seekable Zstandard format: a skippable frame with one entry for
# each frame (compressed and decompressed size) and a footer
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INDEX = "record_id string, bundle string, frame_at long, frame_bytes long, record_at long, record_bytes long"


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    refers_to: int | None


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page: Page, date: str) -> bytes:
    """One WARC record. A revisit has the payload's digest and length, but not the payload."""
    revisit = page.refers_to is not None
    block = _HTTP + (b"" if revisit else page.payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page.page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{page.digest}", "X-Payload-Length": len(page.payload)}
    if revisit:
        fields |= {"WARC-Refers-To": record_id(page.refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        block = data[end + 4:end + 4 + int(fields["Content-Length"])]
        yield fields, block[block.index(b"\r\n\r\n") + 4:]
        at = end + 4 + len(block) + 4


class _Bundle:
    """A file of frames; nothing but the open frame and the list of frames is in memory."""

    def __init__(self, folder: str):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        name = f"{uuid.uuid4()}.warc.zst"
        self.uri, self.out = f"{folder}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.size, self.open = 0, bytearray()
        self.waiting: list[tuple[str, int, int]] = []

    def add(self, name: str, data: bytes) -> None:
        self.waiting.append((name, len(self.open), len(data)))
        self.open += data

    def end_frame(self) -> list[tuple]:
        if not self.open:
            return []
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.out.write(packed)
        rows = [(name, self.uri, self.size, len(packed), at, size) for name, at, size in self.waiting]
        self.frames.append((len(packed), len(self.open)))
        self.size += len(packed)
        self.open, self.waiting = bytearray(), []
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def _write(folder: str, date: str):
    def index(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.string()] + [pa.int64()] * 4
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], types[k]) for k in range(6)],
                                          names=[c.split()[0] for c in _INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page in map(Page._make, zip(*[c.to_pylist() for c in batch.columns])):
                bundle = bundle or _Bundle(folder)
                bundle.add(record_id(page.page_id), record(page, date))
                if len(bundle.open) >= FRAME_BYTES:
                    yield index(bundle.end_frame())
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle:
            yield index(bundle.end_frame())
            bundle.close()
    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``page_id, url, html`` in bundles under ``folder`` and return their index.

    ``folder`` must be one that all executors share. Of pages with equal payloads of at
    least 100 bytes, the one with the smallest page_id is stored and the others revisit it;
    repeated rows of that page are stored each time. A null html is an empty payload, a
    null url is about:blank. The index has ``record_id, bundle, frame_at, frame_bytes,
    record_at, record_bytes`` and is written before it is returned, so the archives are
    made once. A task that is run again writes new files; the index names only the files
    of tasks that ended well.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    stored = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    linked = rows.join(stored, "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return frozen(linked.select("page_id", "url", "payload", "digest", refers.alias("refers_to")).mapInArrow(_write(folder, date), _INDEX))


def frames(bundle: str) -> list[tuple[int, int]]:
    """Place and size of each frame, from the seek table at the end of the file."""
    files, path = FileSystem.from_uri(bundle)
    with files.open_input_file(path) as f:
        size = f.size()
        n, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        table = f.read_at(8 * n, size - 9 - 8 * n)
    out, at = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        out.append((at, packed))
        at += packed
    return out


def read_frame(bundle: str, frame_at: int, frame_bytes: int) -> bytes:
    files, path = FileSystem.from_uri(bundle)
    with files.open_input_file(path) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(frame_bytes, frame_at))


def _list_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch.column(0).to_pylist():
            found = frames(bundle)
            yield pa.RecordBatch.from_arrays([pa.array([bundle] * len(found), pa.string()), pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.int64())], names=["bundle", "frame_at", "frame_bytes"])


def _page_id(name: str | None) -> int | None:
    return int(number) if name and (number := name[len("<urn:page:"):-1]) else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frame in zip(*[c.to_pylist() for c in batch.columns]):
            rows = []
            for fields, payload in records(read_frame(*frame)):
                kind = fields["WARC-Type"]
                digest = hashlib.sha256(payload).hexdigest() if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha256:")
                size = len(payload) if kind == "response" else int(fields["X-Payload-Length"])
                rows.append((_page_id(fields["WARC-Record-ID"]), size, digest, kind, _page_id(fields.get("WARC-Refers-To"))))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], types[k]) for k in range(5)],
                                             names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles named in the column ``bundle``.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``. The digest
    of a response is computed anew from the payload that was read.
    """
    listed = bundles.select("bundle").distinct().mapInArrow(_list_frames, "bundle string, frame_at long, frame_bytes long")
    return listed.repartition("bundle", "frame_at").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the table of pages in the shared checkpoint folder and read the archives back."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4()}"
    return read_archives(write_archives(read_table(spark, sf_dir, "pages"), folder))
