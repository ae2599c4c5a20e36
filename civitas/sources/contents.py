"""Records of landed csv, json and jsonl files.

A file is one row; its records are read one after another and handed on in small batches, so
that a very long file takes no more memory than its text.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from civitas.functions.json_text import DECODER, HALF_CHARACTER, cell_text, decoded, json_text

BATCH_RECORDS, BATCH_CHARS = 4096, 1 << 22
RECORDS = "file_id string, row_no long, values map<string,string>, reason string"
_BLANKS = re.compile(r"[ \t\r\n]*")

#: Place in the file (None: the whole file), columns (None: bad), reason.
Record = tuple[int | None, dict | None, str | None]


def csv_records(body: str) -> Iterator[Record]:
    """Records below the header line. Lines end in LF or CRLF, and empty ones don't count."""
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.StringIO(body, newline="\n"), strict=True)
    header, place = None, 0
    while True:
        try:
            row = next(rows, None)
        except csv.Error:
            row = "quotes"
        if row is None:
            return
        if header is None and row == "quotes":
            yield None, None, "header"
            return
        if not row:
            continue
        if header is None:
            header = row
            continue
        place += 1
        if row == "quotes" or len(row) != len(header):
            yield place, None, "quotes" if row == "quotes" else "number of fields"
        else:
            yield place, {name: value or None for name, value in zip(header, row)}, None


def jsonl_records(body: str) -> Iterator[Record]:
    """One object per line; blank lines don't count."""
    place = 0
    for line in io.StringIO(body, newline="\n"):
        if line.strip():
            place += 1
            try:
                value = decoded(line)
            except ValueError:
                yield place, None, "not JSON"
                continue
            if isinstance(value, dict):
                yield place, {k: cell_text(v) for k, v in value.items()}, None
            else:
                yield place, None, "not an object"


def _elements(body: str) -> Iterator[dict]:
    """The objects of a JSON array, decoded one by one; ValueError if it is anything else."""
    halves = HALF_CHARACTER.search(body)
    after = lambda at: _BLANKS.match(body, at).end()
    at = after(0)
    if body[at:at + 1] != "[":
        raise ValueError("not an array")
    at = after(at + 1)
    more = body[at:at + 1] != "]"
    while more:
        value, at = DECODER.raw_decode(body, at)
        if not isinstance(value, dict):
            raise ValueError("not an object")
        if halves:
            json_text(value).encode()
        yield value
        at = after(at)
        more = body[at:at + 1] == ","
        at = after(at + 1) if more else at
    if body[at:at + 1] != "]" or after(at + 1) < len(body):
        raise ValueError("not one array")


def json_records(body: str) -> Iterator[Record]:
    """The objects of one array. The whole text is read before the first one is handed on."""
    try:
        for _ in _elements(body):
            pass
    except (ValueError, RecursionError):
        yield None, None, "not an array of objects"
        return
    for place, value in enumerate(_elements(body), 1):
        yield place, {k: cell_text(v) for k, v in value.items()}, None


READERS = {"csv": csv_records, "json": json_records, "jsonl": jsonl_records}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.string()]
    names = ["file_id", "row_no", "values", "reason"]
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    for given in batches:
        for k in range(len(given)):
            file_id, kind, body = (column[k].as_py() for column in given.columns)
            for place, values, reason in READERS[kind](body.removeprefix("﻿")):
                rows.append((file_id, place, None if values is None else list(values.items()), reason))
                size += sum(len(v or "") for v in (values or {}).values())
                if len(rows) >= BATCH_RECORDS or size >= BATCH_CHARS:
                    yield batch()
                    rows, size = [], 0
    if rows:
        yield batch()


def records(files: DataFrame) -> DataFrame:
    """``file_id, row_no, values, reason`` for each record of ``files`` (``file_id, format, body``).

    ``row_no`` is the place among the file's records, good and bad, from 1. A bad record has
    a ``reason`` and no ``values``; a file that can't be read at all is one such row without
    ``row_no``. Values are text: strings as they are, numbers as written, nested ones as JSON.
    Empty csv fields are null. Files without a body or in another format have no records.
    """
    known = files.where(files["format"].isin(*READERS) & files["body"].isNotNull())
    return known.select("file_id", "format", "body").mapInArrow(_read, RECORDS)
