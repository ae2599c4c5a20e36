"""Archives: exact round trips of payloads and single records."""

import hashlib
from urllib.request import url2pathname

import zstandard

from civitas.llm.warc import read_archives, read_frame, records, write_archives

PAGES = [(7, "http://a.example/é x", "<p>same</p>" * 30), (3, "http://b.example/", "<p>same</p>" * 30), (9, None, None), (10, "u", ""),
         (11, "u", "short"), (12, "u", "short"), (13, "http://c.example/\r\nX: y", "é\r\n\r\n" * 500_000), (3, "http://b.example/", "<p>same</p>" * 30),
         (None, "u", "page without a number")]


def test_pages_come_back(spark, tmp_path):
    table = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    index = write_archives(table, tmp_path.as_uri())
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        copy = page_id == 7
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if copy else "response", 3 if copy else None))
    assert sorted(map(str, map(tuple, read_archives(index).collect()))) == sorted(map(str, want))

    row = index.where("record_id = '<urn:page:13>'").first()
    frame = read_frame(row.bundle, row.frame_at, row.frame_bytes)
    [(fields, payload)] = records(frame[row.record_at:row.record_at + row.record_bytes])
    assert payload.decode() == PAGES[6][2] and fields["WARC-Type"] == "response" and "X" not in fields

    with open(url2pathname(row.bundle.removeprefix("file:")), "rb") as f:  # any Zstandard reader takes the whole file
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().count(b"WARC/1.1\r\n") >= 1


def test_no_rows(spark, tmp_path):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), tmp_path.as_uri())).count() == 0
