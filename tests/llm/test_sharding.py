"""Shards: packing, sizes, slots and groups of equal texts."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from civitas.llm.sharding import best_fit_decreasing, shard_slots, sharded


def test_each_size_goes_into_the_fullest_bin_that_takes_it():
    sizes = np.random.default_rng(2).integers(1, 60, 300).tolist()
    left, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, b) for b, room in enumerate(left) if room >= sizes[i]]
        b = min(fits)[1] if fits else len(left)
        left += [] if fits else [100]
        left[b] -= sizes[i]
        want[i] = b
    assert best_fit_decreasing(sizes, 100) == [want[i] for i in range(len(sizes))]
    with pytest.raises(ValueError):
        best_fit_decreasing([5], 4)


def test_even_shards_with_gapless_slots(spark):
    r = np.random.default_rng(6)
    rows = [(i, "x" * int(r.integers(0, 900)) + str(i)) for i in range(3000)] + [(5000 + i, "copy " * 20) for i in range(100)]
    rows += [(7000 + i, "a third of all rows " * 20) for i in range(1500)] + [(8000, None), (8001, ""), (8002, "é"), (8002, "é"), (None, "no id")]
    got = shard_slots(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard", "2 AS size")).collect()
    want = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.size, r.text_crc32)) for r in got)
    slots, size, of_text = defaultdict(list), defaultdict(int), defaultdict(set)
    for row in got:
        slots[row.shard].append(row.slot)
        size[row.shard] += row.size
        of_text[row.text_crc32].add(row.shard)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= 1.05 * min(size.values())
    assert [len(s) for s in of_text.values() if len(s) > 1] == [len(of_text[zlib.crc32(b"a third of all rows " * 20)])]


def test_no_rows_and_own_columns(spark):
    table = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, size string")
    assert shard_slots(table.limit(0)).count() == 0 and sharded(table.limit(0)).count() == 0
    assert sharded(table).columns == ["doc_id", "text", "size", "shard"]
