"""Suffix arrays against plain sorting."""

import numpy as np
import pytest

from civitas.llm.suffixes import common_prefixes, suffix_array

RANDOM = np.random.default_rng(5)
TEXTS = [b"", b"a", b"aaaaaaa", b"banana", b"mississippi" * 3, b"\x00\xff\x00\xff\x00", bytes(range(256)) * 2, b"abab" * 40 + b"b"] + [
    bytes(RANDOM.integers(0, k, n, dtype=np.uint8)) for k in (2, 3, 256) for n in (5, 50, 700)]


@pytest.mark.parametrize("text", TEXTS)
def test_order_and_prefixes_match_plain_sorting(text):
    t = np.frombuffer(text, np.uint8)
    want = sorted(range(len(text)), key=lambda i: text[i:])
    order = suffix_array(t)
    assert order.tolist() == want
    if text:
        shared = common_prefixes(t, order)
        for i, j in zip(want, want[1:]):
            a, b = text[i:], text[j:]
            assert shared[j] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
