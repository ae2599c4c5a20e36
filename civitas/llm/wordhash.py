"""Words and word shingles of many texts as 64-bit hashes, computed with numpy.

A word is a run of bytes that holds none of the six ASCII blanks (space and 0x09 to
0x0D); A to Z count as lower case. Hashes depend on the bytes alone, so every task on
every machine gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
_BLOCK = 1 << 19  # bytes hashed at once: the working arrays stay in the processor's cache

_BYTES = np.arange(256, dtype=np.uint8)
BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_LETTER = constants(256, 11)
_LETTER[65:91] = _LETTER[97:123]
_PLACE = constants(SHINGLE_WORDS, 12)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    base = np.full(n, _BASE | 1, np.uint64)
    inverse = np.full(n, pow(_BASE | 1, -1, 1 << 64), np.uint64)
    base[:1] = inverse[:1] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


_POWERS = powers(_BLOCK + 1)


def _hash_block(data: bytes, letters: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and the byte at which it starts."""
    raw = np.frombuffer(data, np.uint8)
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = blank[raw]
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    first, last = edge[::2], edge[1::2]
    up, down = _POWERS if len(raw) <= _BLOCK else powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(letters[raw] * up[:len(raw)], out=total[1:])
    return mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)), first


def _pieces(text: bytes, blank: np.ndarray) -> Iterator[bytes]:
    """A long text cut between words into pieces of about the block size."""
    at = 0
    while len(text) - at > _BLOCK:
        raw = np.frombuffer(text, np.uint8, _BLOCK, at)
        cut = np.flatnonzero(blank[raw])
        if len(cut) == 0:  # one word longer than a block
            rest = np.frombuffer(text, np.uint8, len(text) - at, at)
            cut = np.flatnonzero(blank[rest])[:1]
            if len(cut) == 0:
                break
        yield text[at:at + int(cut[-1]) + 1]
        at += int(cut[-1]) + 1
    yield text[at:]


def hashed_words(texts: Sequence[bytes | None], letters: np.ndarray = _LETTER,
                 blank: np.ndarray = BLANK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, words, offsets)``: the word hashes of texts first..last-1.

    The words of text ``first + i`` are ``words[offsets[i]:offsets[i + 1]]``. Short texts
    are hashed together, long ones in pieces; a null text has no words.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or b"") < _BLOCK):
            size += len(texts[last] or b"") + 1
            last += 1
        if size > _BLOCK:
            words = np.concatenate([_hash_block(p, letters, blank)[0] for p in _pieces(texts[first] or b"", blank)])
            yield first, last, words, np.array([0, len(words)])
        else:
            group = [t or b"" for t in texts[first:last]]
            words, at = _hash_block(b"\n".join(group), letters, blank)
            ends = np.cumsum([len(t) + 1 for t in group])
            yield first, last, words, np.concatenate([[0], np.searchsorted(at, ends)])
        first = last


def shingles(words: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Distinct shingles of each text, sorted.

    A text with fewer words than a shingle has one: all its words. No words, no shingle.
    """
    n = len(words)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    rows = mix(sum(padded[k:k + n] * _PLACE[k] for k in range(SHINGLE_WORDS)))
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(rows[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            out.append(mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
