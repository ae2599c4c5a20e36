"""Suffix arrays and common prefixes of byte strings by induced sorting, with numpy.

The sort moves whole buckets at once instead of single suffixes: all suffixes that start
with one byte are placed, in order, by those that follow them by one position.
"""

from __future__ import annotations

import numpy as np

from civitas.llm.wordhash import constants, mix, powers

_BYTE = constants(256, 51)


def _is_smaller_type(t: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last suffix is larger."""
    step = np.diff(t.astype(np.int16), append=-1)
    at = np.where(step != 0, np.arange(len(t)), len(t))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _by_first_byte(t: np.ndarray, places: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append the places to the lists of their bytes, keeping their order."""
    keys = t[places]
    order = np.argsort(keys, kind="stable")
    ends = np.cumsum(np.bincount(keys, minlength=256))
    places = places[order]
    for c in np.flatnonzero(np.diff(ends, prepend=0)):
        into[c].append(places[(ends[c - 1] if c else 0):ends[c]])


def _with_run(t: np.ndarray, c: int, placed: list[np.ndarray]) -> np.ndarray:
    """The suffixes of a bucket followed by those that run into them through the same byte."""
    every = list(placed)
    new = np.concatenate(placed) if placed else np.empty(0, np.int64)
    while len(new):
        new = new[new > 0] - 1
        new = new[t[new] == c]
        every.append(new)
    return np.concatenate(every) if every else new


def _induce(t: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the leftmost smaller ones in order."""
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _by_first_byte(t, leftmost, seeds)
    larger[t[-1]].append(np.array([len(t) - 1]))
    ready: list[np.ndarray] = []
    for c in range(256):
        ready.append(_with_run(t, c, larger[c]))
        source = np.concatenate([ready[c], *seeds[c]])
        before = source[source > 0] - 1
        _by_first_byte(t, before[t[before] > c], larger)
    out = []
    for c in range(255, -1, -1):
        placed = _with_run(t, c, smaller[c])
        source = np.concatenate([placed, ready[c][::-1]])
        before = source[source > 0] - 1
        _by_first_byte(t, before[t[before] < c], smaller)
        out += [placed, ready[c][::-1]]
    return np.concatenate(out)[::-1]


def _sorted_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, by doubling the length that is sorted.

    Only names that still are shared by several suffixes are looked at again.
    """
    rank = np.unique(names, return_inverse=True)[1]
    start = np.cumsum(np.bincount(rank)) - np.bincount(rank)
    rank = start[rank]
    length, n = 1, len(names)
    open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(open_):
        follow = np.where(open_ + length < n, rank[np.minimum(open_ + length, n - 1)] + 1, 0)
        key = rank[open_] * (n + 1) + follow
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        old = rank[open_]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.concatenate([[True], old[1:] != old[:-1]])
        place = np.arange(len(open_))
        first = np.maximum.accumulate(np.where(group, place, 0))
        rank[open_] = old + np.maximum.accumulate(np.where(new, place, 0)) - first
        alone = new & np.concatenate([new[1:], [True]])
        open_ = open_[~alone]
        length *= 2
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out


def suffix_array(t: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of the bytes ``t`` in order."""
    if len(t) == 0:
        return np.empty(0, np.int64)
    smaller = _is_smaller_type(t)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        by_piece = _induce(t, leftmost)
        is_leftmost = np.zeros(len(t), bool)
        is_leftmost[leftmost] = True
        by_piece = by_piece[is_leftmost[by_piece]]
        # a piece reaches to the next leftmost smaller suffix; equal pieces get one name
        up, down = powers(len(t) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[t] * up[:len(t)])])
        ends = np.append(leftmost[1:] + 1, len(t))
        digest = np.zeros(len(t), np.uint64)
        digest[leftmost] = mix((total[ends] - total[leftmost]) * down[leftmost] + (ends - leftmost).astype(np.uint64))
        digest[leftmost[-1]] += np.uint64(1)  # the last piece also holds the end
        names = np.zeros(len(t), np.int64)
        names[by_piece] = np.cumsum(np.concatenate([[0], digest[by_piece][1:] != digest[by_piece][:-1]]))
        leftmost = leftmost[_sorted_names(names[leftmost])]
    return _induce(t, leftmost)


def common_prefixes(t: np.ndarray, order: np.ndarray, enough: int | None = None) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in order.

    With ``enough``, values from there on may be too small, but not below it; this bounds
    the work on long repeats.

    Where the bytes before both suffixes agree, the value is that of the position before
    less one. Only the other positions are compared byte by byte.
    """
    n = len(t)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    follows = (place > 0) & (before > 0)
    follows[follows] = t[place[follows] - 1] == t[before[follows] - 1]
    if enough:
        follows &= place % enough != 0
    a = np.flatnonzero(~follows)
    b, shared = before[a], np.zeros(len(a), np.int64)
    padded = np.concatenate([t, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    going = np.flatnonzero(b >= 0)
    while len(going):
        x, y = a[going] + shared[going], b[going] + shared[going]
        differ = words[np.minimum(x, n)] != words[np.minimum(y, n)]
        step = np.where(differ.any(axis=1), differ.argmax(axis=1), 8)
        step = np.minimum(step, n - np.maximum(x, y))
        shared[going] += step
        going = going[(step == 8) & (shared[going] < 2 * (enough or n))]
    value = np.zeros(n, np.int64)
    value[a] = shared + a
    return value[np.maximum.accumulate(np.where(follows, 0, place))] - place
