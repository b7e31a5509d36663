"""A run-length index over a collection of texts, and the long matches it shows.

The Burrows-Wheeler transform lists the character before every suffix in the
order of the suffixes. Repeats make long runs of equal characters, so only the
ends of runs are sampled: each with its text position, the suffix sorted before
it, and the length that both have in common. Between two samples, in text order,
that length falls by one with every position. The samples thus hold the matching
statistics of all positions, which are streamed from them in one pass.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the suffixes in sorted order, and the rank of every position.

    Every text must end in a symbol of its own, so that no two suffixes are equal.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    span = min(63 // bits, 8)
    key = np.zeros(n, np.int64)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(span, np.int64)])
    for k in range(span):
        key = key << bits | padded[k : k + n]
    order = np.argsort(key)
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0
    open_ones = np.arange(n)
    base = np.zeros(n, np.int64)
    key = key[order]
    while True:
        # Suffixes equal so far get the rank at which their group begins.
        new = np.ones(len(order), bool)
        new[1:] = key[1:] != key[:-1]
        heads = np.flatnonzero(new)
        sizes = np.diff(heads, append=len(order))
        first = np.repeat(heads, sizes)
        ranked = base + first
        rank[open_ones[order]] = ranked
        again = np.repeat(sizes > 1, sizes)
        if not again.any():
            break
        open_ones, group = open_ones[order][again], ranked[again]
        key = group << 32 | rank[np.minimum(open_ones + span, n)]
        order = np.argsort(key)
        key = key[order]
        # Groups stay where they are: a rank is the group's first one plus the place within it.
        starts = np.ones(len(key), bool)
        starts[1:] = key[1:] >> 32 != key[:-1] >> 32
        at = np.flatnonzero(starts)
        base = (key >> 32) - np.repeat(at, np.diff(at, append=len(key)))
        span *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    return suffixes, rank[:n]


def common_lengths(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 64) -> np.ndarray:
    """How many symbols agree from positions a and b on."""
    padded = np.concatenate([symbols, np.full(step, -1, symbols.dtype)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, step)
    length = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    while len(going):
        differ = windows[a[going] + length[going]] != windows[b[going] + length[going]]
        some = differ.any(axis=1)
        length[going] += np.where(some, differ.argmax(axis=1), step)
        going = going[~some]
    return length


def repeated_positions(texts: list[bytes], least: int) -> list[np.ndarray]:
    """For every text, (from, to) of the stretches covered by strings of `least` bytes that start elsewhere too."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    symbols = np.zeros(ends[-1], np.int32)
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    symbols[:] = data
    symbols += len(texts)
    symbols[ends - 1] = np.arange(len(texts))
    suffixes, rank = suffix_order(symbols)
    before = symbols[suffixes - 1]  # the transform
    run_heads = np.flatnonzero(before[1:] != before[:-1]) + 1
    sample, neighbour = suffixes[run_heads], suffixes[run_heads - 1]
    # A common length of `least` needs room for it in both texts, and equal symbols at its end.
    room = np.minimum(sample, neighbour) >= 0
    last = np.maximum(sample, neighbour) + least - 1 < len(symbols)
    room &= last
    sample, neighbour = sample[room], neighbour[room]
    alike = symbols[sample + least - 1] == symbols[neighbour + least - 1]
    sample, neighbour = sample[alike], neighbour[alike]
    length = common_lengths(symbols, sample, neighbour)
    long = length >= least
    change = np.zeros(len(symbols) + 1, np.int64)
    for start in (sample[long], neighbour[long]):
        np.add.at(change, start, 1)
        np.add.at(change, start + length[long], -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0])
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    found = edges.reshape(-1, 2)
    owner = np.searchsorted(ends, found[:, 0], side="right")
    found = found - (ends - sizes)[owner][:, None]
    return np.split(found, np.searchsorted(owner, np.arange(1, len(texts))))
