"""Word and shingle hashes of many texts at once, computed on their UTF-8 bytes.

Words are runs of bytes other than space and the control characters 9-13, with
A-Z lower-cased. A word's hash is a polynomial over its bytes; a shingle's hash
mixes those of its words in order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> _U(30))
    values *= _U(0xBF58476D1CE4E5B9)
    values ^= values >> _U(27)
    values *= _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


@lru_cache(maxsize=1)
def byte_codes(fold_case: bool = True) -> np.ndarray:
    """A 64-bit code for each byte value; with fold_case, A-Z have those of a-z."""
    codes = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base, _U)
    factors[0] = 1
    return np.cumprod(factors)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers of the polynomial's base, or of its inverse, modulo 2**64."""
    room = 1 << max(20, (size - 1).bit_length())
    return _powers(room, pow(_BASE, -1, 1 << 64) if inverse else _BASE)[:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text begins; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, most_bytes: int = 1_000_000):
    """(first, last) rows of consecutive slices of at most most_bytes, or of one text."""
    sizes = np.cumsum(np.diff(text_bytes(texts)[1]))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield first, last
        first = last


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice of texts, and where each text's words begin."""
    data, bounds = text_bytes(texts)
    n = len(data)
    if not n:
        return np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    border = np.zeros(n + 1, bool)
    border[bounds] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | border[1:n]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | border[1:n]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, _U)
    np.cumsum(byte_codes()[data] * powers(n), dtype=_U, out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * powers(n, inverse=True)[first] + (last - first).astype(_U))
    return hashes, np.searchsorted(first, bounds)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and where each text's runs begin.

    A text with fewer words has one run, of all its words; one without words has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    if not len(words):
        return words, bounds
    padded = np.concatenate([words, np.zeros(size - 1, _U)])
    runs = np.zeros(len(words), _U)
    for k in range(size):
        runs = runs * _U(_BASE) + padded[k : k + len(words)]
    runs = mix(runs)
    keep = np.ones(len(words) + size, bool)
    for k in range(1, size):  # the last words of a text begin no whole run
        keep[(bounds[1:] - k)[counts >= k]] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        value = _U(counts[row])
        with np.errstate(over="ignore"):
            for word in words[bounds[row] : bounds[row + 1]]:
                value = value * _U(_BASE) + word
        runs[bounds[row]] = mix(np.array([value]))[0]
        keep[bounds[row]] = True
    keep = keep[: len(words)]
    return runs[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
