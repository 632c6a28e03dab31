"""Words of texts as hashes, worked out for whole Arrow columns at once.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BY_PLACE = np.random.default_rng(20).integers(0, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes whose hashes are worked out at once.
BLOCK = 1 << 20


class Words(NamedTuple):
    """Words of the texts from row ``first`` on: text ``k`` of them has words ``bounds[k]:bounds[k + 1]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in a row, and where each begins, with the end of the last; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[at[0]: at[-1]], at - at[0]


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end; none goes from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = ends[joined] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the lower-cased bytes of each span; spans are in order, apart and not empty."""
    out = np.empty(len(begins), np.uint64)
    k = 0
    while k < len(begins):
        stop = max(k + 1, int(np.searchsorted(begins, begins[k] + BLOCK)))
        b, lengths = begins[k:stop], ends[k:stop] - begins[k:stop]
        total = int(lengths.sum())
        starts = np.cumsum(lengths) - lengths
        place = np.arange(total) - np.repeat(starts, lengths)
        letters = LOWER[data[place + np.repeat(b, lengths)]].astype(np.uint64) + np.uint64(1)
        out[k:stop] = np.add.reduceat(letters * _BY_PLACE[place & 4095], starts) + lengths.astype(np.uint64)
        k = stop
    return mix(out)


def blocks(texts: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, bytes, words' bounds by text, words' begins and ends, some texts at a time: about ``size`` bytes, or one text."""
    data, offsets = raw(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        part, at = data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        begins, ends = spans(part, at)
        yield row, part, np.searchsorted(begins, at), begins, ends
        row = stop


def of(texts: pa.Array, size: int = BLOCK) -> Iterator[Words]:
    """Words of all texts, some texts at a time."""
    for row, data, bounds, begins, ends in blocks(texts, size):
        yield Words(row, bounds, hash_spans(data, begins, ends))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside a text, in order, and the texts' bounds among them."""
    h, counts = words.hashes, np.diff(words.bounds)
    if n == 1:
        return h, words.bounds
    grams = h[: max(0, len(h) - n + 1)].copy()
    for k in range(1, n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[k: k + len(grams)]
    whole = np.zeros(len(h) + 1, np.int64)  # texts that a run touches beyond its first word
    np.add.at(whole, words.bounds[1:-1], 1)
    text = np.cumsum(whole)[: len(h)]
    inside = text[: len(grams)] == text[n - 1: n - 1 + len(grams)]
    bounds = np.concatenate([[0], np.cumsum(np.maximum(0, counts - n + 1))])
    return mix(grams[inside]), bounds
