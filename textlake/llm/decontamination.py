"""Find passages of benchmark items in documents, light edits included, by q-gram lemma filtering.

If an excerpt of ``m`` bytes of an item occurs in a text with at most ``e``
edits, then at least ``m - q + 1 - e * q`` of its q-grams occur there too, on
diagonals at most ``e`` apart.  So shared q-grams are counted in overlapping
bands of diagonals, for excerpts from every place of an item; regions below the
bound are dropped, and what remains is verified by banded alignment.  Letters
A-Z count as lower case and every white space byte as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.llm import words

Q = 8
#: Bytes of an excerpt (the whole item, if shorter), and edits allowed for each of them.
EXCERPT, EDITS = 80, 0.08
#: Shorter items are too little text to tell a leak from chance, unless a document holds nothing else.
SHORTEST = 40
#: Diagonals of half a band.
BAND = int(EXCERPT * EDITS) + 1
#: Excerpts aligned at once.
_TOGETHER = 64
#: Bytes of items that one pass over the documents looks for; more items take more passes.
ITEMS_AT_ONCE = 4 << 20
_TABLE = 22

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """Each run of eight bytes as one number."""
    x, width = data.astype(np.uint64), 1
    while width < Q:
        x = (x[:-width] << np.uint64(8 * width)) | x[width:]
        width *= 2
    return x


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE)).astype(np.int64)


class Items:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.short, texts = [], {}, []
        for item_id, text in items:
            data = _PLAIN[np.frombuffer((text or "").encode(), np.uint8)]
            if len(data) >= SHORTEST:
                self.ids.append(item_id)
                texts.append(data)
            elif data.tobytes().strip():
                self.short.setdefault(data.tobytes().strip(), []).append(item_id)
        lengths = np.array([len(t) for t in texts], np.int64)
        # Items lie so far apart that q-grams of two never meet on a diagonal within one excerpt.
        self.starts = np.cumsum(lengths + 2 * EXCERPT) - lengths - 2 * EXCERPT
        self.data = np.zeros(int((lengths + 2 * EXCERPT).sum()), np.uint8)
        for start, t in zip(self.starts.tolist(), texts, strict=True):
            self.data[start: start + len(t)] = t
        self.size = np.minimum(lengths, EXCERPT)
        self.last = self.starts + lengths - self.size  # where an item's last excerpt begins
        self.edits = (self.size * EDITS).astype(np.int64)
        self.least = np.maximum(1, self.size - Q + 1 - self.edits * Q)
        grams = [_grams(t) for t in texts]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([s + np.arange(len(g)) for s, g in zip(self.starts, grams, strict=True)])[order] if grams else order
        self.present = np.zeros(1 << _TABLE, bool)
        self.present[_slot(self.grams)] = True

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Leaks in texts that lie in a row: (text, item id, begin, end, edits), at least once for each text and item."""
        data = _PLAIN[data]
        if self.short:
            lengths = np.diff(offsets)
            for text in np.flatnonzero((lengths > 0) & (lengths < SHORTEST)).tolist():
                for item_id in self.short.get(data[offsets[text]: offsets[text + 1]].tobytes().strip(), []):
                    yield text, item_id, 0, int(lengths[text]), 0
        if len(data) < Q or not self.ids:
            return
        grams = _grams(data)
        hit = self.present[_slot(grams)]
        for k in range(1, Q):
            cut = offsets[1:-1] - k
            hit[cut[(cut >= 0) & (cut < len(hit))]] = False
        # Stretches with enough known q-grams for any excerpt, on whatever diagonals.
        reach = EXCERPT + int(self.edits.max()) - Q + 1
        total = np.concatenate([[0], np.cumsum(hit)])
        ends = np.minimum(np.arange(len(hit)) + reach, len(hit))
        dense = np.concatenate([[0], np.cumsum(total[ends] - total[:-1] >= self.least.min())])
        near = dense[1:] - dense[np.maximum(0, np.arange(len(hit)) - reach + 1)] > 0
        at = np.flatnonzero(hit & near)
        for k in range(0, len(at), 1 << 16):  # a leak that falls on this border is seen by one side or the other
            yield from self._verified(data, offsets, grams, at[max(0, k - 2 * reach): k + (1 << 16)])

    def _verified(self, data: np.ndarray, offsets: np.ndarray, grams: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        low, high = np.searchsorted(self.grams, grams[at]), np.searchsorted(self.grams, grams[at], "right")
        n = high - low
        which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, place, item = np.repeat(at, n), self.place[which], self.item[which]
        band = (at - place + len(self.data)) // BAND + 1
        # Each band holds the diagonals of two halves, so every q-gram is in two bands.
        at, place, item, band = np.tile(at, 2), np.tile(place, 2), np.tile(item, 2), np.concatenate([band, band - 1])
        key = band * (len(data) + 2 * EXCERPT) + at
        order = np.argsort(key, kind="stable")
        key, at, place, item, band = key[order], at[order], place[order], item[order], band[order]
        count = np.searchsorted(key, key + self.size[item] + self.edits[item] - Q + 1) - np.arange(len(key))
        dense = np.flatnonzero(count >= self.least[item])
        if not len(dense):
            return
        # Most q-grams first: a whole leak is then proven by its first alignment.
        text = np.searchsorted(offsets, at[dense], "right") - 1
        dense = dense[np.lexsort([-count[dense], item[dense], text])]
        text = np.searchsorted(offsets, at[dense], "right") - 1
        borders = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(item[dense], prepend=-1))
        for first, stop in zip(borders.tolist(), [*borders[1:].tolist(), len(dense)], strict=True):
            t, i, here = int(text[first]), int(item[dense[first]]), dense[first:stop]
            leak = self._aligned(data, int(offsets[t]), int(offsets[t + 1]), i, place[here], band[here])
            if leak:
                yield t, self.ids[i], *leak

    def _aligned(self, data: np.ndarray, begin: int, end: int, item: int, place: np.ndarray, band: np.ndarray) -> tuple[int, int, int] | None:
        """The first excerpt of an item found in ``data[begin:end]``: begin and end in the text, edits.

        An excerpt's first shared q-gram has at most ``e * q`` others before it
        that edits broke, so excerpts begin that far before a q-gram or less.
        """
        m, e = int(self.size[item]), int(self.edits[item])
        tried = np.zeros(0, np.int64)
        for back in (np.zeros(1, np.int64), np.arange(e * Q + 1)):
            starts = np.clip(place[:, None] - back, self.starts[item], self.last[item])
            pairs, where = np.unique(band[:, None] * len(self.data) + starts, return_index=True)
            pairs = np.setdiff1d(pairs[np.argsort(where)], tried, assume_unique=True)
            tried = pairs
            size = 1  # the likeliest alone, then many at once
            while len(pairs):
                bands, starts = np.divmod(pairs[:size], len(self.data))
                pairs, size = pairs[size:], _TOGETHER
                left = starts + (bands - 1) * BAND - len(self.data) - e
                columns = left[:, None] + np.arange(m + 2 * BAND + 2 * e)
                regions = np.where((columns >= begin) & (columns < end), data[np.clip(columns, 0, len(data) - 1)], 255)  # no text has byte 255
                edits, ends = align(self.data[starts[:, None] + np.arange(m)], regions)
                best = int(edits.argmin())
                if edits[best] <= e:
                    stop = min(int(left[best] + ends[best]), end) - begin
                    return max(0, stop - m), stop, int(edits[best])
        return None


def align(excerpts: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each row of ``excerpts`` and any part of the same row of ``regions``, and where that part ends.

    Only diagonals on which the whole excerpt lies inside the region count, so
    regions need room for as many edits as matter on both sides.
    """
    m = excerpts.shape[1]
    k = np.arange(regions.shape[1] - m + 1, dtype=np.int32)  # diagonals: column minus row
    row = np.zeros((len(excerpts), len(k)), np.int32)
    for i in range(m):
        step = row + (regions[:, i: i + len(k)] != excerpts[:, i: i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(step - k, axis=1) + k
    best = row.argmin(axis=1)
    return row[np.arange(len(row)), best], best + m


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, begin, end (bytes of the text), edits.

    One row for each document row and item, at the first excerpt verified.  An
    item leaks if any 80 bytes of it, or the whole item if shorter, occur with
    at most 8 edits in 100 bytes.  Items under 40 bytes leak only to documents
    that hold nothing else.  Null and empty texts hold nothing.  Items are sent to tasks in blocks
    of 4 MB, each with a pass over the documents.
    """
    schema = "doc_id long, item_id long, begin long, end long, edits long"
    names = [c.split()[0] for c in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(items: list[tuple[int, str]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(sent.value)
            for b in batches:
                ids, rows = b.column(0).to_pylist(), {}
                for row, *leak in _leaks(known, b.column(1)):
                    rows.setdefault((row, leak[0]), (ids[row], *leak))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows.values(), strict=True)] or [pa.array([], pa.int64())] * 5, names)

        return texts.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(search, _blocks(benchmark)))


def _leaks(known: Items, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """What ``known`` finds in a column of texts: row, item id, begin, end, edits."""
    data, offsets = words.raw(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + words.BLOCK, "right")) - 1)
        at = offsets[row: stop + 1]
        for text, *leak in known.find(data[at[0]: at[-1]], at - at[0]):
            yield row + text, *leak
        row = stop


def _blocks(benchmark: DataFrame) -> list[list[tuple[int, str]]]:
    """The benchmark's items, as many together as one pass over the documents looks for."""
    blocks, size = [[]], 0
    for r in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        if size > ITEMS_AT_ONCE:
            blocks.append([])
            size = 0
        blocks[-1].append((r[0], r[1]))
        size += len(r[1])
    return blocks


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark item, with all their columns.

    Each row is judged by its own text, so rows may repeat or share an id.
    Documents stay where they are: nothing is shuffled, and each further block
    of items reads only what the blocks before left.
    """
    def without(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(items)
        text = docs.columns.index("text")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(sent.value)
            for b in batches:
                clean = np.ones(b.num_rows, bool)
                clean[[leak[0] for leak in _leaks(known, b.column(text))]] = False
                yield b.filter(pa.array(clean))

        return docs.mapInArrow(run, docs.schema)

    return reduce(without, _blocks(benchmark), docs)
