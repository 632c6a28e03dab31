"""Remove byte strings that an earlier document holds too, found with suffix arrays.

Every window of ``LENGTH`` bytes has an anchor, the smallest hash of the short
strings in it, so equal windows have equal anchors.  Runs of windows with one
anchor are stretches.  An exchange of hashes tells each block of documents
which of its stretches occur whole in an earlier document, and which share
their anchor with others that differ.  Only the latter, once for each text,
are brought together by anchor and suffix-sorted with the difference-cover
algorithm: sort the triples at sampled places, recurse on their names, merge
the remaining suffixes.  Neighbours in that order that agree in their first
``LENGTH`` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.llm import words
from textlake.llm.shared import stored

LENGTH = 50
#: Bytes of text in a block.
BLOCK = 4 << 20
_C = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``s`` (whole numbers from 1 on) in order, by the difference cover {1, 2} modulo 3."""
    n = len(s)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    x = np.concatenate([s, [0, 0, 0]]).astype(np.int64)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # a last triple of zeros parts the halves
    sampled = np.concatenate([ones, twos])
    order = np.lexsort((x[sampled + 2], x[sampled + 1], x[sampled]))
    t = sampled[order]
    new = (x[t[1:]] != x[t[:-1]]) | (x[t[1:] + 1] != x[t[:-1] + 1]) | (x[t[1:] + 2] != x[t[:-1] + 2])
    names = np.empty(len(t), np.int64)
    names[order] = np.concatenate([[1], 1 + np.cumsum(new)])
    if names.max() < len(names):
        order = suffix_array(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.lexsort((rank[zeros + 1], x[zeros]))]
    merged = sampled[order]
    merged = merged[merged < n]
    # Places of the remaining suffixes among sampled ones of either kind: compared by letters, then by a sampled suffix.
    _, letters = np.unique(x, return_inverse=True)
    wide, size = np.int64(len(x) + 1), np.int64(len(rank) + 1)
    _, pairs = np.unique(letters[:-1] * wide + letters[1:], return_inverse=True)
    one, two = merged[merged % 3 == 1], merged[merged % 3 == 2]
    ahead = np.searchsorted(letters[one] * size + rank[one + 1], letters[zeros] * size + rank[zeros + 1])
    ahead = ahead + np.searchsorted(pairs[two] * size + rank[two + 2], pairs[zeros] * size + rank[zeros + 2])
    out = np.empty(n, np.int64)
    at = ahead + np.arange(len(zeros))
    rest = np.ones(n, bool)
    rest[at] = False
    out[at], out[rest] = zeros, merged
    return out


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, a hash of the text, first and last window of each stretch."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    h = {1: words.mix(data.astype(np.uint64) + np.uint64(1))}
    # Each place in a string has a weight of its own, so that no two bytes can trade places unseen.
    power = {w: np.uint64(pow(int(_C), w, 1 << 64)) for w in (1, 2, 4, 8)}
    for w in (1, 2, 4, 8):
        h[2 * w] = h[w][:-w] * power[w] + h[w][w:]
    short = words.mix(h[16][:-8] * power[8] + h[8][16:])  # strings of 24 bytes
    count = len(data) - LENGTH + 1
    whole = words.mix(short[:count] * _C + short[24: 24 + count] * np.uint64(3) + h[2][48: 48 + count])
    low, width = short, 1
    while width < 16:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:count], low[11: 11 + count])  # of the 27 strings in a window
    inside = np.ones(count + 1, bool)
    inside[count] = False
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1): end] = False
    begins = inside[:-1] & np.concatenate([[True], (low[1:] != low[:-1]) | ~inside[:-2]])
    first = np.flatnonzero(begins)
    ends = inside[:-1] & np.concatenate([(low[1:] != low[:-1]) | ~inside[1:-1], [True]])
    last = np.flatnonzero(ends)
    total = np.concatenate([[np.uint64(0)], np.cumsum(whole, dtype=np.uint64)])
    return low[first], words.mix(total[last + 1] - total[first]), first, last


def _block(group: pa.Table) -> tuple:
    """A block's rows and its stretches in order of their anchors, the same however the rows arrive.

    Answers name stretches by their place in this order, and each shuffle may deliver a block's rows in another one.
    """
    group = group.sort_by([("key", "ascending"), ("row", "ascending")])
    data, offsets = words.raw(group.column("text").combine_chunks())
    anchors, texts, first, last = _stretches(data, offsets)
    order = np.argsort(anchors, kind="stable")
    doc = np.searchsorted(offsets, first[order], "right") - 1
    return group, data, offsets, anchors[order], texts[order], first[order], last[order], doc


def _repeats(group: pa.Table) -> Iterator[tuple[int, int, int]]:
    """(row, begin, end) of bytes in stretches that a stretch of an earlier document holds too."""
    parts = [np.frombuffer(t.as_buffer(), np.uint8) for t in group.column("text")]
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    s = np.ones(starts[-1], np.int64)
    for p, a in zip(parts, starts[:-1], strict=True):
        s[a: a + len(p)] = p.astype(np.int64) + 2
    row = np.repeat(np.arange(len(parts)), np.diff(starts))
    order = suffix_array(s)
    order = order[order + LENGTH < starts[row[order] + 1]]
    alike = np.arange(len(order) - 1)
    for k in range(LENGTH):
        alike = alike[s[order[alike] + k] == s[order[alike + 1] + k]]
    new = np.ones(len(order), bool)
    new[alike + 1] = False
    if not len(order):
        return
    docs = group.column("key").to_numpy()[row[order]]
    least = np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]
    hit = np.sort(order[docs > least])
    if not len(hit):
        return
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)]))
    for a, b in zip(cut, [*cut[1:], len(hit)], strict=True):
        r = int(row[hit[a]])
        yield r, int(hit[a] - starts[r]), int(hit[b - 1] - starts[r]) + LENGTH


def find(docs: DataFrame) -> DataFrame:
    """Bytes of each text that repeat 50 or more bytes of a document with a smaller doc_id.

    Columns: key (doc_id, the largest number for null), row (a hash of the
    text), begin, end; ranges of one text may overlap.
    """
    largest = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), largest).alias("key"), F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("text"))
    blocks = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1)
    dealt = texts.where(F.octet_length("text") >= LENGTH).withColumn("block", F.pmod(F.xxhash64("key", "row"), F.lit(blocks)).cast("long"))

    def ask(group: pa.Table) -> pa.Table:
        group, _, _, anchors, texts, _, _, doc = _block(group)
        cut = np.searchsorted(anchors, (np.arange(blocks + 1) * (2.0**64 / blocks)).clip(0, 2.0**64 - 2048).astype(np.uint64))
        cut[-1] = len(anchors)
        keys, rows = group.column("key").to_numpy(), {c: [] for c in ("bucket", "block", "anchors", "texts", "docs", "keys")}
        for k in np.flatnonzero(np.diff(cut)):
            part = slice(cut[k], cut[k + 1])
            here, at = np.unique(doc[part], return_inverse=True)
            packed = np.diff(anchors[part], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
            for c, v in zip(rows, (int(k), group.column("block")[0].as_py(), packed.tobytes(), texts[part].tobytes(), at.astype(np.uint32).tobytes(), keys[here].tobytes()), strict=True):
                rows[c].append(v)
        return pa.table({c: pa.array(v, pa.int64() if c in ("bucket", "block") else pa.binary()) for c, v in rows.items()})

    def answer(group: pa.Table) -> pa.Table:
        """For each stretch: 1 if its text is in an earlier document, 2 if its anchor has other texts too and it is the first with its own."""
        read = lambda c, t: [np.frombuffer(x.as_buffer(), t) for x in group.column(c)]
        anchors = [np.cumsum(a.reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64) for a in read("anchors", np.uint8)]
        docs = np.concatenate([k[d] for k, d in zip(read("keys", np.int64), read("docs", np.uint32), strict=True)])
        sizes, anchor, text = list(map(len, anchors)), np.concatenate(anchors), np.concatenate(read("texts", np.uint64))
        order = np.lexsort((docs, text, anchor))
        a, t, d = anchor[order], text[order], docs[order]
        new_a = np.concatenate([[True], a[1:] != a[:-1]])
        new_t = new_a | np.concatenate([[True], t[1:] != t[:-1]])
        first = np.flatnonzero(new_t)
        earlier = d > d[first][np.cumsum(new_t) - 1]
        begins = np.flatnonzero(new_a)
        shared = (np.add.reduceat(new_t.astype(np.int64), begins) > 1) & (np.minimum.reduceat(d, begins) < np.maximum.reduceat(d, begins))
        again = np.concatenate([[False], d[1:] == d[:-1]]) & ~new_t  # the same text once more in the first document
        code = np.empty(len(order), np.uint8)
        code[order] = np.where(earlier, 1, np.where(shared[np.cumsum(new_a) - 1], np.where(again, 3, 2), 0))
        ends = np.cumsum([0, *sizes])
        return pa.table({"bucket": group.column("bucket"), "block": group.column("block"), "codes": pa.array([code[x:y].tobytes() for x, y in zip(ends[:-1], ends[1:], strict=True)], pa.binary())})

    def settle(group: pa.Table, replies: pa.Table) -> pa.Table:
        group, data, offsets, anchors, _, first, last, doc = _block(group)
        codes = np.frombuffer(b"".join(c.as_py() for c in replies.sort_by("bucket").column("codes")), np.uint8)
        covered = np.flatnonzero(codes == 1)
        covered = covered[np.argsort(first[covered])]
        a, b, of = first[covered], last[covered] + LENGTH, doc[covered]
        new = np.ones(len(a) + 1, bool)  # neighbours make one range
        new[1:-1] = (a[1:] > b[:-1]) | (of[1:] != of[:-1])
        a, b, of = a[new[:-1]], b[new[1:]], of[new[:-1]]
        shared = np.flatnonzero(codes > 1)
        a, b, of = np.concatenate([a, first[shared]]), np.concatenate([b, last[shared] + LENGTH]), np.concatenate([of, doc[shared]])
        alone = len(a) - len(shared)
        bytes_ = [None] * alone + [data[x:y].tobytes() for x, y in zip(a[alone:], b[alone:], strict=True)]
        return pa.table({"key": group.column("key").to_numpy()[of], "row": group.column("row").to_numpy()[of], "begin": (a - offsets[of]).astype(np.int64), "end": (b - offsets[of]).astype(np.int64),
                         "anchor": np.concatenate([np.zeros(alone, np.int64), anchors[shared].view(np.int64)]), "text": pa.array(bytes_, pa.binary())})

    def compare(group: pa.Table) -> pa.Table:
        found = list(_repeats(group))
        of = np.array([r for r, _, _ in found], np.int64)
        begin = group.column("begin").to_numpy()[of]
        return pa.table({"key": group.column("key").to_numpy()[of], "row": group.column("row").to_numpy()[of],
                         "begin": begin + np.array([b for _, b, _ in found], np.int64), "end": begin + np.array([e for _, _, e in found], np.int64)})

    answers = dealt.groupBy("block").applyInArrow(ask, "bucket long, block long, anchors binary, texts binary, docs binary, keys binary").groupBy("bucket").applyInArrow(answer, "bucket long, block long, codes binary")
    settled = stored(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(settle, "key long, row long, begin long, end long, anchor long, text binary"), "stretches")
    open_ = settled.where("text is not null").withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(4 * blocks)))
    return settled.where("text is null").select("key", "row", "begin", "end").unionAll(
        open_.groupBy("part").applyInArrow(compare, "key long, row long, begin long, end long"))


def remove(docs: DataFrame) -> DataFrame:
    """What is left of each text: doc_id, n_bytes, n_removed, n_spans (removed runs), kept (the remaining bytes).

    Texts are judged as they come in, not by what is left of others.  A null
    text counts as empty.  Rows without doc_id come after all others; rows that
    share a doc_id don't count as repeats of each other.
    """
    ranges = find(docs).groupBy("key", "row").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("ranges")).select(
        "key", "row", F.col("ranges.begin").alias("begins"), F.col("ranges.end").alias("ends"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"key": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "row": F.xxhash64("text")})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, begins, ends in zip(b.column("text"), b.column("begins").to_pylist(), b.column("ends").to_pylist(), strict=True):
                data, kept, at, spans, removed = text.as_py().encode(), [], 0, 0, 0
                for x, y in zip(begins or [], ends or [], strict=True):
                    if x > at or not spans:
                        kept.append(data[at:x])
                        spans, removed, at = spans + 1, removed + y - x, y
                    elif y > at:
                        removed, at = removed + y - at, y
                rows.append((len(data), removed, spans, b"".join([*kept, data[at:]])))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *(pa.array([r[k] for r in rows], pa.int64() if k < 3 else pa.binary()) for k in range(4))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(ranges, ["key", "row"], "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
