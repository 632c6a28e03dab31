"""Near-duplicate documents by SimHash fingerprints, found with a covering code.

A fingerprint sums up the 64-bit hashes of a text's three-word shingles: each
bit is the majority of that bit over all of them.  Like texts have fingerprints
that differ in few bits.

To find these without comparing all with all, the codewords of the [63, 57]
Hamming code, with the last bit free, serve as anchors.  Every fingerprint lies
within one bit of an anchor.  Two fingerprints that differ in up to two bits
have one between them that is at most one bit from either.  Its anchor is then
at most ``RADIUS + 1`` bits from both, so each fingerprint goes to all anchors
within that distance, 33 at most, and meets every partner at one.

An anchor has at most 2,081 different fingerprints that near, however large the
corpus, so no anchor outgrows a task.  There, each fingerprint is tied to the
smallest one that it reaches, which gives fewer links than fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.llm.shared import components, stored

#: Covering radius of the anchors, and the most bits in which linked fingerprints differ.
RADIUS, DIFFER = 1, 2
#: Shingles hashed at once.
BLOCK = 1 << 16

_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ONE = np.uint64(1)
#: Pairs (i, i ^ s) of bit places from 1 to 63 for each s, with 0 as "no bit": flipping both changes the syndrome by s.
_PAIRS = [np.array([(_ONE << np.uint64(i) if i else 0) | (_ONE << np.uint64(i ^ s) if i ^ s else 0) for i in range(64) if i < i ^ s], np.uint64) for s in range(64)]


def shingle_hashes(text: bytes, n: int = 3) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of all runs of ``n`` words, joined by spaces, in blocks; all words as one run if there are fewer."""
    data = text.lower().translate(_TO_SPACE).strip()
    if b"  " in data:
        data = b" ".join(data.split())
    if not data:
        return
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    begins, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(data))
    last = ends[n - 1:] if len(ends) >= n else ends[-1:]
    hashed = xxhash.xxh64_intdigest
    for k in range(0, len(last), BLOCK):
        part = last[k: k + BLOCK].tolist()
        yield np.array([hashed(data[a:b], 42) for a, b in zip(begins[k: k + len(part)].tolist(), part, strict=True)], np.uint64)


def fingerprint(text: bytes, n: int = 3) -> int:
    """The majority of each bit over the text's shingle hashes; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, n):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        # Sums of up to 255 rows fit a byte, which is much faster to add up.
        whole = len(bits) // 255 * 255
        ones += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64) + bits[whole:].sum(0, dtype=np.uint8)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within ``RADIUS + 1`` bits of each fingerprint: the fingerprint's row and the anchor.

    Bits 1 to 63 hold the Hamming code: a codeword is a set of places whose XOR
    is zero.  Bit 0 is free, so flipping it gives another anchor.
    """
    syndrome = np.zeros(len(prints), np.int64)
    for place in range(1, 64):
        syndrome ^= ((prints >> np.uint64(place)) & _ONE).astype(np.int64) * place
    rows, found = [], []
    for s in np.unique(syndrome):
        here = np.flatnonzero(syndrome == s)
        near = prints[here]
        # One or two flips that make a codeword; with s = 0, it is one already, and no other is within two bits.
        flips = _PAIRS[s] if s else np.zeros(1, np.uint64)
        nearest = near ^ (_ONE << np.uint64(s)) if s else near
        rows += [np.repeat(here, len(flips)), here]
        found += [(near[:, None] ^ flips).ravel(), nearest ^ _ONE]
    return (np.concatenate(rows), np.concatenate(found)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first row that links (a, b) lead to, over any number of them."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if np.array_equal(label, before):
            return label


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with all its anchors."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for k in range(0, len(prints), 1 << 14):
            rows, found = anchors(prints[k: k + (1 << 14)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(prints[k:][rows].view(np.int64))], ["anchor", "print"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the fingerprints of each anchor; rows come sorted by anchor and fingerprint."""
    anchor = prints = np.zeros(0, np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if not len(anchor):
            continue
        stop = len(anchor) if batch is None else int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
        own, bits = anchor[:stop], prints[:stop].view(np.uint64)
        here, step, pairs = np.arange(stop), 0, []
        while len(here):
            step += 1
            here = here[here + step < stop]
            here = here[own[here] == own[here + step]]
            pairs.append(here[np.bitwise_count(bits[here] ^ bits[here + step]) <= DIFFER])
        if pairs:
            a = np.concatenate(pairs)
            first = _smallest_reached(a, a + np.repeat(np.arange(1, step + 1), [len(x) for x in pairs]), stop)
            tied = np.flatnonzero(first != np.arange(stop))
            yield pa.RecordBatch.from_arrays([pa.array(prints[first[tied]]), pa.array(prints[tied])], ["a", "b"])
        anchor, prints = anchor[stop:], prints[stop:]


def fingerprints(docs: DataFrame, n: int = 3) -> DataFrame:
    """The fingerprint of every row's whole text: doc_id, print (64 bits as a long)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(x.as_py() or b"", n) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(made, np.uint64).view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, print long")


def link(docs: DataFrame, n: int = 3) -> DataFrame:
    """Fingerprints and groups of like documents: doc_id, print, component_id (the smallest linked doc_id).

    Documents link when their fingerprints differ in at most ``DIFFER`` bits;
    component_id follows links over any number of steps.  A null or wordless
    text has fingerprint 0 and links like any other.  Repeated rows are repeated
    in the result.  Rows with a null doc_id take part, but name no component.
    Other columns of ``docs`` are not read.
    """
    profile = stored(fingerprints(docs, n), "fingerprints")
    nodes = profile.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    met = nodes.select("print").mapInArrow(_spread, "anchor long, print long").repartition("anchor").sortWithinPartitions("anchor", "print")
    labels = components(met.mapInArrow(_compare, "a long, b long"))
    named = nodes.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn("label", F.coalesce("label", "print"))
    first = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return profile.join(named.join(first, "label").select("print", "component_id"), "print").select("doc_id", "print", "component_id")
