"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last seven bytes cuts a text wherever it falls below a
threshold, so cuts depend on nearby bytes only and come back after an edit.
Each piece adds one character to the signature.  The block size (the mean
piece length, a power of two) is the smallest that gives at most 64 cuts.  A
fingerprint is ``exponent:signature:signature at twice the block size``; two
fingerprints compare by the edit distance of signatures of one block size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, MOST_CUTS = 7, 64
_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_WEIGHTS = [pow(0x01000193, k, 1 << 32) for k in range(WINDOW)]
_MIX = np.uint32(0x9E3779B1)


def fingerprint(data: bytes) -> str:
    """Fingerprint of a byte string; the empty one has empty signatures."""
    if not data:
        return "0::"
    padded = np.frombuffer(bytes(WINDOW - 1) + data, np.uint8).astype(np.uint32) + np.uint32(1)
    n = len(data)
    rolling = padded[WINDOW - 1:].copy()
    for k in range(1, WINDOW):
        rolling += padded[WINDOW - 1 - k: WINDOW - 1 - k + n] * np.uint32(_WEIGHTS[k])
    rolling ^= rolling >> np.uint32(15)
    rolling *= _MIX
    rolling ^= rolling >> np.uint32(13)
    # Cuts at a larger block size are among those at a smaller one.
    exponent = max(0, (n // MOST_CUTS).bit_length() - 2)
    cuts = np.flatnonzero(rolling < np.uint32((1 << (32 - exponent)) - 1))
    while len(cuts) > MOST_CUTS:
        exponent += 1
        cuts = cuts[rolling[cuts] < (1 << (32 - exponent)) - 1]
    wider = cuts[rolling[cuts] < (1 << (31 - exponent)) - 1] if exponent < 32 else cuts[:0]
    return f"{exponent}:{_signature(rolling, cuts)}:{_signature(rolling, wider)}"


def _signature(rolling: np.ndarray, cuts: np.ndarray) -> str:
    """A character for each piece; a cut ends the piece that it is in."""
    starts = np.concatenate([[0], cuts + 1])
    sums = np.add.reduceat(rolling, starts[starts < len(rolling)], dtype=np.uint32)
    return _DIGITS[(sums * _MIX) >> np.uint32(26)].tobytes().decode()


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of signature characters that needs no edit.

    Only signatures of one block size compare; where the block sizes differ
    by more than a factor of two, the likeness is 0.
    """
    x, y = F.split(a, ":"), F.split(b, ":")
    shift = x[0].cast("int") - y[0].cast("int")

    def near(s: Column, t: Column) -> Column:
        longest = F.greatest(F.length(s), F.length(t))
        return F.when(longest == 0, 1.0).otherwise(1.0 - F.levenshtein(s, t) / longest)

    return (
        F.when(a == b, 1.0)
        .when(shift == 0, near(x[1], y[1]))
        .when(shift == 1, near(x[1], y[2]))
        .when(shift == -1, near(x[2], y[1]))
        .otherwise(0.0)
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every document's whole text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = pa.array([fingerprint(t.as_py().encode()) for t in b.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), out], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, fingerprint string")


def _with_first_of_next(docs: DataFrame) -> DataFrame:
    """Documents dealt to ranges of doc_id, each range followed by the first rows of the next (``guest``), in order.

    The last range is followed by the first one.  Rows without doc_id come
    first, rows that share one are in order of their texts.  The driver sees
    the ranges' bounds only: four for each shuffle partition.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    n = 4 * parts
    cuts = sorted({int(c) for c in keys.approxQuantile("key", [k / n for k in range(1, n)], 0.25 / n)})
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<long>")
    part = F.size(F.filter(bounds, lambda c: c <= F.col("key")))
    first = {r.part: r.first for r in keys.groupBy(part.alias("part")).agg(F.min("key").alias("first")).collect()}
    if not first:
        return docs.select("*", F.lit(0).alias("part"), F.lit(False).alias("guest"))
    order = sorted(first)
    before = {p: order[k - 1] for k, p in enumerate(order)}
    firsts = F.array(*(F.lit(first.get(p, 0)).cast("long") for p in range(len(cuts) + 1)))
    earlier = F.array(*(F.lit(before.get(p, 0)) for p in range(len(cuts) + 1)))
    own = F.struct(F.col("own").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(earlier[F.col("own")].alias("part"), F.lit(True).alias("guest"))
    return (
        docs.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("own", part)
        .withColumn("at", F.explode(F.when(F.col("key") == firsts[F.col("own")], F.array(own, guest)).otherwise(F.array(own))))
        .select("doc_id", "text", "at.part", "at.guest")
        .repartition(parts, "part").sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_first(), "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it and the document after it, and compare them.

    The edited form has the last half of the characters (rounded down)
    replaced by as many from the start of the next document by doc_id, or all
    it has; the last document is followed by the first.  Columns: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next.  A null text counts as empty; a document alone follows itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"
    types = [pa.int64(), pa.int64(), *[pa.string()] * 4]
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for b in batches:
            rows = []
            for doc_id, text, part, guest in zip(*(b.column(k) for k in range(4)), strict=True):
                text, part = text.as_py(), part.as_py()
                now = (part, guest.as_py(), doc_id.as_py(), text, fingerprint(text.encode()))
                if last and last[0] == part and not last[1]:
                    half = len(last[3]) // 2
                    edited = (last[3][: len(last[3]) - half] + text[:half]).encode()
                    rows.append((last[2], len(last[3]), hashlib.sha256(edited).hexdigest(), last[4], fingerprint(edited), now[4]))
                last = now
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows, strict=True)) or [[]] * 6, types, strict=True)], names)

    return _with_first_of_next(texts).mapInArrow(run, schema).select(
        *names[:5],
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
