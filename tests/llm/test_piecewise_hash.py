"""Piecewise hashes: stability under edits, and neighbours in order of doc_id on odd rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from textlake.llm import piecewise_hash as ph


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_likeness_separates_edited_from_other_texts(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(60):
        a = words(rng, rng.randrange(200, 2000))
        cut = rng.randrange(len(a))
        rows.append((ph.fingerprint(a.encode()), ph.fingerprint((a[:cut] + "new words" + a[cut + 5:]).encode()), ph.fingerprint(words(rng, 800).encode())))
    got = spark.createDataFrame(rows, "a string, b string, c string").select(
        ph.likeness(F.col("a"), F.col("b")).alias("edited"), ph.likeness(F.col("a"), F.col("c")).alias("other")).collect()
    assert min(r.edited for r in got) > 0.8 and max(r.other for r in got) < 0.5


def test_signatures_stay_short_for_any_text():
    for data in (b"", b"a", b"a" * 100_000, bytes(range(256)) * 300, b"ab" * 7, b"\0" * 999):
        exponent, one, two = ph.fingerprint(data).split(":")
        assert len(one) <= ph.MOST_CUTS + 1 and len(two) <= ph.MOST_CUTS + 1 and 0 <= int(exponent) <= 32


def test_edited_texts_use_the_next_document(spark):
    rng = random.Random(2)
    rows = [(i * 3, words(rng, rng.randrange(1, 60)), i) for i in range(300)] + [(7, None, 0), (8, "", 0), (8, "", 0), (8, "é😀" * 9, 0), (None, "no id", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    order = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for k, (i, t) in enumerate(order):
        after, half = order[(k + 1) % len(order)][1], len(t) // 2
        edited = (t[: len(t) - half] + after[:half]).encode()
        want.append((i, len(t), hashlib.sha256(edited).hexdigest(), ph.fingerprint(t.encode()), ph.fingerprint(edited)))
    got = ph.compare_with_edits(docs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "alone here")], "doc_id long, text string")
    (r,) = ph.compare_with_edits(one).collect()
    assert r.near_next == 1.0 and r.edited_sha256 == hashlib.sha256(b"alonealone").hexdigest()
    assert ph.compare_with_edits(one.limit(0)).count() == 0
    assert ph.fingerprints(one).collect()[0].fingerprint == r.fingerprint
