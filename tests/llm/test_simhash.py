"""SimHash fingerprints and their groups against plain Python over all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from textlake.llm import simhash

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            first[g] = min(first.get(g, doc_id), doc_id)
    return sorted(((d, p, first.get(g)) for (d, _), p, g in zip(rows, prints, group, strict=True)), key=str)


def linked(docs):
    return sorted(((r[0], r[1] % (1 << 64), r[2]) for r in simhash.link(docs).collect()), key=str)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(25):
        source = [f"w{rng.randrange(900)}" for _ in range(rng.choice([2, 5, 40, 400, 900]))]
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(source)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "Edited"
            rows.append((len(rows) * 37 % 1009, rng.choice([" ", "\t", " \n "]).join(copy)))
    rows += [(2001, None), (2002, ""), (2003, " \r\n\v"), (2004, "One two"), (2004, "One two"), (2005, "one  TWO"), (None, "one two"), (None, "né à Ǆ x\x1c y É"), (2006, "a " * 300)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], f"{SCHEMA}, print string, anchor int")
    expected = plain(rows)
    assert linked(docs) == expected
    assert len({p for _, p, _ in expected}) > len({c for _, _, c in expected}) > 10  # some groups hold different fingerprints


def test_no_rows(spark):
    assert linked(spark.createDataFrame([], SCHEMA)) == []


def test_long_texts_are_hashed_whole(monkeypatch):
    text = " ".join(f"v{i % 977}" for i in range(3000))
    monkeypatch.setattr(simhash, "BLOCK", 700)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_fingerprints_two_bits_apart_share_an_anchor():
    rng = np.random.default_rng(4)
    a = np.concatenate([rng.integers(0, 1 << 64, 3000, dtype=np.uint64), np.zeros(2100, np.uint64)])
    b = a.copy()
    flips = np.concatenate([rng.integers(0, 64, (3000, 2)), [divmod(i % 4096, 64) for i in range(0, 4200, 2)]]).astype(np.uint64)
    for k in (0, 1):
        b ^= np.uint64(1) << flips[:, k]
    found = []
    for x in (a, b):
        rows, near = simhash.anchors(x)
        assert np.bitwise_count(near ^ x[rows]).max() <= simhash.RADIUS + 1
        found.append(set(zip(rows.tolist(), near.tolist(), strict=True)))
    assert {row for row, _ in found[0] & found[1]} == set(range(len(a)))


def test_dense_groups_are_joined_over_several_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        prints = [0] + [1 << i for i in range(64)] + [1 << i | 1 << (i + 1) for i in range(63)]
        frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
        met = frame.mapInArrow(simhash._spread, "anchor long, print long").repartition("anchor").sortWithinPartitions("anchor", "print")
        links = met.mapInArrow(simhash._compare, "a long, b long").collect()
        reached = {0}
        for _ in range(9):
            reached |= {y for a, b in links for y in (a, b) if a in reached or b in reached}
        assert len(reached) == len(prints)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
