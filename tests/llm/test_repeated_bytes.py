"""Suffix arrays and removed bytes against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from textlake.llm import repeated_bytes as rb


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for k in range(600):
        s = [rng.randrange(1, rng.choice([2, 3, 30])) for _ in range(k % 70)]
        assert rb.suffix_array(np.array(s, np.int64)).tolist() == sorted(range(len(s)), key=lambda i: s[i:]), s


def plain(rows):
    first = {}
    for i, t in rows:
        d = (t or "").encode()
        for k in range(len(d) - 49):
            first[d[k:k + 50]] = min(first.get(d[k:k + 50], 1 << 63), i)
    for i, t in rows:
        d = (t or "").encode()
        gone = [False] * len(d)
        for k in range(len(d) - 49):
            if first[d[k:k + 50]] < i:
                gone[k:k + 50] = [True] * 50
        yield i, len(d), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone], strict=False)), bytes(c for c, g in zip(d, gone, strict=True) if not g)


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rb, "BLOCK", 20_000)
    rng = random.Random(2)

    def prose(n):
        return "".join(rng.choice(["th", "er", "é", " ", "ing ", "X", "on"]) for _ in range(n))

    shared = [prose(rng.randrange(15, 120)) for _ in range(12)]
    rows = [(i, "".join(rng.choice([prose(rng.randrange(30)), rng.choice(shared), rng.choice(shared)[5:-5]]) for _ in range(rng.randrange(9)))) for i in rng.sample(range(10_000), 250)]
    rows += [(20_000 + i, rows[i % 20][1]) for i in range(60)] + [(30_000, "ab" * 400), (30_001, "ab" * 90), (30_002, None), (30_003, ""), (30_004, "x" * 300), (30_005, "x" * 49), (30_006, "x" * 50)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rb.remove(docs).collect())
    for a, b in zip(got, sorted(plain(rows)), strict=True):
        assert a == b
    assert rb.remove(docs.limit(0)).count() == 0


def test_unlike_surroundings_of_a_common_string_stay(spark):
    # Made up for the test: both hold the same 24 letters, and the upper halves of the two texts' hashes agree.
    rows = [(1, "hzpxigtzgjqxpxjketraagovnolqgxybxlnfwuuqbwtxeniekk"), (2, "geycoapltubmexjketraagovnolqgxybxlnfwqhaqosjqomvxo")]
    got = rb.remove(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in got) == [(i, 0, t) for i, t in rows]


def test_texts_with_swapped_bytes_differ(spark):
    rng = random.Random(6)
    rows = []
    for k in range(49):
        text = [rng.choice("abcdefgh ") for _ in range(50)]
        for pair in ("12", "21"):
            text[k: k + 2] = pair
            rows.append((len(rows), "".join(text)))
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rb.remove(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == sorted(plain(rows))
    assert not any(r[2] for r in got)


def test_a_block_does_not_depend_on_the_order_of_its_rows():
    rng = random.Random(7)
    shared = "".join(rng.choice("abcdefgh ") for _ in range(60))
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(40)) + shared + "".join(rng.choice("xyz ") for _ in range(40)) for _ in range(30)]
    group = pa.table({"key": pa.array([k // 2 for k in range(30)], pa.int64()), "row": pa.array(rng.sample(range(10**9), 30), pa.int64()), "text": texts})

    def stretches(rows):
        block, data, _, anchors, hashes, first, last, doc = rb._block(rows)
        return [(int(a), int(h), data[x: y + rb.LENGTH].tobytes(), block.column("row")[int(d)].as_py()) for a, h, x, y, d in zip(anchors, hashes, first, last, doc, strict=True)]

    for _ in range(5):
        assert stretches(group.take(rng.sample(range(30), 30))) == stretches(group)
