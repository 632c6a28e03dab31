"""Similar documents against all pairs compared in plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from textlake.llm import shingle_join


def plain(rows, n, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(rows)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                label[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted(((d, len(sets[i]), least.get(find(i))) for i, (d, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_components_equal_all_pairs(spark, n, percent):
    rng = random.Random(n)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for k in range(60):
        source = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 20, 60, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(source)
            for _ in range(rng.choice([0, 0, 1, 1, 2, len(source) // 25])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 5003, " ".join(copy)))
    rows += [(9001, None), (9002, ""), (9003, " \n"), (9004, "One"), (9005, "one"), (9005, "one"), (9006, "a a a a a a a a")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    got = sorted(map(tuple, shingle_join.link(docs, n, percent).collect()), key=str)
    assert got == plain(rows, n, percent)


def test_groups_of_several_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 5)
    rng = random.Random(9)
    source = [f"w{i}" for i in range(120)]
    rows = []
    for k in range(90):
        copy = list(source)
        for place in rng.sample(range(120), rng.choice([1, 2, 3, 4])):
            copy[place] = f"x{k}"
        rows.append((k, " ".join(copy)))
    got = sorted(map(tuple, shingle_join.link(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()), key=str)
    assert got == plain(rows, 4, 85)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        size = int(rng.integers(7, 400))
        common = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        out, new = rng.integers(0, size // 6 + 1, 2)
        other = np.concatenate([common[out:], rng.integers(0, 1 << 63, new, dtype=np.uint64)])
        if 100 * (size - out) >= 85 * (size + new):
            a, b = np.unique(common), np.unique(other)
            assert len(a) == len(b) and (a == b).all() or np.intersect1d(shingle_join.tile_keys(a, 85), shingle_join.tile_keys(b, 85)).size


def test_one_document_of_each_component_stays(spark):
    rows = [(3, "a b c d e f g", 1), (1, "A b c d e f g", 2), (1, "A b c d e f g", 2), (5, "other words", 3), (None, "a b c d e f g", 4), (6, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    assert sorted((str(r.doc_id), r.n) for r in shingle_join.keep_one(docs).collect()) == [("1", 2), ("5", 3), ("6", 5), ("None", 4)]
    assert shingle_join.link(docs.limit(0)).count() == 0


def test_bitmaps_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(2)
    for _ in range(300):
        size = int(rng.integers(1, 3000))
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 9:], rng.integers(0, 1 << 63, size // 11, dtype=np.uint64)])
        x, y = (np.array(shingle_join._bits(s), np.int64) for s in (a, b))
        while len(x) > len(y):
            x = x[: len(x) // 2] ^ x[len(x) // 2:]
        while len(y) > len(x):
            y = y[: len(y) // 2] ^ y[len(y) // 2:]
        assert np.bitwise_count((x ^ y).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_only_keys_of_several_sets_are_kept(spark):
    rng = random.Random(4)
    rows = []
    for k in range(80):
        source = [f"w{rng.randrange(300)}" for _ in range(60)]
        rows += [(" ".join(source),), (" ".join(source),), (" ".join([*source[:-1], "x"]),)][: 1 + k % 3]
    want = {}
    for s in shingle_join.shingle_sets(pa.array([r[0] for r in rows]), 4):
        for key in shingle_join.tile_keys(s, 85).view(np.uint64) >> np.uint64(64 - 8 * shingle_join.KEY):
            want.setdefault(int(key), set()).add(shingle_join._node(s))
    got = [(r.key, r.node) for r in shingle_join._shared_keys(spark.createDataFrame(rows, "text string").repartition(5), 4, 85).collect()]
    assert sorted(got) == sorted((key, node) for key, nodes in want.items() if len(nodes) > 1 for node in nodes)
    assert got
