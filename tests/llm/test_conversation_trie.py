"""The conversation trie against a plain Python version, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from textlake.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(rows, silent=()):
    said = {c: [] for c in silent}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    nodes = {}
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = ",".join(str(c) for c in sorted(members) if said[c] == path)
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below), len(leaves),
                    sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, silent=None):
    ids = None if silent is None else spark.createDataFrame([(c,) for c in silent], "conv_id long")
    frame = spark.createDataFrame([(*r, 1, b"x") for r in rows], f"{SCHEMA}, depth int, path binary")
    return sorted(map(tuple, ct.with_digests(*ct.build(frame, ids)).select(COLUMNS).collect()), key=str)


def conversations(seed, n):
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        for k in range(rng.choice([1, 2, 2, 3, 6])):
            rows.append((c * 631 % 9973, k, rng.choice(["user", "assistant"]), rng.choice(["hi", "hello é😀", "", "a longer turn"])))
    return rows


@pytest.mark.parametrize("shard", [1, 7, 40, 300_000])
def test_nodes_equal_plain_version(spark, monkeypatch, shard):
    monkeypatch.setattr(ct, "SHARD", shard)
    monkeypatch.setattr(ct, "LISTED", 500)
    rows = conversations(shard, 130)
    assert found(spark, rows, [3, 9980, 9981]) == plain(rows, [9980, 9981, 3])


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, None, "b", "x"), (1, 0, "a", None), (2, 5, "", ""), (2, 7, "b", "x"), (2, 7, "b", "x"), (None, 1, "a", "lost"), (3, -1, "a", "z" * 9000), (3, -1, "a", "y"), (-4, 0, "a", "y")]
    assert found(spark, rows) == plain(rows)


def test_long_conversations(spark):
    rows = [(c, k, "user", f"{k % 50}") for c in (1, 2) for k in range(900 + c)]
    got = found(spark, rows)
    assert len(got) == 903
    assert max(r[6] for r in got) == sum(len(str(k % 50)) for k in range(901))


def test_no_conversations(spark):
    assert found(spark, []) == []


def test_medians_come_first():
    order = list(ct._medians(1000))
    assert sorted(order) == list(range(1000))
    tree = ct.SearchTree()
    for k in order:
        tree.path([k])
    steps = 0
    level = [tree.equal[0]]
    while level:
        steps, level = steps + 1, [y for x in level for y in (tree.low[x], tree.high[x]) if y]
    assert steps == 10
