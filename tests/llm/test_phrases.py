"""Collocations against a plain Python version, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from textlake.llm import phrases

SCHEMA = "text string, lang string"


def plain(rows, longest, least, covered, top):
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang if lang is not None else "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            for n in range(1, longest + 1):
                own.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return sorted(out)


def texts(seed, n):
    rng = random.Random(seed)
    known = ["New", "york", "state", "of", "the", "art", "é", "x\x1cy", "the", "the"]
    return [("".join(rng.choice(known) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.choice([0, 1, 5, 60]))), rng.choice(["en", "en", "en", "de", None])) for _ in range(n)]


def found(spark, rows, *args):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], f"{SCHEMA}, n int, phrase string")
    return sorted(map(tuple, phrases.collocations(frame, *args).collect()))


@pytest.mark.parametrize(("longest", "least", "covered", "top"), [(3, 10, 50, 2000), (4, 3, 30, 25), (2, 1, 50, 9)])
def test_equals_plain_version(spark, longest, least, covered, top):
    rows = texts(longest, 120) + [(None, "en"), ("", None), ("one", "fr"), ("New York " * 3000, "en")]
    assert found(spark, rows, longest, least, covered, top) == plain(rows, longest, least, covered, top)


def test_several_tries_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE", 40)
    monkeypatch.setattr(phrases, "HELD", 500)
    rows = texts(9, 150)
    assert found(spark, rows, 3, 5, 50, 2000) == plain(rows, 3, 5, 50, 2000)


def test_filter_grows_with_the_partitions(spark):
    rows, before = texts(4, 80), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "600")
    try:
        frame = spark.createDataFrame(rows, SCHEMA).coalesce(2)
        assert len(phrases._filter(phrases._texts(frame), 2, 3)) == 1 << 26
        candidates = {tuple(r) for r in phrases._candidates(phrases._texts(frame), 2, phrases._filter(phrases._texts(frame), 2, 3)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(lang, phrase) for lang, _, phrase, *_ in plain(rows, 2, 3, 1000, 9999)} <= candidates


def test_nothing_frequent(spark):
    assert found(spark, []) == []
    assert found(spark, [("one two three", "en")]) == []


def test_trie_finds_all_its_sequences_and_no_others():
    rng = np.random.default_rng(5)
    symbols = rng.zipf(1.3, (20_000, 4)).astype(np.uint64) % np.uint64(5000)
    lengths = rng.integers(1, 5, len(symbols))
    trie, nodes = phrases.make_trie(symbols, lengths)
    known = {tuple(s[:n]): node for s, n, node in zip(symbols.tolist(), lengths, nodes.tolist(), strict=True)}
    prefixes = {p[:k] for p in known for k in range(len(p) + 1)}
    assert len(trie.first) == len(prefixes)
    other = rng.zipf(1.3, (20_000, 4)).astype(np.uint64) % np.uint64(9000)
    at = np.zeros(len(other), np.int64)
    for k in range(4):
        at = trie.step(at, trie.codes(other[:, k]))
        for node, row in zip(at.tolist(), other[:, : k + 1].tolist(), strict=True):
            assert (node >= 0) == (tuple(row) in prefixes)
            assert known.get(tuple(row), node) == node


def test_trie_with_large_families():
    symbols = np.array([[lang, word] for lang in range(5) for word in range(10, 60_000)], np.uint64)
    trie, nodes = phrases.make_trie(symbols, np.full(len(symbols), 2))
    assert np.array_equal(trie.step(trie.step(np.zeros(len(symbols), np.int64), trie.codes(symbols[:, 0])), trie.codes(symbols[:, 1])), nodes)


def test_texts_are_read_twice_however_many_phrases_there_are(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE", 100)
    rows, read = texts(3, 200), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    frame = spark.createDataFrame(rows, SCHEMA).mapInArrow(counted, SCHEMA)
    assert phrases.frequent(frame, 3, 2).count() > 500
    assert read.value == 2 * len(rows)
