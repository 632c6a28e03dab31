"""The bigram model's counts and base scores against plain Python, and held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from textlake.llm import interpolated_lm


def test_scores_on_small_texts(spark, monkeypatch):
    monkeypatch.setattr(interpolated_lm, "BLOCK", 4000)
    rng = random.Random(3)
    follow = {w: [rng.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(3)] for w in [c * 2 for c in "abcdefghijklmnopqrstuvwxyz"]}
    rows = []
    for k in range(400):
        text = ["aa"]
        for _ in range(rng.randrange(40)):
            text.append(rng.choice(follow[text[-1]]) if rng.random() < 0.9 else "new" + str(rng.randrange(10**6)))
            if text[-1].startswith("new"):
                text.append("AA")
                text[-1] = text[-1].lower()
        rows.append((k, " ".join(text).title(), 0.0))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (1001, "", 0.0), (None, "aa bb", 0.0), (1002, "é \x1c x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]

    def held(i):
        return zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0

    count = Counter(t for i, x, _ in rows if not held(i) for t in tokens(x))
    n, v = sum(count.values()), len(count)
    want = sorted(((i, held(i), len(t := tokens(x)), sum(count[w] > 0 for w in t), n, round(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), 6)) for i, x, _ in rows), key=str)
    got = interpolated_lm.score(docs).collect()
    assert sorted(((*r[:5], round(r.base_score, 6)) for r in got), key=str) == want
    unseen = [r for r in got if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.2 * sum(r.n_tokens for r in unseen)
    assert interpolated_lm.score(docs.limit(0)).count() == 0


def test_weights_follow_how_often_pairs_help():
    counts = np.zeros((2, 400))
    counts[0, 0] = counts[1, 200] = 1000
    low, high = interpolated_lm.learn_weights(counts)
    assert low < 0.01 < 0.99 < high


def test_scores_do_not_depend_on_tokens_at_once(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(60)))) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(interpolated_lm.score(docs).collect())
    monkeypatch.setattr(interpolated_lm, "AT_ONCE", 50)
    assert sorted(interpolated_lm.score(docs).collect()) == whole
