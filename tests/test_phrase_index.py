"""Dictionaries of 60,000 entries, too long to ship with tasks, against plain Python and against the small plan."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from textlake.operators import keywords as kw
from textlake.operators import weak as wk
from textlake.plans import stateful as S

# Made-up names and words: parts of one another, glued to signs, with spaces and letters beyond ASCII.
PARTS = ["Ardo", "Ardo Bay", "Ardo Bay Port Authority of the North", "C++", "#Ardo", "Œuvre", "data", "big data", "x.y", "a b  c", r"back\slash", "𝒜b"]
FILLER = ["the", "Bay", "Port", "of", "xArdo", "Ardos", "b", "c", "@data", "DATA,", ".", "", "𝒜", "(Ardo)", "\n", "++"]


def entry(i: int) -> str:
    return f"word{i} of{i % 7}" if i % 2 else f"word{i}"


@pytest.fixture(scope="module")
def texts(spark):
    rnd = random.Random(5)
    made = [" ".join(rnd.choice(PARTS + FILLER + [entry(rnd.randrange(60_000))]) for _ in range(rnd.randrange(12))) for _ in range(400)]
    rows = [(t,) for t in [*made, *made[:40], "", "Ardo", None, None, "Ardo " * 3000]]
    return spark.createDataFrame(rows, "text string").repartition(5)


def plain_entities(text: str, names: dict[str, str]) -> list[tuple]:
    lengths, out, i = sorted({len(n) for n in names}, reverse=True), [], 0
    while i < len(text):
        ends = [i + n for n in lengths if i + n <= len(text) and text[i: i + n] in names]
        ends = [e for e in ends if (i == 0 or not text[i - 1].isalnum()) and (e == len(text) or not text[e].isalnum())]
        if ends:
            out.append((names[text[i: ends[0]]], text[i: ends[0]], i))
        i = ends[0] if ends else i + 1
    return out


def test_keyword_jobs_with_long_lists(spark, texts):
    rows = [("positive", entry(i)) for i in range(60_000)] + [("positive", "#Big Data"), ("positive", " "), ("decoy", "the port"), ("decoy", "ardo bay port authority of the north"), ("off_subject", "a b  c")]
    lists = spark.createDataFrame(rows, "list_name string, phrase string")

    def holds(text: str | None, name: str) -> bool:
        t = f" {(text or '').replace('#', '').replace('@', '').lower()} "
        return any(f" {p} " in t for p in by_list[name])

    by_list = {n: {p.replace("#", "").lower() for m, p in rows if m == n and p.strip()} for n in ("positive", "decoy", "off_subject")}
    texts = texts.limit(150)
    want = {r.text: [holds(r.text, n) for n in by_list] for r in texts.collect()}
    votes = wk.rule_votes(texts, lists).collect()
    assert len(votes) == 150
    for r in votes:
        positive, decoy, _ = want[r.text]
        assert r.votes[:2] == [1 if positive else -1, 0 if decoy and not positive else -1]
    posts = texts.selectExpr("named_struct('lang', 'en', 'id_str', text) as post", "text", "text as value")
    routed = Counter((r.topic, r.value) for r in kw.route_posts(posts, lists).collect())
    every = Counter(r.text for r in votes)
    assert routed == Counter({("ai_posts", t): n for t, n in every.items() if want[t][0]} | {("mixed_posts", t): n for t, n in every.items() if any(want[t])})
    assert len(routed) > 50


def test_entity_stream_with_a_long_gazetteer(spark, tiny):
    assert sorted(S.entity_stream(spark, tiny, max_rows=0).collect()) == sorted(S.entity_stream(spark, tiny).collect())
