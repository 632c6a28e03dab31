"""Personal data spans against plain regular expressions; all numbers, addresses and keys here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

from textlake.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, m):
    d = re.sub("[^0-9]", "", m)
    if kind == "ip":
        return all(int(p) <= 255 for p in m.split("."))
    if kind == "card":
        twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(d))]
        return 16 <= len(d) <= 19 and sum(t - 9 if t > 9 else t for t in twice) % 10 == 0
    return kind == "email" or 8 <= len(d) <= 15


def base(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def check(rows):
    for doc_id, text, r in rows:
        want = base(text)
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (doc_id, text and text[:300], want, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in PLAIN]
        assert set(want) <= set(r.spans.split(",")) | {""}


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["a.b@c.d", "x@y", "@e.f", "_", ".", "1.2.3.4", "300.1.1.1", "0001.2.3.255", "4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-9999", "+49", " ", "  ", "-", "7", "é", "😀", "%", "+", "\n", "word"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(14)))) for i in range(3000)]
    rows += [(9000, None), (9001, ""), (9002, "a" * 200_000), (9003, "1" * 60_000), (9004, "a.b@c" + ".d" * 20_000), (9005, "x@y.zz " * 3000), (9006, "+1" + " " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in pd_.summarise(pd_.find(docs)).collect()}
    assert len(got) == len(rows)
    check((i, t, got[i]) for i, t in rows)


def test_stored_documents_and_added_spans(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in pd_.summarise(pd_.find(docs)).collect()}
    check((i, texts[i], got[i]) for i in texts)
    keys = {i for i, t in texts.items() if re.search(r"password=|token = |AKIA", t or "")}
    assert keys and keys == {i for i, r in got.items() if "secret:" in r.spans}


def test_masked_text_has_no_personal_data(spark):
    rows = [(1, "mail a.b@mail.example, card 4111111111111111 end", 5), (2, None, 5), (3, "nothing here", 5), (3, "nothing here", 5), (4, "+1 (555) 010-9999", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, email int").select("doc_id", "text")
    got = sorted(map(tuple, pd_.mask(pd_.find(docs)).collect()))
    assert got == [(1, "mail <email>, card <card> end"), (2, ""), (3, "nothing here"), (3, "nothing here"), (4, "<phone>")]
    assert pd_.mask(pd_.find(docs.limit(0))).count() == 0


def test_counting_votes_looks_for_candidates_once(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    searches = [df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") for df in (pd_.vote_patterns(docs), pd_.candidates(pd_.base_spans(docs)).select("candidates"))]
    assert searches[0] == searches[1]


def test_quick_text_checks_let_every_match_that_counts_pass(spark, monkeypatch):
    rng = random.Random(11)
    parts = ["4111 1111-1111 1111", "4111111111111111", "10.0.0.255", "1.2.3.4.5", "+1 (555) 010-9999", "a@b.co", "key=Ab3dEf6hIj9k", "1234567890123456", ".", "7", " ", "x", "-", "é"]
    docs = spark.createDataFrame([("".join(rng.choices(parts, k=rng.randrange(5))),) for _ in range(400)], "text string")
    quick = pd_.candidates(pd_.base_spans(docs)).collect()
    monkeypatch.setattr(pd_, "_HINTS", dict.fromkeys(pd_._HINTS, ""))  # every text is searched
    assert quick == pd_.candidates(pd_.base_spans(docs)).collect()
