"""People and Q&A jobs against plain Python versions over the same tables."""

from __future__ import annotations

import json
import re
import statistics
import tempfile
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

import numpy as np
import pytest

from textlake.operators import hashtags as ht
from textlake.operators import people as pp
from textlake.operators import qa
from textlake.plans import community, queries as Q
from textlake.sources.tables import read_table


def test_graph_equals_plain_version(spark, small):
    flagged = {(r.topic, r.partition, r.offset) for r in Q.kw.keyword_flag(Q.bronze(spark, small), Q.keyword_lists(spark, small)).where("label = 1").collect()}
    links = defaultdict(list)
    for r in Q.lk.post_links(Q.bronze(spark, small), ["topic", "partition", "offset"]).collect():
        links[r.topic, r.partition, r.offset].append(r.link)
    expected, names = defaultdict(set), set()
    for r in Q.messages(spark, small).collect():
        key = (r.topic, r.partition, r.offset)
        if key in flagged:
            post = json.loads(r.value)
            author, reposted = post["user"].get("screen_name"), ((post.get("retweeted_status") or {}).get("user") or {}).get("screen_name")
            names |= {author, reposted} - {None}
            for kind, ends in (("repost", [reposted]), ("link", links[key])):
                for end in ends:
                    if author is not None and end is not None:
                        expected[author, kind, end].add(post["id_str"])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {(r.src, r.kind, r.dst): r.posts for r in community.ai_user_graph(spark, small, root).collect()}
    assert got == {k: len(v) for k, v in expected.items()} and {k[1] for k in got} == {"repost", "link"}
    assert sorted(r[0] for r in spark.read.parquet(f"{root}/people").collect()) == sorted(names)


@pytest.mark.parametrize("edges", [
    [("a", "b", 3), ("b", "a", 1), ("b", "c", 4), ("c", "c", 2), ("d", "a", 7)],
    [(f"p{i}", f"p{(i * 7 + 1) % 40}", i % 5 + 1) for i in range(60)],
    [("a", "a", 1)],
    [("a", "b", 1)],
])
def test_influence_solves_its_equation(spark, edges):
    merged = defaultdict(int)
    for a, b, n in edges:
        merged[a, b] += n
    names = sorted({x for e in merged for x in e})
    w = np.zeros((len(names), len(names)))
    for (a, b), n in merged.items():
        w[names.index(b), names.index(a)] = n
    given = w.sum(0)
    w = np.where(given > 0, w / np.maximum(given, 1), 1 / len(names))
    score = np.linalg.solve(np.eye(len(names)) - 0.85 * w, np.full(len(names), 0.15 / len(names)))
    frame = spark.createDataFrame([(*k, n) for k, n in merged.items()], "src string, dst string, posts long")
    got = {r.screen_name: r for r in pp.influence(frame, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/r").collect()}
    assert [got[n].score for n in names] == pytest.approx(score, rel=1e-3)
    assert sum(r.score for r in got.values()) == pytest.approx(1)
    assert {n: r.reposted for n, r in got.items()} == {n: sum(v for (_, b), v in merged.items() if b == n) for n in names}


def test_nobody_has_influence_without_reposts(spark):
    empty = spark.createDataFrame([], "src string, dst string, posts long")
    assert pp.influence(empty, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/r").collect() == []


def plain_posts(spark, data_dir, file="Posts"):
    return [ElementTree.fromstring(r.xml).attrib for r in read_table(spark, data_dir, "qa_dump").where(f"file = '{file}'").collect()]


def plain_tags(posts):
    tags = {p["Id"]: list(dict.fromkeys(re.findall("<([^<>]+)>", p.get("Tags", "")))) for p in posts if p["PostTypeId"] == "1"}
    return {k: v for k, v in tags.items() if v}


def test_tag_report_equals_plain_version(spark, small):
    posts = plain_posts(spark, small)
    tags, asked, answers = plain_tags(posts), {p["Id"]: p.get("CreationDate") for p in posts}, defaultdict(list)
    for p in posts:
        if p["PostTypeId"] == "2":
            answers[p.get("ParentId")].append(p.get("CreationDate"))
    report = defaultdict(lambda: [0, 0, 0, []])
    for question, names in tags.items():
        for tag in names:
            row = report[tag]
            row[0] += 1
            row[1] += question in answers
            row[2] += len(answers.get(question, []))
            times = [datetime.fromisoformat(t) for t in answers.get(question, []) if t]
            if times and asked[question]:
                row[3].append((min(times) - datetime.fromisoformat(asked[question])).total_seconds() / 3600)
    got = {r.tag: r for r in community.qa_tag_report(spark, small).collect()}
    assert {t: [r.questions, r.answered, r.answers] for t, r in got.items()} == {t: r[:3] for t, r in report.items()}
    assert {len(r[3]) % 2 for r in report.values()} == {0, 1}
    for tag, row in report.items():
        assert got[tag].median_hours == (pytest.approx(statistics.median(row[3])) if row[3] else None)


def test_tag_experts_equal_plain_version(spark, small):
    posts = plain_posts(spark, small)
    tags, names = plain_tags(posts), {u["Id"]: u.get("DisplayName") for u in plain_posts(spark, small, "Users")}
    scores = defaultdict(lambda: [0, 0])
    for p in posts:
        if p["PostTypeId"] == "2" and "OwnerUserId" in p:
            for tag in tags.get(p.get("ParentId"), []):
                scores[tag, p["OwnerUserId"]][0] += 1
                scores[tag, p["OwnerUserId"]][1] += int(p.get("Score", 0))
    expected = []
    for tag in {t for t, _ in scores}:
        members = sorted((-s, int(u), n) for (t, u), (n, s) in scores.items() if t == tag)[:10]
        expected += [(tag, k, u, names.get(str(u)), n, -s) for k, (s, u, n) in enumerate(members, 1)]
    assert sorted(map(tuple, community.qa_tag_experts(spark, small).collect())) == sorted(expected)


def test_report_without_readable_dates(spark):
    columns = "_Id long, _PostTypeId long, _ParentId long, _OwnerUserId long, _Score long, _CreationDate string, _Tags string"
    rows = [(1, 1, None, 5, 1, "soon", "<a><a><b c>"), (2, 2, 1, 5, None, "2026-03-02T00:00:00", None), (3, 1, None, 5, 1, None, None), (4, 2, 99, 5, 1, None, None)]
    posts = spark.createDataFrame(rows, columns)
    assert sorted(map(tuple, qa.tag_report(posts).collect())) == [("a", 1, 1, 1, None), ("b c", 1, 1, 1, None)]


def test_surges_compare_with_the_day_before(spark):
    day = "2026-03-0{}".format
    rows = [(day(1), "#a", 5), (day(1), "#b", 2), (day(2), "#a", 6), (day(2), "#b", 2), (day(2), "#c", 1), (day(4), "#a", 3), (day(4), "#c", 3), (None, "#a", 9)]
    daily = spark.createDataFrame(rows, "day string, hashtag string, posts long").withColumn("day", Q.F.to_date("day"))
    got = [(str(r.day), *r[1:]) for r in ht.daily_surges(daily, 2).orderBy("day", "rank").collect()]
    assert got == [(day(2), 1, "#a", 6, 5, 1), (day(2), 2, "#c", 1, 0, 1), (day(4), 1, "#a", 3, 0, 3), (day(4), 2, "#c", 3, 0, 3)]


def test_agreement_of_annotators(spark):
    edits = [("p1", "AI", 1, "x"), ("p1", "AI", 1, "y"), ("p2", "AI", 1, "x"), ("p2", "OTHER", 1, "y"), ("p2", "OTHER", 2, "x"), ("p3", "OTHER", 1, "x"), ("p3", "AI", 1, "y"),
             ("p4", "AI", 1, "x"), ("p4", "AI", 1, "y"), ("p4", "ABSTAIN", 2, "y"), ("p1", "AI", 1, "z")]
    frame = spark.createDataFrame([(k, p, n, t, a) for k, (p, n, t, a) in enumerate(edits)], "edit_id long, post_id string, label string, tagged_at long, tagger string")
    got = {(r.tagger_a, r.tagger_b): (r.n, r.agreement, r.kappa) for r in Q.mt.annotator_agreement(frame).collect()}
    chance = 1 / 3 * 2 / 3 + 2 / 3 * 1 / 3
    assert got == {("x", "y"): (3, pytest.approx(2 / 3), pytest.approx((2 / 3 - chance) / (1 - chance))), ("x", "z"): (1, 1.0, None), ("y", "z"): (1, 1.0, None)}
