"""Jobs without expected SQL, checked against plain Python over the whole small tables."""

from __future__ import annotations

import unicodedata
import xml.etree.ElementTree as ET

from textlake.plans import queries as Q
from textlake.plans import stateful as S
from textlake.sources.tables import read_table

WHITE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x1C, 0x20)} | {
    chr(c) for c in range(0x2000, 0x200B)}


def word_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd"


def scan_entities(text: str, names: dict) -> list:
    ordered = sorted(names, key=len, reverse=True)
    out, i = [], 0
    while i < len(text):
        hit = None
        if i == 0 or not word_char(text[i - 1]):
            for name in ordered:
                end = i + len(name)
                if text.startswith(name, i) and (end == len(text) or not word_char(text[end])):
                    hit = name
                    break
        if hit:
            out.append((i, names[hit], hit))
            i += len(hit)
        else:
            i += 1
    return out


def py_tokens(text: str) -> list:
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch in WHITE:
            i += 1
        elif word_char(ch):
            j = i
            while j < len(text) and word_char(text[j]):
                j += 1
            out.append((i, text[i:j]))
            i = j
        else:
            out.append((i, ch))
            i += 1
    return out


def py_shape(tok: str) -> str:
    s = "".join("X" if c.isupper() and unicodedata.category(c) == "Lu" else
                "x" if unicodedata.category(c) == "Ll" else
                "d" if unicodedata.category(c) == "Nd" else c for c in tok)
    out, prev, run = [], None, 0
    for c in s:
        run = run + 1 if c == prev else 1
        prev = c
        if run <= 4:
            out.append(c)
    return "".join(out)


def posts_rows(spark, data):
    rows = read_table(spark, data, "qa_dump").where("file = 'Posts'").collect()
    out = []
    for r in rows:
        a = ET.fromstring(r.xml.strip()).attrib

        def num(k):
            return int(a[k]) if k in a else None

        out.append({"Id": num("Id"), "PostTypeId": num("PostTypeId"), "ParentId": num("ParentId"),
                    "AnswerCount": num("AnswerCount"), "Title": a.get("Title"), "Body": a.get("Body")})
    return out


def test_most_answered_posts_match_python(spark, small):
    posts = [p for p in posts_rows(spark, small) if p["AnswerCount"] is not None]
    posts.sort(key=lambda p: (-p["AnswerCount"], p["Id"]))
    want = [(i + 1, p["Id"], p["AnswerCount"], p["Title"], p["Body"]) for i, p in enumerate(posts[:5])]
    got = [tuple(r) for r in Q.most_answered_posts(spark, small).orderBy("rank").collect()]
    assert got == want


def test_answer_join_matches_python(spark, small):
    posts = posts_rows(spark, small)
    questions = {p["Id"]: p for p in posts if p["PostTypeId"] == 1}
    want = sorted((p["Id"], p["PostTypeId"], p["ParentId"],
                   questions[p["ParentId"]]["Title"] if p["ParentId"] in questions else None,
                   questions[p["ParentId"]]["AnswerCount"] if p["ParentId"] in questions else None)
                  for p in posts)
    got = sorted(tuple(r) for r in Q.qa_answer_join(spark, small).collect())
    assert got == want


def test_xml_dump_tables_round_trip(spark, small):
    table = S.xml_dump_table(spark, small)
    by_id = {r["_Id"]: r for r in table.collect()}
    for p in posts_rows(spark, small):
        row = by_id[p["Id"]]
        assert (row["_PostTypeId"], row["_ParentId"], row["_AnswerCount"], row["_Title"], row["_Body"]) == (
            p["PostTypeId"], p["ParentId"], p["AnswerCount"], p["Title"], p["Body"])
    assert spark.sql("SELECT count(*) FROM qa_comments").first()[0] == read_table(spark, small, "qa_dump").where(
        "file = 'Comments'").count()
