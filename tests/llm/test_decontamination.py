"""Leak search against plain edit distance, and odd rows.  All texts are random syllables."""

from __future__ import annotations

import random

import numpy as np

from textlake.llm import decontamination as dc

SYLLABLES = ["th", "er", "on", "an", "in", "tion", "ed", "to", "ing", "re", "ha", "st", "ou", "é"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 5))) for _ in range(n))


def fewest_edits(window, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(window, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "x", text[i] + "z"]) + text[i + 1:]
    return text


def test_alignment_equals_plain_edit_distance():
    rng = random.Random(1)
    for _ in range(60):
        window = prose(rng, 30).encode()[:80]
        region = (prose(rng, 1) + edited(rng, window.decode(errors="replace"), rng.randrange(7))).encode()[:100]
        room = np.full(12 + max(0, 80 - len(region)), 255, np.uint8)
        padded = np.concatenate([room, np.frombuffer(region, np.uint8), room])
        got = dc.align(np.frombuffer(window, np.uint8)[None], padded[None])[0][0]
        want = fewest_edits(window, region)
        assert got == want or (want > 6 and got > 6)


def test_excerpts_from_any_place_are_found():
    rng = random.Random(3)
    items = [(i, prose(rng, 30)) for i in range(30)]
    known = dc.Items(items)
    for k in range(600):
        i, edits = k % 30, (k // 30) % 7
        raw = items[i][1].encode()
        at = rng.randrange(len(raw) - 80)
        excerpt = bytearray(raw[at: at + 80])
        for place in rng.sample(range(80), edits):
            excerpt[place] = ord("#")
        data = np.frombuffer(prose(rng, 40).encode() + bytes(excerpt) + prose(rng, 40).encode(), np.uint8)
        assert i in {leak[1] for leak in known.find(data, np.array([0, len(data)]))}, (k, edits)


def test_shared_phrases_on_different_diagonals_are_no_leak():
    rng = random.Random(4)
    item = prose(rng, 30)
    data = np.frombuffer("".join(item[k: k + 20] + "-" * 9 for k in range(100, 0, -20)).encode(), np.uint8)
    assert list(dc.Items([(1, item)]).find(data, np.array([0, len(data)]))) == []


def test_short_items_leak_only_to_documents_that_hold_nothing_else(spark):
    docs = spark.createDataFrame([(1, " Seven TIMES six\n"), (2, "seven times six is"), (3, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "seven times six"), (6, " ")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in dc.find_leaks(docs, benchmark).collect()] == [(1, 5)]


def test_every_excerpt_within_budget_is_found_and_no_other(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, 25)) for i in range(40)]
    rows = []
    for k in range(400):
        middle = edited(rng, items[k % 40][1], rng.choice([0, 2, 5, 12, 40])) if k % 2 else ""
        rows.append((k, prose(rng, rng.randrange(80)) + " " + middle.upper() + "\n" + prose(rng, rng.randrange(80)), k))
    rows += [(900, None, 0), (901, "", 0), (902, items[3][1], 0), (902, items[3][1], 0), (None, items[4][1], 0), (903, prose(rng, 20000) + items[5][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (52, "short")], "item_id long, text string")
    leaks = dc.find_leaks(docs, benchmark).collect()
    got = {(r.doc_id, r.item_id) for r in leaks}
    assert {(902, 3), (None, 4), (903, 5)} <= got and len(leaks) == len(got) + 1
    for k, text, _ in rows[:60]:
        plain = dc._PLAIN[np.frombuffer(text.encode(), np.uint8)].tobytes()
        item = dc._PLAIN[np.frombuffer(items[k % 40][1].encode(), np.uint8)].tobytes()
        mine = [item[a: a + 80] for a in range(max(1, len(item) - 79))]
        assert ((k, k % 40) in got) == (k % 2 == 1 and any(w in plain or fewest_edits(w, plain) <= 6 for w in mine)), k
    assert all(i == d % 40 for d, i in got if d is not None and d < 400)
    kept = dc.drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in got}
    assert dc.find_leaks(docs.limit(0), benchmark).count() == dc.find_leaks(docs, benchmark.limit(0)).count() == 0
    shared = docs.where("doc_id = 902").unionAll(spark.createDataFrame([(902, "clean", 7)], docs.schema))
    assert [r.text for r in dc.drop_leaking(shared, benchmark).collect()] == ["clean"]
