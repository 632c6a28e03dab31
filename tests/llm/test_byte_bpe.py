"""Byte-level BPE against the tiktoken library, appends, edits and the DataFrame functions on odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from textlake.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(PATH))


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})


def texts():
    rng = random.Random(3)
    yield from ("", " ", "a  ", "it's  'RE  l'll", "aaaa" * 60, "ab" * 90, "日本語 テスト ñandú 😀😀", "\x1c\x85\xa0 x", "12³ ²½ Ⅷ")
    for k in range(2000):
        top = 0x250 if k % 2 else 0x3000
        yield "".join(chr(rng.choice([rng.randrange(top), rng.randrange(32, 127), 32, 39, 10])) for _ in range(rng.randrange(40)))


def test_ids_equal_the_library_and_decode_to_the_text(coder, library):
    for text in texts():
        ids = coder.encode(text)
        assert ids == library.encode_ordinary(text), repr(text)
        assert coder.decode(ids) == text.encode()


def test_appending_text_gives_the_ids_of_the_whole(coder):
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["it", "'", "r", "e", " ", "  ", "the ", "\n", "7"]) for _ in range(rng.randrange(400)))
        at = rng.randrange(len(text) + 1)
        assert coder.append(text[:at], coder.encode(text[:at]), text[at:]) == coder.encode(text)


def test_prefix_table_appends_and_edits_like_a_fresh_table(coder):
    rng = random.Random(5)
    for _ in range(200):
        data = "".join(rng.choice("abcthe ng") for _ in range(rng.randrange(9, 400))).encode()
        table = byte_bpe.PrefixTable(coder, data[:40])
        table.append(data[40:])
        start = rng.randrange(len(data))
        end = min(len(data), start + rng.randrange(8))
        new = b"thing"[: rng.randrange(6)]
        table.replace(start, end, new)
        fresh = byte_bpe.PrefixTable(coder, data[:start] + new + data[end:])
        assert (table.data, table.last) == (fresh.data, fresh.last)


def test_an_edit_in_a_long_text_refills_only_its_surroundings(coder):
    table = byte_bpe.PrefixTable(coder, b"themeasurement" * 200)
    assert table.replace(100, 103, b"xyz") < 300


def test_data_frames_with_odd_rows(spark, coder):
    rows = [(1, "one two", "x"), (2, None, "y"), (3, "", None), (3, "", None), (None, "naïve", "z"), (4, "word " * 30000, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.digests(docs, PATH).collect()}

    def expected(text):
        ids = coder.encode(text or "")
        return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    assert got == {(i, *expected(t)) for i, t, _ in rows}
    back = byte_bpe.decode(byte_bpe.encode(docs, PATH), PATH).collect()
    assert sorted(map(str, back)) == sorted(str(type(back[0])(doc_id=i, text=t or "")) for i, t, _ in rows)
    assert byte_bpe.digests(docs.limit(0), PATH).count() == 0
