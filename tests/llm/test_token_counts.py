"""Chunked SentencePiece encoding against the library on whole texts."""

from __future__ import annotations

import os
import random

import pytest

from textlake.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    with open(PATH, "rb") as f:
        return f.read()


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 3), (100, 8), (1000, 64)])
def test_chunks_give_the_library_ids(model, chunk, overlap):
    e = token_counts.ChunkEncoder(model, chunk, overlap)
    rng = random.Random(chunk)
    kinds = ["abcdefghij", "the ing er  \n", "a", "▁ x", "é😀日本\x00ab ", "0123456789 ", "aAbB<s></s>"]
    for k in range(400):
        text = "".join(rng.choice(kinds[(k + i // 50) % len(kinds)]) for i in range(rng.randrange(6 * chunk)))
        assert e.encode(text).tolist() == e.library.encode(text), repr(text)


def test_counts_of_odd_rows(spark, model):
    rows = [(1, "one two", 5), (2, None, 6), (3, "", 7), (3, "", 7), (None, "ñ 😀", 8), (4, " word" * 20000, 9), (5, "x" * 50000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    e = token_counts.encoder(model)
    got = sorted(map(tuple, token_counts.count(docs, PATH).collect()), key=str)
    want = [(i, len((t or "").encode()), n := len(e.library.encode(t or "")), n > 4096) for i, t, _ in rows]
    assert got == sorted(want, key=str)
    assert token_counts.count(docs.limit(0), PATH).count() == 0
    ids = {r.doc_id: r.ids for r in token_counts.encode(docs, PATH).collect()}
    assert ids[4] == e.library.encode(" word" * 20000)
