"""All stages in a row on stored documents, and on odd ones."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_narrow_the_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    before, now = None, docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, now = now, corpus_pipeline.stored(stage(spark, now, small), "test")
        assert now.columns == docs.columns, name
        assert 0.5 * before.count() < now.count() <= before.count(), name
    assert now.where("text like '%@mail%.example.com%'").count() == 0
    ids = corpus_pipeline.STAGES[4][1](spark, now, small)
    assert ids.count() == now.count() and ids.where("size(ids) = 0").count() == now.where("coalesce(text, '') = ''").count()


def test_odd_documents(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_own_columns_and_repeated_ids_survive(spark, small):
    # Made-up texts; columns are named like those that stages work with.
    rows = [(1, "write to ann@mail.example.com " + "a b c d e f g", "mine", [3]), (1, "quite another text of the same id", "other", None), (2, None, None, [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, email string, added array<int>")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, small)
    got = {(r.doc_id, r.text, r.email, tuple(r.added or [])) for r in docs.collect()}
    assert got == {(1, "write to <email> a b c d e f g", "mine", (3,)), (1, rows[1][1], "other", ()), (2, "", None, ())}
