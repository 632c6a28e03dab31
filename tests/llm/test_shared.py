"""Helpers that the corpus operators share."""

from __future__ import annotations

from textlake.llm import shared


def test_wanted_rows_are_kept_and_most_others_left_out(spark):
    rows = spark.range(200_000).selectExpr("if(id = 7, null, id - 100) AS doc_id", "'x' AS place").repartition(8)
    wanted = spark.range(0, 200_000, 50).selectExpr("id - 100 AS doc_id")
    found = shared.likely_in(rows, wanted.union(wanted), "doc_id")
    assert found.columns == rows.columns
    assert found.join(wanted, "doc_id", "left_semi").count() == 4000
    assert found.count() < 4000 + 400
    assert shared.likely_in(rows, wanted.limit(0), "doc_id").count() == 0
