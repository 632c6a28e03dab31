"""Held-out accuracy of the quality classifier on the stored documents, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from textlake.llm import quality, words


def test_word_hashes_follow_words_and_texts():
    texts = pa.array(["The the CAT", None, "", " a  b\tc ", "x" * 9000 + " y", "ab", "cd ef"])
    (w,) = words.of(texts)
    plain = [(t or "").lower().split() for t in texts.to_pylist()]
    assert np.diff(w.bounds).tolist() == [len(p) for p in plain]
    by_word = dict(zip((x for p in plain for x in p), w.hashes.tolist(), strict=True))
    assert [by_word[x] for p in plain for x in p] == w.hashes.tolist() and len(set(by_word.values())) == len(by_word)
    grams, bounds = words.ngrams(w, 2)
    assert np.diff(bounds).tolist() == [max(0, len(p) - 1) for p in plain] and len(grams) == bounds[-1]


def test_held_out_documents(spark, small):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small), "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.path.dirname(small), "sf0.1", "labels.parquet"))
    held = F.xxhash64("doc_id", F.lit("held out")) % 3 == 0
    kept = quality.resample(docs, labels.where(~held)).select("doc_id").withColumn("kept", F.lit(1))
    got = labels.where(held).join(kept, "doc_id", "left").groupBy((F.expr("quality = 1 and toxic = 0")).alias("good")).agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share"))
    shares = {r.good: r.share for r in got.collect()}
    assert shares[True] > 0.97 and shares[False] < 0.1


def test_odd_rows(spark):
    rows = [(i, f"good words number {i % 7} here", 0.5) for i in range(60)] + [(100 + i, f"$$$ junk!! {i % 5} ***", 0.5) for i in range(60)]
    rows += [(None, "good words", 1.0), (300, None, 1.0), (301, "", None), (1, "good words number 1 here", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, log_weight double").withColumn("quality", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(60), *range(100, 160)]] + [(None, 1, 0), (5, 1, None)], "doc_id long, quality int, toxic int")
    kept = quality.resample(docs, labels)
    assert set(kept.columns) == set(docs.columns)
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(6, 60)) <= ids and not ids & set(range(100, 160))
    assert quality.resample(docs, labels.limit(0)).count() == len(rows)
    assert quality.resample(docs.limit(0), labels).count() == 0
