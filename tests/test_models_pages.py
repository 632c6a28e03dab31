"""Models learn what they should; pages give their fields; native jobs stay off Python."""

from __future__ import annotations

import os
import re

import pytest

from textlake.models import sentiment as se
from textlake.operators import weak as wk
from textlake.plans import queries as Q
from textlake.plans import stateful as S
from textlake.sources.tables import read_table


def test_label_model_recovers_planted_rule_accuracies():
    # Made-up vote patterns: rule 0 votes on-subject on class 1 rows, rules 1-2 vote off-subject on class 0.
    patterns = [
        ((1, -1, -1, -1, -1, -1, -1, -1), 400),
        ((-1, 0, -1, -1, -1, -1, -1, -1), 300),
        ((-1, 0, 0, -1, -1, -1, -1, -1), 100),
        ((1, 0, -1, -1, -1, -1, -1, -1), 20),
        ((-1, -1, -1, -1, -1, -1, -1, -1), 180),
    ]
    m = wk.fit_label_model_counts(patterns)
    assert m.prob((1, -1, -1, -1, -1, -1, -1, -1)) > 0.5
    assert m.prob((-1, 0, -1, -1, -1, -1, -1, -1)) < 0.5
    assert m.prob((-1, -1, -1, -1, -1, -1, -1, -1)) == 0.5
    again = wk.LabelModel.from_json(m.to_json())
    assert again.prob((1, 0, -1, -1, -1, -1, -1, -1)) == m.prob((1, 0, -1, -1, -1, -1, -1, -1))


def test_fractional_split_is_reproducible_and_close_to_weights(spark, small):
    corpus = read_table(spark, small, "sentiment_corpus")
    a = sorted(se.fractional_split(corpus).collect())
    b = sorted(se.fractional_split(corpus.repartition(5)).collect())
    assert a == b
    n = len(a)
    share = {s: sum(1 for r in a if r.split == s) / n for s in ("train", "validation", "test")}
    assert abs(share["train"] - 0.8) < 0.05 and abs(share["test"] - 0.1) < 0.04


def test_sentiment_model_beats_majority(spark, small):
    report = {r.split: r for r in S.sentiment_model_train(spark, small).collect()}
    test = se.fractional_split(read_table(spark, small, "sentiment_corpus")).where("split = 'test'")
    counts = [r["count"] for r in test.where("target is not null").groupBy("target").count().collect()]
    assert report["test"].accuracy > max(counts) / sum(counts)
    assert report["test"].precision == report["test"].accuracy


def test_subject_classifier_beats_majority_when_train_has_rows(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(data):
        pytest.skip("needs the larger scale folder (train split is empty below it)")
    rows = {r["class"]: r for r in S.subject_classifier_train(spark, data).collect()}
    dev = rows["weighted avg"].support
    majority = max(rows["0"].support, rows["1"].support) / dev
    accuracy = sum(rows[c].recall * rows[c].support for c in ("0", "1")) / dev
    assert accuracy > majority


def test_topic_model_lists_ten_words_per_topic(spark, small):
    topics = S.topic_model_train(spark, small).collect()
    assert [t.topic for t in topics] == list(range(10))
    assert all(len(t.words) == 10 and len(set(t.words)) == 10 for t in topics)


def test_clusters_are_nearest_to_own_mean(spark, small):
    docs, lex, feats, vocab = S._features(spark, small)
    from textlake.models.clustering import kmeans_clusters

    import numpy as np

    rows = kmeans_clusters(feats).select("features", "cluster").collect()
    x = np.array([r.features.toArray() for r in rows])
    c = np.array([r.cluster for r in rows])
    means = np.array([x[c == k].mean(axis=0) for k in (0, 1)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(c)), c]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_pca_axes_match_numpy(spark, small):
    import numpy as np

    docs, lex, feats, vocab = S._features(spark, small)
    from textlake.models.clustering import pca_projection

    rows = pca_projection(feats).select("features", "x", "y").collect()
    x = np.array([r.features.toArray() for r in rows])
    xc = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(xc, rowvar=False))
    top = vectors[:, np.argsort(values)[::-1][:2]]
    want = xc @ top
    got = np.array([[r.x, r.y] for r in rows])
    for i in range(2):
        sign = np.sign(np.dot(got[:, i], want[:, i])) or 1.0
        assert np.allclose(got[:, i] * sign, want[:, i], atol=1e-6)
    assert abs(got[:, 0].mean()) < 1e-9 and abs(got[:, 1].mean()) < 1e-9


def test_parquet_scan_prunes_columns(spark, small):
    plan = Q.client_counts(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_principal_axes_of_wide_vectors(spark):
    """A covariance of 20,000 x 20,000 numbers would take 3 GB; the axes need no such matrix."""
    import numpy as np
    from pyspark.ml.linalg import Vectors

    from textlake.models.clustering import pca_projection

    rng = np.random.default_rng(5)
    dense = np.zeros((60, 20_000))
    for row in dense:
        row[rng.choice(20_000, 30, replace=False)] = rng.random(30)
        row[:2] = rng.random(2) * [9, 4]
    rows = [(k, Vectors.sparse(20_000, np.flatnonzero(r), r[np.flatnonzero(r)])) for k, r in enumerate(dense)]
    got = {r.id: (r.x, r.y) for r in pca_projection(spark.createDataFrame(rows, ["id", "features"])).collect()}
    u, s, _ = np.linalg.svd(dense - dense.mean(0), full_matrices=False)
    assert np.allclose(np.abs([got[k] for k in range(60)]), np.abs(u[:, :2] * s[:2]), atol=1e-6)


def test_similarity_adds_up_vectors_without_sorting_words(spark, small):
    """Sums of vectors outgrow an object aggregation, which then sorts all words with their vectors on disk."""
    from textlake.plans import queries as Q

    plan = Q.text_similarity(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and plan.count("post_messages.parquet") == 1
