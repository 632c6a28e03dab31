"""The stateful jobs, checked by properties, round trips or brute-force recomputation."""

from __future__ import annotations

import json
import os
from collections import Counter

from textlake.models.external import PhraseModel
from textlake.operators import articles as ar
from textlake.operators import hashtags as ht
from textlake.operators import keywords as kw
from textlake.plans import queries as Q
from textlake.plans import stateful as S
from textlake.sources.tables import read_table


def test_labelled_dataset_build(spark, small):
    rows = S.labelled_dataset_build(spark, small).collect()
    n = Q.dataset(spark, small).count()
    sizes = Counter(r.split for r in rows)
    assert sum(sizes.values()) == n and sizes["test"] == 1000 and sizes["dev"] == 500
    assert all(r.label is None and r.slabel is None for r in rows if r.split == "label_model")
    flags = {r.id_str: r.label for r in kw.keyword_flag(Q.dataset(spark, small), Q.keyword_lists(spark, small))
             .collect()}
    assert all(r.label == flags[r.id_str] for r in rows if r.split != "label_model")
    assert {r.version for r in rows} == {0}


def test_versioned_store_lists_and_reloads(spark, small):
    rows = S.versioned_dataset_store(spark, small).collect()
    assert {r.split for r in rows} == {"test", "dev", "label_model"}
    assert all(r.splits == ["dev", "label_model", "test"] for r in rows)
    assert sum(r.rows for r in rows) == Q.dataset(spark, small).count()


def test_weak_label_evaluation_counts_hand_labelled_test_rows(spark, small):
    got = Q.weak_label_evaluation(spark, small).first()
    assert got.n >= 0 and (got.accuracy is None or 0 <= got.accuracy <= 1)
    assert got.precision == got.accuracy


def test_approx_trending_job_respects_its_bound(spark, small):
    rows = ht.hashtag_rows(Q.bronze(spark, small, "mixed_posts")).where("hashtag <> 'no tags'")
    counts = Counter(r.hashtag for r in rows.collect())
    n = sum(counts.values())
    top = S.trending_hashtags_approx(spark, small).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert counts[r.hashtag] <= r["count"] <= counts[r.hashtag] + 0.001 * n


def test_entity_stream_finds_gazetteer_names_in_posts(spark, small):
    got = S.entity_stream(spark, small).collect()
    names = {r.term: r.entity_label for r in read_table(spark, small, "lexicon").where("entity_label is not null")
             .collect()}
    assert got
    for r in got:
        assert names[r.ner.word] == r.ner.ner and r.ner.word in r.text


def test_sentiment_stream_scores_every_post(spark, small):
    got = S.sentiment_stream_score(spark, small).collect()
    assert len(got) == Q.bronze(spark, small, "mixed_posts").count()
    assert {r.prediction for r in got} <= {"0", "4"}
    by_text = {}
    for r in got:
        assert by_text.setdefault(r.text, r.prediction) == r.prediction


def test_topic_stream_scores_every_headline(spark, small):
    got = S.topic_stream_score(spark, small).collect()
    assert len(got) == Q.articles(spark, small).where("headline is not null").count()
    assert {r.topic_predict for r in got} <= set(range(10))
    by_head = {}
    for r in got:
        assert by_head.setdefault(r.headline, r.topic_predict) == r.topic_predict


def test_cluster_top_terms_follow_from_clusters(spark, small):
    from textlake.models import clustering as cl
    from textlake.operators import features as fe

    docs, lex, feats, vocab = S._features(spark, small)
    clusters = {r.hash: r.cluster for r in cl.kmeans_clusters(feats).select("hash", "cluster").collect()}
    weights = fe.tfidf(docs, lex, ["hash"], max_features=4096).collect()
    size = Counter(clusters.values())
    sums: dict = {}
    for w in weights:
        k = (clusters[w.hash], w.term)
        sums[k] = sums.get(k, 0.0) + w.weight
    top = cl.cluster_top_terms(spark.createDataFrame(weights), spark.createDataFrame(
        [(h, c) for h, c in clusters.items()], "hash string, cluster int")).collect()
    for r in top:
        assert abs(r.weight - sums[(r.cluster, r.term)] / size[r.cluster]) < 1e-12
        better = sorted(((-v / size[c], t) for (c, t), v in sums.items() if c == r.cluster))[r.rank - 1]
        assert better[1] == r.term


def test_published_articles_carry_fields_and_site(spark, small):
    got = S.article_topic_publish(spark, small).collect()
    arts = {}
    for a in ar.with_site(Q.articles(spark, small)).where("link is not null").collect():
        arts.setdefault(a.link, []).append(a.asDict())
    assert len(got) == sum(len(v) for v in arts.values())
    for r in got:
        value = json.loads(r.value)
        assert r.topic == "news_articles"
        assert any(all(value[k] == a[k] for k in [*ar.ARTICLE_FIELDS, "site"]) for a in arts[r.link])


def test_exported_jsonl_has_one_folder_per_site(spark, small):
    got = S.article_jsonl_export(spark, small)
    assert got.count() == Q.articles(spark, small).count()
    assert {r.site for r in got.collect()} == {r.site for r in ar.with_site(Q.articles(spark, small)).collect()}


def test_external_model_scores_match_the_model(spark, small):
    got = S.external_model_scoring(spark, small).collect()
    phrases = [r.phrase for r in Q.keyword_lists(spark, small).where("list_name = 'positive'").collect()]
    model = PhraseModel(phrases)
    import pandas as pd

    want = list(model.predict(pd.Series([r.text for r in got])))
    assert [r.score for r in got] == want and all(r.error is None for r in got)


def test_model_runs_are_recorded(spark, small):
    runs = S.model_run_record(spark, small).collect()
    assert {r.model_name for r in runs} == {"sentiment_unigram", "topics"}
    assert all(r.model_runId.isdigit() and len(r.model_runId) == 13 for r in runs)
    assert all(os.path.isdir(r.model_path) for r in runs)


def test_database_copy_returns_the_bronze_rows(spark, small):
    got = sorted(S.database_table_copy(spark, small).collect())
    cols = ["id_str", "created_at", "source", "text", "hash"]
    want = sorted(Q.bronze(spark, small, "mixed_posts").select(*cols).collect())
    assert got == want


def test_batch_metrics_count_every_message(spark, small):
    metrics = S.stream_batch_metrics(spark, small).collect()
    assert sum(r.rows for r in metrics) == read_table(spark, small, "post_messages").count()
    assert all(r.duration_ms >= 0 for r in metrics)
