"""Named jobs of the service: each is a function of ``(spark, data_dir)``.

``data_dir`` holds the raw tables (``post_messages.parquet`` and so on).
Every job reads the whole tables and returns a DataFrame; jobs that keep
state (lake tables, checkpoints, models) write under a fresh run folder of
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.config import run_folder
from textlake.operators import articles as ar
from textlake.operators import datasets as ds
from textlake.operators import features as fe
from textlake.operators import hashtags as ht
from textlake.operators import keywords as kw
from textlake.operators import links as lk
from textlake.operators import metrics as mt
from textlake.operators import qa
from textlake.operators import skew as sk
from textlake.operators import posts as po
from textlake.operators import vectors as vec
from textlake.operators import weak as wk
from textlake.operators.common import explode_values
from textlake.functions.dates import normalise_date
from textlake.sources.tables import read_table

POSTS = "post_messages"
# Message coordinates: unique per message, so they key bronze rows (repeats included).
MESSAGE_KEYS = ["topic", "partition", "offset"]
ARTICLES = "article_messages"


# ---------------------------------------------------------------------------
# Shared inputs
# ---------------------------------------------------------------------------


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post feeds' broker messages."""
    return read_table(spark, data_dir, POSTS, spread=True)


def bronze(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Bronze rows of the post feeds (all topics when ``topic`` is None)."""
    return po.bronze_posts(po.for_topic(messages(spark, data_dir), topic))


def dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated posts of both feeds."""
    return ds.dedup_texts(bronze(spark, data_dir))


def keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject keyword lists."""
    return read_table(spark, data_dir, "keyword_lists")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word lexicon: lemmas, stop flags, polarities and entity labels."""
    return read_table(spark, data_dir, "lexicon")


def flagged_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated dataset with keyword labels."""
    return kw.keyword_flag(dataset(spark, data_dir), keyword_lists(spark, data_dir))


def hand_pairs(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """(prediction, truth) pairs: keyword label against the latest human label."""
    latest = ds.latest_hand_labels(read_table(spark, data_dir, "hand_labels"), version)
    flagged = flagged_dataset(spark, data_dir)
    joined = flagged.join(latest, flagged["id_str"] == latest["post_id"])
    return joined.where(F.col("hand_label").isin(0, 1)).select(
        F.col("label").alias("prediction"), F.col("hand_label").alias("truth")
    )


# ---------------------------------------------------------------------------
# Hashtags, links, clients, accounts
# ---------------------------------------------------------------------------


def hashtag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag of every stored post (both feeds, repeats kept), numbered from 0; posts without
    hashtags give one 'no tags' row.
    """
    return ht.hashtag_rows(bronze(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time occurrences of every hashtag over both feeds, sentinel included, highest first."""
    return ht.hashtag_counts(ht.hashtag_rows(bronze(spark, data_dir)))


def trending_top20(spark: SparkSession, data_dir: str, topic: str = "mixed_posts") -> DataFrame:
    """The twenty most frequent real hashtags of one feed (sentinel removed), ranked from 1."""
    counts = ht.hashtag_counts(ht.hashtag_rows(bronze(spark, data_dir, topic)))
    return ht.top_hashtags(counts, 20)


def post_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's links, once each: declared links in order, then links written in the text."""
    return lk.post_links(bronze(spark, data_dir))


def link_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and distinct posts per linked host."""
    return lk.link_domain_counts(lk.post_links(bronze(spark, data_dir)))


def client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per posting client (markup stripped); a null client is its own group."""
    return po.client_counts(bronze(spark, data_dir))


def user_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct posts per account over both feeds."""
    return po.user_post_counts(messages(spark, data_dir))


def post_pagination(spark: SparkSession, data_dir: str, topic: str = "mixed_posts", page: int = 1) -> DataFrame:
    """One page (50 rows) of a feed's posts, newest id first, with positions and the total."""
    return po.paginate(bronze(spark, data_dir, topic), page, 50)


# ---------------------------------------------------------------------------
# Keywords and datasets
# ---------------------------------------------------------------------------


def keyword_flag(spark: SparkSession, data_dir: str, list_name: str = "positive") -> DataFrame:
    """Every stored post flagged 1 when it holds a phrase of the keyword list, else 0."""
    flagged = kw.keyword_flag(bronze(spark, data_dir), keyword_lists(spark, data_dir), list_name)
    return flagged.select("topic", "id_str", "text", "label")


def post_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts routed to every topic whose keyword lists they match (not yet published)."""
    parsed = po.parse_posts(messages(spark, data_dir))
    with_text = parsed.withColumn("text", po.post_text())
    return kw.route_posts(with_text, keyword_lists(spark, data_dir))


def dataset_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated dataset: the first arrived post of every distinct text."""
    return dataset(spark, data_dir)


def dataset_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated dataset cut by a seeded shuffle into exact-size test, dev, label-model and train parts.
    """
    return ds.exact_split(dataset(spark, data_dir)).select("id_str", "text", "split")


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense numbering within each split: text_id from 1 and id from 0."""
    return ds.exact_split(dataset(spark, data_dir)).select("id_str", "split", "text_id", "id")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, share and total per keyword label of the deduplicated dataset."""
    return ds.label_distribution(flagged_dataset(spark, data_dir))


def hand_label_apply(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Keyword labels overwritten by the latest human label per post, with label names and a hand flag."""
    latest = ds.latest_hand_labels(read_table(spark, data_dir, "hand_labels"), version)
    applied = ds.apply_hand_labels(flagged_dataset(spark, data_dir), latest)
    return applied.select("id_str", "text", "label", "label_name", "hand")


def classification_metrics(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Accuracy and micro precision, recall and F1 of keyword labels against the latest human labels."""
    return mt.micro_metrics(hand_pairs(spark, data_dir, version))


def per_class_report(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Per-class precision, recall, F1 and support of keyword labels against human labels, with macro and
    weighted means.
    """
    return mt.per_class_report(hand_pairs(spark, data_dir, version))


def raw_post_collection_batch(spark: SparkSession, data_dir: str, n: int = 50000, run: int = 0) -> DataFrame:
    """A raw dataset of n posts: the mixed feed's first n // 2 arrivals, then the on-subject feed's."""
    return ds.raw_collection(bronze(spark, data_dir), n, run)


# ---------------------------------------------------------------------------
# Weak supervision
# ---------------------------------------------------------------------------


def rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight labelling rules' votes for every deduplicated text."""
    return wk.rule_votes(dataset(spark, data_dir), keyword_lists(spark, data_dir)).select("id_str", "text", "votes")


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity, coverage, overlaps and conflicts of each labelling rule over the dataset."""
    return wk.rule_summary(wk.rule_votes(dataset(spark, data_dir), keyword_lists(spark, data_dir)))


def split_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with their rule votes, split and dense ids (kept for reuse)."""
    votes = wk.rule_votes(dataset(spark, data_dir), keyword_lists(spark, data_dir)).persist()
    return ds.exact_split(votes).persist()


def fitted_label_model(votes: DataFrame) -> wk.LabelModel:
    """The label model fitted on the label-model split of ``split_votes`` rows."""
    return wk.fit_label_model(votes.where(F.col("split") == "label_model"))


def label_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label model's learned vote distributions per rule and class, fitted on the label-model split."""
    return fitted_label_model(split_votes(spark, data_dir)).to_frame(spark)


def weak_label_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of class 1 and the weak label for every deduplicated text."""
    votes = split_votes(spark, data_dir)
    model = fitted_label_model(votes)
    return wk.weak_labels(votes, model).select("id_str", "votes", "prob", "slabel")


def weak_label_evaluation(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Accuracy of the weak labels against the latest human labels on the test split."""
    votes = split_votes(spark, data_dir)
    model = fitted_label_model(votes)
    test = wk.weak_labels(votes.where(F.col("split") == "test"), model)
    latest = ds.latest_hand_labels(read_table(spark, data_dir, "hand_labels"), version)
    pairs = test.join(latest, test["id_str"] == latest["post_id"]).where(F.col("hand_label").isin(0, 1))
    return mt.micro_metrics(pairs.select(F.col("slabel").alias("prediction"), F.col("hand_label").alias("truth")))


# ---------------------------------------------------------------------------
# Articles
# ---------------------------------------------------------------------------


def articles(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Bronze articles: ten typed columns per article message."""
    return ar.parse_articles(read_table(spark, data_dir, ARTICLES, spread=True), keep)


# ---------------------------------------------------------------------------
# Lexicon-driven text operators
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Features and vectors
# ---------------------------------------------------------------------------


def tfidf_vectors(spark: SparkSession, data_dir: str, max_features: int | None = None) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weight of every dataset text and term."""
    w = fe.tfidf(dataset(spark, data_dir), lexicon(spark, data_dir), ["hash", "id_str"], max_features=max_features)
    return w.select("id_str", "term", "weight")


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the corpus's most frequent word bigrams per dataset text."""
    c = fe.count_vectors(dataset(spark, data_dir), lexicon(spark, data_dir), ["hash", "id_str"])
    return c.select("id_str", "term", "count")


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length word-id sequences over a frequency-ranked vocabulary (unknown 1, padded with 0)."""
    words = dataset(spark, data_dir).select("hash", "id_str", fe.sequence_words("text").alias("words"))
    return fe.padded_sequences(words, ["hash", "id_str"], 8000, 128).select("id_str", "ids")


def text_similarity(spark: SparkSession, data_dir: str, query: str = "machine learning models") -> DataFrame:
    """Cosine similarity of every dataset text's mean word vector to a query text's."""
    vectors = read_table(spark, data_dir, "word_vectors")
    return vec.text_similarity(dataset(spark, data_dir), vectors, lexicon(spark, data_dir), query, ["hash", "id_str"]) \
        .select("id_str", "similarity")


def vector_analogy(spark: SparkSession, data_dir: str, a: str = "happy", b: str = "good", c: str = "bad") -> DataFrame:
    """The ten word vectors nearest by cosine to a - b + c."""
    return vec.analogy(read_table(spark, data_dir, "word_vectors"), a, b, c, 10)


# ---------------------------------------------------------------------------
# Pages, dates, Q&A dump
# ---------------------------------------------------------------------------


def news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fetches of news pages."""
    return read_table(spark, data_dir, "news_pages", spread=True)


def date_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article publication dates rewritten to yyyy-MM-dd HH:mm:ss (zones dropped, unreadable text empty)."""
    arts = articles(spark, data_dir)
    return arts.select("link", "published_date", normalise_date(F.col("published_date")).alias("published"))


def qa_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Q&A dump's Posts file as a typed table."""
    return qa.posts_table(read_table(spark, data_dir, "qa_dump", spread=True))


def most_answered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five Q&A posts with the most answers."""
    return qa.most_answered(qa_posts(spark, data_dir), 5)


def qa_answer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Q&A post with its parent question's title and answer count."""
    path = run_folder(spark, "qa-posts")  # the join reads the posts three times, but they are parsed once
    qa_posts(spark, data_dir).select("_Id", "_PostTypeId", "_ParentId", "_Title", "_AnswerCount").write.parquet(path)
    return qa.answer_join(spark.read.parquet(path))


def salted_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value per customer, aggregated through salted sub-groups (hot customers spread out)."""
    orders = read_table(spark, data_dir, "orders")
    return sk.salted_aggregate(orders.select("o_custkey", "o_totalprice"), "o_custkey", "o_totalprice", 32)


# ---------------------------------------------------------------------------
# Sentiment corpus
# ---------------------------------------------------------------------------


def sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled sentiment corpus."""
    return read_table(spark, data_dir, "sentiment_corpus", spread=True)


def fractional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment corpus split about 80/10/10 into train, validation and test by a seeded hash."""
    from textlake.models.sentiment import fractional_split as split_rows

    return split_rows(sentiment_corpus(spark, data_dir)).select("target", "id", "text", "split")


def sentiment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sentiment target value."""
    return sentiment_corpus(spark, data_dir).groupBy("target").agg(F.count(F.lit(1)).alias("count"))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of each pair of annotators on the posts that both labelled."""
    return mt.annotator_agreement(read_table(spark, data_dir, "hand_labels"))
