"""Topic model on article headlines: LDA over the headline terms.

The vocabulary (unigram and bigram headline terms, most frequent first) is
fitted once and saved inside the model, so scoring a stream reuses the same
term ids.  Topic words are resolved by joining term indexes to the saved
vocabulary table, never by shipping the vocabulary to the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.functions.dictionaries import MAX_DICTIONARY_ROWS
from textlake.operators.nlp import headline_terms, with_headline_tokens


def with_terms(articles: DataFrame, lexicon: DataFrame, keys: list[str], text: str = "headline",
               max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """Articles that have a headline, with its ``terms``; rows are unique on ``keys``, and no stream."""
    rows = with_headline_tokens(articles.where(F.col(text).isNotNull()), lexicon, text, "_tokens", keys, max_rows)
    return rows.withColumn("terms", headline_terms(F.col("_tokens"))).drop("_tokens")


def fit_topics(docs: DataFrame, k: int = 10, max_iter: int = 100, seed: int = 1,
               vocab_size: int = (1 << 31) - 1) -> PipelineModel | None:
    """Vocabulary and online LDA in one pipeline model; None when there is no input.

    The vocabulary holds every term unless ``vocab_size`` bounds it.  Spark's
    driver keeps ``k`` weights for each term, about 80 MB for a million terms.
    """
    if docs.limit(1).count() == 0:
        return None
    cv = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=vocab_size).fit(docs)
    vectors = cv.transform(docs).select("features").persist()
    try:
        lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features").fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[cv, lda])


def vocabulary_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    vocab = model.stages[0].vocabulary
    return spark.createDataFrame([(i, t) for i, t in enumerate(vocab)], "index int, term string")


def describe(model: PipelineModel, vocab: DataFrame, words: int = 10) -> DataFrame:
    """``topic`` and its ``words``, highest weight first."""
    topics = model.stages[1].describeTopics(words)
    idx = topics.select("topic", F.posexplode("termIndices").alias("pos", "index"))
    named = idx.join(vocab, "index").groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("ws")
    )
    return named.select(F.col("topic").cast("int"), F.transform("ws", lambda s: s["term"]).alias("words"))


def predict_topic(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Add ``topic_predict``: index of the largest topic weight (first wins ties)."""
    out = model.transform(docs)
    weights = vector_to_array("topicDistribution")
    return out.withColumn("topic_predict", (F.array_position(weights, F.array_max(weights)) - 1).cast("int"))
