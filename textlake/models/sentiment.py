"""Sentiment models on the labelled corpus (targets 0 negative, 4 positive).

Both models are Spark ML pipelines: lower-cased white-space tokens, count
vectors (per n-gram order), IDF with a minimum document frequency and a
logistic regression on the indexed target.  The saved model maps predicted
indexes back to target values, so scoring streams yield ``0`` or ``4``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.operators.metrics import micro_metrics

CORPUS_COLUMNS = ["target", "id", "date", "flag", "user", "text"]
CORPUS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CORPUS_COLUMNS])
SPLIT_NAMES = ("train", "validation", "test")


def fractional_split(corpus: DataFrame, weights=(0.8, 0.1, 0.1), seed: int = 42,
                     names=SPLIT_NAMES) -> DataFrame:
    """Add ``split``: a seeded hash of the row's values picks the part.

    Identical rows land together, and the result does not depend on
    partitioning or row order (unlike ``randomSplit``).
    """
    total = float(sum(weights))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in CORPUS_COLUMNS])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    expr, acc = None, 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    return corpus.withColumn("split", expr.otherwise(names[-1]))


def _prepared(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.coalesce(F.col("text"), F.lit("")))


def sentiment_pipeline(orders=(1, 2, 3), vocab_size: int = 5460, min_doc_freq: int = 5,
                       max_iter: int = 100) -> Pipeline:
    """Tokens, one count vector and IDF per n-gram order, assembled, then logistic regression."""
    stages = [RegexTokenizer(inputCol="text", outputCol="words", pattern="\\s+", toLowercase=True)]
    idf_cols = []
    for n in orders:
        grams = "words" if n == 1 else f"grams{n}"
        if n != 1:
            stages.append(NGram(n=n, inputCol="words", outputCol=grams))
        stages.append(CountVectorizer(inputCol=grams, outputCol=f"tf{n}", vocabSize=vocab_size))
        stages.append(IDF(inputCol=f"tf{n}", outputCol=f"idf{n}", minDocFreq=min_doc_freq))
        idf_cols.append(f"idf{n}")
    stages.append(VectorAssembler(inputCols=idf_cols, outputCol="features"))
    stages.append(StringIndexer(inputCol="target", outputCol="label"))
    stages.append(LogisticRegression(maxIter=max_iter, featuresCol="features", labelCol="label"))
    return Pipeline(stages=stages)


def fit_sentiment(train: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """Fit and return a scoring model: features, classifier, index back to target."""
    rows = _prepared(train.where(F.col("target").isNotNull())).persist()
    try:
        fitted = pipeline.fit(rows)
    finally:
        rows.unpersist()
    indexer = [s for s in fitted.stages if s.__class__.__name__ == "StringIndexerModel"][0]
    scoring = [s for s in fitted.stages if s is not indexer]
    back = IndexToString(inputCol="prediction", outputCol="predicted_target", labels=indexer.labels)
    return PipelineModel(stages=[*scoring, back])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``: the predicted target value."""
    scored = model.transform(_prepared(df))
    return scored.withColumn("prediction", F.col("predicted_target"))


def evaluate(model: PipelineModel, split: DataFrame, names=("validation", "test")) -> DataFrame:
    """n, accuracy and micro precision/recall/F1 per evaluated split."""
    out = None
    for name in names:
        part = split.where((F.col("split") == name) & F.col("target").isNotNull())
        pairs = predict(model, part).select("prediction", F.col("target").alias("truth"))
        m = micro_metrics(pairs).select(F.lit(name).alias("split"), "*")
        out = m if out is None else out.unionByName(m)
    return out
