"""On-subject text classifier trained on weak labels.

Text in, P(class 0) and P(class 1) out: lower-cased word tokens, counts over a
learned vocabulary (saved with the model), IDF and logistic regression.
``ai_prob`` is the probability of class 1.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.operators.metrics import per_class_report


def subject_pipeline(vocab_size: int = 1 << 16, max_iter: int = 100) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="\\W+", toLowercase=True, minTokenLength=2),
            CountVectorizer(inputCol="words", outputCol="tf", vocabSize=vocab_size, minDF=1.0),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(maxIter=max_iter, featuresCol="features", labelCol="label"),
        ]
    )


def fit_subject(train: DataFrame, label: str = "slabel", max_iter: int = 100) -> PipelineModel:
    rows = train.where(F.col(label).isNotNull()).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col(label).cast("double").alias("label")
    )
    if rows.limit(1).count() == 0:
        raise ValueError("the training split has no rows; lower the other splits' sizes or add data")
    return subject_pipeline(max_iter=max_iter).fit(rows)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``ai_prob`` (P(class 1)) and ``ai_label`` (1 when above 0.5) to every row."""
    ready = df.withColumn("_text", F.col("text")).withColumn("text", F.coalesce("text", F.lit("")))
    out = model.transform(ready)
    prob = vector_to_array("probability").getItem(1)
    return (
        out.withColumn("ai_prob", prob.cast("double"))
        .withColumn("ai_label", F.when(F.col("ai_prob") > 0.5, 1).otherwise(0))
        .withColumn("text", F.col("_text"))
        .select(*df.columns, "ai_prob", "ai_label")
    )


def report(model: PipelineModel, dev: DataFrame, label: str = "slabel") -> DataFrame:
    scored = score(model, dev.where(F.col(label).isNotNull()))
    pairs = scored.select(F.col("ai_label").alias("prediction"), F.col(label).alias("truth"))
    return per_class_report(pairs)
