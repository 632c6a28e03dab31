"""Turn a ``documents`` table into token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before kept; all but the last return the columns of ``documents``.  ``run``
writes each stage's result to the cluster's shared folder and reads it back, so
that a lost executor costs one stage at most.  Null texts count as empty, other
columns stay as they are, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from textlake.llm import byte_bpe, decontamination, personal_data, quality, shingle_join
from textlake.llm.shared import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.resample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return shingle_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put ``<email>`` and the like for personal data and secrets."""
    return personal_data.masked(docs)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining texts: doc_id, ids."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
