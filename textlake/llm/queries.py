"""The corpus operators applied to a stored ``documents`` table with production settings.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents.parquet`` and, where needed, ``benchmark.parquet`` or
``labels.parquet``, and returns the whole result.  Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm import (
    byte_bpe,
    decontamination,
    interpolated_lm,
    personal_data,
    phrases,
    piecewise_hash,
    quality,
    repeated_bytes,
    shingle_join,
    simhash,
    token_counts,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and what they decode to, as counts and digests."""
    return byte_bpe.digests(_documents(spark, data_dir), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and which exceed a context of 4096 tokens."""
    return token_counts.count(_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise hash of every document, compared with an edited form of it and with the next document."""
    return piecewise_hash.compare_with_edits(_documents(spark, data_dir))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that importance resampling towards well-labelled text keeps, with their log weights."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.resample(_documents(spark, data_dir), labels).select("doc_id", "log_weight")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card and phone numbers and secrets in every document, as spans."""
    return personal_data.summarise(personal_data.find(_documents(spark, data_dir)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.link(_documents(spark, data_dir), 4, 85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of benchmark items, light edits included, and where these are."""
    return decontamination.find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model of nine tenths of them."""
    return interpolated_lm.score(_documents(spark, data_dir))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    return repeated_bytes.remove(_documents(spark, data_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and groups whose fingerprints are linked by at most two differing bits."""
    found = simhash.link(_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return phrases.collocations(_documents(spark, data_dir))
