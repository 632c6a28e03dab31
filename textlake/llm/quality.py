"""Quality classifier by importance resampling.

Two generative models over hashed n-grams (words, word pairs and word starts)
are counted: one of target text (documents labelled good and not toxic), one
of all raw text.  The log of their ratio tells, n-gram by n-gram, how much
rarer or more common it is in target text.  A logistic fit on labelled
documents that the target model hasn't seen turns a document's ratios into one
log importance weight.  The sample is drawn without replacement by Gumbel
top-k: documents with the largest log weight plus Gumbel noise are kept, as
many as have a positive log weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.llm import words

#: Counters of hashed n-grams; with 8 bytes each this bounds what is sent to and from the driver.
BUCKETS = 1 << 20
#: Labelled documents used at most: half for the target model, half for the fit.
LABELLED = 100_000
#: Size of the Gumbel noise against the log weights.
TEMPERATURE = 0.1
_SEGMENTS, _PRIOR, _HEAD = 64, 5.0, 4


def _features(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """For some texts at a time: the first row, and of each kind of n-gram the buckets and the texts' bounds in them."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    for row, data, bounds, begins, ends in words.blocks(texts):
        own = words.Words(row, bounds, words.hash_spans(data, begins, ends))
        heads = words.mix(words.hash_spans(data, begins, np.minimum(ends, begins + _HEAD)) + np.uint64(7))
        kinds = ((own.hashes, bounds), words.ngrams(own, 2), (heads, bounds))
        yield row, [((h >> shift).astype(np.int64), b) for h, b in kinds]


def count_ngrams(docs: DataFrame, target: Column) -> tuple[np.ndarray, np.ndarray]:
    """Counts by bucket over all texts and over those where ``target`` holds.  Tasks add up their own before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for b in batches:
            wanted = b.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for row, kinds in _features(b.column(0)):
                for buckets, bounds in kinds:
                    sums[0] += np.bincount(buckets, minlength=BUCKETS)
                    of_target = np.repeat(wanted[row: row + len(bounds) - 1], np.diff(bounds))
                    if of_target.any():
                        sums[1] += np.bincount(buckets[of_target], minlength=BUCKETS)
        if sums[0].any():
            parts = sums.reshape(2, _SEGMENTS, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(_SEGMENTS), pa.int32()), pa.array([parts[:, k].tobytes() for k in range(_SEGMENTS)], pa.binary())], ["segment", "counts"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for segment, counts in zip(b.segment, b.counts, strict=True):
                new = np.frombuffer(counts, np.int64)
                sums[segment] = sums[segment] + new if segment in sums else new
        yield pd.DataFrame({"segment": list(sums), "counts": [v.tobytes() for v in sums.values()]})

    schema = "segment int, counts binary"
    flagged = docs.select("text", F.coalesce(target, F.lit(False)).alias("target"))
    rows = flagged.mapInArrow(count, schema).repartition(_SEGMENTS, "segment").mapInPandas(add, schema).collect()
    sums = np.zeros((2, _SEGMENTS, BUCKETS // _SEGMENTS))
    for r in rows:
        sums[:, r.segment] = np.frombuffer(r.counts, np.int64).reshape(2, -1)
    return sums[0].ravel(), sums[1].ravel()


def _describe(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """For each text and kind of n-gram: the mean log ratio, and how much clear evidence there is against it."""
    out = np.zeros((len(texts), 7))
    out[:, 6] = 1
    for row, kinds in _features(texts):
        for k, (buckets, bounds) in enumerate(kinds):
            value = ratios[buckets].astype(np.float64)
            total = np.concatenate([[0], np.cumsum(value)])
            against = np.concatenate([[0], np.cumsum(np.minimum(0, value + 1))])
            own = slice(row, row + len(bounds) - 1)
            out[own, 2 * k] = np.diff(total[bounds]) / np.maximum(1, np.diff(bounds))
            out[own, 2 * k + 1] = -np.log1p(np.maximum(0, -np.diff(against[bounds])))
    return out


@dataclass
class QualityModel:
    """Log ratios of target to raw text by n-gram bucket, and the weights of what they say of a text."""

    ratios: np.ndarray
    weights: np.ndarray

    def log_weight(self, docs: DataFrame) -> Column:
        """Log importance weight of column ``text``; a null text counts as empty."""
        ratios, weights = docs.sparkSession.sparkContext.broadcast(self.ratios), self.weights

        @F.arrow_udf("double")
        def weigh(texts: pa.Array) -> pa.Array:
            return pa.array(_describe(texts, ratios.value) @ weights)

        return weigh(F.col("text"))


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> QualityModel | None:
    """Fit on all texts and at most ``most`` labelled ones (by a hash of doc_id).

    ``labels`` has doc_id, quality and toxic; good documents have quality 1
    and toxic 0, a null counts as not good, and of repeated ids the worst
    label holds.  Without labels of both kinds there is no model.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    sample = (
        labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min(good).alias("is_good"))
        .withColumn("order", F.xxhash64("labelled_id")).orderBy("order").limit(most)
        .select("labelled_id", "is_good", (F.col("order") % 2 == 0).alias("is_model"))
    )
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"), "left")
    raw, target = count_ngrams(joined, F.col("is_good") & F.col("is_model"))
    if not target.sum():
        return None
    ratios = np.log((target + _PRIOR) / (raw * (target.sum() / raw.sum()) + _PRIOR)).astype(np.float32)
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(_describe(texts, sent.value)), pa.list_(pa.float64()))

    held = joined.where("not is_model").select(F.col("is_good").cast("double").alias("good"), describe(F.col("text")).alias("x"))
    rows = held.limit(2 * most).collect()
    y = np.array([r.good for r in rows])
    if not 0 < y.sum() < len(y):
        return None
    return QualityModel(ratios, _logistic(np.array([r.x for r in rows]), y))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, for columns as they are."""
    mean, spread = x.mean(0), x.std(0)
    mean[-1], spread[-1] = 0, 1
    spread[spread < 1e-9] = 1
    z, w = (x - mean) / spread, np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z.T * (p * (1 - p))) @ z + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, z.T @ (y - p) - 0.1 * w)
    w /= spread
    w[-1] -= (mean * w)[:-1].sum()
    return w


def resample(docs: DataFrame, labels: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """Documents kept by Gumbel top-k over importance weights, with their columns and ``log_weight``.

    As many are kept as have a positive log weight, or up to a ten-thousandth
    of the rows more.  Noise depends on doc_id and text, so repeated rows share
    their fate.  Null and empty texts are judged like any other.  Without
    usable labels every document is kept, with log weight 0.  An own column
    ``log_weight`` is replaced.
    """
    if (model := fit(docs, labels)) is None:
        return docs.withColumn("log_weight", F.lit(0.0))
    uniform = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    scored = docs.withColumn("log_weight", model.log_weight(docs))
    key = F.col("log_weight") - temperature * F.log(-F.log(uniform))
    steps = 10_000
    n, k, cuts = scored.select(key.alias("key"), "log_weight").agg(
        F.count("*"), F.count_if(F.col("log_weight") > 0), F.percentile_approx("key", [i / steps for i in range(steps + 1)], steps)).first()
    if not n or k == n:
        return scored
    return scored.where(key > cuts[(n - k) * steps // n])
