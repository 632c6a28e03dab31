"""Text clustering and projection on TF-IDF vectors.

k-means is a Spark ML estimator.  Per-cluster top terms are computed
relationally from the weight rows.  Principal axes come from repeated products
with the covariance, and the projection is centred by subtracting its mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kmeans_clusters(features: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 100) -> DataFrame:
    """Add ``cluster`` (0 .. k-1) by k-means with squared Euclidean distance."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                   predictionCol="cluster").fit(features)
    return model.transform(features).withColumn("cluster", F.col("cluster").cast("int"))


def cluster_top_terms(weights: DataFrame, clusters: DataFrame, key: str = "hash", n: int = 10) -> DataFrame:
    """The ``n`` terms with the largest mean weight in each cluster (absent terms weigh 0)."""
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    sums = weights.join(clusters.select(key, "cluster"), key).groupBy("cluster", "term").agg(
        F.sum("weight").alias("total")
    )
    means = sums.join(sizes, "cluster").select("cluster", "term", (F.col("total") / F.col("size")).alias("weight"))
    w = Window.partitionBy("cluster").orderBy(F.col("weight").desc(), F.col("term"))
    ranked = means.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("cluster", "rank", "term", "weight")


def _entries(features: DataFrame) -> DataFrame:
    """``places`` and ``values`` of each vector: sparse ones (type 0) list the places of their values."""
    v = F.unwrap_udt("features")
    places = F.when(v["type"] == 0, v["indices"]).when(F.size(v["values"]) > 0, F.sequence(F.lit(0), F.size(v["values"]) - 1))
    return features.select("*", places.alias("_places"), v["values"].alias("_values"))


def _covariance_times(entries: DataFrame, q: np.ndarray, n: int) -> np.ndarray:
    """The covariance of ``n`` vectors times ``q`` (V x b).  Spark adds up the products; the V x V matrix is never built."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(q), q.shape[1] + 1))  # the last column adds up the vectors themselves
        for batch in batches:
            places, values = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (0, 1))
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
            total[:, -1] += np.bincount(places, values, len(q))
            for k in range(q.shape[1]):
                dots = np.bincount(row, values * q[places, k], len(batch))
                total[:, k] += np.bincount(places, values * dots[row], len(q))
        parts = np.array_split(total, 16)
        yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in group.column("sums"))
        return pa.table({"part": group.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, sums binary"
    sums = entries.select("_places", "_values").mapInArrow(multiply, schema).groupBy("part").applyInArrow(add, schema).collect()
    total = np.concatenate([np.frombuffer(r.sums) for r in sorted(sums, key=lambda r: r.part)]).reshape(len(q), -1)
    mean = total[:, -1:] / n
    return (total[:, :-1] - n * mean @ (mean.T @ q)) / max(n - 1, 1)


def principal_axes(features: DataFrame, k: int = 2, width: int = 16, precision: float = 1e-10):
    """Unit eigenvectors of the covariance with the ``k`` largest eigenvalues (columns of a V x k array), and these.

    Block Lanczos: each pass over the rows multiplies ``width`` directions by
    the covariance and adds what is new in the products to a basis, until the
    best eigenvectors within the basis are eigenvectors up to ``precision``.
    The driver holds the basis only, V numbers for each direction.
    """
    n, size = features.agg(F.count(F.lit(1)), F.max(F.coalesce(F.unwrap_udt("features")["size"], F.size(F.unwrap_udt("features")["values"])))).first()
    if not n:
        return np.zeros((size or 0, k)), np.zeros(k)
    entries = _entries(features)
    new = np.linalg.qr(np.random.default_rng(1).standard_normal((size, min(size, max(width, k)))))[0]
    basis, products = np.zeros((size, 0)), np.zeros((size, 0))
    while True:
        basis, products = np.hstack([basis, new]), np.hstack([products, _covariance_times(entries, new, n)])
        inner = basis.T @ products
        values, within = np.linalg.eigh((inner + inner.T) / 2)
        values, within = values[::-1][:k], within[:, ::-1][:, :k]
        axes = basis @ within
        off = np.linalg.norm(products @ within - axes * values, axis=0).max()
        rest = products[:, -new.shape[1]:]
        for _ in range(2):  # once more, for what rounding left
            rest = rest - basis @ (basis.T @ rest)
        new, lengths, _ = np.linalg.svd(rest, full_matrices=False)
        new = new[:, lengths > 1e-14 * max(values[0], 1e-300)][:, : size - basis.shape[1]]
        new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        if off <= precision * abs(values[0]) or not new.shape[1]:
            return axes, values


def pca_projection(features: DataFrame, k: int = 2) -> DataFrame:
    """Add ``x`` and ``y``: projections on the first two principal axes, centred to mean 0."""
    from textlake.functions.dictionaries import array_literal

    axes, _ = principal_axes(features, k)
    out = _entries(features)
    names = ["_x", "_y"][:k]
    for i, name in enumerate(names):
        axis = array_literal([float(x) for x in axes[:, i]], "double")
        dot = F.aggregate(F.zip_with("_places", "_values", lambda i, x: x * F.get(axis, i)), F.lit(0.0), lambda total, x: total + x)
        out = out.withColumn(name, dot)
    out = out.drop("_places", "_values").persist()
    means = out.agg(*[F.avg(n) for n in names]).first()
    return out.withColumn("x", F.col("_x") - F.lit(means[0])).withColumn("y", F.col("_y") - F.lit(means[1])).drop(
        *names
    )
