"""Tables written and read again, packed numbers, and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.config import run_folder

#: Bits of the bitmap that marks wanted rows, 64 in a row of its table.
MARKS = 1 << 24


def planes(x: np.ndarray) -> bytes:
    """First bytes of all numbers, then their second bytes and so on: small numbers pack well."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def unpacked(x: pa.Scalar, kind: type) -> np.ndarray:
    """The numbers that ``planes`` packed."""
    return np.frombuffer(x.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back: later steps survive lost executors."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` may be in ``wanted``: all that are, and few others.

    The keys' hashes are marked in a bitmap of fixed size that every task gets,
    so that a join with ``wanted`` need not shuffle rows without a partner.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = wanted.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("marks"))
    found = rows.withColumn("place", place).join(F.broadcast(marks), F.shiftright("place", 6) == F.col("slot"))
    return found.where(F.getbit("marks", F.col("place") % 64) == 1).select(rows.columns)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b: long): node, label (its smallest node), for every linked node.

    Alternates two steps that hang each node's larger or smaller neighbours on
    the smallest one, until every component is a star around its smallest node.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    last = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The smallest node of a star has no smaller neighbour; it keeps its links through the larger ones.
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
        links = stored(smaller.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(links.select("b", "b").distinct())
        last = now
