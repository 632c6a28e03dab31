"""Skew-safe building blocks: null-key left joins and salted aggregation.

Both return exactly what the plain join or aggregate returns; they only
change how the work is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where many left rows have a null key.

    Null keys never match, so those rows bypass the join (with null right
    columns) and only keyed rows are shuffled; the two parts are unioned.
    ``right`` must be unique on ``key``.
    """
    extra = [c for c in right.columns if c != key]
    keyed = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unkeyed = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra]
    )
    return keyed.select(*left.columns, *extra).unionByName(unkeyed)


def salted_aggregate(df: DataFrame, key: str, value: str, salts: int = 32) -> DataFrame:
    """Sum and count of ``value`` per ``key``, spread over ``salts`` sub-groups first.

    A per-row salt (a hash of the row) splits a hot key across tasks in the
    first aggregation; the second adds the partial results per key.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    partial = df.groupBy(F.col(key), salt.alias("_salt")).agg(
        F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return partial.groupBy(key).agg(F.sum("_sum").alias("total"), F.sum("_n").alias("rows"))


def salt_column(salts: int, *cols: str | Column) -> Column:
    """A per-row salt in ``[0, salts)`` from a hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(salts))
