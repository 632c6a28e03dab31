"""Row helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_values(df: DataFrame, keep: list, values: Column, name: str, position: str | None = None) -> DataFrame:
    """One row per non-null element of ``values``, with the ``keep`` columns.

    Written with ``explode_outer`` and a filter on the generated column: a
    plain ``explode`` makes the optimizer add ``size(values) > 0`` below the
    projection, which inlines (and so re-evaluates) the whole expression that
    built ``values``.
    """
    if position is None:
        out = df.select(*keep, F.explode_outer(values).alias(name))
    else:
        out = df.select(*keep, F.posexplode_outer(values).alias(position, name))
    return out.where(F.col(name).isNotNull())
