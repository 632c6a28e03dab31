"""Phrase lists of any length, looked up in texts by a join.

A list that is too long to ship with every task stays a distributed table.
Texts and phrases are cut into pieces by the same rule, and runs of pieces
are joined to the phrases' first pieces by their hashes.  That leaves each
text the few phrases it may hold, and the caller's own matcher decides among
these, so equal hashes can't make a wrong match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.operators.common import explode_values

#: Pieces of a phrase that are looked up; longer phrases are found by their first ones.
LOOKED_UP = 4


def _runs(pieces: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` pieces."""
    starts = F.when(F.size(pieces) >= length, F.sequence(F.lit(1), F.size(pieces) - (length - 1)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(pieces, i, length)))


def with_possible_phrases(df: DataFrame, text: str, phrases: DataFrame, pieces: Callable[[Column], Column],
                          out: str) -> DataFrame:
    """Add ``out``: the rows of ``phrases`` that a text may hold, as a sorted array of structs without repeats.

    ``phrases`` has a column ``phrase``; ``pieces`` cuts a string into an array
    such that a phrase in a text is always a run of the text's pieces.  Rows
    of ``df`` may repeat, and null texts get an empty array.
    """
    cut = phrases.withColumn("_pieces", pieces(F.col("phrase"))).where(F.size("_pieces") > 0)
    known = cut.select(F.struct(*phrases.columns).alias("_phrase"), F.least(F.size("_pieces"), F.lit(LOOKED_UP)).alias("_n"),
                       F.xxhash64(F.slice("_pieces", 1, LOOKED_UP)).alias("_run"))
    lengths = sorted(r[0] for r in known.select("_n").distinct().collect())
    # Texts are known by a hash, too: should two share it, both get the phrases of both.
    texts = df.select(F.xxhash64(text).alias("_text"), pieces(F.col(text)).alias("_pieces")).where(F.col(text).isNotNull())
    runs = F.concat(F.array().cast("array<bigint>"), *(_runs(F.col("_pieces"), n) for n in lengths))
    found = explode_values(texts, ["_text"], F.array_distinct(runs), "_run").join(known, "_run")
    possible = found.groupBy("_text").agg(F.array_sort(F.collect_set("_phrase")).alias(out))
    none = F.array().cast(possible.schema[out].dataType)
    joined = df.withColumn("_text", F.when(F.col(text).isNotNull(), F.xxhash64(text))).join(possible, "_text", "left")
    return joined.select(*df.columns, F.coalesce(out, none).alias(out))
