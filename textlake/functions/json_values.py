"""Strict reading of JSON texts, which Spark's own JSON parser reads leniently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_object(value: Column | str) -> Column:
    """True when a text is, as a whole, one JSON object; false for null.

    Spark's parsers stop at the end of the first value, so text after it goes
    unseen.  Here the text becomes the first of two array elements; the second,
    its hash, is in its place only if the text ends where the object does.
    """
    text = F.col(value) if isinstance(value, str) else value
    mark = F.xxhash64(text).cast("string")
    whole = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]") == mark
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))


def string_field(value: Column) -> Column:
    """A variant's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def strings_field(value: Column) -> Column:
    """A variant's elements if it is a JSON list of strings and nulls, else null."""
    return F.when(F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(value, "$", "array<string>"))
