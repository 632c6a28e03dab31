"""Lookup maps built from dictionary tables (lexicon, keyword lists, vectors).

A dictionary becomes one Spark map (or array) literal: token lookups then
stay JVM-side inside generated code, with no shuffle and no Python.  The
literal travels with every task, so the table's size is checked first: at
most ``MAX_DICTIONARY_ROWS`` rows are read, and a larger table is rejected
with a clear error rather than shipped.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import keyword_normal

# Largest dictionary embedded as a task-side literal.  Spark looks keys up in
# a literal map by scanning them, so the cost per token grows with the
# dictionary; the word lists shipped with the service hold hundreds.
MAX_DICTIONARY_ROWS = 50_000


class DictionaryTooLarge(ValueError):
    """Raised when a dictionary table is too big to ship with every task."""


def bounded_rows(df: DataFrame, what: str, limit: int = MAX_DICTIONARY_ROWS) -> list:
    """Rows of a small table; reads at most ``limit + 1`` rows to prove the bound."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DictionaryTooLarge(
            f"{what} has more than {limit} rows, too many to ship with each task; "
            "join it to exploded tokens instead"
        )
    return rows


def map_literal(keys: list, values: list, key_type: str, value_type: str) -> Column:
    """A map constant built from one JSON text, folded into a literal by the optimizer.

    One string crosses to the JVM however large the dictionary is.  Keys
    must be strings (JSON object keys).
    """
    if key_type != "string":
        raise ValueError("map literals are keyed by strings")
    text = json.dumps(dict(zip(keys, values)), ensure_ascii=False)
    return F.from_json(F.lit(text), f"map<{key_type},{value_type}>")


def array_literal(values: list, element_type: str) -> Column:
    """An array constant built from one JSON text (folded into a literal)."""
    return F.from_json(F.lit(json.dumps(list(values), ensure_ascii=False)), f"array<{element_type}>")


def lookup_map(df: DataFrame, key: str, value: str, key_type: str, value_type: str,
               what: str = "dictionary", limit: int = MAX_DICTIONARY_ROWS) -> Column:
    """Map ``key -> value`` over the rows of ``df`` (keys must be unique)."""
    rows = bounded_rows(df.select(key, value), what, limit)
    return map_literal([r[0] for r in rows], [r[1] for r in rows], key_type, value_type)


def stop_set(lexicon: DataFrame, limit: int = MAX_DICTIONARY_ROWS) -> Column:
    """Set (map to true) of lexicon terms flagged as stop words, case-sensitive."""
    rows = bounded_rows(lexicon.where(F.col("stop")).select("term"), "stop-word list", limit)
    return map_literal([r[0] for r in rows], [True] * len(rows), "string", "boolean")


def lemma_map(lexicon: DataFrame, limit: int = MAX_DICTIONARY_ROWS) -> Column:
    """Map from lexicon term to lemma, for terms that have one."""
    return lookup_map(lexicon.where(F.col("lemma").isNotNull()), "term", "lemma", "string", "string", "lemma table",
                      limit)


def polarity_map(lexicon: DataFrame, limit: int = MAX_DICTIONARY_ROWS) -> Column:
    """Map from lexicon term to polarity, for terms that have one."""
    return lookup_map(lexicon.where(F.col("polarity").isNotNull()), "term", "polarity", "string", "double",
                      "polarity table", limit)


def stop_terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("stop")).select("term", F.lit(True).alias("stop"))


def lemma_terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("lemma").isNotNull()).select("term", "lemma")


def polarity_terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("polarity").isNotNull()).select("term", "polarity")


def padded_phrases(keyword_lists: DataFrame, *list_names: str, limit: int = MAX_DICTIONARY_ROWS) -> list[str]:
    """Normalised, space-padded phrases of the given keyword lists.

    Normalisation runs in Spark (the same lower-casing the texts get).  A
    phrase that is empty once normalised would match any double space, so it
    is left out.
    """
    kl = keyword_lists.where(F.col("list_name").isin(*list_names))
    norm = kl.select(keyword_normal("phrase").alias("p")).where(F.trim("p") != "").distinct()
    return [r[0] for r in bounded_rows(norm.orderBy("p"), "keyword list", limit)]


def lemmatise(tokens: Column, lemmas: Column) -> Column:
    """Replace each token that has a lemma by it."""
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lemmas, t), t))


def drop_stop(tokens: Column, stops: Column) -> Column:
    """Remove tokens that are in the stop set."""
    return F.filter(tokens, lambda t: ~F.map_contains_key(stops, t))


def is_stop(token: Column, stops: Column) -> Column:
    return F.map_contains_key(stops, token)


def fits_in_tasks(df: DataFrame, limit: int = MAX_DICTIONARY_ROWS) -> bool:
    """True when the table has at most ``limit`` rows (reads at most ``limit + 1``)."""
    return df.limit(limit + 1).count() <= limit


def join_token_lookup(df: DataFrame, keys: list[str], tokens: Column, dictionary: DataFrame, key: str,
                      value: str, out: str, drop_found: bool = False, default_token: bool = False) -> DataFrame:
    """Token lookup by a join, for dictionaries too large to ship with the tasks.

    Tokens are exploded with their positions, joined to the dictionary on the
    token (Spark broadcasts the dictionary when its size allows and sort-merges
    otherwise) and put back in order per row.  ``out`` holds, per token, the
    dictionary value or (with ``drop_found``) only tokens absent from it; rows
    must be unique on ``keys``.  With ``default_token`` a token missing from
    the dictionary stands for itself.  Other columns of ``df`` are carried along.
    """
    rest = [c for c in df.columns if c not in keys]
    base = df.select(*keys, *rest, tokens.alias("_tokens"))
    exploded = base.select(*keys, F.posexplode_outer("_tokens").alias("_pos", "_tok"))
    entries = dictionary.select(F.col(key).alias("_tok"), F.col(value).alias("_val"), F.lit(True).alias("_hit"))
    joined = exploded.join(entries, "_tok", "left")
    if drop_found:
        item = F.when(F.col("_hit").isNull() & F.col("_tok").isNotNull(), F.struct("_pos", F.col("_tok").alias("v")))
    else:
        v = F.coalesce(F.col("_val"), F.col("_tok")) if default_token else F.col("_val")
        item = F.when(F.col("_tok").isNotNull(), F.struct("_pos", v.alias("v")))
    regrouped = joined.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    values = regrouped.select(*keys, F.transform("_items", lambda s: s["v"]).alias(out))
    return base.drop("_tokens").join(values, keys, "left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast(values.schema[out].dataType))
    )
