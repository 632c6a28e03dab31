"""Keyword flags and keyword-based routing of posts.

A phrase matches when, after removing ``#`` and ``@`` and lower-casing both
sides, the phrase padded with one space on each side occurs in the text
padded the same way.  Only the space separates words, so a phrase followed by
punctuation or a tab does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.functions.dictionaries import MAX_DICTIONARY_ROWS, DictionaryTooLarge, padded_phrases
from textlake.functions.text import keyword_normal, trie_pattern
from textlake.operators.common import explode_values
from textlake.operators.phrase_index import with_possible_phrases

# Topics fed by the router and the keyword lists each one takes.
ROUTES = {
    "ai_posts": ("positive",),
    "mixed_posts": ("positive", "decoy", "off_subject"),
}


def keyword_match(text: Column | str, phrases: list[str]) -> Column:
    """True when a padded phrase occurs in the padded, normalised text.

    The phrases form one prefix-tree regex, so the text is normalised once
    and scanned once, whatever the number of phrases.
    """
    t = F.col(text) if isinstance(text, str) else text
    return keyword_normal(F.coalesce(t, F.lit(""))).rlike(trie_pattern(phrases))


def with_keyword_matches(df: DataFrame, keyword_lists: DataFrame, wanted: dict[str, tuple[str, ...]], text: str = "text",
                         max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """Add a boolean column for each name in ``wanted``: does the text hold a phrase of any of its lists?

    Up to ``max_rows`` phrases become a regex shipped with the tasks; longer
    lists stay a table that is joined to the texts' runs of words.
    """
    try:
        return df.withColumns({name: keyword_match(text, padded_phrases(keyword_lists, *lists, limit=max_rows))
                               for name, lists in wanted.items()})
    except DictionaryTooLarge:
        pass
    lists = keyword_lists.where(F.col("list_name").isin(*{name for names in wanted.values() for name in names}))
    phrases = lists.select(keyword_normal("phrase").alias("phrase"), "list_name").where(F.trim("phrase") != "")
    # Normalised strings begin and end with a space of their own, which is no piece.
    found = with_possible_phrases(
        df.withColumn("_normal", keyword_normal(F.coalesce(text, F.lit("")))), "_normal", phrases,
        lambda t: F.split(F.substring(t, F.lit(2), F.length(t) - 2), " "), "_possible")
    # The array of one binds the text, which is then normalised once for all phrases.
    held = F.flatten(F.transform(F.array("_normal"), lambda t: F.filter("_possible", lambda p: F.contains(t, p["phrase"]))))
    found = found.withColumn("_held", F.array_distinct(F.transform(held, lambda p: p["list_name"])))
    return found.withColumns({name: F.arrays_overlap("_held", F.array(*map(F.lit, names))) for name, names in wanted.items()}) \
        .drop("_normal", "_possible", "_held")


def keyword_flag(df: DataFrame, keyword_lists: DataFrame, list_name: str = "positive", text: str = "text",
                 max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """Add ``label``: 1 when the text holds a phrase of the list, else 0."""
    found = with_keyword_matches(df, keyword_lists, {"_hit": (list_name,)}, text, max_rows)
    return found.withColumn("label", F.when(F.col("_hit"), 1).otherwise(0).cast("int")).drop("_hit")


def route_posts(parsed: DataFrame, keyword_lists: DataFrame, routes: dict | None = None,
                max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """One row per English post and topic whose keyword lists it matches.

    ``parsed`` holds ``post`` (parsed JSON), ``text`` (picked and cleaned)
    and ``value`` (the original message); ``value`` is passed on unchanged.
    """
    routes = routes or ROUTES
    english = parsed.where(F.col("post.lang") == "en").select(F.col("post.id_str").alias("id_str"), "value", "text")
    names = {f"_route{i}": topic for i, topic in enumerate(routes)}
    found = with_keyword_matches(english, keyword_lists, {name: routes[topic] for name, topic in names.items()}, "text", max_rows)
    topics = F.array(*(F.when(F.col(name), F.lit(topic)) for name, topic in names.items()))
    return explode_values(found, ["id_str", "value"], topics, "topic").select("topic", "id_str", "value")
