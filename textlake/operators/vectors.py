"""Word-vector operators: text similarity to a query and vector analogies.

Words are joined to the vector table; dot products and norms are array
expressions in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.functions.dictionaries import bounded_rows, lemma_terms
from textlake.functions.text import letter_tokens


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors; null when either is null or has zero norm."""
    na, nb = norm(a), norm(b)
    return F.when(a.isNotNull() & b.isNotNull() & (na > 0) & (nb > 0), dot(a, b) / (na * nb))


def mean_vectors(df: DataFrame, word_vectors: DataFrame, lexicon: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``mean``: the mean vector of a text's lower-cased, lemmatised letter tokens (null if none has one).

    Every row of ``df`` has one, also a text without words.  Words are joined
    to lemmas and vectors, so each is one look-up however many there are.
    Vectors are added up number by number, in sums of fixed width: these stay in
    the aggregation's hash table, where words need not be sorted by text.  Of a
    term's repeated entries the smallest counts.
    """
    lemmas = lemma_terms(lexicon).groupBy("term").agg(F.min("lemma").alias("lemma"))
    vectors = word_vectors.groupBy(F.col("term").alias("word")).agg(F.min("vector").alias("vector"))
    size = word_vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    words = df.select(*keys, F.explode_outer(letter_tokens(F.col(text))).alias("term")).join(lemmas, "term", "left")
    found = words.select(*keys, F.coalesce("lemma", "term").alias("word")).join(vectors, "word", "left")
    sums = found.groupBy(*keys).agg(F.count("vector").alias("_n"), *(F.sum(F.get("vector", F.lit(i)).cast("double")).alias(f"_{i}") for i in range(size)))
    return sums.select(*keys, F.when(F.col("_n") > 0, F.array(*(F.col(f"_{i}") / F.col("_n") for i in range(size)))).alias("mean"))


def text_similarity(df: DataFrame, word_vectors: DataFrame, lexicon: DataFrame, query: str, keys: list[str],
                    text: str = "text") -> DataFrame:
    """``keys`` and ``similarity``: cosine of the text's mean vector with the query's (null without one).

    Rows must be unique on ``keys``.
    """
    asked = df.sparkSession.createDataFrame([(0, query)], f"_query int, `{text}` string")
    one = mean_vectors(asked, word_vectors, lexicon, ["_query"], text).first()
    q = F.lit(None).cast("array<double>") if one["mean"] is None else F.array(*map(F.lit, one["mean"]))
    return mean_vectors(df, word_vectors, lexicon, keys, text).select(*keys, cosine(F.col("mean"), q).alias("similarity"))


def analogy(word_vectors: DataFrame, a: str, b: str, c: str, n: int = 10) -> DataFrame:
    """The ``n`` terms nearest by cosine to vector(a) - vector(b) + vector(c).

    Input words are not excluded; with a missing input word the result is empty.
    """
    found = {r["term"]: [float(x) for x in r["vector"]]
             for r in bounded_rows(word_vectors.where(F.col("term").isin(a, b, c)), "analogy inputs", 3)}
    if not all(w in found for w in (a, b, c)):
        return word_vectors.sparkSession.createDataFrame([], "rank int, term string, cosine double")
    target = F.array(*[F.lit(x - y + z) for x, y, z in zip(found[a], found[b], found[c])])
    scored = word_vectors.select(
        "term", cosine(F.transform("vector", lambda x: x.cast("double")), target).alias("cosine")
    ).where(F.col("cosine").isNotNull())
    top = scored.orderBy(F.col("cosine").desc(), F.col("term")).limit(n)
    w = Window.orderBy(F.col("cosine").desc(), F.col("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "cosine")
