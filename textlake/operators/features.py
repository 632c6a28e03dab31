"""Text features: TF-IDF weights, n-gram count vectors and padded id sequences.

Vocabularies are ranked by corpus frequency with ties broken by term, so a
fit is repeatable.  A vocabulary is a table joined on the term: Spark sends it
to the tasks as a hash table when it is small, and otherwise shuffles, with
adaptive execution splitting the partitions of very common terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.functions.dictionaries import (
    MAX_DICTIONARY_ROWS,
    DictionaryTooLarge,
    bounded_rows,
    drop_stop,
    join_token_lookup,
    stop_set,
    stop_terms,
)
from textlake.functions.text import col_, word_tokens
from textlake.operators.common import explode_values

# Characters the sequence tokenizer turns into spaces.
SEQUENCE_FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'


def doc_tokens(text: Column | str, stops: Column) -> Column:
    """Runs of two or more word characters, lower-cased, stop words dropped."""
    return drop_stop(word_tokens(F.coalesce(col_(text), F.lit(""))), stops)


def ngrams(tokens: Column, n: int) -> Column:
    """Adjacent ``n``-grams of a token array joined by one space."""
    if n == 1:
        return tokens
    size = F.size(tokens) - (n - 1)
    starts = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))


def ngram_range(tokens: Column, low: int, high: int) -> Column:
    grams = [ngrams(tokens, n) for n in range(low, high + 1)]
    return grams[0] if len(grams) == 1 else F.concat(*grams)


def term_counts(docs: DataFrame, keys: list[str], terms: str = "terms") -> DataFrame:
    """(keys, term, tf) rows; the aggregation is partial, so long texts shrink map-side."""
    exploded = explode_values(docs, list(keys), F.col(terms), "term")
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def top_vocabulary(tf: DataFrame, max_features: int) -> DataFrame:
    """The ``max_features`` terms with the largest total count, ties by term: term, total, docs."""
    totals = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("docs"))
    return totals.orderBy(F.col("total").desc(), F.col("term")).limit(max_features)


def sent_if_small(vocab: DataFrame, rows: int) -> DataFrame:
    """Mark a vocabulary of at most ``rows`` rows to be sent to all tasks if that is few enough."""
    return F.broadcast(vocab) if rows <= MAX_DICTIONARY_ROWS else vocab


def with_doc_tokens(docs: DataFrame, lexicon: DataFrame, keys: list[str], text: str = "text",
                    out: str = "terms", max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """``keys`` and the document's tokens with stop words dropped.

    A stop list of at most ``max_rows`` terms ships with the tasks; a larger
    one is joined to the tokens (rows must be unique on ``keys``).
    """
    try:
        return docs.select(*keys, doc_tokens(text, stop_set(lexicon, max_rows)).alias(out))
    except DictionaryTooLarge:
        pass
    tokens = word_tokens(F.coalesce(F.col(text), F.lit("")))
    return join_token_lookup(docs.select(*keys, text), list(keys), tokens, stop_terms(lexicon), "term", "stop", out,
                             drop_found=True).select(*keys, out)


def tfidf(docs: DataFrame, lexicon: DataFrame, keys: list[str] = ("hash",), text: str = "text",
          max_features: int | None = None, max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weights: one row per document and term.

    weight = tf * (ln((1 + n) / (1 + df)) + 1), then divided by the
    document's Euclidean norm; ``n`` counts every document, including those
    without terms.
    """
    n = docs.count()
    with_terms = with_doc_tokens(docs, lexicon, list(keys), text, "terms", max_rows)
    tf = term_counts(with_terms, list(keys))
    if max_features is None:
        vocab = tf.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    else:
        vocab = sent_if_small(top_vocabulary(tf, max_features), max_features)
    # The join leaves only terms of the vocabulary.
    idf = vocab.select("term", (F.log((1.0 + n) / (1.0 + F.col("docs"))) + 1.0).alias("idf"))
    raw = tf.join(idf, "term").select(*keys, "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = raw.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, list(keys)).select(*keys, "term", (F.col("w") / F.col("norm")).alias("weight"))


def tfidf_features(docs: DataFrame, lexicon: DataFrame, keys: list[str] = ("hash",), text: str = "text",
                   max_features: int = 4096, max_rows: int = MAX_DICTIONARY_ROWS) -> tuple[DataFrame, list[str]]:
    """Sparse TF-IDF ML vectors (``features``) over the ``max_features`` most frequent terms.

    The same weights as ``tfidf`` with the same ``max_features``, computed by
    JVM stages: counts over the fixed vocabulary, element-wise product with
    the smoothed IDF, L2 normalisation.  Returns the vectors and the
    vocabulary (vector index -> term).
    """
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    # Tokens feed three passes (count, vocabulary, vectors): keep them.
    with_terms = with_doc_tokens(docs, lexicon, list(keys), text, "terms", max_rows).persist()
    n = with_terms.count()
    rows = bounded_rows(top_vocabulary(term_counts(with_terms, list(keys)), max_features), "vocabulary", max_features)
    vocab = [r["term"] for r in rows]
    idf = [math.log((1.0 + n) / (1.0 + r["docs"])) + 1.0 for r in rows]
    counts = CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="tf").transform(with_terms)
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="raw").transform(counts)
    normed = Normalizer(p=2.0, inputCol="raw", outputCol="features").transform(weighted)
    return normed.select(*keys, "features"), vocab


def count_vectors(docs: DataFrame, lexicon: DataFrame, keys: list[str] = ("hash",), text: str = "text",
                  ngram: tuple[int, int] = (2, 2), max_features: int = 48, max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """Counts of the ``max_features`` most frequent n-grams per document."""
    # Tokens are a column of their own, so the n-gram lambdas read them instead of re-tokenising.
    tokens = with_doc_tokens(docs, lexicon, list(keys), text, "_tokens", max_rows)
    tf = term_counts(tokens.select(*keys, ngram_range(F.col("_tokens"), *ngram).alias("terms")), list(keys))
    vocab = sent_if_small(top_vocabulary(tf, max_features).select("term"), max_features)
    return tf.join(vocab, "term").select(*keys, "term", F.col("tf").alias("count"))


def sequence_words(text: Column | str) -> Column:
    """Lower-cased words split at spaces after the filter characters became spaces."""
    escaped = "".join("\\" + c if c in "\\[]^-" else c for c in SEQUENCE_FILTERS.replace("\t", "").replace("\n", ""))
    spaced = F.regexp_replace(F.lower(F.coalesce(col_(text), F.lit(""))), f"[{escaped}\\t\\n]", " ")
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def sequence_vocabulary(words: DataFrame, num_words: int = 8000) -> DataFrame:
    """Words of rank 0 .. num_words - 3 by count then word, with their ids 2 .. num_words - 1: w, id."""
    counts = explode_values(words, [], F.col("words"), "w").groupBy("w").agg(F.count(F.lit(1)).alias("c"))
    top = counts.orderBy(F.col("c").desc(), F.col("w")).limit(max(0, num_words - 2))
    return top.select("w", (F.row_number().over(Window.orderBy(F.col("c").desc(), F.col("w"))) + 1).alias("id"))


def padded_sequences(words: DataFrame, keys: list[str], num_words: int = 8000, length: int = 128) -> DataFrame:
    """``keys`` and ``ids``: word ids (unknown 1), the last ``length`` kept, zeros added at the end.

    ``words`` has an array column ``words`` and is unique on ``keys``.  The
    vocabulary counts all words; only those kept are looked up, by a join.
    """
    vocab = sent_if_small(sequence_vocabulary(words, num_words), num_words)
    kept = F.when(F.size("words") > length, F.slice("words", -length, length)).otherwise(F.col("words"))
    each = words.select(*keys, F.posexplode_outer(kept).alias("_at", "w"))
    item = F.when(F.col("w").isNotNull(), F.struct("_at", F.coalesce("id", F.lit(1)).alias("id")))
    found = each.join(vocab, "w", "left").groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    ids = F.transform("_items", lambda x: x["id"])
    return found.select(*keys, F.concat(ids, F.array_repeat(F.lit(0), F.lit(length) - F.size("_items"))).alias("ids"))
