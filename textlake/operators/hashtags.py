"""Hashtags: one row per tag, all-time counts, the top list and a bounded-state top list.

Tags are the space-separated pieces of a text that contain ``#``, kept
exactly (case and punctuation matter, repeats count).  A post without tags
contributes the sentinel ``no tags`` so that untagged traffic is visible in
the counts; display lists remove it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlake.functions.text import NO_TAGS, hashtags


def hashtag_rows(bronze: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """One row per hashtag of each post, numbered from 0, with a sentinel row for none."""
    keep = ["topic", "id_str"] if keep is None else keep
    exploded = bronze.select(*keep, F.posexplode_outer(hashtags(text)).alias("pos", "tag"))
    return exploded.select(
        *keep,
        F.coalesce("pos", F.lit(0)).cast("int").alias("position"),
        F.coalesce("tag", F.lit(NO_TAGS)).alias("hashtag"),
    )


def hashtag_counts(rows: DataFrame) -> DataFrame:
    """Occurrences per hashtag (sentinel included), highest first.

    A very common tag is combined map-side by the partial aggregation, so the
    shuffle carries one row per tag and task.
    """
    return (
        rows.groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("hashtag"))
    )


def top_hashtags(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent real hashtags, ranked from 1 (ties by code point)."""
    real = counts.where(F.col("hashtag") != NO_TAGS)
    top = real.orderBy(F.col("count").desc(), F.col("hashtag")).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("hashtag"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag", F.col("count").cast("long"))


# ---------------------------------------------------------------------------
# Bounded-state heavy hitters (Misra-Gries summaries).
#
# A summary keeps at most ``k`` counters.  Reducing exact counts to k
# counters subtracts the (k+1)-th largest count from all and drops the
# non-positive ones; merging two summaries adds their counters and reduces
# again.  With N items seen and M the sum of the kept counters, every true
# count f satisfies  c <= f <= c + (N - M) / (k + 1),  so reporting
# c + (N - M) / (k + 1) never undercounts and overcounts by at most N/(k+1).
# ---------------------------------------------------------------------------


def reduce_summary(counts: DataFrame, k: int, key: str = "hashtag", value: str = "count") -> DataFrame:
    """Misra-Gries reduction of exact or merged counts to at most ``k`` counters."""
    kth = counts.orderBy(F.col(value).desc()).limit(k + 1)
    cut = kth.select(F.when(F.count(F.lit(1)) > k, F.min(value)).otherwise(F.lit(0)).alias("cut")).scalar()
    return counts.select(key, (F.col(value) - cut).alias(value)).where(F.col(value) > 0)


def merge_summaries(a: DataFrame, b: DataFrame, k: int, key: str = "hashtag", value: str = "count") -> DataFrame:
    merged = a.select(key, value).unionByName(b.select(key, value)).groupBy(key).agg(F.sum(value).alias(value))
    return reduce_summary(merged, k, key, value)


def summary_estimates(summary: DataFrame, seen: int, k: int, n: int = 20) -> DataFrame:
    """Top ``n`` of a summary, each count raised by the error bound (never an undercount)."""
    kept = summary.select(F.sum("count")).scalar()
    slack = F.floor((F.lit(seen) - F.coalesce(kept, F.lit(0))) / F.lit(k + 1))
    est = summary.select("hashtag", (F.col("count") + slack).cast("long").alias("count"))
    top = est.orderBy(F.col("count").desc(), F.col("hashtag")).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("hashtag"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag", "count")


def daily_surges(daily: DataFrame, top: int = 20) -> DataFrame:
    """The hashtags that gained most posts over the day before: day, rank, hashtag, posts, before, gain.

    ``daily`` has day, hashtag and posts.  A day on which a hashtag had no posts
    counts as 0; the first day of all has nothing to compare with.  Ties go to more
    posts, then to the first hashtag by code point.
    """
    daily = daily.where("day is not null")
    previous = daily.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("posts").alias("before"))
    start = daily.agg(F.min("day").alias("start"))
    found = daily.join(previous, ["day", "hashtag"], "left").join(F.broadcast(start), F.col("day") > F.col("start"))
    found = found.withColumn("before", F.coalesce("before", F.lit(0))).withColumn("gain", F.col("posts") - F.col("before")).where("gain > 0")
    order = Window.partitionBy("day").orderBy(F.col("gain").desc(), F.col("posts").desc(), "hashtag")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("day", "rank", "hashtag", "posts", "before", "gain")
