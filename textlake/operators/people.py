"""The people who post about a subject: whom they repost, what they link to, and who has influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.operators import posts as po
from textlake.operators.common import explode_values
from textlake.operators.keywords import keyword_flag
from textlake.operators.links import links_of_post

#: Share of a person's influence that goes on to those they repost.
PASSED_ON = 0.85


def subject_posts(messages: DataFrame, keyword_lists: DataFrame, list_name: str = "positive") -> DataFrame:
    """Messages that hold a keyword of the list: id_str, author, reposted (the reposted author) and links."""
    parsed = po.parse_posts(messages).select(
        "topic", "partition", "offset", F.col("post.id_str").alias("id_str"), F.col("post.user.screen_name").alias("author"),
        F.col("post.retweeted_status.user.screen_name").alias("reposted"), po.post_text().alias("text"),
        F.col("post.entities.urls.expanded_url").alias("expanded_url"))
    flagged = keyword_flag(parsed, keyword_lists, list_name)
    return flagged.where("label = 1").select("id_str", "author", "reposted", links_of_post().alias("links"))


def edges(posts: DataFrame) -> DataFrame:
    """Who reposts whom and links to what: src, kind (repost or link), dst, posts (distinct ids behind the edge)."""
    def ends(kind: str, names):
        return F.transform(names, lambda name: F.struct(F.lit(kind).alias("kind"), name.alias("dst")))

    found = explode_values(posts, [F.col("author").alias("src"), "id_str"], F.concat(ends("repost", F.array("reposted")), ends("link", F.col("links"))), "end")
    # Distinct ids in two steps, so that a hot edge is combined before the shuffle.
    found = found.where("src is not null and end.dst is not null").select("src", "end.kind", "end.dst", "id_str").distinct()
    return found.groupBy("src", "kind", "dst").agg(F.count(F.lit(1)).alias("posts"))


def people(posts: DataFrame) -> DataFrame:
    """All who wrote or were reposted: screen_name."""
    return explode_values(posts, [], F.array("author", "reposted"), "screen_name").distinct()


def influence(reposts: DataFrame, path: str, tolerance: float = 1e-4) -> DataFrame:
    """Rank people by how often they are reposted, and by how influential people: screen_name, reposted, score.

    ``reposts`` has src, dst and posts.  Each person passes on 85 % of their
    influence to those they repost, by number of posts; the rest, and all of those
    who repost nobody, is shared by everyone.  Scores add up to 1.

    What everyone shares is the same for all, so scores are in proportion to the
    influence that one unit for each person brings about.  Round k works out what
    arrives over k reposts and stores it under ``path``; a score is the sum of a
    person's rounds.  Later rounds bring at most 0.85 / 0.15 times the last one in
    all, while everyone has one unit or more.  The rounds end when that is below
    ``tolerance``, which then bounds every score's relative error.
    """
    spark = reposts.sparkSession
    given = reposts.groupBy("src").agg(F.sum("posts").alias("given"))
    reposts.join(given, "src").select("src", "dst", "posts", (PASSED_ON * F.col("posts") / F.col("given")).alias("share")).write.parquet(f"{path}/shares")
    shares = spark.read.parquet(f"{path}/shares")
    now = explode_values(shares, [], F.array("src", "dst"), "screen_name").distinct().withColumn("units", F.lit(1.0))
    rounds = 0
    while True:
        now.write.parquet(f"{path}/units/round={rounds}")
        now = spark.read.schema("screen_name string, units double").parquet(f"{path}/units/round={rounds}")
        if (now.agg(F.sum("units")).first()[0] or 0.0) * PASSED_ON / (1 - PASSED_ON) < tolerance:
            break
        now = now.join(shares, F.col("screen_name") == F.col("src")).groupBy(F.col("dst").alias("screen_name")).agg(F.sum(F.col("units") * F.col("share")).alias("units"))
        rounds += 1
    units = spark.read.parquet(f"{path}/units").groupBy("screen_name").agg(F.sum("units").alias("units"))
    total = units.agg(F.sum("units")).first()[0]
    received = shares.groupBy(F.col("dst").alias("screen_name")).agg(F.sum("posts").alias("reposted"))
    return units.join(received, "screen_name", "left").select("screen_name", F.coalesce("reposted", F.lit(0)).alias("reposted"), (F.col("units") / F.lit(total)).alias("score"))
