"""News articles: parse topic messages into ten typed columns, export and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.functions.json_values import is_object, string_field, strings_field
from textlake.functions.urls import site_name

S = T.StringType()

ARTICLE_FIELDS = [
    "headline", "synopsis", "link", "authors", "published_date",
    "place", "domain", "section", "content", "tags",
]

# Fixed article schema: eight strings and two lists of strings.
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("headline", S),
        T.StructField("synopsis", S),
        T.StructField("link", S),
        T.StructField("authors", T.ArrayType(S)),
        T.StructField("published_date", S),
        T.StructField("place", S),
        T.StructField("domain", S),
        T.StructField("section", S),
        T.StructField("content", S),
        T.StructField("tags", T.ArrayType(S)),
    ]
)


def parse_articles(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message with the ten article fields.

    A field that is missing, null or of the wrong JSON type is null; a value
    that is not a JSON object gives ten nulls.  Text is copied exactly.
    """
    keep = keep or []
    raw = F.when(is_object("value"), F.from_json("value", ", ".join(f"{f} variant" for f in ARTICLE_FIELDS)))
    parsed = messages.select(*keep, raw.alias("a"))
    lists = {f.name for f in ARTICLE_SCHEMA.fields if isinstance(f.dataType, T.ArrayType)}
    return parsed.select(*keep, *[(strings_field if f in lists else string_field)(F.col(f"a.{f}")).alias(f) for f in ARTICLE_FIELDS])


def article_versions(messages: DataFrame) -> DataFrame:
    """One row per link and distinct message text, from article messages; those without a link are left out.

    ``latest`` is the place of its last delivery.
    """
    place = ["timestamp", "partition", "offset"]
    rows = parse_articles(messages, [*place, "value"]).where(F.col("link").isNotNull())
    rows = rows.select("link", F.sha2("value", 256).alias("version"), F.struct(*[f for f in ARTICLE_FIELDS if f != "link"]).alias("article"),
                       F.struct(*place).alias("latest"), F.lit(1).cast("long").alias("messages"), F.col("timestamp").alias("first_seen"), F.col("timestamp").alias("last_seen"))
    return merge_versions(rows)


def merge_versions(versions: DataFrame, keys: tuple[str, ...] = ("link", "version")) -> DataFrame:
    """Add up rows of the same version from several batches, in any order."""
    return versions.groupBy(*keys).agg(
        F.first("article").alias("article"), F.max("latest").alias("latest"), F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def current_articles(versions: DataFrame, keys: tuple[str, ...] = ("link",)) -> DataFrame:
    """One row per link: the fields of its latest message, and how many messages and versions there were."""
    found = versions.groupBy(*keys).agg(
        F.max_by("article", "latest").alias("article"), F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("versions"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    fields = [F.col("link") if f == "link" else F.col(f"article.{f}") for f in ARTICLE_FIELDS]
    return found.select(*[k for k in keys if k != "link"], *fields, "messages", "versions", "first_seen", "last_seen")


def with_site(articles: DataFrame) -> DataFrame:
    """Add ``site``, the second-to-last label of the article's domain."""
    return articles.withColumn("site", site_name("domain"))


def publish_value(articles: DataFrame, topic: str = "news_articles") -> DataFrame:
    """Broker messages for articles with a link: ``topic``, ``link``, ``value`` (JSON)."""
    rows = with_site(articles).where(F.col("link").isNotNull())
    value = F.to_json(
        F.struct(*[F.col(f) for f in ARTICLE_FIELDS], F.col("site")), {"ignoreNullFields": "false"}
    )
    return rows.select(F.lit(topic).alias("topic"), "link", value.alias("value"))
