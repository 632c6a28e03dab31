"""Post messages: parse, land as bronze rows, and simple per-post views.

Bronze rows are the service's landed form of a post: the id, the creation
time as text, the client name without markup, the fullest text (extended,
else retweeted extended, else plain), its SHA-256, and the declared link and
media arrays.  The same functions run on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.functions.json_values import is_object
from textlake.functions.text import pick_text, sha256_hex, strip_markup

S = T.StringType()

# Fixed post schema: only the fields the service reads, so the JSON parser
# skips the rest.
POST_SCHEMA = T.StructType(
    [
        T.StructField("created_at", S),
        T.StructField("id_str", S),
        T.StructField("source", S),
        T.StructField("text", S),
        T.StructField("extended_tweet", T.StructType([T.StructField("full_text", S)])),
        T.StructField(
            "retweeted_status",
            T.StructType(
                [
                    T.StructField("id_str", S),
                    T.StructField("text", S),
                    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", S)])),
                    T.StructField(
                        "user",
                        T.StructType([T.StructField("screen_name", S), T.StructField("description", S)]),
                    ),
                ]
            ),
        ),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id_str", S),
                    T.StructField("screen_name", S),
                    T.StructField("description", S),
                    T.StructField("followers_count", T.LongType()),
                ]
            ),
        ),
        T.StructField("geo", S),
        T.StructField("retweet_count", T.LongType()),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "urls",
                        T.ArrayType(T.StructType([T.StructField("url", S), T.StructField("expanded_url", S)])),
                    ),
                    T.StructField(
                        "media",
                        T.ArrayType(
                            T.StructType([T.StructField("media_url", S), T.StructField("media_url_https", S)])
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("lang", S),
        T.StructField("timestamp_ms", S),
    ]
)

# Columns that order messages by arrival.
ARRIVAL = ["timestamp", "topic", "partition", "offset"]
MESSAGE_COLS = ["topic", "partition", "offset", "timestamp"]
BRONZE_COLS = ["id_str", "created_at", "source", "text", "hash", "expanded_url", "media_url_https"]


def parse_posts(messages: DataFrame) -> DataFrame:
    """Add ``post``, the parsed JSON value, and keep only parseable posts with an id.

    Values that are not, as a whole, one JSON object or lack ``id_str`` are
    dropped, as the lake only holds identifiable posts; ``rejected_posts`` keeps
    them.
    """
    parsed = messages.withColumn("post", F.from_json("value", POST_SCHEMA))
    return parsed.where(F.col("post.id_str").isNotNull() & is_object("value"))


def rejected_posts(messages: DataFrame) -> DataFrame:
    """The messages that ``parse_posts`` drops, unchanged, with the reason.

    ``no_id`` is an object without ``id_str``; anything else is ``not_object``.
    """
    post = F.from_json("value", POST_SCHEMA)
    found = messages.select(*MESSAGE_COLS, "value", post.alias("post"), is_object("value").alias("whole"))
    found = found.withColumn("reason", F.when(~F.col("whole") | F.col("post").isNull(), "not_object").when(F.col("post.id_str").isNull(), "no_id"))
    return found.where(F.col("reason").isNotNull()).select(*MESSAGE_COLS, "value", "reason")


def post_text(p: str = "post"):
    """The fullest text of a parsed post: extended, else retweeted extended, else plain."""
    return pick_text(
        F.col(f"{p}.extended_tweet.full_text"),
        F.col(f"{p}.retweeted_status.extended_tweet.full_text"),
        F.col(f"{p}.text"),
    )


def bronze_columns() -> list:
    p = "post"
    text = post_text(p)
    return [
        F.col(f"{p}.id_str").alias("id_str"),
        F.col(f"{p}.created_at").alias("created_at"),
        strip_markup(F.col(f"{p}.source")).alias("source"),
        text.alias("text"),
        F.col(f"{p}.entities.urls.expanded_url").alias("expanded_url"),
        F.col(f"{p}.entities.media.media_url_https").alias("media_url_https"),
    ]


def bronze_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bronze rows of post messages; ``keep`` message columns are carried along.

    Repeated deliveries give repeated rows.  ``text`` is never null and
    ``hash`` is the hex SHA-256 of it.
    """
    keep = MESSAGE_COLS if keep is None else keep
    parsed = parse_posts(messages)
    out = parsed.select(*[F.col(c) for c in keep], *bronze_columns())
    out = out.withColumn("hash", sha256_hex("text"))
    return out.select(*keep, *BRONZE_COLS)


def for_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    """Messages of one topic (all topics when ``topic`` is None)."""
    return messages if topic is None else messages.where(F.col("topic") == topic)


def client_counts(bronze: DataFrame) -> DataFrame:
    """Posts per posting client (markup already stripped); null is its own group."""
    return bronze.groupBy(F.col("source").alias("client")).agg(F.count(F.lit(1)).alias("posts"))


def user_post_counts(messages: DataFrame) -> DataFrame:
    """Messages and distinct posts per account, over all topics.

    One automated account can write a large share of all messages.  The count
    runs in two aggregation steps, first by (account, post) and then by
    account, so a hot account is combined map-side in both and never lands
    whole in one task before reduction.
    """
    parsed = parse_posts(messages).select(
        F.col("post.user.id_str").alias("user_id"), F.col("post.id_str").alias("id_str")
    )
    per_post = parsed.groupBy("user_id", "id_str").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("messages"), F.count(F.lit(1)).alias("posts")
    )


def paginate(bronze: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """One page of posts, newest id first, with positions and the total count.

    Only ``page * size`` rows are kept per task (a top-k), never the whole
    table; the total is a separate scalar aggregate.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    total = bronze.select(F.count(F.lit(1))).scalar()
    key = F.expr("try_cast(id_str as bigint)")
    first = (page - 1) * size
    ordered = bronze.select(
        key.alias("_k"), "id_str", "created_at", "text"
    ).orderBy(F.col("_k").desc_nulls_last(), "id_str", "created_at", "text")
    top = ordered.limit(first + size)
    # Row numbers over at most page*size rows, never over the table.
    w = Window.orderBy(F.col("_k").desc_nulls_last(), "id_str", "created_at", "text")
    numbered = top.withColumn("position", F.row_number().over(w).cast("long"))
    return numbered.where(F.col("position") > first).select(
        "position", "id_str", "created_at", "text", total.cast("long").alias("total")
    )
