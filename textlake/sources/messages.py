"""Message sources: the broker, raw JSON post files, the labelled CSV and raw XML dumps.

All message sources yield the broker's columns (``topic``, ``partition``,
``offset``, ``timestamp``, ``key``, ``value`` as text), so every operator
downstream works the same whichever source feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.models.sentiment import CORPUS_SCHEMA
from textlake.operators.posts import POST_SCHEMA


def broker_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to broker topics from the latest offsets, tolerating lost data.

    Needs the Kafka connector on the classpath (``spark.jars.packages``).
    """
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = r.load()
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def json_post_stream(spark: SparkSession, path: str, topic: str = "mixed_posts",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of raw JSON post files as messages of ``topic``.

    Each line is one post; only the fields of the post schema are read, and
    ``value`` is the post re-serialised from them.
    """
    r = spark.readStream.schema(POST_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    posts = r.json(path)
    return posts.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(f.name) for f in POST_SCHEMA.fields])).alias("value"),
    )


def read_sentiment_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled sentiment corpus from a headerless six-column CSV (all strings)."""
    return spark.read.csv(path, schema=CORPUS_SCHEMA, header=False)


def read_xml_dump(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``row`` element of an XML dump file, attributes as ``_Name`` columns."""
    return spark.read.format("xml").option("rowTag", "row").option("attributePrefix", "_").option(
        "ignoreSurroundingSpaces", "false").load(path)


BRONZE_SCHEMA = "id_str string, created_at string, source string, text string, hash string, " \
                "expanded_url array<string>, media_url_https array<string>"


def bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a landed bronze Parquet table as a stream (in place of the live feed).

    The rows feed the same jobs as a live stream, e.g. the running hashtag
    counts of ``streaming.jobs.trending_hashtags``.
    """
    r = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)
