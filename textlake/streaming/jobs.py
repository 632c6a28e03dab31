"""Checkpointed streaming jobs built from the batch operators.

Every job reads a message stream (the broker in production, or landed
Parquet replayed with the file source), applies the same row-wise operators
as the batch jobs and writes through a checkpointed sink, so a restart
neither loses nor repeats rows.  ``trigger`` is a processing-time interval
(``"5 seconds"`` by default); ``available_now=True`` drains what is there and
stops, which is how the jobs run as batch catch-ups and in tests.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from textlake.functions.text import NO_TAGS
from textlake.operators import hashtags as ht
from textlake.operators import posts as po

DEFAULT_TRIGGER = "5 seconds"


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``available_now`` query to drain its input."""
    query.awaitTermination()
    return query


def run_for(query: StreamingQuery, seconds: float | None) -> bool:
    """Let a query run for some time, then stop it; True if it ended by itself before.

    The batch in progress is not landed when the query stops, and the next run
    begins with it.  So that every run gets on, the first batch may take longer.
    """
    if seconds is None:
        query.awaitTermination()
        return True
    if query.awaitTermination(seconds):
        return True
    while not any(p.numInputRows for p in query.recentProgress):
        if query.awaitTermination(1):
            return True
    query.stop()
    return False


# ---------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------


def post_stream(messages: DataFrame, topic: str | None = "mixed_posts") -> DataFrame:
    """Bronze rows of a post topic, from a streaming message DataFrame."""
    return po.bronze_posts(po.for_topic(messages, topic))


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def append_parquet(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                   available_now: bool = False, partition_by: list[str] | None = None,
                   name: str | None = None) -> StreamingQuery:
    """Checkpointed Parquet append (the bronze sink)."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger, available_now).start(path)


def for_each_batch(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Hand each micro-batch and its number to ``write``, which may be given the same batch again after a failure."""
    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger, available_now).start()


def idempotent_append(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None, available_now: bool = False,
                      change: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Append each micro-batch, as ``change`` returns it, under its own batch folder, replacing it on retry.

    ``foreachBatch`` is at-least-once; writing batch ``b`` to
    ``path/batch_id=b`` in overwrite mode makes a retried batch replace its
    earlier attempt instead of adding rows.
    """
    def write(batch: DataFrame, batch_id: int):
        change(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger, available_now).start()


def snapshot_sink(df: DataFrame, path: str, checkpoint: str, sort: list | None = None,
                  trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Replace a serving table with the full current result after each micro-batch."""
    def write(batch: DataFrame, batch_id: int):
        out = batch.orderBy(*sort) if sort else batch
        out.write.mode("overwrite").parquet(path)

    w = df.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger, available_now).start()


def preview(df: DataFrame, rows: int = 50, trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Print up to ``rows`` rows of each micro-batch on the console, the first ones; nothing is stored.

    Spark's console sink sends whole batches to the driver.  Here each task
    reads all its rows, so that the batch's count is right, and sends ``rows`` at most.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.withColumn("_at", F.monotonically_increasing_id()).orderBy("_at").drop("_at").show(rows, truncate=False)

    return _trigger(df.writeStream.foreachBatch(show), trigger, available_now).start()


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def hashtag_count_stream(bronze_stream: DataFrame) -> DataFrame:
    """All-time hashtag counts (no watermark: every row counts forever)."""
    rows = ht.hashtag_rows(bronze_stream, keep=[])
    return rows.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def trending_hashtags(bronze_stream: DataFrame, serving_path: str, checkpoint: str, trigger: str | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Running hashtag counts; the serving table holds the full sorted counts after every batch."""
    counts = hashtag_count_stream(bronze_stream)
    return snapshot_sink(counts, serving_path, checkpoint, [F.col("count").desc(), F.col("hashtag")],
                         trigger, available_now)


def trending_hashtag_updates(bronze_stream: DataFrame, updates_path: str, checkpoint: str,
                             trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Running hashtag counts in update mode, for tag sets too large to rewrite each batch.

    Each micro-batch writes only the tags whose counts changed (their new
    totals) under its batch id, replacing that folder on retry;
    ``current_hashtag_counts`` reads the latest total of every tag.
    """
    counts = hashtag_count_stream(bronze_stream)

    def write(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    w = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger, available_now).start()


def current_hashtag_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Latest count of every hashtag from the update batches."""
    updates = spark.read.parquet(updates_path)
    return updates.groupBy("hashtag").agg(F.max_by("count", "batch_id").alias("count"))


def approx_trending(bronze_stream: DataFrame, state_path: str, serving_path: str, checkpoint: str,
                    k: int = 1000, top: int = 20, trigger: str | None = None,
                    available_now: bool = False) -> StreamingQuery:
    """Top hashtags with bounded state: a Misra-Gries summary of ``k`` counters.

    Each micro-batch is counted exactly (a distributed aggregation over the
    batch only), merged with the previous summary and reduced back to ``k``
    counters; the summary and the number of tags seen are stored per batch
    id, so a retried batch recomputes from the previous batch's state.
    Estimates never undercount and overcount by at most N / (k + 1).
    """
    rows = ht.hashtag_rows(bronze_stream, keep=[]).where(F.col("hashtag") != NO_TAGS)

    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        counts = batch.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))
        seen = counts.select(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        if batch_id > 0:
            prev = spark.read.parquet(f"{state_path}/batch={batch_id - 1}")
            seen += spark.read.parquet(f"{state_path}/seen={batch_id - 1}").first()[0]
            summary = ht.merge_summaries(prev, counts, k)
        else:
            summary = ht.reduce_summary(counts, k)
        summary.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")
        spark.createDataFrame([(int(seen),)], "seen long").write.mode("overwrite").parquet(
            f"{state_path}/seen={batch_id}"
        )
        stored = spark.read.parquet(f"{state_path}/batch={batch_id}")
        ht.summary_estimates(stored, int(seen), k, top).write.mode("overwrite").parquet(serving_path)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger, available_now).start()


def dedup_stream(bronze_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Drop repeated posts by ``id_str`` within a watermark on post time.

    Post time is ``created_at`` (arrival time when it cannot be read).
    """
    parsed = F.try_to_timestamp(F.substring("created_at", 5, 1000), F.lit("MMM dd HH:mm:ss Z yyyy"))
    timed = bronze_stream.withColumn("event_time", F.coalesce(parsed, F.col("timestamp")))
    return timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["id_str"])


METRICS = "query_id string, run_id string, name string, batch_id long, rows long, duration_ms long, timestamp string"


class BatchMetrics(StreamingQueryListener):
    """Stores the row count and duration of every micro-batch of a session's streams in a table.

    Spark itself remembers only a stream's last hundred batches.  Events are
    written ``every`` so many, and when a stream ends::

        with BatchMetrics(spark, path) as metrics:
            query = finish(...)
        metrics.of(query)
    """

    def __init__(self, spark: SparkSession, path: str, every: int = 1000) -> None:
        self.spark, self.path, self.every = spark, path, every
        self._rows: list[tuple] = []
        self._started, self._ended = set(), set()
        self._change = threading.Condition()

    def __enter__(self) -> BatchMetrics:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        with self._change:  # events arrive some time after what they tell of
            self._change.wait_for(lambda: self._started and self._started <= self._ended, timeout=60)
        self.spark.streams.removeListener(self)
        self._store()

    def _store(self) -> None:
        rows, self._rows = self._rows, []
        if rows:
            self.spark.createDataFrame(rows, METRICS).coalesce(1).write.mode("append").parquet(self.path)

    def onQueryStarted(self, event) -> None:
        with self._change:
            self._started.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self._rows.append((str(p.id), str(p.runId), p.name, int(p.batchId), int(p.numInputRows), int(p.batchDuration), p.timestamp))
        if len(self._rows) >= self.every:
            self._store()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def of(self, query: StreamingQuery) -> DataFrame:
        """The stored batches of one stream, over all its runs."""
        return self.spark.read.schema(METRICS).parquet(self.path).where(F.col("query_id") == str(query.id))


def collect_raw(bronze_stream: DataFrame, raw_path: str, checkpoint: str, n: int = 50000, run: int = 0,
                first_feed: str = "mixed_posts", second_feed: str = "ai_posts",
                available_now: bool = False, trigger: str | None = None) -> StreamingQuery:
    """Collect ``n`` posts: the mixed feed up to ``n // 2``, the on-subject feed for the rest.

    Each micro-batch takes, per feed, the rows still missing from its quota,
    in arrival order; the counts come from what the raw table already holds
    (the sink), not from the batches, and batch folders make retries
    idempotent.  The caller stops the query once ``quota_reached`` says so.
    """
    quotas = {first_feed: n // 2, second_feed: n - n // 2}

    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        have = committed(spark, raw_path, exclude_batch=batch_id)
        parts = []
        for feed, quota in quotas.items():
            missing = quota - have.get(feed, 0)
            if missing > 0:
                rows = batch.where(F.col("topic") == feed).orderBy("timestamp", "partition", "offset").limit(missing)
                parts.append(rows)
        if not parts:
            return
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.select(F.lit(run).cast("int").alias("run_id"), F.col("topic").alias("feed"), *po.BRONZE_COLS).write.mode(
            "overwrite"
        ).parquet(f"{raw_path}/batch_id={batch_id}")

    w = bronze_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger, available_now).start()


def committed(spark: SparkSession, raw_path: str, exclude_batch: int | None = None) -> dict:
    """Rows per feed already committed to the raw table; none while it has no files."""
    try:
        t = spark.read.parquet(raw_path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return {}
        raise
    if exclude_batch is not None:
        t = t.where(F.col("batch_id") != exclude_batch)
    return {r["feed"]: r["n"] for r in t.groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()}


def quota_reached(spark: SparkSession, raw_path: str, n: int, first_feed: str = "mixed_posts",
                  second_feed: str = "ai_posts") -> bool:
    have = committed(spark, raw_path)
    return have.get(first_feed, 0) >= n // 2 and have.get(second_feed, 0) >= n - n // 2


def run_until_quota(query: StreamingQuery, spark: SparkSession, raw_path: str, n: int, poll_seconds: float = 5.0,
                    timeout_seconds: float | None = None, first_feed: str = "mixed_posts",
                    second_feed: str = "ai_posts") -> StreamingQuery:
    """Stop a running raw collection once the raw table holds both feeds' quotas.

    The check reads committed rows from the sink after each poll; the last
    batch may take the table up to, never beyond, the quotas.
    """
    import time

    start = time.time()
    while query.isActive:
        if quota_reached(spark, raw_path, n, first_feed, second_feed):
            query.stop()
            break
        if timeout_seconds is not None and time.time() - start > timeout_seconds:
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    return query
