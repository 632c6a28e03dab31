"""Streams equal batches, and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
from collections import Counter
import shutil
import tempfile

from textlake.operators import hashtags as ht
from textlake.operators import posts as po
from textlake.plans import queries as Q
from textlake.plans import stateful as S
from textlake.sources.tables import read_table, stream_table
from textlake.streaming import jobs as sj


def landing(spark, data_dir, parts=3):
    """A scratch landing folder holding the post messages as several files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, data_dir, "post_messages").repartition(parts).write.mode("overwrite").parquet(
        os.path.join(folder, "first"))
    return folder


def test_trending_stream_equals_batch(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = stream_table(spark, small, "post_messages", max_files_per_trigger=1)
    q = sj.trending_hashtags(sj.post_stream(stream, "mixed_posts"), f"{root}/serving", f"{root}/cp",
                             available_now=True)
    sj.finish(q)
    got = sorted(spark.read.parquet(f"{root}/serving").collect())
    want = sorted(ht.hashtag_counts(ht.hashtag_rows(Q.bronze(spark, small, "mixed_posts"))).collect())
    assert got == want


def test_bronze_restart_adds_only_new_rows(spark, small):
    folder = landing(spark, small)
    schema = read_table(spark, small, "post_messages").schema
    out, cp = f"{folder}/bronze", f"{folder}/cp"

    def run():
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/landed")
        bronze = sj.post_stream(src, None).select(*po.BRONZE_COLS)
        sj.finish(sj.append_parquet(bronze, out, cp, available_now=True))

    os.makedirs(f"{folder}/landed")
    files = sorted(f for f in os.listdir(f"{folder}/first") if f.endswith(".parquet"))
    shutil.copy(os.path.join(folder, "first", files[0]), f"{folder}/landed/")
    run()
    first = spark.read.parquet(out).count()
    for f in files[1:]:
        shutil.copy(os.path.join(folder, "first", f), f"{folder}/landed/")
    run()
    run()
    total = spark.read.parquet(out).count()
    assert first > 0
    assert total == Q.bronze(spark, small).count()


def test_idempotent_batches_replace_retries(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = stream_table(spark, small, "post_messages")
    bronze = sj.post_stream(stream, "mixed_posts").select(*po.BRONZE_COLS)
    sj.finish(sj.idempotent_append(bronze, f"{root}/t", f"{root}/cp", available_now=True))
    # A retried batch 0 overwrites its own folder instead of adding rows.
    first = spark.read.parquet(f"{root}/t/batch_id=0")
    retry = spark.createDataFrame(first.collect(), first.schema)
    retry.write.mode("overwrite").parquet(f"{root}/t/batch_id=0")
    assert spark.read.parquet(f"{root}/t").count() == Q.bronze(spark, small, "mixed_posts").count()


def test_dedup_stream_drops_repeated_ids(spark, small):
    got = Q.bronze(spark, small, "mixed_posts")
    deduped = S.post_dedup_stream(spark, small)
    assert deduped.count() == deduped.select("id_str").distinct().count()
    assert deduped.select("id_str").distinct().count() == got.select("id_str").distinct().count()


def test_raw_collection_stream_equals_batch(spark, small):
    n = 700
    batch = sorted(Q.raw_post_collection_batch(spark, small, n=n).collect())
    streamed = sorted(S.raw_post_collection(spark, small, n=n).collect())
    assert batch == streamed


def test_update_mode_counts_equal_complete_mode(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = landing(spark, small)
    schema = read_table(spark, small, "post_messages").schema
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/first")
    q = sj.trending_hashtag_updates(sj.post_stream(src, "mixed_posts"), f"{root}/updates", f"{root}/cp",
                                    available_now=True)
    sj.finish(q)
    got = sorted(sj.current_hashtag_counts(spark, f"{root}/updates").collect())
    want = sorted(ht.hashtag_counts(ht.hashtag_rows(Q.bronze(spark, small, "mixed_posts"))).collect())
    assert got == want
    assert len(os.listdir(f"{root}/updates")) >= 3


def test_collection_stops_once_quotas_are_committed(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = landing(spark, small, parts=4)
    schema = read_table(spark, small, "post_messages").schema
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/first")
    n = 200
    q = sj.collect_raw(sj.post_stream(src, None), f"{root}/raw", f"{root}/cp", n, trigger="1 second")
    sj.run_until_quota(q, spark, f"{root}/raw", n, poll_seconds=1.0, timeout_seconds=120)
    assert not q.isActive
    got = Counter(r.feed for r in spark.read.parquet(f"{root}/raw").collect())
    assert got == {"mixed_posts": n // 2, "ai_posts": n - n // 2}


def test_trending_counts_replay_landed_bronze(spark, small):
    from textlake.sources.messages import bronze_stream

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    Q.bronze(spark, small, "mixed_posts").select(*po.BRONZE_COLS).repartition(3).write.parquet(f"{root}/bronze")
    q = sj.trending_hashtags(bronze_stream(spark, f"{root}/bronze", 1), f"{root}/serving", f"{root}/cp",
                             available_now=True)
    sj.finish(q)
    got = sorted(spark.read.parquet(f"{root}/serving").collect())
    want = sorted(ht.hashtag_counts(ht.hashtag_rows(Q.bronze(spark, small, "mixed_posts"))).collect())
    assert got == want
