"""Jobs that keep tables up to date from feeds: any cut of the input, retried batches and second starts give one result."""

from __future__ import annotations

import json
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from textlake.operators import posts as po
from textlake.plans import stateful
from textlake.sinks.buckets import BucketTable
from textlake.sources.tables import read_table
from textlake.streaming import jobs

SIZES = {"test": 200, "dev": 200, "label_model": 800}


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def arrive(messages, data, name, parts=1):
    """Put messages into a landing folder, as ``parts`` files."""
    messages.repartition(parts).write.mode("append").parquet(f"{data}/{name}.parquet")


def halves(spark, data_dir, name):
    rows = read_table(spark, data_dir, name)
    return rows.where("offset % 3 > 0"), rows.where("offset % 3 = 0")


def bag(rows):
    return Counter(json.dumps(r.asDict(True), default=str, sort_keys=True) for r in rows.collect())


@pytest.mark.parametrize("job", [ stateful.post_bronze_ingest, stateful.trending_hashtags_stream])
def test_second_start_adds_only_what_is_new(spark, small, job):
    data, root = folder(), folder()
    first, second = halves(spark, small, "post_messages")
    arrive(first, data, "post_messages")
    before = sum(bag(job(spark, data, root=root)).values())
    assert sum(bag(job(spark, data, root=root)).values()) == before > 0
    arrive(second, data, "post_messages")
    assert bag(job(spark, data, root=root)) == bag(job(spark, data))


def editions(spark, seed):
    """Made-up article messages: edited, repeated, late, damaged and without a link."""
    rng = random.Random(seed)
    rows = []
    for k in range(300):
        link = rng.choice([None, "", *(f"https://example.org/{i}" for i in range(20))])
        value = json.dumps({"link": link, "headline": rng.choice(["a", "b", None, 5]), "authors": rng.choice([["x"], None])})
        rows.append(("news_articles", k % 3, k, datetime(2026, 3, 2) + timedelta(hours=rng.randrange(40)), value[: rng.choice([10, 999, 999, 999])]))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string")


def plain_articles(messages):
    out = {}
    for r in sorted(messages.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        try:
            value = json.loads(r.value)
        except ValueError:
            continue
        if value["link"] is not None:
            headline = value["headline"] if isinstance(value["headline"], str) else None
            out.setdefault(value["link"], []).append((headline, value["authors"], r.timestamp, r.value))
    return {link: (*rows[-1][:2], len(rows), len({r[3] for r in rows}), rows[0][2], rows[-1][2]) for link, rows in out.items()}


def test_retried_batch_changes_only_its_buckets(spark):
    table = BucketTable(spark, folder() + "/t", "key long, n long", 4)
    rows = spark.range(20).selectExpr("id as key", "1L as n").withColumn("bucket", table.bucket("key"))
    table.write(rows, 0, [0, 1, 2, 3])
    one = rows.where("bucket = 2").selectExpr("key", "n + 1 as n", "bucket")
    for _ in range(2):
        table.write(table.read(0, [2]).selectExpr("key", "n + 1 as n", "bucket"), 1, [2])
        assert bag(table.read()) == bag(rows.where("bucket <> 2").unionByName(one))
    assert table.read(0, [2]).where("n = 1").count() == one.count()
    assert BucketTable(spark, folder() + "/none", "key long").read().count() == 0


def test_every_batch_has_its_metrics(spark, tiny):
    data = folder()
    arrive(read_table(spark, tiny, "post_messages"), data, "post_messages", 120)
    got = stateful.stream_batch_metrics(spark, data, None, max_files_per_trigger=1).collect()
    assert sorted(r.batch_id for r in got) == list(range(120))
    assert sum(r.rows for r in got) == read_table(spark, tiny, "post_messages").count()
    assert all(r.duration_ms >= 0 for r in got)


def test_preview_shows_each_batch(spark, tiny):
    data = folder()
    arrive(read_table(spark, tiny, "post_messages"), data, "post_messages", 3)
    got = stateful.stream_preview(spark, data, None, max_files_per_trigger=1).collect()
    assert sorted(r.batch_id for r in got) == [0, 1, 2] and all(r.shown == min(r.rows, 50) for r in got)


def test_preview_sends_few_rows_to_the_driver(spark, tmp_path, capsys):
    spark.range(0, 20_000, 1, 2).selectExpr("id", "repeat(sha2(string(id), 256), 4) as text").write.parquet(f"{tmp_path}/rows")
    rows = spark.readStream.schema("id long, text string").parquet(f"{tmp_path}/rows")
    query = jobs.finish(jobs.preview(rows, 50, available_now=True))
    shown = capsys.readouterr().out
    assert shown.count("|") == 51 * 3
    assert query.lastProgress.numInputRows == 20_000


def test_page_of_subject_posts(spark, small):
    root = folder()
    pages = [stateful.ai_posts_page(spark, small, page=k, sizes=SIZES, root=root).collect() for k in (1, 2)]
    rows = pages[0] + pages[1]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and {len(pages[0]), min(100, rows[0].total)} == {50, len(rows)}
    assert rows == sorted(rows, key=lambda r: (r.ai_prob, r.id_str), reverse=True) and rows[-1].ai_prob > 0.5


def test_corrected_labels_are_trained_and_compared(spark, small):
    weak, corrected = sorted(stateful.corrected_label_retrain(spark, small, sizes={"test": 1000, "dev": 0, "label_model": 500}).collect(), key=lambda r: r.labels, reverse=True)
    assert (weak.labels, corrected.labels, weak.corrections) == ("weak", "corrected", 0)
    assert weak[1] == corrected[1] and weak.n == corrected.n > 0 and corrected.corrections > 0
    assert all(0.5 < r.accuracy <= 1 for r in (weak, corrected))


def test_without_train_rows_the_job_says_so(spark, small):
    with pytest.raises(ValueError, match="training split has no rows"):
        stateful.corrected_label_retrain(spark, small)
