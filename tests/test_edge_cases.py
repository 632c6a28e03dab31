"""Edge cases of the text rules, on small rows built here (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from textlake.functions.dates import normalise_date
from textlake.functions.text import pick_text, strip_ws
from textlake.operators import datasets as ds
from textlake.operators import hashtags as ht
from textlake.operators import keywords as kw
from textlake.operators import posts as po
from textlake.operators import weak as wk

TS = dt.datetime(2026, 3, 2, 10, 0, 0)


def messages(spark, values, topic="mixed_posts"):
    rows = [(topic, 0, i, TS + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                       "key string, value string")


def post(id_str="1", text=None, ext=None, rt_ext=None, **extra):
    obj = {"id_str": id_str, "created_at": "Mon Mar 02 10:46:45 +0000 2026",
           "source": '<a href="https://app.example" rel="nofollow">Some App</a>', "text": text}
    if ext is not None:
        obj["extended_tweet"] = {"full_text": ext}
    if rt_ext is not None:
        obj["retweeted_status"] = {"extended_tweet": {"full_text": rt_ext}}
    obj.update(extra)
    return json.dumps(obj)


def keyword_table(spark, rows):
    return spark.createDataFrame(rows, "list_name string, phrase string")


def test_pick_text_skips_empty_and_deletes_line_breaks(spark):
    df = spark.createDataFrame([("", "a\nb ", "c"), (None, None, None), ("　 x\r\n ", None, "y")],
                               "e string, r string, t string")
    got = [r[0] for r in df.select(pick_text("e", "r", "t")).collect()]
    assert got == ["ab", "", "x"]


def test_strip_removes_unicode_white_space_and_separators(spark):
    df = spark.createDataFrame([("\x1c  a b  \x1f",)], "t string")
    assert df.select(strip_ws("t")).first()[0] == "a b"


def test_bronze_drops_bad_messages_and_keeps_repeats(spark):
    values = [post("1", "hello"), "not json", post("2", "cut")[:-3], json.dumps({"text": "no id"}),
              post(None, "null id"), post("1", "hello"), json.dumps([{"id_str": "9"}])]
    bronze = po.bronze_posts(messages(spark, values)).collect()
    assert [r.id_str for r in bronze] == ["1", "1"]
    assert bronze[0].source == "Some App"
    assert bronze[0].hash == "2cf24dba5fb0a30e26e83b2ac5b9e29e1b161e5c1fa7425e73043362938b9824"
    assert bronze[0].expanded_url is None


def test_bronze_text_prefers_extended_then_retweeted(spark):
    values = [post("1", "short…", ext="the full text"), post("2", "RT @x: cut", rt_ext="retweeted full"),
              post("3", "plain", ext="")]
    got = {r.id_str: r.text for r in po.bronze_posts(messages(spark, values)).collect()}
    assert got == {"1": "the full text", "2": "retweeted full", "3": "plain"}


def test_hashtags_keep_case_punctuation_and_repeats(spark):
    bronze = spark.createDataFrame([("t", "1", "#a,\nC# #a,"), ("t", "2", None), ("t", "3", "plain")],
                                   "topic string, id_str string, text string")
    rows = ht.hashtag_rows(bronze).orderBy("id_str", "position").collect()
    assert [(r.id_str, r.position, r.hashtag) for r in rows] == [
        ("1", 0, "#a,"), ("1", 1, "C#"), ("1", 2, "#a,"), ("2", 0, "no tags"), ("3", 0, "no tags")]


def test_top_hashtags_drop_sentinel_and_break_ties_by_code_point(spark):
    counts = spark.createDataFrame([("no tags", 9), ("#b", 2), ("#B", 2), ("#a", 1)], "hashtag string, count long")
    got = [(r.rank, r.hashtag) for r in ht.top_hashtags(counts, 2).collect()]
    assert got == [(1, "#B"), (2, "#b")]


def test_keyword_phrases_need_space_boundaries(spark):
    kl = keyword_table(spark, [("positive", "big data")])
    df = spark.createDataFrame([("#Big data wins",), ("big data, again",), ("",), (None,)], "text string")
    assert [r.label for r in kw.keyword_flag(df, kl).collect()] == [1, 0, 0, 0]


def test_negative_rule_needs_decoy_without_positive(spark):
    kl = keyword_table(spark, [("positive", "big data"), ("decoy", "big")])
    df = spark.createDataFrame([("big dog",), ("big data",)], "text string")
    votes = [r.votes[1] for r in wk.rule_votes(df, kl).collect()]
    assert votes == [0, -1]


def test_broken_phrase_rule_is_case_sensitive_substring(spark):
    kl = keyword_table(spark, [("positive", "zzz")])
    df = spark.createDataFrame([("data science",), ("love data science",), ("Data lake",), ("data",)], "text string")
    assert [r.votes[2] for r in wk.rule_votes(df, kl).collect()] == [-1, 0, -1, -1]


def test_weak_label_exactly_half_gives_zero(spark):
    model = wk.fit_label_model_counts([((1, -1, -1, -1, -1, -1, -1, -1), 10), ((-1, 0, -1, -1, -1, -1, -1, -1), 10)])
    df = spark.createDataFrame([([-1] * 8,), ([1, -1, -1, -1, -1, -1, -1, -1],), ([-1, 0, -1, -1, -1, -1, -1, -1],)],
                               "votes array<int>")
    got = [(r.prob, r.slabel) for r in wk.weak_labels(df, model).collect()]
    assert got[0] == (0.5, 0)
    assert got[1][1] == 1 and got[2][1] == 0


def test_dedup_compares_text_exactly_and_keeps_first(spark):
    rows = [("f", 0, 0, TS, "1", "c", "s", "x", "h1"), ("f", 0, 1, TS, "2", "c", "s", "x", "h1"),
            ("f", 0, 2, TS, "3", "c", "s", "X", "h2")]
    bronze = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                         "id_str string, created_at string, source string, text string, hash string")
    bronze = bronze.withColumn("hash", F.sha2("text", 256))
    got = sorted((r.text, r.id_str) for r in ds.dedup_texts(bronze).collect())
    assert got == [("X", "3"), ("x", "1")]


def test_dates_drop_zones_and_blank_unreadable(spark):
    df = spark.createDataFrame([("2020-04-05T10:46:45+05:30",), ("soon",), ("",), (None,), ("March 5, 2026 9:05:03 PM",),
                                ("mar 05, 2026 16:20 IST",), ("31/02/2026",), (" 05/03/2026 ",)], "d string")
    got = [r[0] for r in df.select(normalise_date("d")).collect()]
    assert got == ["2020-04-05 10:46:45", "", "", None, "2026-03-05 21:05:03", "2026-03-05 16:20:00", "",
                   "2026-03-05 00:00:00"]


def test_topic_argmax_takes_first_of_ties(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],)], "w array<double>")
    got = df.select((F.array_position("w", F.array_max("w")) - 1).alias("t")).first()[0]
    assert got == 0
