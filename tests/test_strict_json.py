"""Which messages count as posts and articles; the values are made up to be damaged in different ways."""

from __future__ import annotations

import json

import pytest

from textlake.operators import articles as ar
from textlake.operators import posts as po

OBJECTS = ['{"id_str": "1", "text": "a"}', ' \n{"id_str": "2"}\t', '{"id_str": "3", "text": "}] ,"}', '{"id_str": "4", "a": 1, "a": 2}']
WITHOUT_ID = ["{}", '{"id_str": null}', '{"id": 5}']
OTHERS = [None, "", " ", "text", "null", "7", '"x"', '[{"id_str": "5"}]', '{"id_str": "6"', '{"id_str": "7"} and more', '{"id_str": "8"}{"id_str": "9"}',
          '{"id_str": "10"}]', '{"id_str": "11"}}', '{"id_str": "12"},1]', '{"id_str": "13"}, {}']


def messages(spark, values):
    rows = [("mixed_posts", 0, k, None, v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string")


def test_every_message_is_a_post_or_rejected_with_its_reason(spark):
    values = OBJECTS + WITHOUT_ID + OTHERS
    posts = {r.value for r in po.parse_posts(messages(spark, values)).collect()}
    rejected = {r.value: r.reason for r in po.rejected_posts(messages(spark, values)).collect()}
    assert posts == set(OBJECTS)
    assert rejected == {**dict.fromkeys(WITHOUT_ID, "no_id"), **dict.fromkeys(OTHERS, "not_object")}


@pytest.mark.parametrize(("value", "headline", "authors"), [
    ({"headline": "x", "authors": ["a", None]}, "x", ["a", None]),
    ({"headline": "", "authors": []}, "", []),
    ({"headline": 123, "authors": ["a", 1]}, None, None),
    ({"headline": {"a": "b"}, "authors": {"a": "b"}}, None, None),
    ({"headline": ["x"], "authors": "a"}, None, None),
    ({"headline": True}, None, None),
    ({"headline": "2026-03-02", "authors": None}, "2026-03-02", None),
    ([], None, None),
])
def test_article_fields_of_another_type_are_null(spark, value, headline, authors):
    got = ar.parse_articles(messages(spark, [json.dumps(value)])).first()
    assert (got.headline, got.authors) == (headline, authors)


def test_text_after_an_article_makes_it_unreadable(spark):
    assert set(ar.parse_articles(messages(spark, ['{"headline": "x"} more'])).first()) == {None}
