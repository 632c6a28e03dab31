"""Round trips through the file sources and the database sinks (rows made up for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

from textlake.operators import posts as po
from textlake.sources import messages as ms
from textlake.streaming import jobs as sj

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_json_post_files_stream_into_bronze(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/in")
    posts = [{"id_str": str(i), "created_at": "Mon Mar 02 10:46:45 +0000 2026", "text": f"post {i} #tag",
              "source": "<a>App</a>"} for i in range(5)] + [{"text": "no id"}]
    with open(f"{folder}/in/part-0.json", "w") as f:
        f.write("\n".join(json.dumps(p) for p in posts) + "\nnot json\n")
    stream = ms.json_post_stream(spark, f"{folder}/in", "mixed_posts")
    bronze = sj.post_stream(stream, "mixed_posts").select(*po.BRONZE_COLS)
    sj.finish(sj.append_parquet(bronze, f"{folder}/bronze", f"{folder}/cp", available_now=True))
    got = sorted(r.id_str for r in spark.read.parquet(f"{folder}/bronze").collect())
    assert got == [str(i) for i in range(5)]


def test_sentiment_csv_reads_six_string_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/c.csv", "w") as f:
        f.write('0,"1","Mon Mar 02 10:46:45 PDT 2026",NO_QUERY,a,"bad day"\n4,"2","x",NO_QUERY,b,""\n')
    rows = ms.read_sentiment_csv(spark, f"{folder}/c.csv").collect()
    assert [r.target for r in rows] == ["0", "4"] and rows[0].text == "bad day"


def test_xml_dump_file_reads_attributes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/Posts.xml", "w") as f:
        f.write('<posts>\n  <row Id="1" Title="A &amp; B" AnswerCount="2" />\n  <row Id="2" Body="&lt;p&gt;x" />\n</posts>\n')
    rows = sorted(ms.read_xml_dump(spark, f"{folder}/Posts.xml").collect(), key=lambda r: r["_Id"])
    assert rows[0]["_Title"] == "A & B" and rows[1]["_Body"] == "<p>x"


def test_rebuilt_version_leaves_no_old_splits(spark):
    from textlake.operators import datasets as ds

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/labelled"
    rows = [(1, 0, "train"), (2, 0, "test"), (3, 1, "train")]
    ds.save_splits(spark.createDataFrame(rows, "text_id int, version int, split string"), path)
    ds.save_splits(spark.createDataFrame([(4, 0, "test")], "text_id int, version int, split string"), path)
    assert {tuple(r) for r in spark.read.parquet(path).select("text_id", "version", "split").collect()} == {(4, 0, "test"), (3, 1, "train")}
