"""Properties of splits, numbering, dedup, skew helpers and bounded-state counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from textlake.operators import datasets as ds
from textlake.operators import features as fe
from textlake.operators import hashtags as ht
from textlake.operators import skew as sk
from textlake.plans import queries as Q


def test_exact_split_sizes_disjoint_and_stable(spark, small):
    rows = Q.dataset(spark, small)
    n = rows.count()
    a = ds.exact_split(rows, test=300, dev=200, label_model=400).select("id_str", "split", "text_id").collect()
    b = ds.exact_split(rows.repartition(7), test=300, dev=200, label_model=400).select(
        "id_str", "split", "text_id").collect()
    assert sorted(a) == sorted(b)
    sizes = Counter(r.split for r in a)
    assert sizes == {"test": 300, "dev": 200, "label_model": 400, "train": n - 900}
    assert len({r.id_str for r in a}) == n
    for split, m in sizes.items():
        assert sorted(r.text_id for r in a if r.split == split) == list(range(1, m + 1))


def test_exact_split_when_rows_are_fewer_than_parts(spark, small):
    rows = Q.dataset(spark, small)
    n = rows.count()
    got = Counter(r.split for r in ds.exact_split(rows, test=n - 10, dev=500).select("split").collect())
    assert got == {"test": n - 10, "dev": 10}


def test_dense_ids_per_partition(spark):
    df = spark.createDataFrame([(str(i), "p" if i % 3 else "q") for i in range(1000)], "id_str string, part string")
    got = ds.dense_ids(df, ["part"]).collect()
    for part in ("p", "q"):
        ids = sorted(r.text_id for r in got if r.part == part)
        assert ids == list(range(1, len(ids) + 1))
        assert all(r.id == r.text_id - 1 for r in got)


def test_dedup_is_idempotent(spark, small):
    once = Q.dataset(spark, small)
    again = ds.dedup_texts(
        once.withColumnRenamed("feed", "topic").withColumn("timestamp", F.lit(0)).withColumn("partition", F.lit(0))
        .withColumn("offset", F.lit(0)),
    )
    assert sorted(once.collect()) == sorted(again.collect())


def test_salted_aggregate_equals_plain(spark):
    rows = [("hot", float(i)) for i in range(3000)] + [(f"k{i % 50}", 1.0) for i in range(500)] + [(None, 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    plain = {r.k: (r.total, r.rows) for r in df.groupBy("k").agg(F.sum("v").alias("total"),
                                                                F.count(F.lit(1)).alias("rows")).collect()}
    salted = {r.k: (r.total, r.rows) for r in sk.salted_aggregate(df, "k", "v", 16).collect()}
    assert plain == salted


def test_null_safe_left_join_equals_plain_left_join(spark):
    left = spark.createDataFrame([(i, None if i % 4 else i // 4) for i in range(200)], "id long, parent_id long")
    right = spark.createDataFrame([(i, f"q{i}") for i in range(0, 60, 2)], "parent_id long, title string")
    plain = sorted(left.join(right, "parent_id", "left").select("id", "parent_id", "title").collect())
    safe = sorted(sk.null_safe_left_join(left, right, "parent_id").select("id", "parent_id", "title").collect())
    assert plain == safe


def test_bounded_state_top_hashtags_respect_error_bound(spark):
    rnd = random.Random(7)
    tags = [f"#t{int(rnd.paretovariate(1.1))}" for _ in range(20000)] + ["#hot"] * 7000
    counts = Counter(tags)
    k = 50
    df = spark.createDataFrame([(t,) for t in tags], "hashtag string").repartition(6)
    batches = df.randomSplit([0.3, 0.3, 0.4], seed=3)
    summary, seen = None, 0
    for b in batches:
        c = b.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))
        seen += b.count()
        summary = ht.reduce_summary(c, k) if summary is None else ht.merge_summaries(summary, c, k)
        summary = spark.createDataFrame(summary.collect(), summary.schema)
    top = ht.summary_estimates(summary, seen, k, 20).collect()
    bound = seen / (k + 1)
    for r in top:
        assert counts[r.hashtag] <= r["count"] <= counts[r.hashtag] + bound
    twentieth = sorted(counts.values(), reverse=True)[19]
    listed = {r.hashtag for r in top}
    assert all(t in listed for t, c in counts.items() if c > twentieth + bound)
    assert top[0].hashtag == counts.most_common(1)[0][0]


def test_similarity_matches_plain_python(spark, small):
    lemmas = {r.term: r.lemma for r in Q.lexicon(spark, small).where("lemma is not null").collect()}
    vectors = {r.term: np.array(r.vector, float) for r in spark.read.parquet(f"{small}/word_vectors.parquet").collect()}

    def mean(text: str):
        words = [lemmas.get(w, w) for w in re.findall(r"[^\W\d_]+", text.lower())]
        found = [vectors[w] for w in words if w in vectors]
        return np.mean(found, axis=0) if found else None

    query = mean("machine learning models")
    texts = {r.id_str: r.text for r in Q.dataset(spark, small).collect()}
    got = {r.id_str: r.similarity for r in Q.text_similarity(spark, small).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        m = mean(text)
        assert got[key] is None if m is None else abs(got[key] - m @ query / np.linalg.norm(m) / np.linalg.norm(query)) < 1e-9
    assert sum(v is not None for v in got.values()) > len(got) / 2


def test_padded_sequences_match_plain_python(spark):
    texts = ["b a a", "", "c b a", "a " * 9, "d"]
    words = spark.createDataFrame([(i, t.split()) for i, t in enumerate(texts)], "k int, words array<string>")
    got = {r.k: r.ids for r in fe.padded_sequences(words, ["k"], 5, 4).collect()}
    # Of the vocabulary's ids 2 to 4, a, b and c have one each; d is unknown.
    assert got == {0: [3, 2, 2, 0], 1: [0] * 4, 2: [4, 3, 2, 0], 3: [2] * 4, 4: [1, 0, 0, 0]}


def test_global_rank_is_exact_with_a_hot_key(spark):
    rows = [("hot", f"t{i:05d}") for i in range(3000)] + [(f"k{i}", f"t{i:05d}") for i in range(6000)]
    df = spark.createDataFrame(rows, "id_str string, text string").repartition(5)
    ranked = ds.global_rank(df, ds.seeded_key(42, "id_str"), ["id_str", "text"], partitions=6)
    got = ranked.select("id_str", "text", "rank").collect()
    assert sorted(r.rank for r in got) == list(range(1, len(rows) + 1))
    hot = sorted((r.rank, r.text) for r in got if r.id_str == "hot")
    assert [t for _, t in hot] == sorted(t for _, t in hot)
    assert hot[-1][0] - hot[0][0] == len(hot) - 1


def test_keyword_flag_by_join_equals_regex(spark, small):
    from textlake.operators import keywords as kw

    bronze = Q.bronze(spark, small)
    lists = Q.keyword_lists(spark, small)
    keys = Q.MESSAGE_KEYS
    for name in ("positive", "decoy", "off_subject"):
        a = sorted(kw.keyword_flag(bronze, lists, name).select(*keys, "label").collect())
        b = sorted(kw.keyword_flag(bronze, lists, name, max_rows=0).select(*keys, "label").collect())
        assert a == b
