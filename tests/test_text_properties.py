"""Random texts through the Spark text rules, compared with plain Python versions of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textlake.functions.text import hashtags, pick_text, strip_ws
from textlake.operators import keywords as kw

WHITE = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
         + "\u2028\u2029\u202f\u205f\u3000")
ALPHABET = st.sampled_from(list(WHITE) + list("ab#@C, .é") + ["É", "İ", "\U0001F600"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_pick(*candidates):
    chosen = next((c for c in candidates if c), "")
    return chosen.replace("\r", "").replace("\n", "").strip(WHITE)


def py_hashtags(text):
    return [t for t in text.replace("\n", " ").replace("\r", "").split(" ") if "#" in t]


def py_keyword(text, phrases):
    def norm(s):
        return " " + s.replace("#", "").replace("@", "").lower() + " "

    padded = [norm(p) for p in phrases if norm(p).strip(" ")]
    return int(any(p in norm(text) for p in padded))


@SETTINGS
@given(TEXTS)
def test_strip_pick_and_hashtags_match_python(spark, texts):
    rows = [(t, t[::-1]) for t in texts]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(strip_ws("a").alias("s"), pick_text(F.lit(""), "a", "b").alias("p"),
                    hashtags("a").alias("h")).collect()
    for (a, b), r in zip(rows, got):
        assert r.s == a.strip(WHITE)
        assert r.p == py_pick("", a, b)
        assert r.h == py_hashtags(a)


@SETTINGS
@given(TEXTS, st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=6), min_size=1, max_size=5))
def test_keyword_flag_matches_python(spark, texts, phrases):
    kl = spark.createDataFrame([("positive", p) for p in sorted(set(phrases))], "list_name string, phrase string")
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.label for r in kw.keyword_flag(df, kl).collect()]
    assert got == [py_keyword(t, phrases) for t in texts]
