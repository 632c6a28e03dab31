"""Find personal data by weak supervision, in DataFrame expressions only.

Four base patterns (email, ip, card, phone) are always reported.  Beyond them,
looser candidates (numbers run together with others, passwords, keys) get votes
from four labelers: a strict pattern, a gazetteer of words in front, the
characters around, and the mix of letters and digits.  Expectation
maximisation over the counts of vote patterns estimates how reliable each
labeler is; the resulting probabilities train a logistic span classifier that
also sees each candidate's kind and length.  Candidates it accepts are added.
All positions are in code points, ends exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from textlake.operators.common import explode_values

KINDS = ("email", "ip", "card", "phone", "secret")
# Same matches as the plain patterns; possessive, and begun only where a run of letters or digits begins, so that time stays linear.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CANDIDATE = (
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
    r"|[0-9](?<![A-Za-z0-9_-]{2})[0-9]{12,18}(?![A-Za-z0-9_-])"
    r"|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9]*+[A-Za-z_-])[A-Za-z0-9_-]{12,}+"
)
# Short patterns that a text must hold for a match that counts; most texts lack one and need no further search.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]", "candidate": "[0-9]"}
_WORDS = r"(?i)(password|passwd|pwd|token|secret|key|auth|bearer|tel|phone|call|mobile|card|visa|account)\W{0,4}$"
_OTHER_WORDS = r"(?i)(version|isbn|issn|order|page|id|no|article|build|commit)\W{0,3}$"
LABELERS = ("by_form", "by_word", "by_place", "by_mix")

_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LUHN = f"""aggregate(transform(sequence(1, length({_DIGITS})), i -> cast(substr({_DIGITS}, -i, 1) as int) * (2 - i % 2)),
            0, (s, d) -> s + if(d > 9, d - 9, d)) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": "forall(split(m, '[.]'), p -> length(ltrim('0', p)) <= 3 and cast(concat('0', right(p, 3)) as int) <= 255)",
    "card": f"if(length({_DIGITS}) between 16 and 19, {_LUHN}, false)",
    "phone": f"length({_DIGITS}) between 8 and 15",
}


def _matches(docs: DataFrame, name: str, pattern: str, hint: str) -> DataFrame:
    """Add column ``name``: all matches in order as (start, end, m, before, after), none in texts without a match of ``hint``."""
    p = F.lit(pattern)
    docs = docs.withColumn("_m", F.when(F.col("text").rlike(hint), F.regexp_extract_all("text", p, F.lit(0))))
    docs = docs.withColumn("_gaps", F.when(F.size("_m") > 0, F.split("text", pattern, -1)))
    docs = docs.withColumn("_starts", F.expr("""
        aggregate(transform(_m, (m, i) -> length(_gaps[i]) + if(i = 0, 0, length(_m[i - 1]))),
                  cast(array() as array<int>), (done, n) -> array_append(done, coalesce(try_element_at(done, -1), 0) + n))"""))
    return docs.withColumn(name, F.expr("""
        if(_gaps is null, array(), transform(_m, (m, i) -> struct(
            _starts[i] as start, _starts[i] + length(m) as end, m as m, right(_gaps[i], 24) as before, left(_gaps[i + 1], 1) as after)))
        """)).drop("_m", "_gaps", "_starts")


def base_spans(docs: DataFrame) -> DataFrame:
    """Add a column of spans for each base kind; matches that fail the kind's check are dropped."""
    for kind, pattern in BASE.items():
        docs = _matches(docs, kind, pattern, _HINTS[kind])
        docs = docs.withColumn(kind, F.expr(f"transform(filter({kind}, s -> exists(array(s.m), m -> {_VALID[kind]})), s -> struct(s.start, s.end))"))
    return docs


def candidates(docs: DataFrame) -> DataFrame:
    """Add column ``candidates``: spans clear of base ones, with kind, length class and the labelers' votes (-1, 0 or 1)."""
    docs = _matches(docs, "_c", _CANDIDATE, _HINTS["candidate"])
    clear = " and ".join(f"not exists({k}, b -> b.start < c.end and c.start < b.end)" for k in BASE)
    digits, luhn = _DIGITS.replace("(m,", "(c.m,"), _LUHN.replace("(m,", "(c.m,")
    return docs.withColumn("_c", F.expr(f"""
        transform(filter(_c, c -> {clear}), c -> struct(c.start, c.end, c.m, c.before, c.after, length({digits}) as digits,
            case when left(c.m, 1) = '+' then 'phone' when c.m rlike '^[0-9]+$' then 'card' else 'secret' end as kind))
        """)).withColumn("candidates", F.expr(f"""
        transform(_c, c -> struct(c.kind, c.start, c.end, cast(least(length(c.m) div 8, 5) as int) as size,
            case c.kind when 'phone' then if(c.digits between 8 and 15, 1, -1)
                        when 'card' then if({luhn}, 1, -1)
                        else if(c.m rlike '^([A-Z]{{4}}[A-Z0-9]{{16}}|[0-9a-f]{{16,}}|[0-9A-F]{{16,}})$', 1, 0) end as by_form,
            case when c.before rlike '{_WORDS.replace(chr(92), chr(92) * 2)}' then 1
                 when c.before rlike '{_OTHER_WORDS.replace(chr(92), chr(92) * 2)}' then -1 else 0 end as by_word,
            case when c.before rlike '[=:]\\\\s*["\\']?$' then 1 when c.before rlike '[/.#&?]$' or c.after in ('/', '.com') then -1
                 when c.before rlike '(^|\\\\s)$' and (c.after = '' or c.after rlike '[\\\\s,.;]') then if(c.kind = 'secret', 0, 1) else 0 end as by_place,
            case when c.kind <> 'secret' then 0 when c.digits >= 4 then 1 when c.digits <= 2 then -1 else 0 end as by_mix))
        """)).drop("_c")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over vote patterns: each pattern's probability of being personal, and P(vote | class).

    Starts from the sum of votes.  Reliabilities have a prior that labelers
    are right more often than not, so that few patterns don't turn them round.
    """
    prior = np.array([[3.0, 2.0, 1.0], [1.0, 2.0, 3.0]])  # votes -1, 0, 1 given other, personal
    share, p = 0.5, _sigmoid(votes.sum(1) * 1.5)
    table = np.empty((votes.shape[1], 2, 3))
    for _ in range(rounds):
        for k in range(votes.shape[1]):
            for v in (-1, 0, 1):
                here = counts * (votes[:, k] == v)
                table[k, :, v + 1] = (here * (1 - p)).sum() + prior[0, v + 1], (here * p).sum() + prior[1, v + 1]
        table /= table.sum(2, keepdims=True)
        share = ((counts * p).sum() + 1) / (counts.sum() + 2)
        odds = math.log(share / (1 - share)) + sum(np.log(table[k, 1, votes[:, k] + 1] / table[k, 0, votes[:, k] + 1]) for k in range(votes.shape[1]))
        p = _sigmoid(odds)
    return p, table


def fit_classifier(patterns: Sequence[Row]) -> dict[tuple, float]:
    """Probability that a candidate is personal, by (kind, size, votes), from counted patterns (field ``count``)."""
    if not patterns:
        return {}
    votes = np.array([[r[k] for k in LABELERS] for r in patterns])
    counts = np.array([r["count"] for r in patterns], float)
    p, _ = fit_reliabilities(votes, counts)
    x = np.column_stack([
        np.ones(len(p)), *(votes == v for v in (-1, 1)),
        *([r.kind == k for r in patterns] for k in KINDS[2:]), *([r["size"] == s for r in patterns] for s in range(6)),
    ]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        q = _sigmoid(x @ w)
        curve = (x.T * (counts * q * (1 - q))) @ x + np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (counts * (p - q)) - w)
    return {(r.kind, r["size"], *(r[k] for k in LABELERS)): float(q) for r, q in zip(patterns, _sigmoid(x @ w), strict=True)}


def vote_patterns(docs: DataFrame) -> DataFrame:
    """How many candidates of each kind and size have the same votes."""
    # A plain explode would look for all candidates once more, to drop texts without any.
    each = explode_values(candidates(base_spans(docs.select("text"))), [], F.col("candidates"), "c")
    return each.groupBy("c.kind", "c.size", *(f"c.{k}" for k in LABELERS)).count()


def find(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Personal data in every document's whole text.

    Adds a column for each base kind (email, ip, card, phone) and ``added``,
    arrays of spans with start and end; those of ``added`` have a kind too.  A
    null text counts as empty.  Own columns of these names are replaced.  The
    driver sees counts of vote patterns only, of which there are at most 1,458.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    seen = candidates(base_spans(docs))
    counted = vote_patterns(docs).collect()
    good = [key for key, p in fit_classifier(counted).items() if p >= threshold]
    key = "concat_ws(',', c.kind, c.size, " + ", ".join(f"c.{k}" for k in LABELERS) + ")"
    accepted = ", ".join("'" + ",".join(map(str, g)) + "'" for g in sorted(good)) or "''"
    return seen.withColumn("added", F.expr(f"transform(filter(candidates, c -> {key} in ({accepted})), c -> struct(c.kind, c.start, c.end))")).drop("candidates")


def listed(*kinds: str) -> Column:
    """Spans of these base kinds as ``kind:start:end``, joined by commas."""
    return F.array_join(F.concat(*(F.expr(f"transform({k}, s -> concat_ws(':', '{k}', s.start, s.end))") for k in kinds)), ",")


def summarise(found: DataFrame) -> DataFrame:
    """Counts of base spans, a digest of them, and all spans: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans."""
    every = F.expr("array_join(transform(concat(" + ", ".join(
        f"array_sort(transform(concat({k + ', ' if k in BASE else ''}transform(filter(added, a -> a.kind = '{k}'), a -> struct(a.start, a.end))), s -> named_struct('start', s.start, 'end', s.end, 'kind', '{k}')))"
        for k in KINDS) + "), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(listed(*BASE), 256).alias("base_sha256"), every.alias("spans"))


def mask(found: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets and drop the span columns.

    Where spans overlap, the one that begins first (the longest of those)
    stands for them, and what others reach beyond it goes too.
    """
    spans = "concat(" + ", ".join(f"transform({k}, s -> named_struct('start', s.start, 'back', -s.end, 'kind', '{k}'))" for k in BASE) + ", transform(added, s -> named_struct('start', s.start, 'back', -s.end, 'kind', s.kind)))"
    merged = f"""aggregate(array_sort({spans}), named_struct('at', 0, 'parts', cast(array() as array<string>)), (done, s) -> named_struct(
        'at', greatest(done.at, -s.back),
        'parts', if(s.start < done.at, done.parts, concat(done.parts, array(substr(text, done.at + 1, s.start - done.at), concat('<', s.kind, '>'))))))"""
    return (
        found.withColumn("_masked", F.when(F.expr(" + ".join(f"size({k})" for k in [*BASE, "added"])) > 0, F.expr(merged)))
        .withColumn("text", F.when(F.col("_masked").isNull(), F.col("text")).otherwise(F.expr("concat(array_join(_masked.parts, ''), substr(text, _masked.at + 1))")))
        .drop("_masked", "added", *BASE)
    )


def masked(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; its other columns stay as they are, whatever their names.

    Null texts become empty; repeated rows stay repeated.
    """
    own = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_own"))
    done = mask(find(own, threshold))
    return done.select(*(F.col("text") if c == "text" else F.col(f"_own.`{c}`") for c in docs.columns))
