"""Weak supervision: labelling rules, their summary, a label model and weak labels.

Eight rules vote on each text: 1 (on-subject), 0 (off-subject) or -1
(abstain).  The label model learns how reliable each rule is from the votes
alone (no true labels), in the style of Dawid and Skene (1979): each rule's
vote distribution is estimated per class by expectation maximisation.

Spark reduces the corpus to counts of distinct vote vectors (at most 3^8
patterns, 2^8 for these rules), so the fit itself runs on a table of a few
hundred rows whatever the corpus size; applying the model is one column
expression.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.functions.dictionaries import MAX_DICTIONARY_ROWS
from textlake.functions.text import WS, adjacent_pairs, strip_ws
from textlake.operators.keywords import with_keyword_matches

# Word pairs of the broken-phrase rules: the rule votes 0 when an adjacent
# word pair holds the first word but not the second.
BROKEN_PAIRS = [
    ("data", "science"),
    ("neural", "network"),
    ("big", "data"),
    ("natural", "language"),
    ("artificial", "intelligence"),
    ("computer", "vision"),
]

RULES = [
    "is_ai_post",
    "is_not_ai_post",
    "not_data_science",
    "not_neural_network",
    "not_big_data",
    "not_nlp",
    "not_ai",
    "not_cv",
]

ABSTAIN = -1


def broken_phrase_vote(pairs: Column, first: str, second: str) -> Column:
    hit = F.exists(pairs, lambda p: p.contains(first) & ~p.contains(second))
    return F.when(hit, 0).otherwise(ABSTAIN)


def rule_votes(df: DataFrame, keyword_lists: DataFrame, text: str = "text", max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """Add ``votes``: the eight rule votes in the order of ``RULES``."""
    found = with_keyword_matches(df, keyword_lists, {"_pos": ("positive",), "_decoy": ("decoy",)}, text, max_rows)
    words = F.split(strip_ws(F.coalesce(F.col(text), F.lit(""))), f"{WS}+")
    # Intermediate values are columns of their own so that no rule recomputes them.
    staged = found.withColumn("_pairs", adjacent_pairs(words))
    pairs, positive, decoy = F.col("_pairs"), F.col("_pos"), F.col("_decoy")
    votes = [
        F.when(positive, 1).otherwise(ABSTAIN),
        F.when(decoy & ~positive, 0).otherwise(ABSTAIN),
        *[broken_phrase_vote(pairs, a, b) for a, b in BROKEN_PAIRS],
    ]
    return staged.withColumn("votes", F.array(*[v.cast("int") for v in votes])).drop("_pairs", "_pos", "_decoy")


def rule_summary(votes: DataFrame) -> DataFrame:
    """Polarity, coverage, overlaps and conflicts of each rule, as shares of all rows.

    Rows are first reduced to counts of distinct vote vectors (at most 3^8),
    then every figure is a weighted sum over that small table.
    """
    n = len(RULES)
    patterns = votes.groupBy("votes").agg(F.count(F.lit(1)).alias("_w"))
    v = [F.element_at("votes", i + 1) for i in range(n)]
    w = F.col("_w")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0))

    aggs = [F.coalesce(F.sum(w), F.lit(0)).alias("n")]
    for j in range(n):
        on = v[j] != ABSTAIN
        others_on = F.lit(False)
        others_differ = F.lit(False)
        for k in range(n):
            if k != j:
                others_on = others_on | (v[k] != ABSTAIN)
                others_differ = others_differ | ((v[k] != ABSTAIN) & (v[k] != v[j]))
        aggs += [
            F.array_sort(F.collect_set(F.when(on, v[j]))).alias(f"p{j}"),
            weighted(on).alias(f"c{j}"),
            weighted(on & others_on).alias(f"o{j}"),
            weighted(on & others_differ).alias(f"x{j}"),
        ]
    row = patterns.agg(*aggs)
    total = F.col("n").cast("double")

    def share(c: str) -> Column:
        return F.when(F.col("n") > 0, F.col(c) / total).otherwise(F.lit(0.0))

    items = [
        F.struct(
            F.lit(RULES[j]).alias("rule"),
            F.lit(j).alias("index"),
            F.col(f"p{j}").alias("polarity"),
            share(f"c{j}").alias("coverage"),
            share(f"o{j}").alias("overlaps"),
            share(f"x{j}").alias("conflicts"),
        )
        for j in range(n)
    ]
    return row.select(F.inline(F.array(*items)))


# ---------------------------------------------------------------------------
# Label model
# ---------------------------------------------------------------------------

VOTE_VALUES = (-1, 0, 1)


@dataclass
class LabelModel:
    """Class prior and per-rule vote distributions for classes 0 and 1."""

    prior: float
    # theta[j][c][v + 1] = P(rule j votes v | class c)
    theta: list = field(default_factory=list)
    rules: list = field(default_factory=lambda: list(RULES))
    epochs: int = 500
    seed: int = 42

    def log_odds(self, votes: tuple) -> float:
        s = math.log(self.prior) - math.log(1.0 - self.prior)
        for j, v in enumerate(votes):
            s += math.log(self.theta[j][1][v + 1]) - math.log(self.theta[j][0][v + 1])
        return s

    def prob(self, votes: tuple) -> float:
        if all(v == ABSTAIN for v in votes):
            return 0.5
        return 1.0 / (1.0 + math.exp(-self.log_odds(votes)))

    def to_json(self) -> str:
        return json.dumps({"prior": self.prior, "theta": self.theta, "rules": self.rules,
                           "epochs": self.epochs, "seed": self.seed})

    @staticmethod
    def from_json(s: str) -> "LabelModel":
        d = json.loads(s)
        return LabelModel(d["prior"], d["theta"], d["rules"], d["epochs"], d["seed"])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per rule and vote value: the two class likelihoods and the weight."""
        rows = []
        for j, name in enumerate(self.rules):
            for v in VOTE_VALUES:
                p1, p0 = self.theta[j][1][v + 1], self.theta[j][0][v + 1]
                rows.append((name, j, v, p1, p0, math.log(p1) - math.log(p0), self.prior))
        return spark.createDataFrame(
            rows,
            "rule string, index int, vote int, p_on_subject double, p_off_subject double, "
            "weight double, prior double",
        )


def _majority(pattern: tuple) -> float:
    cast = [v for v in pattern if v != ABSTAIN]
    if not cast:
        return 0.5
    return sum(1 for v in cast if v == 1) / len(cast)


def fit_label_model_counts(patterns: list[tuple[tuple, int]], epochs: int = 500, seed: int = 42,
                           smoothing: float = 0.01) -> LabelModel:
    """EM over (vote pattern, count) pairs, started from the majority vote.

    Starting from the majority vote ties class 1 to the on-subject votes, so
    the classes cannot swap.  ``smoothing`` is a pseudo-count that keeps every
    likelihood positive.  The fit is deterministic; ``seed`` is recorded for
    provenance.
    """
    m = len(RULES)
    informative = [(p, c) for p, c in patterns if any(v != ABSTAIN for v in p)]
    if not informative:
        theta = [[[1 / 3] * 3, [1 / 3] * 3] for _ in range(m)]
        return LabelModel(0.5, theta, list(RULES), epochs, seed)
    q = [_majority(p) for p, _ in informative]
    prior, theta = 0.5, None
    for _ in range(epochs):
        # M-step: class prior and per-rule vote distributions from soft labels.
        w1 = sum(c * qi for (_, c), qi in zip(informative, q))
        w0 = sum(c * (1 - qi) for (_, c), qi in zip(informative, q))
        prior = min(max(w1 / (w0 + w1), 1e-6), 1 - 1e-6)
        theta = []
        for j in range(m):
            per_class = []
            for cls in (0, 1):
                acc = [smoothing] * 3
                for (p, c), qi in zip(informative, q):
                    acc[p[j] + 1] += c * (qi if cls == 1 else 1 - qi)
                tot = sum(acc)
                per_class.append([a / tot for a in acc])
            theta.append(per_class)
        # E-step: posterior of class 1 for each pattern.
        model = LabelModel(prior, theta, list(RULES), epochs, seed)
        q = [1.0 / (1.0 + math.exp(-model.log_odds(p))) for p, _ in informative]
    return LabelModel(prior, theta, list(RULES), epochs, seed)


def fit_label_model(votes: DataFrame, epochs: int = 500, seed: int = 42) -> LabelModel:
    """Fit on the vote vectors of ``votes`` (only their pattern counts reach the driver)."""
    counts = votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))
    patterns = [(tuple(r["votes"]), r["n"]) for r in counts.collect()]
    return fit_label_model_counts(patterns, epochs, seed)


def weak_probability(model: LabelModel, votes: Column | str = "votes") -> Column:
    """P(class 1) as a column expression; rows where no rule votes get 0.5."""
    v = F.col(votes) if isinstance(votes, str) else votes
    logit = F.lit(math.log(model.prior) - math.log(1 - model.prior))
    for j in range(len(model.rules)):
        e = F.element_at(v, j + 1)
        w = {val: math.log(model.theta[j][1][val + 1]) - math.log(model.theta[j][0][val + 1]) for val in VOTE_VALUES}
        logit = logit + F.when(e == 1, w[1]).when(e == 0, w[0]).otherwise(w[-1])
    none_cast = F.forall(v, lambda x: x == ABSTAIN)
    return F.when(none_cast, F.lit(0.5)).otherwise(1.0 / (1.0 + F.exp(-logit)))


def weak_labels(votes: DataFrame, model: LabelModel) -> DataFrame:
    """Add ``prob`` (P(class 1)) and ``slabel`` (1 when prob is strictly above 0.5)."""
    return votes.withColumn("prob", weak_probability(model)).withColumn(
        "slabel", F.when(F.col("prob") > 0.5, 1).otherwise(0).cast("int")
    )
