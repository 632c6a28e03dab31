"""Classification metrics computed as Spark aggregates over (prediction, truth) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def micro_metrics(pairs: DataFrame, prediction: str = "prediction", truth: str = "truth") -> DataFrame:
    """Accuracy and micro precision, recall and F1 (all equal for single-label data).

    One row; with no pairs all four are null.
    """
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction) == F.col(truth)).alias("ok"),
    )
    acc = F.when(F.col("n") > 0, F.col("ok") / F.col("n")).cast("double")
    return agg.select(
        F.col("n").cast("long"),
        acc.alias("accuracy"),
        acc.alias("precision"),
        acc.alias("recall"),
        acc.alias("f1"),
    )


def per_class_report(pairs: DataFrame, classes: tuple = (0, 1), prediction: str = "prediction",
                     truth: str = "truth") -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted means.

    The confusion counts come from one aggregation; a division by zero gives 0.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in classes:
        aggs += [
            F.count_if((F.col(prediction) == c) & (F.col(truth) == c)).alias(f"tp{c}"),
            F.count_if(F.col(prediction) == c).alias(f"pp{c}"),
            F.count_if(F.col(truth) == c).alias(f"sup{c}"),
        ]
    row = pairs.agg(*aggs)

    def div(a, b):
        return F.when(b != 0, a / b).otherwise(F.lit(0.0)).cast("double")

    items = []
    for c in classes:
        p = div(F.col(f"tp{c}"), F.col(f"pp{c}"))
        r = div(F.col(f"tp{c}"), F.col(f"sup{c}"))
        f1 = div(2 * p * r, p + r)
        items.append((F.lit(str(c)), p, r, f1, F.col(f"sup{c}").cast("long")))
    k = len(classes)
    macro = [sum(it[i] for it in items) / k for i in (1, 2, 3)]
    total = F.col("total")
    weighted = [div(sum(it[i] * it[4] for it in items), total) for i in (1, 2, 3)]
    items.append((F.lit("macro avg"), *macro, total.cast("long")))
    items.append((F.lit("weighted avg"), *weighted, total.cast("long")))
    structs = [
        F.struct(
            n.alias("class"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.alias("support"),
        )
        for n, p, r, f, s in items
    ]
    return row.select(F.inline(F.array(*structs)))


def annotator_agreement(edits: DataFrame) -> DataFrame:
    """How far each pair of annotators agrees on posts that both labelled: tagger_a, tagger_b, n, agreement, kappa.

    ``edits`` has edit_id, post_id, label, tagged_at and tagger.  An annotator's
    last edit of a post counts; if it abstains, there is no label.  kappa is null
    where chance alone would give full agreement.
    """
    latest = edits.where("tagger is not null").groupBy("post_id", "tagger").agg(F.max_by("label", F.struct("tagged_at", "edit_id")).alias("label")).where("label <> 'ABSTAIN'")
    a, b = (latest.select("post_id", F.col("tagger").alias(f"tagger_{x}"), F.col("label").alias(f"label_{x}")) for x in "ab")
    counts = a.join(b, "post_id").where("tagger_a < tagger_b").groupBy("tagger_a", "tagger_b").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label_a") == F.col("label_b")).alias("same"),
        *(F.count_if(F.col(f"label_{x}") == name).alias(f"{name}_{x}") for x in "ab" for name in ("AI", "OTHER")))
    # In whole numbers until the last step, so that certain agreement is told exactly.
    chance, squared = F.col("AI_a") * F.col("AI_b") + F.col("OTHER_a") * F.col("OTHER_b"), F.col("n") * F.col("n")
    kappa = F.when(chance != squared, (F.col("same") * F.col("n") - chance) / (squared - chance))
    return counts.select("tagger_a", "tagger_b", "n", (F.col("same") / F.col("n")).alias("agreement"), kappa.alias("kappa"))
