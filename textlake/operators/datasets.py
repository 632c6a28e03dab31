"""Datasets built from the stored posts: dedup, exact-size splits, dense ids,
hand labels, label distribution and a mixed raw collection.

Ranking is global but never runs in one partition: rows are range-partitioned
on the whole sort key, numbered inside each range, and shifted by a small
table of row counts per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.config import run_folder
from textlake.operators.posts import ARRIVAL, BRONZE_COLS

DEDUP_COLS = ["feed", "id_str", "created_at", "source", "text", "hash"]
SPLITS = ("test", "dev", "label_model", "train")
LABEL_CODES = {"AI": 1, "OTHER": 0, "ABSTAIN": -1}

def dedup_texts(bronze: DataFrame, order: list[str] | None = None, feed: str = "topic") -> DataFrame:
    """Keep the first arrived row of each distinct text.

    Texts are compared exactly through their SHA-256 (``hash``).  The
    aggregation keeps one candidate per text and task map-side, so a text
    copied millions of times costs one shuffled row per task.  Running it on
    its own output changes nothing.
    """
    order = ARRIVAL if order is None else order
    row = F.struct(F.col(feed).alias("feed"), *[F.col(c) for c in DEDUP_COLS[1:]])
    first = bronze.groupBy("hash").agg(F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("r"))
    return first.select("r.*")


def seeded_key(seed: int, *cols: str | Column) -> Column:
    """Pseudo-random 64-bit key fixed by the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *cols)


def global_rank(df: DataFrame, key: Column, tiebreak: list[str], partition_by: list[str] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ... with no gaps) by ``key`` then ``tiebreak``, per ``partition_by``.

    Rows are range-partitioned on the whole sort key, so even a key shared by
    a third of the rows is spread over tasks by its tiebreak columns.  Each
    task sorts its range and numbers its rows; a small table of row counts per
    task (and group) gives every task its offset.  The order is total, so
    the ranks do not depend on the input's partitioning.
    """
    spark = df.sparkSession
    parts = partition_by or []
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*[F.col(c) for c in parts], F.col("_key"), *[F.col(c) for c in tiebreak]]
    ranged = df.withColumn("_key", key).repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_task", F.shiftright("_row", 33)).withColumn("_idx", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
    # Written, not cached: every later step sees the same numbers, and nothing stays in memory.
    path = run_folder(spark, "ranked")
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    counts = numbered.groupBy("_task", *parts).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*parts).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", *parts, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(offsets, ["_task", *parts]).withColumn(
        "rank", (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("long")
    )
    return ranked.drop("_key", "_row", "_task", "_idx", "_first", "_offset")


def exact_split(
    rows: DataFrame,
    seed: int = 42,
    test: int = 1000,
    dev: int = 500,
    label_model: int = 10000,
    key_col: str = "id_str",
) -> DataFrame:
    """Assign each row to test, dev, label_model or train with exact sizes.

    Rows are shuffled by a seeded hash of ``key_col``; the first ``test`` go
    to test, the next ``dev`` to dev, the next ``label_model`` to the label-model
    split and the rest to train.  Adds ``split`` and ``text_id`` (dense from 1
    within the split) and ``id`` (``text_id - 1``).
    """
    ranked = global_rank(rows, seeded_key(seed, key_col), [key_col, "text"])
    r = F.col("rank")
    b1, b2, b3 = test, test + dev, test + dev + label_model
    split = (
        F.when(r <= b1, "test").when(r <= b2, "dev").when(r <= b3, "label_model").otherwise("train")
    )
    start = F.when(r <= b1, 0).when(r <= b2, b1).when(r <= b3, b2).otherwise(b3)
    return (
        ranked.withColumn("split", split)
        .withColumn("text_id", (r - start).cast("long"))
        .withColumn("id", (F.col("text_id") - 1).cast("long"))
        .drop("rank")
    )


def dense_ids(df: DataFrame, partition_by: list[str], seed: int = 42, key_col: str = "id_str") -> DataFrame:
    """Number rows densely within each partition: ``text_id`` from 1, ``id`` from 0."""
    ranked = global_rank(df, seeded_key(seed, key_col), [key_col], partition_by)
    return ranked.withColumn("text_id", F.col("rank")).withColumn("id", F.col("rank") - 1).drop("rank")


def label_code(name: Column) -> Column:
    expr = None
    for k, v in LABEL_CODES.items():
        expr = F.when(name == k, v) if expr is None else expr.when(name == k, v)
    return expr.cast("int")


def label_name(code: Column) -> Column:
    expr = None
    for k, v in LABEL_CODES.items():
        expr = F.when(code == v, k) if expr is None else expr.when(code == v, k)
    return expr


def latest_hand_labels(hand_labels: DataFrame, version: int | None = 0) -> DataFrame:
    """Latest edit per post: greatest ``tagged_at``, then greatest ``edit_id``.

    Returns ``post_id`` and ``hand_label`` (the code).  Partial aggregation
    keeps one candidate per post and task, so a post relabelled many times is
    no hot spot.
    """
    h = hand_labels if version is None else hand_labels.where(F.col("version") == version)
    latest = h.groupBy("post_id").agg(F.max_by("label", F.struct("tagged_at", "edit_id")).alias("name"))
    return latest.select("post_id", label_code(F.col("name")).alias("hand_label"))


def apply_hand_labels(labelled: DataFrame, latest: DataFrame) -> DataFrame:
    """Overwrite ``label`` by the latest human label where one exists."""
    joined = labelled.join(latest, labelled["id_str"] == latest["post_id"], "left")
    hand = F.col("post_id").isNotNull()
    return joined.select(
        *[c for c in labelled.columns if c != "label"],
        F.when(hand, F.col("hand_label")).otherwise(F.col("label")).cast("int").alias("label"),
        hand.alias("hand"),
    ).withColumn("label_name", label_name(F.col("label")))


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Row count, share and total per label value."""
    total = labelled.select(F.count(F.lit(1))).scalar()
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("label").cast("int"),
        "count",
        (F.col("count") / total).cast("double").alias("share"),
        total.cast("long").alias("total"),
    )


def raw_collection(bronze: DataFrame, n: int = 50000, run: int = 0,
                   first_feed: str = "mixed_posts", second_feed: str = "ai_posts") -> DataFrame:
    """First ``n // 2`` arrived rows of the mixed feed, then ``n - n // 2`` of the on-subject feed.

    Each feed's quota is a top-k by arrival, so only the quota's rows reach
    the final stage.  Duplicates are kept.
    """
    quotas = [(first_feed, n // 2), (second_feed, n - n // 2)]
    order = ["timestamp", "partition", "offset"]
    parts = []
    for feed, quota in quotas:
        rows = bronze.where(F.col("topic") == feed).orderBy(*order).limit(quota)
        parts.append(rows)
    out = parts[0].unionByName(parts[1])
    return out.select(F.lit(run).cast("int").alias("run_id"), F.col("topic").alias("feed"), *BRONZE_COLS)


# ---------------------------------------------------------------------------
# Versioned dataset store
# ---------------------------------------------------------------------------

LABELLED_COLS = ["version", "split", "text_id", "id", "id_str", "text", "label", "slabel"]


def save_table(df: DataFrame, path: str, version: int) -> None:
    """Store ``df`` as ``version`` of a table, replacing only that version's files."""
    (
        df.withColumn("version", F.lit(version).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(path)
    )


def save_splits(df: DataFrame, path: str) -> None:
    """Store rows under (version, split) folders, replacing the versions written as a whole and no others."""
    for r in df.select("version").distinct().collect():
        (
            df.where(F.col("version") == r["version"]).drop("version")
            .write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy("split").parquet(f"{path}/version={r['version']}")
        )


def load_splits(spark, path: str, version: int, split: str | None = None) -> DataFrame:
    """Reload one version (and optionally one split); partition pruning reads only those folders."""
    t = spark.read.parquet(path).where(F.col("version") == version)
    if split is not None:
        t = t.where(F.col("split") == split)
    cols = [c for c in LABELLED_COLS if c in t.columns] + [c for c in t.columns if c not in LABELLED_COLS]
    return t.select(*cols)


def list_versions(spark, path: str) -> DataFrame:
    """Stored versions, as integers, with their splits."""
    t = spark.read.parquet(path)
    return t.groupBy(F.col("version").cast("int").alias("version")).agg(
        F.array_sort(F.collect_set("split")).alias("splits")
    )
