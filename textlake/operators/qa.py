"""Q&A site dump: one ``<row .../>`` element per line, turned into typed tables.

Every attribute becomes a column named with a leading underscore (entity
references unescaped by the XML parser).  Column types are inferred from the
data in one distributed pass: an attribute whose every value is a whole
number is a long, anything else stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.functions.dictionaries import bounded_rows
from textlake.operators.datasets import global_rank
from textlake.operators.skew import null_safe_left_join

ATTRIBUTE = r'\s([A-Za-z_][A-Za-z0-9_.-]*)\s*=\s*"([^"]*)"'

# Typed columns of the Posts table returned by ``posts_table``.
POSTS_COLUMNS = [
    ("_Id", "bigint"), ("_PostTypeId", "bigint"), ("_ParentId", "bigint"), ("_AnswerCount", "bigint"),
    ("_Score", "bigint"), ("_ViewCount", "bigint"), ("_OwnerUserId", "bigint"), ("_CreationDate", "string"),
    ("_Title", "string"), ("_Tags", "string"), ("_Body", "string"),
]


def infer_schema(rows: DataFrame, xml: str = "xml") -> T.StructType:
    """Attribute names of the row elements, typed long when every value is a whole number."""
    names = F.regexp_extract_all(xml, F.lit(ATTRIBUTE), 1)
    values = F.regexp_extract_all(xml, F.lit(ATTRIBUTE), 2)
    pairs = rows.select(F.explode(F.arrays_zip(names.alias("n"), values.alias("v"))).alias("p"))
    kinds = pairs.groupBy(F.col("p.n").alias("name")).agg(
        F.bool_and(F.col("p.v").rlike(r"^-?[0-9]{1,18}$")).alias("whole"),
    )
    fields = bounded_rows(kinds.orderBy("name"), "dump attributes", 10_000)
    return T.StructType(
        [T.StructField(f"_{r['name']}", T.LongType() if r["whole"] else T.StringType()) for r in fields]
    )


def xml_table(dump: DataFrame, file: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One typed row per ``row`` element of one dump file."""
    rows = dump.where(F.col("file") == file).select("xml")
    schema = schema or infer_schema(rows)
    return rows.select(F.from_xml("xml", schema, {"ignoreSurroundingSpaces": "false"}).alias("r")).select("r.*")


def posts_table(dump: DataFrame) -> DataFrame:
    """The Posts file with its documented typed columns."""
    schema = T.StructType(
        [T.StructField(n, T.LongType() if t == "bigint" else T.StringType()) for n, t in POSTS_COLUMNS]
    )
    return xml_table(dump, "Posts", schema)


def register_dump(spark: SparkSession, dump: DataFrame, root: str, files: list[str] | None = None,
                  prefix: str = "qa_") -> dict:
    """Write each dump file as Parquet and register it as an external table for SQL.

    Returns ``{file: table name}``.
    """
    if files is None:
        files = [r[0] for r in bounded_rows(dump.select("file").distinct(), "dump files", 1000)]
    names = {}
    for f in files:
        table = posts_table(dump) if f == "Posts" else xml_table(dump, f)
        path = f"{root}/{f}"
        table.write.mode("overwrite").parquet(path)
        name = f"{prefix}{f.lower()}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        names[f] = name
    return names


def most_answered(posts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` posts with the most answers (null counts left out), ties by id."""
    ranked = posts.where(F.col("_AnswerCount").isNotNull())
    top = ranked.orderBy(F.col("_AnswerCount").desc(), F.col("_Id")).limit(n)
    w = Window.orderBy(F.col("_AnswerCount").desc(), F.col("_Id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("_Id").alias("id"),
        F.col("_AnswerCount").alias("answer_count"),
        F.col("_Title").alias("title"),
        F.col("_Body").alias("body"),
    )


def answer_join(posts: DataFrame) -> DataFrame:
    """Every post with its parent question's title and answer count (null when none).

    Most posts have no parent, so the rows with a null key skip the join
    entirely instead of piling into one join partition.
    """
    left = posts.select(
        F.col("_Id").alias("id"), F.col("_PostTypeId").cast("int").alias("post_type"),
        F.col("_ParentId").alias("parent_id"),
    )
    questions = posts.where(F.col("_PostTypeId") == 1).groupBy(F.col("_Id").alias("parent_id")).agg(
        F.min(F.struct(F.col("_Title").alias("t"), F.col("_AnswerCount").cast("int").alias("a"))).alias("q")
    ).select("parent_id", F.col("q.t").alias("question_title"), F.col("q.a").alias("question_answers"))
    return null_safe_left_join(left, questions, "parent_id")


def tagged_questions(posts: DataFrame) -> DataFrame:
    """Questions with at least one tag: question, asked (time or null) and tags, each once."""
    tags = F.array_distinct(F.regexp_extract_all("_Tags", F.lit("<([^<>]+)>"), 1))
    return posts.where(F.col("_PostTypeId") == 1).select(
        F.col("_Id").alias("question"), F.try_to_timestamp("_CreationDate").alias("asked"), tags.alias("tags")).where(F.size("tags") > 0)


def tag_report(posts: DataFrame) -> DataFrame:
    """Per tag: questions, answered, answers and median_hours, the exact median time to a question's first answer.

    Answers count if their question is in the dump.  Questions without a readable
    date on either side have no time; a tag without times has a null median.
    """
    answers = posts.where((F.col("_PostTypeId") == 2) & F.col("_ParentId").isNotNull()).groupBy(F.col("_ParentId").alias("question")).agg(
        F.count(F.lit(1)).alias("answers"), F.min(F.try_to_timestamp("_CreationDate")).alias("first_answer"))
    hours = (F.unix_micros("first_answer") - F.unix_micros("asked")) / 3.6e9
    rows = tagged_questions(posts).join(answers, "question", "left").select(F.explode("tags").alias("tag"), "question", "answers", hours.alias("hours"))
    counts = rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"), F.count("answers").alias("answered"), F.coalesce(F.sum("answers"), F.lit(0)).alias("answers"), F.count("hours").alias("timed"))
    # The middle one or two of each tag's times, by rank: no task holds a tag's times.
    ranked = global_rank(rows.where("hours is not null").select("tag", "question", "hours"), F.col("hours"), ["question"], ["tag"])
    middle = ranked.join(counts.select("tag", "timed"), "tag").where("rank in ((timed + 1) div 2, timed div 2 + 1)")
    medians = middle.groupBy("tag").agg(F.avg("hours").alias("median_hours"))
    return counts.join(medians, "tag", "left").select("tag", "questions", "answered", "answers", "median_hours")


def tag_experts(posts: DataFrame, users: DataFrame, top: int = 10) -> DataFrame:
    """Per tag the ``top`` members by the summed score of their answers: tag, rank, user_id, name, answers, score.

    Ties go to the smaller user_id.  An answer counts for each tag of its question.
    """
    answers = posts.where((F.col("_PostTypeId") == 2) & F.col("_OwnerUserId").isNotNull()).select(
        F.col("_ParentId").alias("question"), F.col("_OwnerUserId").alias("user_id"), F.coalesce("_Score", F.lit(0)).alias("score"))
    per_question = answers.groupBy("question", "user_id").agg(F.count(F.lit(1)).alias("answers"), F.sum("score").alias("score"))
    members = per_question.join(tagged_questions(posts), "question").select(F.explode("tags").alias("tag"), "user_id", "answers", "score")
    members = members.groupBy("tag", "user_id").agg(F.sum("answers").alias("answers"), F.sum("score").alias("score"))
    order = Window.partitionBy("tag").orderBy(F.col("score").desc(), "user_id")
    ranked = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = users.groupBy(F.col("_Id").alias("user_id")).agg(F.min("_DisplayName").alias("name"))
    return ranked.join(names, "user_id", "left").select("tag", "rank", "user_id", "name", "answers", "score")
