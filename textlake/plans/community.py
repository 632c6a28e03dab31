"""Named jobs about people: who posts about the subject, and who answers which questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlake.config import run_folder
from textlake.operators import people as pp
from textlake.operators import qa
from textlake.plans import queries as Q
from textlake.sources.tables import read_table


def ai_user_graph(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whom the people who post about the subject repost and which links they share; stores ``edges`` and ``people``."""
    root = run_folder(spark, "user-graph", root)
    pp.subject_posts(Q.messages(spark, data_dir), Q.keyword_lists(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/posts")
    posts = spark.read.parquet(f"{root}/posts")
    pp.people(posts).write.mode("overwrite").parquet(f"{root}/people")
    pp.edges(posts).write.mode("overwrite").parquet(f"{root}/edges")
    return spark.read.parquet(f"{root}/edges")


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the people of the subject graph by who reposts them."""
    root = run_folder(spark, "user-influence")
    return pp.influence(ai_user_graph(spark, data_dir, root).where("kind = 'repost'"), f"{root}/ranks")


def _posts(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The dump's posts, parsed once."""
    qa.posts_table(read_table(spark, data_dir, "qa_dump", spread=True)).drop("_Body").write.parquet(f"{root}/posts")
    return spark.read.parquet(f"{root}/posts")


def qa_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag: its questions, how many were answered, by how many answers, and the median hours to the first."""
    return qa.tag_report(_posts(spark, data_dir, run_folder(spark, "tag-report")))


def qa_tag_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag, the ten members whose answers scored highest."""
    root = run_folder(spark, "tag-experts")
    users = qa.xml_table(read_table(spark, data_dir, "qa_dump", spread=True), "Users", "_Id long, _DisplayName string")
    return qa.tag_experts(_posts(spark, data_dir, root), users)
