"""Links of posts: declared link lists merged with links written in the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import found_links
from textlake.functions.urls import link_host
from textlake.operators.common import explode_values


def links_of_post() -> Column:
    """A bronze row's distinct links: declared ones in order, then those written in its text."""
    declared = F.filter(F.coalesce("expanded_url", F.array().cast("array<string>")), lambda u: u.isNotNull())
    return F.array_distinct(F.concat(declared, found_links("text")))


def post_links(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per post and distinct link: declared links first, then found ones."""
    keep = ["topic", "id_str"] if keep is None else keep
    return explode_values(bronze, keep, links_of_post(), "link")


def link_domain_counts(links: DataFrame) -> DataFrame:
    """Links and distinct posts per linked host.

    Distinct posts are counted in two aggregation steps (host and post,
    then host) so that a very popular host is combined map-side.
    """
    per_post = links.groupBy(link_host("link").alias("host"), "id_str").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("host").agg(
        F.sum("n").cast("long").alias("links"), F.count("id_str").alias("posts")
    )
