"""Detect spelling variants and typos that split a place's counts or prevent a directory match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.text import digest, fold
from placetally.operators.counts import count_by_normalized_place, count_by_place
from placetally.operators.posts import with_normalized_place
from placetally.operators.typos import (
    MIN_TYPO_LENGTH,
    match_closest_names,
    build_typo_edges,
)
from placetally.plans.graphs import connected_components
from placetally.plans.joins import with_group_totals
from placetally.plans.lineage import materialize
from placetally.plans.ranking import top_name_by_count


def find_spelling_variants(posts: DataFrame) -> DataFrame:
    """Return place names that differ from another only in case or whitespace, with the most frequent spelling."""
    spellings = with_group_totals(
        with_normalized_place(count_by_place(posts)),
        ["folded_place"],
        F.count("*").alias("spellings"),
        F.sum("post_count").alias("folded_count"),
        top_name_by_count("place", "post_count").alias("main_spelling"),
    )
    return spellings.filter(F.col("spellings") > 1).select(
        "place", "folded_place", "post_count", "folded_count", "main_spelling"
    )


def find_typo_clusters(
    posts: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Assign each normalized place to a cluster of names transitively connected by single-character edits.

    Names shorter than ``min_length`` form singleton clusters. Each cluster is labelled with its most frequent name.
    """
    places = materialize(
        count_by_normalized_place(posts).withColumn("node", digest("folded_place"))
    )
    long_names = places.select(F.col("folded_place").alias("name")).filter(
        F.length("name") >= min_length
    )
    components = connected_components(build_typo_edges(long_names))
    clustered = places.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return with_group_totals(
        clustered,
        ["component"],
        top_name_by_count("folded_place", "post_count").alias("cluster_name"),
        F.count("*").alias("cluster_size"),
        F.sum("post_count").alias("cluster_posts"),
    ).drop("node", "component")


def find_unlisted_places(posts: DataFrame, directory: DataFrame) -> DataFrame:
    """Return normalized places missing from the directory, each with the entry one edit away, if any.

    If several entries match, the one with the lowest ID is used.
    """
    entries = directory.select(
        fold("place_name").alias("name"),
        F.struct("place_id", "place_name", "country_name").alias("choice"),
    )
    places = count_by_normalized_place(posts).withColumnRenamed("folded_place", "name")
    unlisted = materialize(
        places.join(entries.select("name").distinct(), "name", "anti")
    )
    return unlisted.join(match_closest_names(unlisted, entries), "name", "left").select(
        F.col("name").alias("folded_place"), "post_count", "choice.*"
    )
