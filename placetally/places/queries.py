"""Place reports that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from placetally.inputs import read_archived_posts, read_topic_posts
from placetally.places import geography, movement, overlap, spellings
from placetally.sources.tables import read_table


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places whose counts are split by case or whitespace differences, and identify the main spelling.

    Returns one row per spelling of a place that has several, with its post count and the total across spellings.
    """
    return spellings.find_spelling_variants(read_topic_posts(spark, data_dir))


def cluster_misspelled_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster place names connected by single-character edits, as candidates for merging their counts.

    Returns one row per normalized place, with its cluster's most frequent name, size and post count. Names under
    six characters form singleton clusters.
    """
    return spellings.find_typo_clusters(read_topic_posts(spark, data_dir))


def match_unlisted_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List places missing from the place directory, so that it can be extended to cover unmatched posts.

    Returns one row per unlisted normalized place, with its post count and the directory entry one edit away. The
    entry's columns are null if there is no such match.
    """
    return spellings.find_unlisted_places(
        read_topic_posts(spark, data_dir),
        read_table(spark, data_dir, "place_directory"),
    )


def rollup_place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post counts from venues to countries, for a hierarchy of any depth.

    Returns one row per directory place, with its own post count and the total including descendants. Cycles and
    unknown parents in the directory are tolerated, and no post is double-counted within a place's total.
    """
    return geography.compute_hierarchy_totals(
        read_topic_posts(spark, data_dir),
        read_table(spark, data_dir, "place_directory"),
    )


def local_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's posts by local weekday and hour.

    Returns one row per country, weekday and hour with archived posts. Local time comes from the directory entry of
    each post's place; posts whose entry lacks a country or a UTC offset are excluded.
    """
    return geography.local_time_heatmap(
        read_archived_posts(spark, data_dir),
        read_table(spark, data_dir, "place_directory"),
    )


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing places with the place each user last posted from.

    Returns one row per record that has a user and an event time but no place. The filled place is null if the user
    has no post with a place in the preceding 24 hours.
    """
    return movement.fill_places(read_topic_posts(spark, data_dir))


def moves_between_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the flows of users from one place to another, from their consecutive posts.

    Returns one row per ordered pair of normalized places, with its move count, distinct users and median duration.
    Posts more than 24 hours apart do not count as a move.
    """
    return movement.compute_place_flows(read_archived_posts(spark, data_dir))


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.1
) -> DataFrame:
    """Find pairs of places that share many users, such as neighbours or two names for one place.

    Overlap is the Jaccard similarity of the user sets. Returns one row per pair of normalized places, each with at
    least five users, whose estimate reaches ``min_overlap``.
    """
    return overlap.compute_audience_overlaps(
        read_topic_posts(spark, data_dir), min_overlap
    )
