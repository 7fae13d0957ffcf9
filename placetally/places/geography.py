"""Aggregate post counts by place hierarchy and local time, using the place directory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.operators.counts import count_by_place
from placetally.operators.directory import (
    count_by_local_time,
    get_place_ancestors,
    with_directory_entry,
)


def compute_hierarchy_totals(posts: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each directory place with its own post count and its total including all descendants."""
    own_posts = (
        with_directory_entry(count_by_place(posts), directory, ["place_id"])
        .groupBy("place_id")
        .agg(F.sum("post_count").alias("own_posts"))
    )
    hierarchy = (
        get_place_ancestors(directory)
        .join(own_posts, "place_id", "left")
        .fillna(0, ["own_posts"])
    )
    place_stats = hierarchy.groupBy("place_id").agg(
        F.max("steps").alias("ancestor_count"), F.max("own_posts").alias("own_posts")
    )
    subtree_totals = hierarchy.groupBy(F.col("enclosing_id").alias("place_id")).agg(
        F.sum("own_posts").alias("total_posts")
    )
    return (
        directory.select("place_id", "place_name")
        .join(place_stats, "place_id")
        .join(subtree_totals, "place_id")
    )


def local_time_heatmap(posts: DataFrame, directory: DataFrame) -> DataFrame:
    """Count posts by country, local weekday and hour, with each cell's share of the country total."""
    cells = (
        count_by_local_time(posts, directory)
        .filter(F.col("country_name").isNotNull())
        .groupBy("country_name", "local_weekday", "local_hour")
        .agg(F.sum("post_count").alias("post_count"))
    )
    # After aggregation, each country's window partition has at most 7 x 24 rows.
    country_posts = F.sum("post_count").over(Window.partitionBy("country_name"))
    return cells.withColumn("country_share", F.col("post_count") / country_posts)
