"""Resolve free-text place names against the place directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.text import fold
from placetally.functions.times import WEEK_MINUTES, period_number, utc_day, utc_hour
from placetally.operators.posts import filter_countable_posts
from placetally.plans.graphs import ancestors
from placetally.plans.joins import join_lookup


def with_directory_entry(
    df: DataFrame, directory: DataFrame, columns: list[str], how: str = "inner"
) -> DataFrame:
    """Add ``columns`` from the directory entry that matches each row's ``place``.

    The join key is the normalized name. Duplicate names resolve to the lowest ``place_id`` to prevent fan-out.
    """
    entries = directory.groupBy(fold("place_name").alias("_name")).agg(
        *[F.min_by(column, "place_id").alias(column) for column in columns]
    )
    return join_lookup(
        df.withColumn("_name", fold("place")), entries, ["_name"], how
    ).drop("_name")


def count_by_local_time(posts: DataFrame, directory: DataFrame) -> DataFrame:
    """Return partial counts by ``place_id``, ``country_name``, ``local_weekday`` (Monday is 1) and ``local_hour``.

    Places without a directory entry or a UTC offset are dropped. Posts are pre-aggregated by minute of the
    week before the directory join, which keeps the result exact for any offset.
    """
    minute_of_week = F.pmod(period_number("event_time", 1), WEEK_MINUTES).alias(
        "minute_of_week"
    )
    counts = (
        filter_countable_posts(posts)
        .groupBy("place", minute_of_week)
        .agg(F.count("*").alias("post_count"))
    )
    local_time = F.timestamp_seconds(
        (F.col("minute_of_week") + F.col("utc_offset_minutes")) * 60
    )
    return (
        with_directory_entry(
            counts, directory, ["place_id", "country_name", "utc_offset_minutes"]
        )
        .filter(F.col("utc_offset_minutes").isNotNull())
        .select(
            "place_id",
            "country_name",
            (F.weekday(utc_day(local_time)) + 1).alias("local_weekday"),
            utc_hour(local_time).alias("local_hour"),
            "post_count",
        )
    )


def get_place_ancestors(directory: DataFrame) -> DataFrame:
    """Pair each ``place_id`` with itself and every ancestor as ``enclosing_id``, with the distance in ``steps``.

    Traversal stops at a parent that is missing from the directory. Cycles are traversed only once.
    """
    ancestor_pairs = ancestors(
        directory.select("place_id", "parent_id").toDF("node", "parent")
    )
    return ancestor_pairs.toDF("place_id", "enclosing_id", "steps").union(
        directory.select("place_id", "place_id", F.lit(0))
    )


def with_areas(directory: DataFrame) -> DataFrame:
    """Add ``area``: the name of the nearest enclosing city, falling back to the place's own name."""
    cities = directory.filter(F.col("place_kind") == "city").select(
        F.col("place_id").alias("enclosing_id"), F.col("place_name").alias("city")
    )
    nearest_cities = (
        join_lookup(get_place_ancestors(directory), cities, ["enclosing_id"])
        .groupBy("place_id")
        .agg(F.min_by("city", "steps").alias("city"))
    )
    return directory.join(nearest_cities, "place_id", "left").withColumn(
        "area", F.coalesce("city", "place_name")
    )
