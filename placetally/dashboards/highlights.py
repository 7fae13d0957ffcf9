"""Per-window rankings and spike detection on the latest counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.times import WEEK_MINUTES, add_minutes, period_number
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import materialize
from placetally.plans.ranking import top_per_group
from placetally.plans.sequences import with_recent


def rank_countries_per_window(
    counts: DataFrame, top_n: int = 5, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return each window's ``top_n`` countries by post count, with their share and their rank in the previous window.

    To avoid sorting a whole window, the previous rank is computed by counting the rows that rank at least as high.
    """
    counts = materialize(counts.select("window_start", "country", "post_count"))
    sort_key = F.struct((-F.col("post_count")).alias("negated_count"), "country")
    top_countries = top_per_group(
        counts, ["window_start"], [F.desc("post_count"), "country"], top_n
    )

    previous_sort_keys = (
        top_countries.select(
            add_minutes("window_start", -window_minutes).alias("window_start"),
            "country",
        )
        .join(counts, ["window_start", "country"])
        .select("window_start", sort_key.alias("leader"))
    )
    previous_ranks = (
        join_lookup(counts, previous_sort_keys, ["window_start"])
        .filter(sort_key <= F.col("leader"))
        .groupBy(
            add_minutes("window_start", window_minutes).alias("window_start"),
            "leader.country",
        )
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    totals = counts.groupBy("window_start").agg(
        F.sum("post_count").alias("window_total")
    )
    return (
        top_countries.join(totals, "window_start")
        .join(previous_ranks, ["window_start", "country"], "left")
        .withColumn("window_share", F.col("post_count") / F.col("window_total"))
        .select(
            "window_start",
            "rank_no",
            "country",
            "post_count",
            "window_share",
            "previous_rank",
        )
    )


def detect_spikes(
    counts: DataFrame, lookback: int = 12, min_posts: int = 10, min_ratio: float = 3
) -> DataFrame:
    """Return counts that are at least ``min_ratio`` times the median of the country's previous ``lookback`` counts.

    Missing windows are skipped rather than treated as 0, since the publisher may have been down.
    """
    series = counts.select("country", "window_start", "post_count")
    week = period_number("window_start", WEEK_MINUTES)
    sorted_counts = F.sort_array("recent")
    median = (
        F.get(sorted_counts, (lookback - 1) // 2) + F.get(sorted_counts, lookback // 2)
    ) / 2
    return (
        with_recent(series, ["country"], "window_start", week, "post_count", lookback)
        .filter((F.size("recent") == lookback) & (F.col("post_count") >= min_posts))
        .select(*series.columns, median.alias("baseline"))
        .filter(F.col("post_count") >= min_ratio * F.col("baseline"))
        .withColumn("spike_ratio", F.col("post_count") / F.col("baseline"))
    )
