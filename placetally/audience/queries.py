"""User and message reports that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from placetally.audience import inflation, mention_graph, messages, reach
from placetally.inputs import (
    read_archived_posts,
    read_topic_payloads_containing,
    read_topic_posts,
)
from placetally.operators.posts import with_event_time
from placetally.plans.lineage import new_shared_path
from placetally.sources.day_tables import DayTable
from placetally.sources.tables import read_table


def place_audience_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, new and returning users for each place.

    Returns one row per place and UTC day in the archive. New users have never posted at that place before;
    returning users posted there on the previous day.
    """
    return reach.compute_daily_audience(read_archived_posts(spark, data_dir))


def top_users_per_place(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Rank the top users at each place by post count.

    Returns up to ``size`` rows per place, with the user's archived post count, share of posts and latest post time
    at that place. Ties are broken by user name, ascending.
    """
    return reach.rank_top_users(read_archived_posts(spark, data_dir), size)


def approx_weekly_audience(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches of each place's users, and estimate weekly reach from the sketches alone.

    Returns one row per week and place, plus a row with a null place for the weekly total. Users are deduplicated
    across days and places. The standard error is about 1%.
    """
    sketch_table = DayTable(
        work_dir or new_shared_path(spark, "user_sketches"), "post_day"
    )
    return reach.estimate_weekly_reach(
        sketch_table.replace_days(
            reach.build_daily_user_sketches(read_archived_posts(spark, data_dir))
        )
    )


def trending_hashtags(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Find the hashtags with the largest hour-over-hour increase in posts at each place.

    Returns up to ``size`` rows per place and UTC hour, ranked by the increase. A hashtag counts once per post and
    needs at least two posts to qualify.
    """
    return messages.rank_trending_hashtags(
        with_event_time(read_topic_payloads_containing(spark, data_dir, "#")), size
    )


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent hashtags in the feed without keeping a count for every distinct hashtag.

    Returns one row per hashtag with an estimated share of at least 0.4%, along with the exact total of all uses.
    """
    return messages.estimate_frequent_hashtags(
        read_topic_payloads_containing(spark, data_dir, "#")
    )


def sample_posts_per_place(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``size`` posts per place for manual inspection.

    Returns one row per sampled record, with its place's total post count. The same data and seed give the same sample.
    """
    return messages.sample_by_place(read_topic_posts(spark, data_dir), size, seed)


def counts_without_flooders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute place counts without flooding accounts, so that a single account can't cause a false spike.

    A flooder is an account with more than ten posts in a window, across all places. Returns one row per place and
    window, with the total count, the count from flooders and the count excluding them.
    """
    return inflation.count_posts_with_and_without_flooders(
        read_topic_posts(spark, data_dir)
    )


def copied_message_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect campaigns in which several accounts post the same message within the same hour.

    Returns one row per UTC hour and message posted by at least three accounts, ignoring case and extra spaces.
    """
    return inflation.find_copied_messages(read_table(spark, data_dir, "post_records"))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account influence by running PageRank on the mention graph.

    Returns one row per account that mentions or is mentioned. Scores are computed over 20 iterations and
    sum to 1.
    """
    return mention_graph.compute_pagerank(
        read_topic_payloads_containing(spark, data_dir, "@")
    )


def mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users who mention each other, and each group's most frequent posting place.

    A group is a connected component of the mutual-mention graph, named after its smallest user name. Returns
    one row per member.
    """
    members = mention_graph.find_mutual_mention_components(
        read_topic_payloads_containing(spark, data_dir, "@")
    )
    return mention_graph.summarise_components(
        members, read_topic_posts(spark, data_dir)
    )
