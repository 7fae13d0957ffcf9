"""Queries that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placetally.inputs import read_archived_posts, read_topic_posts
from placetally.models import automation, country, forecast, rhythm
from placetally.models.themes import compute_theme_distribution
from placetally.sources.tables import read_table


def predict_missing_country(
    spark: SparkSession,
    data_dir: str,
    first_test_day: date = date(2024, 3, 11),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a post's country from its message, so that posts without a place don't have to be dropped.

    Returns one row per post without a place, and one per post from ``first_test_day`` on with a known country.
    The latter are held out of training, so accuracy can be evaluated against ``true_country``. A model saved
    to ``model_dir`` can be used by the streaming job ``attribute_placeless``.
    """
    directory = read_table(spark, data_dir, "place_directory")
    return country.predict_countries(
        read_topic_posts(spark, data_dir), directory, first_test_day, model_dir
    )


def forecast_hourly_counts(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 3)
) -> DataFrame:
    """Forecast one week of hourly post counts for each active place, for use as a dashboard baseline.

    Returns 168 rows, starting on ``first_day``, for each place with at least 20 posts in the preceding three
    weeks. ``actual_count`` is included for comparison only and is not an input to the forecast.
    """
    return forecast.forecast_week(read_archived_posts(spark, data_dir), first_day)


def cluster_places_by_rhythm(
    spark: SparkSession, data_dir: str, clusters: int = 3
) -> DataFrame:
    """Cluster places by hourly activity in local time, for example into day, evening and night clusters.

    Returns the peak hour and k-means cluster of each directory entry that has a UTC offset and at least ten
    archived posts.
    """
    directory = read_table(spark, data_dir, "place_directory")
    return rhythm.cluster_profiles(
        rhythm.hourly_profiles(read_archived_posts(spark, data_dir), directory),
        clusters,
    )


def message_themes_by_place(
    spark: SparkSession, data_dir: str, themes: int = 12, model_dir: str | None = None
) -> DataFrame:
    """Fit a topic model to the messages and compute each place's daily theme distribution.

    Returns one row per place, UTC day and theme, with the theme's top words and its share of the posts.
    Runs with the same ``model_dir`` reuse the model trained by the first run.
    """
    return compute_theme_distribution(
        read_archived_posts(spark, data_dir), themes, model_dir=model_dir
    )


def score_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each account is to be automated, from the timing, places and text of its posts.

    Reads both the topic and the archive. Returns one row per account, with a score from 0 to 1, the six
    underlying signals and the strongest signal. Accounts with few posts score low, since there is little evidence.
    """
    archive = read_archived_posts(spark, data_dir)
    return automation.compute_automation_scores(
        archive.union(read_topic_posts(spark, data_dir).select(archive.columns))
    )


def discount_automated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per place and window, down-weighting posts from accounts that are likely automated.

    Returns one row per place and window in the post topic. ``discounted_count`` weights each post by 1 minus
    its account's score from ``score_automated_accounts``.
    """
    return automation.compute_discounted_counts(
        read_topic_posts(spark, data_dir), score_automated_accounts(spark, data_dir)
    )
