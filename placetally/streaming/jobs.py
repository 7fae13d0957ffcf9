"""Additional streaming jobs for a live topic. Each builds a stream writer from raw records for ``follow_topic``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from placetally.defaults import LATENESS_MINUTES, WINDOW_MINUTES
from placetally.models import country
from placetally.operators.posts import decode_posts, with_event_time
from placetally.plans.lineage import caching
from placetally.quality.quarantine import get_rejected_posts
from placetally.sources.deliveries import write_delivery
from placetally.sources.drop_folder import stream_lines
from placetally.sources.topics import for_each_batch
from placetally.streaming import alerts, conversations, ingest, live_tables, windows
from placetally.streaming.local_events import EventRule, events_writer
from placetally.streaming.runner import folder_writer


def land(records: DataFrame, target: str) -> DataStreamWriter:
    """Copy a topic's records to durable storage before retention expires, so they can be replayed."""
    return ingest.landing_writer(records, target)


def quarantine(records: DataFrame, target: str) -> DataStreamWriter:
    """Quarantine the records that the count job rejects as they arrive, with their rejection reasons."""
    return folder_writer(get_rejected_posts(records), target).partitionBy("arrival_day")


def route_late(
    records: DataFrame, target: str, lateness_minutes: int = LATENESS_MINUTES
) -> DataStreamWriter:
    """Route posts to the target's timely and overdue folders, so late posts are retained."""
    posts_with_lateness = ingest.with_overdue_seconds(
        decode_posts(records), lateness_minutes=lateness_minutes
    )
    return ingest.routing_writer(
        posts_with_lateness, f"{target}/timely", f"{target}/overdue"
    )


def current_counts(
    records: DataFrame, target: str, window_minutes: int = WINDOW_MINUTES
) -> DataStreamWriter:
    """Maintain a table of the latest count per country and window from the result topic."""
    return live_tables.current_results_writer(records, target, window_minutes)


def leaderboard(
    records: DataFrame, target: str, size: int = 10, lateness_minutes: int | None = None
) -> DataStreamWriter:
    """Maintain a table of each day's top places by post count."""
    return live_tables.leaderboard_writer(
        decode_posts(records), target, size, lateness_minutes
    )


def sliding_counts(
    records: DataFrame, target: str, lateness_minutes: int = LATENESS_MINUTES
) -> DataStreamWriter:
    """Count posts per place in fifteen-minute windows that slide every five minutes."""
    return folder_writer(
        windows.sliding_counts(
            decode_posts(records), lateness_minutes=lateness_minutes
        ),
        target,
    )


def country_counts(
    records: DataFrame,
    target: str,
    directory: str,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataStreamWriter:
    """Count posts per country, resolving places through a place directory."""
    places = records.sparkSession.read.parquet(directory)
    return folder_writer(
        windows.counts_by_country(decode_posts(records), places, lateness_minutes),
        target,
    )


def distinct_counts(
    records: DataFrame,
    target: str,
    drop_folder: str | None = None,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataStreamWriter:
    """Count posts after deduplicating across the topic and an optional drop folder."""
    posts = decode_posts(records)
    if drop_folder is not None:
        file_posts = decode_posts(
            stream_lines(records.sparkSession, drop_folder), "line_text"
        )
        posts = posts.unionByName(file_posts, allowMissingColumns=True)
    return folder_writer(windows.deduplicated_counts(posts, lateness_minutes), target)


def user_counts(
    records: DataFrame, target: str, lateness_minutes: int = LATENESS_MINUTES
) -> DataStreamWriter:
    """Count posts and estimate the number of distinct users."""
    return folder_writer(
        windows.counts_with_users(decode_posts(records), lateness_minutes), target
    )


def hourly_peaks(
    records: DataFrame, target: str, lateness_minutes: int = LATENESS_MINUTES
) -> DataStreamWriter:
    """Roll up window counts into hourly totals and peaks."""
    return folder_writer(
        windows.hourly_peaks(decode_posts(records), lateness_minutes), target
    )


def surge_alerts(
    records: DataFrame,
    target: str,
    archive: str,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataStreamWriter:
    """Alert when a place's window count exceeds its peak in an archive of posts."""
    history = with_event_time(records.sparkSession.read.parquet(archive))
    return folder_writer(
        alerts.surge_alerts(
            decode_posts(records), history, lateness_minutes=lateness_minutes
        ),
        target,
    )


def silence_alerts(
    records: DataFrame, target: str, lateness_minutes: int = LATENESS_MINUTES
) -> DataStreamWriter:
    """Alert when a previously active place stops producing posts."""
    return folder_writer(
        alerts.silence_alerts(decode_posts(records), lateness_minutes=lateness_minutes),
        target,
    )


def feed_quality(
    records: DataFrame,
    target: str,
    max_broken_share: float = 0.1,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataStreamWriter:
    """Count rejected records by reason and flag windows with too many malformed records."""
    quality = alerts.compute_feed_quality(
        decode_posts(records), max_broken_share, lateness_minutes=lateness_minutes
    )
    return folder_writer(quality, target)


def sessions(
    records: DataFrame, target: str, lateness_minutes: int = LATENESS_MINUTES
) -> DataStreamWriter:
    """Group each user's posts into sessions."""
    return folder_writer(
        conversations.sessionize_posts(
            decode_posts(records), lateness_minutes=lateness_minutes
        ),
        target,
    )


def replies(
    records: DataFrame,
    target: str,
    lateness_minutes: int = LATENESS_MINUTES,
    shards: int = 3,
) -> DataStreamWriter:
    """Join posts to the replies that follow shortly after them."""
    pairs = conversations.join_mention_replies(
        decode_posts(records), lateness_minutes=lateness_minutes, shards=shards
    )
    return folder_writer(pairs, target)


def events(
    records: DataFrame,
    target: str,
    directory: str,
    min_users: int = EventRule.min_users,
    min_lift: float = EventRule.min_lift,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataStreamWriter:
    """Detect local events and write incremental reports to the target's reports folder."""
    places = records.sparkSession.read.parquet(directory)
    return events_writer(
        decode_posts(records),
        places,
        target,
        EventRule(min_users, min_lift),
        lateness_minutes,
    )


def attribute_placeless(
    records: DataFrame, target: str, model_dir: str
) -> DataStreamWriter:
    """Predict the country of each post without a place from its message, using a saved model."""
    model = country.load_model(records.sparkSession, model_dir)

    def write_predictions(batch: DataFrame, label: str) -> None:
        with caching() as cache:
            write_delivery(
                country.with_predicted_country(cache(batch), model), target, label
            )

    return for_each_batch(
        country.filter_posts_without_place(decode_posts(records)), write_predictions
    )
