"""User activity over time: sessionization and reply matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.defaults import LATENESS_MINUTES
from placetally.functions.text import mentions
from placetally.operators.counts import STREAM_TIME, with_watermark
from placetally.operators.posts import filter_posts_with_user
from placetally.plans.lineage import with_computed_once
from placetally.sources.topics import POSITION

_JOIN_KEYS = ("first_name", "second_name", "stretch", "cell")
# Time bucket length, in reply windows. Only mentions near a boundary are replicated to the adjacent bucket.
_TIME_BUCKET_LENGTH = 6


def sessionize_posts(
    posts: DataFrame, gap_minutes: int = 30, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Return user sessions of posts at most ``gap_minutes`` apart, with the first and last time and place of each."""
    time_and_place = F.struct("event_time", "place")
    return (
        with_watermark(filter_posts_with_user(posts), lateness_minutes)
        .groupBy(F.session_window(STREAM_TIME, f"{gap_minutes} minutes"), "user_name")
        .agg(
            F.min(time_and_place).alias("first"),
            F.max(time_and_place).alias("last"),
            F.count("*").alias("post_count"),
        )
        .select(
            "user_name",
            F.col("first.event_time").alias("first_post_at"),
            F.col("last.event_time").alias("last_post_at"),
            "post_count",
            F.col("first.place").alias("first_place"),
            F.col("last.place").alias("last_place"),
        )
    )


def join_mention_replies(
    posts: DataFrame,
    within_seconds: int = 600,
    lateness_minutes: int = LATENESS_MINUTES,
    shards: int = 3,
) -> DataFrame:
    """Return pairs of posts by two users who mention each other, with the reply at most ``within_seconds`` later.

    Each mention is routed to one side of a stream-stream join by the sort order of its two user names, and
    is evicted from state once the watermark rules out a reply. To mitigate skew, it is replicated ``shards``
    times, which spreads a user pair's traffic, even duplicates of one post, over ``shards`` squared tasks.
    """
    salted = _replicate_mentions(
        with_watermark(filter_posts_with_user(posts), lateness_minutes),
        within_seconds,
        shards,
    )
    # Split the join sides after the shuffle so that they reuse the exchange and posts are decoded only once.
    shuffled = with_computed_once(
        salted.repartition(*_JOIN_KEYS), is_up=F.col("ascending")
    )
    left = shuffled.filter("is_up").alias("up")
    right = shuffled.filter("NOT is_up").alias("down")
    reply_window = F.expr(f"INTERVAL {within_seconds} SECONDS")
    left_time = F.col(f"up.{STREAM_TIME}")
    in_reply_window = F.col(f"down.{STREAM_TIME}").between(
        left_time - reply_window, left_time + reply_window
    )
    pairs = left.join(
        right,
        [
            *[F.col(f"up.{key}") == F.col(f"down.{key}") for key in _JOIN_KEYS],
            in_reply_window,
        ],
    )

    post = F.least("up.post", "down.post")
    reply = F.greatest("up.post", "down.post")
    return pairs.filter(F.col("up.post.second") != F.col("down.post.second")).select(
        post["record_partition"].alias("post_partition"),
        post["record_offset"].alias("post_offset"),
        reply["record_partition"].alias("reply_partition"),
        reply["record_offset"].alias("reply_offset"),
        post["place"].alias("post_place"),
        reply["place"].alias("reply_place"),
        (reply["second"] - post["second"]).alias("reply_seconds"),
    )


def _replicate_mentions(
    posts: DataFrame, within_seconds: int, shards: int
) -> DataFrame:
    """Replicate mentions across salted join keys so that reciprocal mentions in the reply window match exactly once.

    The salt values (``cell``) form a square grid. An ascending mention is replicated across a grid row in its own
    time bucket (``stretch``), and a descending one across a grid column in each bucket its reply window overlaps.
    """
    user = F.col("user_name")
    mentioned = F.col("mentioned")
    ascending = F.col("ascending")
    post_shard = F.pmod(F.hash("post"), shards)
    margin = F.when(ascending, 0).otherwise(within_seconds)

    def compute_time_bucket(offset_seconds: Column) -> Column:
        return F.floor(
            (F.col("post.second") + offset_seconds)
            / (_TIME_BUCKET_LENGTH * within_seconds)
        )

    def compute_salt(other_shard: int) -> Column:
        return F.when(ascending, post_shard * shards + other_shard).otherwise(
            other_shard * shards + post_shard
        )

    return (
        posts.withColumn("mentioned", F.explode(mentions("msg")))
        .filter(user != mentioned)
        .select(
            F.least(user, mentioned).alias("first_name"),
            F.greatest(user, mentioned).alias("second_name"),
            (user < mentioned).alias("ascending"),
            STREAM_TIME,
            F.struct(
                F.unix_seconds("event_time").alias("second"), *POSITION, "place"
            ).alias("post"),
        )
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(compute_time_bucket(-margin), compute_time_bucket(margin))
            ),
        )
        .withColumn("cell", F.explode(F.array(*map(compute_salt, range(shards)))))
    )
