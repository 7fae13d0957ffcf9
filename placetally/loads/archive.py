"""A deduplicated post archive with idempotent, insert-only merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions.times import parse_event_time, utc_day
from placetally.operators.posts import POST_COLUMNS, post_digest
from placetally.sources.day_tables import DayTable

_SCHEMA = (
    "user_name STRING, place STRING, msg STRING, creation_time STRING, first_source STRING,"
    " digest BINARY, post_day DATE"
)


def merge_posts(posts: DataFrame, source_name: str, target: str) -> None:
    """Insert posts that are not yet in the archive, skipping those whose four fields are all null.

    Duplicates share a day, so stored digests are read only from the incoming day partitions. Post text is
    shuffled once, by digest, and that partitioning is used to drop both duplicates and already archived posts.
    Existing rows are never rewritten, and rerunning a failed merge completes it.
    """
    table = DayTable(target, "post_day", arrives_by_day=True)
    incoming = with_post_day(posts.select(*POST_COLUMNS).dropna("all")).withColumn(
        "digest", post_digest()
    )
    existing = table.read_partitions_of(incoming.select("digest", "post_day")).select(
        "digest", F.lit(True).alias("known")
    )
    # Use a left join: Catalyst would push an anti join below the aggregation and shuffle every duplicate.
    flagged = incoming.dropDuplicates(["digest"]).join(existing, "digest", "left")
    table.append(
        flagged.filter(F.col("known").isNull())
        .drop("known")
        .withColumn("first_source", F.lit(source_name))
    )


def with_post_day(posts: DataFrame) -> DataFrame:
    """Add the archive's partition column ``post_day``: the UTC event date, or null if there is no event time."""
    return posts.withColumn(
        "post_day", utc_day(parse_event_time(F.col("creation_time")))
    )


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Read the archived posts, each with the source that first delivered it."""
    return (
        DayTable(target, "post_day")
        .read(spark, _SCHEMA)
        .select(*POST_COLUMNS, "first_source")
    )
