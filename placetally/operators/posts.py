"""Parse raw payloads into posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.functions.payloads import (
    get_field,
    is_valid_json_object,
    parse_as_text,
    decode_utf8,
)
from placetally.functions.text import digest, fold, is_non_empty
from placetally.functions.times import parse_event_time
from placetally.plans.lineage import with_computed_once

# Maps each field of a post's JSON payload to its column name.
PAYLOAD_FIELDS = {
    "user": "user_name",
    "place": "place",
    "msg": "msg",
    "creationTime": "creation_time",
}
POST_COLUMNS = list(PAYLOAD_FIELDS.values())


def decode_payloads(df: DataFrame, payload_column: str = "record_value") -> DataFrame:
    """Add the four post columns as strings, plus a ``readable`` flag. All four are null for a malformed payload."""
    parsed = with_computed_once(
        df, _post=parse_as_text(decode_utf8(payload_column), PAYLOAD_FIELDS)
    )
    post = F.col("_post")
    fields = {column: get_field(post, name) for name, column in PAYLOAD_FIELDS.items()}
    return parsed.withColumns({**fields, "readable": is_valid_json_object(post)}).drop(
        "_post"
    )


def with_event_time(posts: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``creation_time`` is missing or malformed."""
    return with_computed_once(
        posts, event_time=parse_event_time(F.col("creation_time"))
    )


def decode_posts(df: DataFrame, payload_column: str = "record_value") -> DataFrame:
    """Decode payloads and parse their event times, preserving all input rows and columns."""
    return with_event_time(decode_payloads(df, payload_column))


def is_countable() -> Column:
    """Return whether a post has the fields required for counting: a place and an event time."""
    return is_non_empty("place") & F.col("event_time").isNotNull()


def filter_countable_posts(posts: DataFrame) -> DataFrame:
    """Return posts that have a place and an event time."""
    return posts.filter(is_countable())


def filter_posts_with_user(posts: DataFrame) -> DataFrame:
    """Return posts with a non-empty ``user_name``."""
    return posts.filter(is_non_empty("user_name"))


def author() -> Column:
    """Return ``user_name``, with empty strings converted to null so that aggregates ignore them."""
    return F.nullif("user_name", F.lit(""))


def with_normalized_place(df: DataFrame) -> DataFrame:
    """Add the normalized place name as ``folded_place``, dropping rows where it is null or empty."""
    return with_computed_once(df, folded_place=fold("place")).filter(
        is_non_empty("folded_place")
    )


def post_digest() -> Column:
    """Return a hash that identifies a post by its four fields. Nulls and empty strings hash differently."""
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(-1)).cast("string")
        for name in POST_COLUMNS
    ]
    return digest(F.concat_ws(",", *lengths, *POST_COLUMNS))
