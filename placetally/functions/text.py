"""Name normalisation and extraction of hashtags, mentions and words from messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASHTAG_PATTERN = r"#([\p{L}0-9_]+)"
_MENTION_PATTERN = r"@([A-Za-z0-9_]+)"
_URL_PATTERN = r"https?://\S+"
_HTML_ENTITY_PATTERN = r"&\w+;"
_WORD_PATTERN = r"#?[\p{L}\p{N}_][\p{L}\p{M}\p{N}_]*"
_DIGEST_BYTES = 16


def is_non_empty(col_name: str) -> Column:
    """Check that a string column is neither null nor empty. A single space counts as non-empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def fold(text: Column | str) -> Column:
    """Normalise text by lowercasing, trimming and collapsing repeated spaces."""
    lowercased = F.trim(F.lower(text))
    return F.when(
        F.contains(text, F.lit("  ")), F.regexp_replace(lowercased, " {2,}", " ")
    ).otherwise(lowercased)


def digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, as a fixed-size key for shuffles and state."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * _DIGEST_BYTES))


def hashtags(message: Column | str) -> Column:
    """Extract the message's distinct hashtags, lowercased and without the ``#``."""
    tags = F.regexp_extract_all(message, F.lit(_HASHTAG_PATTERN))
    return F.array_distinct(F.transform(tags, F.lower))


def mentions(message: Column | str) -> Column:
    """Extract the distinct usernames mentioned in the message, preserving case and without the ``@``."""
    return F.array_distinct(F.regexp_extract_all(message, F.lit(_MENTION_PATTERN)))


def words(message: Column | str) -> Column:
    """Extract lowercased words and hashtags in order, excluding URLs, mentions and HTML entities.

    A null message yields an empty array.
    """
    text = F.lower(F.coalesce(message, F.lit("")))
    has_markup = text.contains("://") | text.contains("@") | text.contains("&")
    cleaned_text = F.when(
        has_markup,
        F.regexp_replace(
            text, f"{_URL_PATTERN}|{_MENTION_PATTERN}|{_HTML_ENTITY_PATTERN}", " "
        ),
    ).otherwise(text)
    return F.regexp_extract_all(cleaned_text, F.lit(_WORD_PATTERN), 0)


def distinct_words(message: Column | str) -> Column:
    """Return deduplicated ``words``. No minimum length applies, as many writing systems have two-character words."""
    return F.array_distinct(words(message))


def normalise_message_template(message: Column | str) -> Column:
    """Reduce a message to its template by lowercasing it and removing URLs, mentions, digits and spaces."""
    return F.replace(
        F.regexp_replace(
            F.lower(message), rf"{_URL_PATTERN}|{_MENTION_PATTERN}|\d+", ""
        ),
        F.lit(" "),
    )
