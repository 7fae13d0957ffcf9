"""Licence detection by matching digests of canonicalised text. Runs entirely in the JVM.

Canonicalisation follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list markers,
copyright lines and differences between equivalent spellings. Any other edit changes the digest, so a licence
with an added or missing condition never matches the original.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.corpus import row_key
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import with_computed_once

# Maps words that are equivalent in licence text to their canonical form.
_EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_BREAK_PATTERN = r"\r\n?"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]"
# Require a symbol, year or placeholder after "copyright", so a sentence that wraps before that word doesn't match.
_COPYRIGHT_LINE_PATTERN = (
    rf"^{_SEPARATOR_PATTERN}*?(?:copyright[\s:]*+(?:\(c\)|[©\d<\[])|\(c\)\s*+\d{{4}}|©)"
)
_LIST_MARKER_PATTERN = rf"^{_SEPARATOR_PATTERN}*+(?:\d\d?|[a-z]|[ivx]{{2,4}})[.)]\s"


def canonical_lines(text: Column) -> Column:
    """Return an array of normalised, alphanumeric-only lines. Concatenating them gives the canonical text."""
    replacements = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(_EQUIVALENT_WORDS.items()))
    )

    def normalise_word(word: Column) -> Column:
        return F.when(word.isin(*_EQUIVALENT_WORDS), replacements[word]).otherwise(word)

    def normalise_line(line: Column) -> Column:
        words = F.split(
            F.regexp_replace(line, _LIST_MARKER_PATTERN, ""), f"{_SEPARATOR_PATTERN}+"
        )
        return F.when(line.rlike(_COPYRIGHT_LINE_PATTERN), "").otherwise(
            F.array_join(F.transform(words, normalise_word), "")
        )

    cleaned_text = F.replace(
        F.regexp_replace(F.lower(text), _LINE_BREAK_PATTERN, "\n"),
        F.lit("&"),
        F.lit(" and "),
    )
    return F.transform(F.split(cleaned_text, "\n"), normalise_line)


def compute_licence_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct (``digest``, ``licence``) pairs for a (``licence``, ``text``) catalogue.

    Entries whose canonical text is empty are skipped.
    """
    canonical_texts = catalogue.select(
        "licence", F.array_join(canonical_lines(F.col("text")), "").alias("wording")
    )
    valid_texts = canonical_texts.filter(
        F.col("licence").isNotNull() & (F.col("wording") != "")
    )
    return valid_texts.select(
        F.sha2("wording", 256).alias("digest"), "licence"
    ).distinct()


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full text, whole paragraphs and whole lines against a licence catalogue.

    Returns ``doc_id``, the ``canonical_sha256`` of the full text, the ``licence`` matching the full text
    (ties broken by name, null if none), and the sorted ``licences`` matched anywhere in the document.

    Null texts and texts with no words get the empty string's digest and no licence. Rows are deduplicated, and null
    ids are kept. Empty input returns an empty DataFrame, and an empty catalogue matches nothing. Regardless of text
    length, only digests are shuffled, never the text itself.
    """
    texts = with_computed_once(
        docs.select(row_key(), "text"),
        lines=canonical_lines(F.coalesce(F.col("text").cast("string"), F.lit(""))),
    )
    paragraph_digests = F.transform(
        F.split(
            F.array_join(
                F.transform("lines", lambda line: F.when(line != "", line)), "", "\n"
            ),
            "\n",
        ),
        lambda paragraph: F.sha2(paragraph, 256),
    )
    full_text_digest = F.array(F.sha2(F.array_join("lines", ""), 256))
    digests = F.array_distinct(
        F.concat(
            full_text_digest,
            paragraph_digests,
            F.transform("lines", lambda line: F.sha2(line, 256)),
        )
    )
    exploded_digests = texts.select(
        "row_key", F.posexplode(digests).alias("part_no", "digest")
    )

    is_full_text = F.col("part_no") == 0
    joined = join_lookup(
        exploded_digests, compute_licence_digests(catalogue), ["digest"], "left"
    )
    return (
        joined.filter(is_full_text | F.col("licence").isNotNull())
        .groupBy("row_key")
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
            F.min(F.when(is_full_text, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
        .select(
            F.col("row_key.id").alias("doc_id"),
            "canonical_sha256",
            "licence",
            "licences",
        )
    )
