"""Removal of boilerplate lines shared by many sites, such as menus, cookie notices and footers.

Detection uses distinct site count, not frequency: a line repeated a million times on a single site is kept.
Everything here runs in the JVM.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.corpus import row_key, join_findings
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import materialize, materialize_as_parquet

MIN_SITES = 10

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
# Estimates within this many standard errors (or sites, if larger) of the threshold fall back to an exact count.
_MARGIN_STANDARD_ERRORS = 6
_MARGIN_SITES = 2
# Matches a line consisting of one ASCII token that contains a digit, such as a date or a serial number.
_STAMP_PATTERN = r"\A(?=\S*\d)[!-~]++\z"


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = 12,
    spare_reprints: bool = False,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every line that occurs on at least ``min_sites`` distinct sites.

    By default, this also empties every copy of an article reprinted on that many sites. With ``spare_reprints``,
    all copies of a text count as one site. Lines that still reach ``min_sites`` are removed, including from the copies.
    Texts are copies if they have the same lines in order, ignoring blank lines and a single date or serial number line.

    Returns one row per input row with the ``carry`` columns, the cleaned ``text``, ``n_lines`` and ``n_removed``.
    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are kept.
    Null text stays null and has zero lines; text containing only boilerplate becomes empty. Documents with a null
    site are cleaned but do not contribute to site counts. Null ids and duplicate rows are processed normally,
    long texts are never truncated, and empty input produces empty output.
    """
    source_cols = [
        F.col(site_col).cast("string").alias("site"),
        *([_content_fingerprint().alias("wording")] if spare_reprints else []),
    ]
    hashed_df = materialize_as_parquet(
        docs_df.select(row_key(), *source_cols, _line_hashes().alias("hashes"))
    )
    lines_df = hashed_df.select(
        "*", F.posexplode("hashes").alias("line_no", "line_hash")
    ).drop("hashes")
    lines_df = lines_df.filter(F.col("line_hash").isNotNull())
    boilerplate_df = find_boilerplate_lines(
        lines_df.select("line_hash", "site", "row_key"), min_sites, sketch_bits
    )
    removals_df = join_lookup(lines_df, boilerplate_df, ["line_hash"])
    if spare_reprints:
        removals_df = _find_boilerplate_excluding_reprints(
            materialize_as_parquet(removals_df), min_sites, sketch_bits
        )
    annotated_df = join_findings(
        docs_df.select(row_key(), F.struct(*carry).alias("carried"), "text"),
        removals_df.groupBy("row_key").agg(F.collect_set("line_no").alias("removed")),
    ).withColumn("lines", F.split("text", "\n"))

    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_numbers, lambda line_no: F.get("lines", line_no)),
        "\n",
    )
    has_boilerplate = F.col("removed").isNotNull()
    return annotated_df.select(
        "carried.*",
        F.when(has_boilerplate, cleaned_text).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(has_boilerplate, F.array_size("removed"))
        .otherwise(0)
        .cast("bigint")
        .alias("n_removed"),
    )


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_hash`` in ``lines_df`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Each task builds a HyperLogLog sketch of each line's sites with at most ``2 ** sketch_bits`` registers, and the
    aggregation merges the sketches. Only lines with estimates near the threshold get an exact distinct count.
    """
    if min_sites < 2:
        raise ValueError(f"min_sites must be at least 2, got {min_sites}")
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    margin = max(
        _MARGIN_SITES, math.ceil(_MARGIN_STANDARD_ERRORS * standard_error * min_sites)
    )
    estimates_df = materialize(
        lines_df.groupBy("line_hash")
        .agg(
            F.hll_sketch_agg(
                F.when(F.col("site").isNotNull(), F.xxhash64("site")), sketch_bits
            ).alias("sketch")
        )
        .select("line_hash", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(F.col("sites") >= min_sites - margin)
    )
    is_above_margin = F.col("sites") >= min_sites + margin
    borderline_df = join_lookup(
        lines_df,
        estimates_df.filter(~is_above_margin).select("line_hash"),
        ["line_hash"],
    )
    exact_counts_df = borderline_df.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        estimates_df.filter(is_above_margin)
        .unionByName(exact_counts_df.filter(F.col("sites") >= min_sites))
        .select("line_hash")
    )


def _find_boilerplate_excluding_reprints(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the rows that still reach ``min_sites`` when each cross-site ``wording`` fingerprint counts as one site."""
    site_lines_df = lines_df.filter(F.col("site").isNotNull()).withColumn(
        "site", F.xxhash64("site")
    )
    reprints_df = (
        site_lines_df.groupBy("wording")
        .agg((F.min("site") != F.max("site")).alias("is_reprint"))
        .filter("is_reprint")
    )
    merged_sites_df = join_lookup(
        site_lines_df, reprints_df, ["wording"], "left"
    ).select(
        "line_hash",
        F.when(F.col("is_reprint"), F.col("wording"))
        .otherwise(F.col("site"))
        .alias("site"),
        "row_key",
    )
    return join_lookup(
        lines_df,
        find_boilerplate_lines(merged_sites_df, min_sites, sketch_bits),
        ["line_hash"],
    )


def _content_fingerprint() -> Column:
    """Hash ``text`` to identify copies. A date or serial number line is ignored only if there is exactly one."""
    lines = F.array_remove(_trimmed_lines(), "")
    content_lines = F.filter(lines, lambda line: ~line.rlike(_STAMP_PATTERN))
    return F.xxhash64(
        F.when(
            F.array_size(lines) - F.array_size(content_lines) == 1, content_lines
        ).otherwise(lines)
    )


def _line_hashes() -> Column:
    """Hash each line of ``text``, returning null for blank lines."""
    return F.transform(
        _trimmed_lines(), lambda line: F.when(line != "", F.xxhash64(line))
    )


def _trimmed_lines() -> Column:
    return F.transform(
        F.split("text", "\n"), lambda line: F.trim(line, F.lit(_WHITESPACE_CHARS))
    )
