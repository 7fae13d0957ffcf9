"""Corrections to published counts: malformed JSON repair and reconciliation against a recount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.payloads import decode_utf8
from placetally.functions.times import add_minutes, parse_result_time
from placetally.operators.results import encode_results, has_result_key, parsed_result
from placetally.plans.joins import with_group_totals
from placetally.plans.lineage import with_computed_once
from placetally.sources.topics import RECORD_COLUMNS

# Matches payloads from publishers that skip JSON escaping. Captures the place, count, start and end.
_UNESCAPED_RESULT_PATTERN = r'(?s)\A\{ "country":"(.+)", "count":(\d{1,18}), "time_period":\{"start":"([^"]*)","end":"([^"]*)"\}\}\z'


def repair_results(records_df: DataFrame) -> DataFrame:
    """Repair result records whose JSON contains an unescaped place, preserving their topic positions.

    The place is treated as a literal. Records that already parse, or are malformed in any other way, are omitted.
    """
    payload = decode_utf8("record_value")
    place, count, start, end = (
        F.regexp_extract(payload, _UNESCAPED_RESULT_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    recovered_df = with_computed_once(
        records_df.filter(has_result_key() & parsed_result().isNull()),
        country=place,
        post_count=count.try_cast("bigint"),
        window_start=parse_result_time(start),
        window_end=parse_result_time(end),
    )
    repaired_df = encode_results(
        recovered_df.dropna(subset=["post_count", "window_start", "window_end"])
    )
    binary_cols = {
        name: F.col(name).cast("binary") for name in ("record_key", "record_value")
    }
    return repaired_df.withColumns(binary_cols).select(*RECORD_COLUMNS)


def reconcile(recounts_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Compare counts for the windows present in both inputs. ``status`` describes the published count."""
    keys = ["country", "window_start"]
    recount = F.col("recount")
    published_count = F.col("published_count")
    comparison_df = (
        recounts_df.select(*keys, F.col("post_count").alias("recount"))
        .unionByName(
            published_df.select(*keys, F.col("post_count").alias("published_count")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.max(recount).alias("recount"),
            F.max(published_count).alias("published_count"),
        )
    )
    on_both_sides = (F.count(recount) > 0) & (F.count(published_count) > 0)
    status = (
        F.when(published_count.isNull(), "unpublished")
        .when(recount.isNull(), "unexpected")
        .when(published_count < recount, "too_low")
        .when(published_count > recount, "too_high")
        .otherwise("equal")
    )
    return (
        with_group_totals(
            comparison_df, ["window_start"], on_both_sides.alias("on_both_sides")
        )
        .filter("on_both_sides")
        .select(*keys, recount, published_count, status.alias("status"))
    )


def corrected_counts(
    audit_df: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return the recounts to publish where ``reconcile`` found a missing or mismatched published count."""
    return audit_df.filter(
        F.col("status").isin("unpublished", "too_low", "too_high")
    ).select(
        "country",
        "window_start",
        add_minutes("window_start", window_minutes).alias("window_end"),
        F.col("recount").alias("post_count"),
    )
