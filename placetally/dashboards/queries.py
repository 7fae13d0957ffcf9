"""Dashboard and lookup reports that run on the result topic in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from placetally.dashboards import highlights, lookups, series
from placetally.inputs import read_latest_counts
from placetally.plans.lineage import new_shared_path
from placetally.sources.tables import read_table


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that matched each logged lookup request while it was active.

    Returns one row per request, with the number of matching records that arrived from its start up to its end, and
    the first and last arrival times. Requests without a country use the default country.
    """
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.count_matches_per_request(
        requests, read_table(spark, data_dir, "result_records")
    )


def latest_count_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the latest published count as of each lookup's start time, so that clients have an initial value to show.

    Returns one row per request. The count comes from the latest window, so a restatement of an older window doesn't
    replace it. The result columns are null if nothing had been published.
    """
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.get_latest_count_as_of_request(
        requests, read_table(spark, data_dir, "result_records")
    )


def suggest_lookup_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unmatched lookups, such as misspelled or whitespace-padded names.

    Returns one row per unmatched country as typed, with its request count and the published country that differs
    only in whitespace or by one typo. The suggestion is null if there is no such country.
    """
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.suggest_spellings(
        requests, read_table(spark, data_dir, "result_records")
    )


def rollup_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest counts to hourly, daily and all-time totals, per country and overall.

    Returns one row per ``grain``, period and country; a null country marks the overall total. Only the latest result
    for each country and window is summed, so republished results aren't double-counted.
    """
    return series.rollup_counts(read_latest_counts(spark, data_dir))


def country_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sparse counts to zero-filled hourly series with a running total and a moving average.

    Returns 24 rows for each UTC day on which a country has a count. The running total resets daily, while the
    three-hour moving average spans day boundaries.
    """
    return series.fill_hourly_gaps(read_latest_counts(spark, data_dir))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day and week-over-week changes in each country's daily total.

    Returns one row per country and UTC day with a count. A comparison day with no counts is treated as 0, which
    makes the ratio null.
    """
    return series.compute_daily_changes(read_latest_counts(spark, data_dir))


def top_places_per_window(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Rank the top places in each window by post count, with their share and their rank in the previous window.

    Ties are broken by name, ascending. ``previous_rank`` may exceed ``size``, and is null if the place had no
    count in the previous window.
    """
    return highlights.rank_countries_per_window(
        read_latest_counts(spark, data_dir), size
    )


def find_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows in which a country's count spikes above its rolling median.

    Returns one row per count that is at least 10 and at least three times the median of the country's previous
    12 counts.
    """
    return highlights.detect_spikes(read_latest_counts(spark, data_dir))


def export_dashboard_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export one JSON line per country and day, with its total, peak and series. Reruns overwrite the export.

    Returns one row per document, read back from the export. Each line has all the data to chart one country's day.
    """
    documents = series.build_daily_documents(read_latest_counts(spark, data_dir))
    return series.export_documents(
        documents, work_dir or new_shared_path(spark, "documents")
    )
