"""Process logged country lookup requests in batch, avoiding a many-to-many join between requests and records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.defaults import get_default_country
from placetally.functions.text import fold
from placetally.functions.times import start_of_day
from placetally.operators.results import get_valid_results, with_lookup_key
from placetally.operators.typos import match_closest_names
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import materialize
from placetally.plans.sequences import join_as_of
from placetally.sources.topics import ARRIVAL_ORDER


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    requested_country = F.coalesce(
        "country", F.lit(get_default_country(requests.sparkSession))
    ).alias("country_asked")
    distinct_requests = requests.select(
        "request_id", requested_country, "started_at", "ended_at"
    ).distinct()
    return distinct_requests.withColumn("lookup_key", F.lower("country_asked"))


def count_matches_per_request(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Count records for each request's country from its start up to its end, with the first and last match times.

    The count is the difference between the country's cumulative counts at the two timestamps. A request
    with a null end time is treated as still active.
    """
    arrival_time = F.col("record_time")
    events = with_lookup_key(records).select(
        "lookup_key",
        arrival_time.alias("time"),
        F.lit(1).alias("seen"),
        arrival_time.alias("last"),
        arrival_time.alias("next"),
    )
    interval_bounds = F.array(
        "started_at", F.coalesce("ended_at", start_of_day(date.max))
    )
    probes = _deduplicate_requests(requests).select(
        "request_id",
        "country_asked",
        "lookup_key",
        F.posexplode(interval_bounds).alias("end_no", "time"),
    )
    joined = join_as_of(
        probes,
        events,
        ["lookup_key"],
        "time",
        ties_are_earlier=False,
        earlier={"seen": F.sum, "last": F.max},
        later={"next": F.min},
    )

    def value_at_start(col_name: str) -> Column:
        return F.min_by(col_name, "end_no")

    def value_at_end(col_name: str) -> Column:
        return F.max_by(col_name, "end_no")

    match_count = F.greatest(value_at_end("seen") - value_at_start("seen"), F.lit(0))
    return (
        joined.fillna(0, ["seen"])
        .groupBy("request_id", "country_asked")
        .agg(
            match_count.alias("match_count"),
            F.when(match_count > 0, value_at_start("next")).alias("first_match_at"),
            F.when(match_count > 0, value_at_end("last")).alias("last_match_at"),
        )
    )


def get_latest_count_as_of_request(
    requests: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the count for the latest window published as of each request's start time, if any.

    If that window has several results, the last to arrive is used.
    """
    results = get_valid_results(records).select(
        F.lower("country").alias("lookup_key"),
        F.col("record_time").alias("time"),
        F.struct("window_start", *ARRIVAL_ORDER, "country", "post_count").alias(
            "newest"
        ),
    )
    probes = _deduplicate_requests(requests).select(
        "request_id", "lookup_key", F.col("started_at").alias("time")
    )
    joined = join_as_of(
        probes,
        results,
        ["lookup_key"],
        "time",
        ties_are_earlier=True,
        earlier={"newest": F.max},
    )
    return joined.select(
        "request_id",
        "newest.country",
        "newest.window_start",
        "newest.post_count",
        F.col("newest.record_time").alias("published_at"),
    )


def suggest_spellings(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return requested countries that match no record, each with the closest published country, if any.

    Whitespace-only differences (0 ``edits``) take precedence over typos, and ties go to the country with the
    most records. Suggestions are lowercase, since lookups are case-insensitive.
    """
    published = materialize(
        with_lookup_key(records)
        .groupBy("lookup_key")
        .agg(F.count("*").alias("records"))
    )
    unmatched = materialize(
        _deduplicate_requests(requests)
        .groupBy("country_asked", "lookup_key")
        .agg(F.count("*").alias("request_count"))
        .join(published, "lookup_key", "anti")
        .withColumn("name", fold("country_asked"))
    )
    candidates = published.select(
        fold("lookup_key").alias("name"),
        F.struct(-F.col("records"), "lookup_key", "records").alias("choice"),
    )
    return join_lookup(
        unmatched, match_closest_names(unmatched, candidates), ["name"], "left"
    ).select(
        "country_asked",
        "request_count",
        F.col("choice.lookup_key").alias("suggested_country"),
        "edits",
        F.col("choice.records").alias("suggested_records"),
    )
