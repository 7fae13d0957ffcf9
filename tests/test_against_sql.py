"""Tests that queries with exact results match their DuckDB reference SQL and that all queries handle empty tables."""

from datetime import datetime, timedelta

import pytest

from placetally.catalog import get_queries
from placetally.cross_checks import load_duckdb_statements
from tests.building import write_data_folder, make_post, make_records
from tests.comparing import assert_matches_sql

QUERIES = get_queries()
STATEMENTS = load_duckdb_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], empty_dir)
    else:
        assert result_df.collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "stream_sliding_counts",
        "stream_counts_without_repeats",
        "stream_hourly_peaks",
        "stream_place_silence_alerts",
        "stream_user_sessions",
        "stream_mention_replies",
    ],
)
def test_streaming_query_includes_posts_before_unix_epoch(spark, tmp_path, name):
    start_time = datetime(1969, 7, 20, 20, 17)
    posts = [
        make_post("Moon", start_time + timedelta(minutes=n), user, "@ann @bob")
        for n, user in enumerate(["ann", "bob"] * 3)
    ]
    input_dir = write_data_folder(
        tmp_path, post_records=make_records([*posts, make_post("J", "00:00")])
    )
    assert (
        assert_matches_sql(QUERIES[name](spark, input_dir), STATEMENTS[name], input_dir)
        > 0
    )
