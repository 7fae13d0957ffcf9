"""Tests for parsing payloads, timestamps, text and result records. Malformed inputs are intentional."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placetally.functions.text import fold, hashtags, mentions, words
from placetally.functions.times import (
    floor_time,
    parse_event_time,
    parse_result_time,
    utc_clock,
    utc_day,
)
from placetally.operators.counts import (
    COUNT_COLUMNS,
    count_at_window_lengths,
    count_by_place_window,
)
from placetally.operators.posts import POST_COLUMNS
from placetally.operators.results import (
    decode_results,
    encode_results,
    match_country,
    result_rejection_reason,
)
from tests.building import (
    RESULT_KEY,
    at,
    make_df,
    make_post,
    make_posts_df,
    make_records,
    result,
)
from tests.comparing import collect_sorted_rows

COUNTS_SCHEMA = (
    "country STRING, window_start TIMESTAMP, window_end TIMESTAMP, post_count BIGINT"
)


def apply_to_texts(spark, column_fn, texts):
    texts_df = make_df(spark, [(text,) for text in texts], "text STRING")
    return dict(collect_sorted_rows(texts_df.select("text", column_fn(F.col("text")))))


def test_parse_event_time_requires_exact_format(spark):
    cases = {
        "Sun Mar 10 00:30:00 +0000 2024": at("00:30"),
        "Sun Mar 10 02:30:00 +0000 2024": at("02:30"),
        "Sun Mar 10 12:30:00 +0000 2024": at("12:30"),
        "Sun Mar 10 23:59:59 +0000 2024": at("23:59:59"),
        "Sun Mar 10 08:30:00 +0800 2024": at("00:30"),
        "Sat Mar 09 21:00:00 -0330 2024": at("00:30"),
        "Wed Mar 10 01:00:00 +0000 2024": at("01:00"),
        "Sat Mar 9 01:00:00 +0000 2024": None,
        "Fri Feb 30 01:00:00 +0000 2024": None,
        "Sun Mar 10 24:00:00 +0000 2024": None,
        "Sun Mar 10 23:59:60 +0000 2024": None,
        "Sun MAR 10 01:00:00 +0000 2024": None,
        "Sun Mar 10 01:00:00 +9900 2024": None,
        "Sun Mar 10 01:00:00 +0000 2024 UTC": None,
        "Sun Mar 10 01:00:00 +0000 2024\n": None,
        "2024-03-10T01:00:00.000Z": None,
        "": None,
        None: None,
    }
    assert apply_to_texts(spark, parse_event_time, cases) == cases


def test_parse_result_time_requires_exact_format(spark):
    cases = {
        "2024-03-10T02:05:00.000Z": at("02:05"),
        "2024-03-10T10:05:00.250+08:00": at("02:05:00.250"),
        "2024-03-09T22:35:00.000-03:30": at("02:05"),
        "2024-03-10T02:05:00Z": None,
        "2024-03-10T02:05:00.000": None,
        "2024-03-10T02:05:00.000+0800": None,
        "2024-02-30T02:05:00.000Z": None,
        "2024-03-10T24:00:00.000Z": None,
        "2024-03-10T23:59:60.000Z": None,
        "2024-13-10T02:05:00.000Z": None,
        "2024-03-10T02:05:00.000+08:60": None,
        " 2024-03-10T02:05:00.000Z": None,
    }
    assert apply_to_texts(spark, parse_result_time, cases) == cases


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    timestamps_df = make_df(
        spark,
        [(datetime(1969, 12, 31, 23, 59, 59, 500000),), (at("02:34:56"),)],
        "moment TIMESTAMP",
    )
    assert collect_sorted_rows(
        timestamps_df.select(
            floor_time("moment", 5), utc_day("moment"), utc_clock("moment")
        )
    ) == [
        (datetime(1969, 12, 31, 23, 55), datetime(1969, 12, 31).date(), "23:59"),
        (at("02:30"), at("02:30").date(), "02:34"),
    ]


def test_fold_normalizes_only_case_and_spaces(spark):
    cases = {
        "  New   VELMORA ": "new velmora",
        "\tA B": "\ta b",
        "ΟΔΟΣ": "οδος",
        "É": "é",
        " ": "",
    }
    assert apply_to_texts(spark, fold, cases) == cases


def test_extracts_hashtags_mentions_and_words(spark):
    text = "#Été_1 a#b#B # @Ann x@Ann @bö &amp; https://host.example/x#Y end"
    assert apply_to_texts(spark, hashtags, [text, None]) == {
        text: ["été_1", "b", "y"],
        None: None,
    }
    assert apply_to_texts(spark, mentions, [text]) == {text: ["Ann", "b"]}
    assert apply_to_texts(spark, words, [text, None]) == {
        text: ["#été_1", "a", "#b", "#b", "x", "ö", "end"],
        None: [],
    }


def test_decodes_post_fields_and_flags_malformed_payloads(spark):
    unreadable_row = (None, None, None, None, False)
    cases = {
        b'{"user":"a","place":" ","msg":"","creationTime":"x","more":1}': (
            "a",
            " ",
            "",
            "x",
            True,
        ),
        b' {"user": 7, "place": {"cell": [1, true]}, "msg": null}': (
            "7",
            '{"cell":[1,true]}',
            None,
            None,
            True,
        ),
        b'{"Place":"Velmora"}': (None, None, None, None, True),
        b'{"user":"a","msg":"half an emoji \\ud83c"}': (
            "a",
            None,
            "half an emoji ?",
            None,
            True,
        ),
        b'{"user":"a","place":"Velmora"': unreadable_row,
        b'{"user":"a","place":"A\\South"}': unreadable_row,
        b'{"user":"a","other":"\\q"}': unreadable_row,
        b'{"user":"a","place":"Cafe "X""}': unreadable_row,
        b'{"user":"a","likes":NaN}': unreadable_row,
        b'{"user":"a",}': unreadable_row,
        b'{"user":"\xff"}': unreadable_row,
        b'[{"user":"a"}]': unreadable_row,
        b"null": unreadable_row,
        b"": unreadable_row,
        None: unreadable_row,
    }
    decoded_rows = collect_sorted_rows(
        make_posts_df(spark, cases).select("record_offset", *POST_COLUMNS, "readable")
    )
    assert [row[1:] for row in decoded_rows] == list(cases.values())


def test_rejection_reason_reports_first_failed_check(spark):
    cases = {
        result("Velmora", "00:05", 2**31 - 1, hours_east=8): None,
        b"[]": "unreadable",
        result("", "00:05", 0): "no_country",
        result(7, "00:05", 1): "no_country",
        result("7", "00:05", "1"): "bad_count",
        result("Velmora", "00:05", 1.0): "bad_count",
        result("Velmora", "00:05", 2**31): "bad_count",
        b'{"country":"Velmora","count":1,"time_period":"now"}': "bad_time",
        result("Velmora", "00:06", 1): "bad_window",
        result("Velmora", "00:05", 1).replace(b".000", b".001"): "bad_window",
        result("Velmora", "00:05", 1, minutes=10): "bad_window",
    }
    records = make_records(cases, RESULT_KEY) + make_records([None], None, 100)
    reason_rows = collect_sorted_rows(
        decode_results(make_df(spark, records)).select(
            "record_offset", result_rejection_reason()
        )
    )
    assert [reason for _, reason in reason_rows] == [*cases.values(), "wrong_key"]


def test_match_country_matches_full_name_case_insensitively(spark):
    payloads = [
        b'{"country":"Velmora"}',
        b'{"country":"\\u0056ELMORA","count":"?"}',
        b'{"country":"Velmora "}',
    ]
    payloads += [
        b'{"country":"New Velmora"}',
        b'{"country":["velmora"]}',
        b'{"country":"Velmora"',
        b"{}",
        None,
    ]
    records = (
        make_records(payloads, RESULT_KEY)
        + make_records(payloads, b"COUNTRY_COUNT", 10)
        + make_records(payloads, None, 20)
    )
    assert collect_sorted_rows(match_country(make_df(spark, records), "velMORA")) == [
        (0, n, payloads[n].decode()) for n in (0, 1)
    ]


def test_encode_results_uses_given_time_zone(spark):
    start = datetime(2020, 7, 12, 19, 45)
    event_times = [start, start + timedelta(minutes=2), start + timedelta(seconds=299)]
    counts_df = count_by_place_window(
        make_posts_df(
            spark,
            [make_post("Japan", event_time) for event_time in event_times]
            + [make_post("Paris", event_times[1])],
        )
    )
    period_json = '"time_period":{"start":"2020-07-13T03:45:00.000+08:00","end":"2020-07-13T03:50:00.000+08:00"}'
    assert collect_sorted_rows(
        encode_results(counts_df, "+08:00").select("record_key", "record_value")
    ) == [
        ("country_count", f'{{"country":"Japan","count":3,{period_json}}}'),
        ("country_count", f'{{"country":"Paris","count":1,{period_json}}}'),
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text(), st.integers(0, 6_000_000), st.integers(1, 2**63 - 1)),
        min_size=5,
    ),
    st.sampled_from(["UTC", "+08:00", "America/New_York"]),
)
def test_counts_round_trip_through_encode_and_decode(spark, samples, time_zone):
    window_starts = [
        datetime(1980, 1, 1) + timedelta(minutes=5 * window_index)
        for _, window_index, _ in samples
    ]
    rows = [
        (place, start, start + timedelta(minutes=5), count)
        for (place, _, count), start in zip(samples, window_starts)
    ]
    counts_df = make_df(spark, rows, COUNTS_SCHEMA)
    encoded_df = encode_results(counts_df, time_zone).select("record_value")
    assert collect_sorted_rows(
        decode_results(encoded_df).select(COUNT_COLUMNS)
    ) == collect_sorted_rows(counts_df)
    assert sorted(
        json.loads(value)["country"] for value, in encoded_df.collect()
    ) == sorted(row[0] for row in rows)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "A", " ", "", None]), st.integers(-20_000, 20_000)
        ),
        min_size=10,
    ),
    st.sets(st.integers(1, 90), min_size=1, max_size=3),
)
def test_count_at_window_lengths_matches_python_counter(spark, samples, window_lengths):
    epoch = datetime(1970, 1, 1)
    posts_df = make_posts_df(
        spark,
        [
            make_post(place, epoch + timedelta(seconds=epoch_seconds))
            for place, epoch_seconds in samples
        ],
    )
    expected = Counter(
        (
            length,
            place,
            epoch + timedelta(minutes=epoch_seconds // (60 * length) * length),
        )
        for place, epoch_seconds in samples
        for length in window_lengths
        if place
    )
    assert {
        row[:3]: row[4]
        for row in collect_sorted_rows(
            count_at_window_lengths(posts_df, window_lengths)
        )
    } == expected


@pytest.mark.parametrize("lengths", [[0], [5, -1], [2.5], []])
def test_window_lengths_must_be_positive_integers(spark, lengths):
    with pytest.raises(ValueError, match="window length"):
        count_at_window_lengths(make_posts_df(spark, []), lengths)
