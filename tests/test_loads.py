"""Tests for batch job output and rerun behavior. Malformed payloads are intentional."""

import json
from pathlib import Path

import pytest

from placetally import FolderTopic, publish_counts
from placetally.dashboards.queries import export_dashboard_documents
from placetally.loads import archive, late_counts, replay, retention
from placetally.loads.exports import write_result_records
from placetally.operators.counts import count_by_place_window
from placetally.operators.results import get_valid_results
from placetally.quality import quarantine
from placetally.quality.queries import (
    reconcile_published_counts,
    repair_unescaped_results,
)
from placetally.sources.day_tables import DayTable
from tests.building import (
    DAY,
    RESULT_KEY,
    at,
    write_data_folder,
    make_extreme_date_posts,
    make_df,
    make_post,
    make_posts_df,
    make_records,
    result,
)
from tests.comparing import collect_sorted_rows


def test_backfill_overwrites_only_affected_day_partitions(spark, target):
    initial_df = make_posts_df(
        spark,
        [
            make_post("J", at("23:59", -1)),
            make_post("J", "00:00"),
            make_post("gone", "00:00"),
        ],
    )
    write_result_records(count_by_place_window(initial_df), target)
    stored_df = write_result_records(
        count_by_place_window(make_posts_df(spark, [make_post("J", "00:00")] * 2)),
        target,
    )
    assert [
        json.loads(value)
        for _, value in collect_sorted_rows(
            stored_df.select("window_start", "record_value")
        )
    ] == [
        json.loads(result("J", at("23:55", -1), 1)),
        json.loads(result("J", "00:00", 2)),
    ]


def test_merge_posts_does_not_insert_duplicates(spark, target):
    posts_df = make_posts_df(
        spark,
        [
            make_post("J", "00:00"),
            make_post("J", "00:00"),
            b'{"user":""}',
            b'{"place":""}',
            b"{}",
            None,
        ],
    )
    archive.merge_posts(posts_df, "first", target)
    archive.merge_posts(
        posts_df.union(make_posts_df(spark, [make_post("j", "00:00")])),
        "second",
        target,
    )
    assert collect_sorted_rows(
        archive.read_archive(spark, target).select("user_name", "place", "first_source")
    ) == [
        (None, "", "first"),
        ("", None, "first"),
        ("ann", "J", "first"),
        ("ann", "j", "second"),
    ]


def test_incremental_load_processes_only_missing_days(spark, target):
    days = [at("00:00", day_offset) for day_offset in (0, 1, 1, 3)]
    records_df = make_df(
        spark,
        [
            (0, offset, day, None, make_post("J", "00:01"))
            for offset, day in enumerate(days)
        ],
    )
    assert late_counts.load_arrival_days(records_df, target, last_day=DAY.date()) == [
        DAY.date()
    ]
    assert late_counts.load_arrival_days(records_df, target) == [
        days[1].date(),
        days[3].date(),
    ]
    assert late_counts.load_arrival_days(records_df, target) == []
    assert collect_sorted_rows(late_counts.read_counts(spark, target)) == [
        ("J", DAY, 4, DAY.date(), days[3].date(), 3)
    ]


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, target):
    records_df = make_df(
        spark,
        make_records(
            [make_post(" ", "00:00", user=None), b"\xff{", b'{"place":"J"}'], b"\xfe"
        ),
    )
    for _ in range(2):
        split_result = quarantine.split_posts(records_df, target)
    assert collect_sorted_rows(
        split_result.accepted.select("record_offset", "place", "event_time")
    ) == [(0, " ", DAY)]
    assert collect_sorted_rows(
        split_result.rejected.select(
            "record_offset", "record_key", "record_value", "reason"
        )
    ) == [
        (1, b"\xfe", b"\xff{", "unreadable"),
        (2, b"\xfe", b'{"place":"J"}', "no_time"),
    ]


def test_split_raises_on_row_count_mismatch(spark, target, monkeypatch):
    original_replace_days = DayTable.replace_days

    def replace_days_without_first_record(table, df, days):
        return original_replace_days(table, df.filter("record_offset > 0"), days)

    monkeypatch.setattr(DayTable, "replace_days", replace_days_without_first_record)
    with pytest.raises(quarantine.RowCountMismatchError, match="1 of 2"):
        quarantine.split_results(make_df(spark, make_records([None, None])), target)


def test_repair_writes_valid_json_with_original_offset(spark, tmp_path, target):
    unescaped = b'{ "country":"A\\n"B", "count":007, "time_period":{"start":"2024-03-10T08:00:00.000+08:00",'
    unescaped += b'"end":"2024-03-10T08:05:00.000+08:00"}}'
    records = make_records(
        [
            unescaped[:-1],
            unescaped + b"\n",
            unescaped.replace(b"007", b"-7"),
            unescaped,
        ],
        RESULT_KEY,
    )
    repair_unescaped_results(
        spark, write_data_folder(tmp_path, result_records=records), target
    )
    [(offset, key, value)] = collect_sorted_rows(
        spark.read.parquet(target).select("record_offset", "record_key", "record_value")
    )
    assert (offset, key, json.loads(value)) == (
        3,
        RESULT_KEY,
        json.loads(result('A\\n"B', "00:00", 7)),
    )


def test_reconciliation_writes_corrections_for_wrong_or_missing_counts(
    spark, tmp_path, target
):
    posts = [
        make_post(place, "00:01")
        for place in ("equal", "high", "low", "low", "missing")
    ] + [make_post("other", "09:00")]
    published_counts = {"equal": 1, "high": 5, "low": 1, "extra": 1}
    published_results = [
        result(place, "00:00", count) for place, count in published_counts.items()
    ]
    input_dir = write_data_folder(
        tmp_path,
        post_records=make_records(posts),
        result_records=make_records(published_results, RESULT_KEY),
    )
    reconcile_published_counts(spark, input_dir, target)
    assert [
        json.loads(value)
        for value, in collect_sorted_rows(
            spark.read.parquet(target).select("record_value")
        )
    ] == [
        json.loads(result(place, "00:00", count))
        for place, count in (("high", 1), ("low", 2), ("missing", 1))
    ]


def test_export_writes_day_partitioned_json_lines_and_is_idempotent(
    spark, tmp_path, target
):
    country = ' a"\\\n  '
    records = make_records(
        [result(country, "13:40", 11), result(country, "09:05", 2)], RESULT_KEY
    )
    for _ in range(2):
        documents_df = export_dashboard_documents(
            spark, write_data_folder(tmp_path, result_records=records), target
        )
    assert collect_sorted_rows(documents_df) == [
        (country, DAY.date(), 13, 11, at("13:40"), "09:05=2,13:40=11")
    ]
    [output_file] = Path(target).glob("post_day=2024-03-10/*.json")
    assert json.loads(output_file.read_bytes()) == {
        "country": country,
        "day": "2024-03-10",
        "post_count": 13,
        "peak_count": 11,
        "peak_start": "2024-03-10T13:40:00.000Z",
        "series": "09:05=2,13:40=11",
    }


def test_export_removes_stale_partitions_and_preserves_unrelated_files(
    spark, tmp_path, target
):
    records = make_records(
        [result("J", at("12:00", -1), 1), result("J", "12:00", 2)], RESULT_KEY
    )
    export_dashboard_documents(
        spark, write_data_folder(tmp_path, result_records=records), target
    )
    Path(target, "_notes").write_text("not the export's")
    for remaining_records in (records[1:], []):
        documents_df = export_dashboard_documents(
            spark, write_data_folder(tmp_path, result_records=remaining_records), target
        )
        assert collect_sorted_rows(documents_df.select("post_day")) == [
            (DAY.date(),)
        ] * len(remaining_records)
    assert Path(target, "_notes").exists()


def test_reconciliation_rerun_removes_stale_corrections(spark, tmp_path, target):
    published_records = make_records([result("J", "00:00", 3)], RESULT_KEY)
    for post_count, expected_corrections in ((2, 1), (3, 0)):
        input_dir = write_data_folder(
            tmp_path,
            post_records=make_records([make_post("J", "00:01")] * post_count),
            result_records=published_records,
        )
        reconcile_published_counts(spark, input_dir, target)
        assert spark.read.parquet(target).count() == expected_corrections


@pytest.mark.parametrize(
    ("split", "good"),
    [
        (quarantine.split_posts, make_post("J", "00:00")),
        (quarantine.split_results, result("J", "00:00", 1)),
    ],
    ids=["posts", "results"],
)
def test_split_rerun_overwrites_accepted_and_rejected_rows_for_input_days_only(
    spark, target, split, good
):
    split(
        make_df(
            spark,
            [
                (1, 0, at("00:00", -1), None, None),
                *make_records([good, None], RESULT_KEY),
            ],
        ),
        target,
    )
    rerun_result = split(make_df(spark, make_records([good, good], RESULT_KEY)), target)
    assert (
        rerun_result.accepted.count(),
        collect_sorted_rows(rerun_result.rejected.select("record_partition")),
    ) == (2, [(1,)])


def test_loads_handle_extreme_event_dates(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    counts_path = str(tmp_path / "counts")
    for source in ("first", "second"):
        archive.merge_posts(
            make_posts_df(spark, make_extreme_date_posts()), source, archive_path
        )
    assert (
        collect_sorted_rows(
            archive.read_archive(spark, archive_path).select("first_source")
        )
        == [("first",)] * 4
    )
    records = [
        (day, offset, at("00:00", day), None, value)
        for day in (0, 1)
        for offset, value in enumerate(make_extreme_date_posts())
    ]
    late_counts.load_arrival_days(make_df(spark, records), counts_path)
    assert (
        collect_sorted_rows(
            late_counts.read_counts(spark, counts_path).select(
                "post_count", "added_later"
            )
        )
        == [(2, 1)] * 4
    )


def test_replay_overwrites_topic_and_small_micro_batches_drop_no_posts(
    spark, tmp_path, target, checkpoint
):
    replay.write_topic(
        make_posts_df(spark, [make_post("stale", at("12:00", -9))]),
        target,
        partitions=3,
    )
    historical_posts = [make_post("J", at("12:00", day)) for day in (2, 0, 3, 1, 0)]
    replay_topic = replay.write_topic(
        make_posts_df(spark, [*historical_posts, b"{}"]), target, partitions=2
    )
    arrivals = collect_sorted_rows(
        replay_topic.read(spark).select(
            "record_offset", "record_partition", "record_time"
        )
    )
    assert arrivals == [
        (n // 2, n % 2, at("12:00", day)) for n, day in enumerate([0, 0, 0, 1, 2, 3])
    ]
    results_topic = FolderTopic(str(tmp_path / "results"))
    publish_counts(
        spark,
        replay_topic,
        results_topic,
        checkpoint,
        start="earliest",
        idle_seconds=0,
        batch_size=1,
    )
    assert collect_sorted_rows(
        get_valid_results(results_topic.read(spark)).select("post_count")
    ) == [(1,), (1,), (2,)]


@pytest.mark.parametrize("interrupted_step", [None, "delete", "_empty", "_overwrite"])
def test_expired_posts_are_deleted_and_counted_once_despite_interruption(
    spark, tmp_path, monkeypatch, interrupted_step
):
    def simulate_crash(*args):
        raise OSError("crashed")

    archive_path = str(tmp_path / "posts")
    counts_path = str(tmp_path / "counts")
    payloads = [
        make_post("J", at("12:00", -1)),
        make_post("", at("12:00", -1)),
        b'{"place":"J"}',
    ]
    archive.merge_posts(
        make_posts_df(spark, payloads + [make_post("J", f"00:0{n}") for n in range(4)]),
        "topic",
        archive_path,
    )
    if interrupted_step:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(DayTable, interrupted_step, simulate_crash)
            retention.expire_posts(spark, archive_path, counts_path, at("00:01"))
    retention.expire_posts(spark, archive_path, counts_path, at("00:03"))
    history_rows = collect_sorted_rows(
        retention.read_post_history(spark, archive_path, counts_path)
    )
    assert history_rows == [
        ("J", None, 0, 1),
        ("J", at("12:00", -1), 1, 0),
        ("J", DAY, 3, 1),
    ]
    assert (
        collect_sorted_rows(
            archive.read_archive(spark, archive_path).select("first_source")
        )
        == [("topic",)] * 2
    )
    assert spark.read.parquet(counts_path).columns == [
        "place",
        "window_start",
        "expired_posts",
        "post_day",
    ]
