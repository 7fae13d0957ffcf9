"""Tests for the additional streaming jobs across micro-batches, restarts and replays."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest

from placetally import FolderTopic
from placetally.models.country import predict_countries
from placetally.sources.tables import table_path
from placetally.streaming import jobs
from placetally.streaming.folder_jobs import count_folder, start_preview
from placetally.streaming.local_events import read_reports
from placetally.streaming.runner import Run, run_stream
from tests.awkward import DIRECTORY
from tests.building import (
    DAY,
    RESULT_KEY,
    make_timed_records,
    at,
    format_creation_time,
    write_data_folder,
    make_extreme_date_posts,
    remove_last_commit,
    make_post,
    make_posts_df,
    make_records,
    result,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, feed, target, checkpoint):
    """Return a helper that publishes values, runs a job over the backlog and returns its state row count."""

    def run_job(job, *values, **options):
        if values:
            feed.add(*values)
        writer = job(feed.topic.stream(spark), target, **options)
        query = run_stream(spark, writer, job.__name__, Run.backlog(checkpoint))
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run_job


@pytest.fixture
def stored(spark, target):
    return lambda *columns: collect_sorted_rows(
        spark.read.parquet(target).select(*columns)
    )


@pytest.fixture
def directory(tmp_path):
    return table_path(
        write_data_folder(tmp_path, place_directory=DIRECTORY), "place_directory"
    )


def test_landed_records_are_unchanged_and_can_be_replayed_as_a_topic(
    spark, feed, run, target, checkpoint, tmp_path
):
    first_batch = [
        (0, 5, at("23:59:59.999999", -1), b"\x00", b"\xff\xfe"),
        (1, 5, DAY, None, None),
    ]
    second_batch = [(0, 2**40, DAY, b"", b"")]
    feed.add_records(first_batch)
    run(jobs.land)
    remove_last_commit(checkpoint)
    feed.add_records(second_batch)
    run(jobs.land)
    assert {"arrival_day=2024-03-09", "arrival_day=2024-03-10"} < set(
        os.listdir(target)
    )
    copy_path = str(tmp_path / "copy")
    run_stream(
        spark,
        jobs.land(FolderTopic(target).stream(spark), copy_path),
        "replay",
        Run.backlog(f"{tmp_path}/replay"),
    )
    assert collect_sorted_rows(FolderTopic(copy_path).read(spark)) == sorted(
        first_batch + second_batch, key=lambda row: row[:2]
    )


def test_rejected_records_are_quarantined_exactly_once(run, stored, checkpoint):
    # The first value is intentionally malformed.
    run(jobs.quarantine, b"\xff{", make_post("J", "00:01"))
    remove_last_commit(checkpoint)
    run(jobs.quarantine, b"{}")
    assert stored("record_offset", "record_value", "reason") == [
        (0, b"\xff{", "unreadable"),
        (2, b"{}", "no_place"),
    ]


def test_late_routing_splits_at_deadline_and_is_idempotent_on_replay(
    spark, feed, run, target, checkpoint
):
    arrival_times = ["00:00", "00:05:59.999", "00:06", "00:06:01.999"]
    feed.add_records(
        [
            (0, offset, at(arrival_time), None, make_post("J", "00:01"))
            for offset, arrival_time in enumerate(arrival_times)
        ]
    )
    run(jobs.route_late)
    remove_last_commit(checkpoint)
    feed.add_records(
        [
            (0, 4, at("09:00"), None, make_post("", "00:01")),
            (0, 5, at("00:07"), None, make_post("J", "00:01")),
        ]
    )
    run(jobs.route_late)
    rows_by_route = {
        route: collect_sorted_rows(
            spark.read.parquet(f"{target}/{route}/*").select(
                "record_offset", "overdue_seconds"
            )
        )
        for route in ("timely", "overdue")
    }
    assert rows_by_route == {
        "timely": [(0, -360), (1, -1)],
        "overdue": [(2, 0), (3, 1), (5, 60)],
    }


def test_current_counts_keep_latest_result_by_arrival_time_not_read_order(
    feed, run, stored, checkpoint
):
    feed.add_records(
        [(0, 9, at("02:00"), RESULT_KEY, result("J", "00:00", 3, hours_east=8))]
    )
    run(jobs.current_counts)
    feed.add_records([(1, 1, at("01:00"), RESULT_KEY, result("J", "00:00", 8))])
    feed.add_records([(1, 2, at("01:00"), RESULT_KEY, result("P", "00:00", 1))])
    run(jobs.current_counts)
    remove_last_commit(checkpoint)
    feed.add_records([(1, 3, at("01:00"), RESULT_KEY, result("P", "00:00", 2))])
    run(jobs.current_counts)
    assert stored("country", "post_count", "record_offset") == [
        ("J", 3, 9),
        ("P", 2, 3),
    ]


def test_upsert_rewrites_only_affected_hour_partition(feed, run, stored, target):
    feed.add_records(
        make_timed_records(
            [("23:00", result("J", f"{hour}:00", 1)) for hour in (10, 11, 12)],
            RESULT_KEY,
        )
    )
    run(jobs.current_counts)
    files_before = set(Path(target).rglob("*.parquet"))
    feed.add_records([(1, 0, at("23:30"), RESULT_KEY, result("J", "11:00", 2))])
    run(jobs.current_counts)
    assert [
        path.parent.name for path in files_before - set(Path(target).rglob("*.parquet"))
    ] == ["post_hour=11"]
    assert stored("post_count") == [(1,), (1,), (2,)]


def test_live_tables_handle_extreme_dates(spark, feed, tmp_path):
    period = {
        "start": "0001-01-01T00:00:00.000+01:00",
        "end": "0001-01-01T00:05:00.000+01:00",
    }
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for batch_number in (1, 2):
        updated_result = json.dumps(
            {"country": "J", "count": batch_number, "time_period": period}
        ).encode()
        feed.add_records(
            make_records(
                [*make_extreme_date_posts(), updated_result],
                RESULT_KEY,
                first_offset=10 * batch_number,
            )
        )
        (drop_dir / f"{batch_number}.json").write_bytes(
            b"\n".join(make_extreme_date_posts())
        )
        counts_df = count_folder(
            spark,
            str(drop_dir),
            f"{tmp_path}/counts",
            f"{tmp_path}/counting",
            idle_seconds=0,
        )
        for job in (jobs.current_counts, jobs.leaderboard):
            output_dir = f"{tmp_path}/{job.__name__}"
            run_stream(
                spark,
                job(feed.topic.stream(spark), output_dir),
                job.__name__,
                Run.backlog(f"{output_dir}-checkpoint"),
            )
    assert collect_sorted_rows(counts_df.select("post_count")) == [(2,)] * 4
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/leaderboard").select("post_count")
        )
        == [(2,)] * 4
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/current_counts").select("post_count")
    ) == [(2,)]


def test_leaderboard_counts_earlier_posts_of_newly_ranked_place(run, stored):
    run(
        jobs.leaderboard,
        *[make_post(place, "12:00") for place in "AAABBC"],
        make_post("Z", at("12:00", -9)),
        size=2,
    )
    assert stored("rank_no", "place", "post_count") == [
        (1, "A", 3),
        (1, "Z", 1),
        (2, "B", 2),
    ]
    run(jobs.leaderboard, *[make_post("C", "00:00")] * 3, size=2)
    assert stored("rank_no", "place", "post_count") == [
        (1, "C", 4),
        (1, "Z", 1),
        (2, "A", 3),
    ]


def test_deduplicates_across_sources_and_restarts_then_evicts_state(
    run, stored, tmp_path
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    run(
        jobs.distinct_counts,
        make_post("J", "00:00:10"),
        make_post("J", "00:04", msg=None),
        drop_folder=str(drop_dir),
    )
    (drop_dir / "again.json").write_bytes(
        make_post("J", "00:00:10").replace(b": ", b":")
    )
    second_batch = [
        make_post("J", "00:00:10"),
        make_post("J", "00:04", msg=""),
        make_post("J", "00:00:20"),
        make_post("P", "00:06"),
    ]
    assert run(jobs.distinct_counts, *second_batch, drop_folder=str(drop_dir)) == 1
    assert stored("country", "post_count") == [("J", 4)]


def test_sliding_window_counts_persist_across_restarts(run, stored):
    run(jobs.sliding_counts, make_post("J", "12:04"))
    run(jobs.sliding_counts, make_post("J", "12:05"), make_post("P", "12:16"))
    assert stored("window_start", "post_count") == [
        (at("11:50"), 1),
        (at("11:55"), 2),
        (at("12:00"), 2),
    ]


def test_country_counts_persist_across_restarts(run, stored, directory):
    run(
        jobs.country_counts,
        make_post(" VELMORA", "00:01"),
        make_post("nowhere", "00:01"),
        directory=directory,
    )
    run(
        jobs.country_counts,
        make_post("Dock", "00:02"),
        make_post("Ré", "00:02"),
        make_post("Dock", "00:06"),
        directory=directory,
    )
    assert stored("country_name", "post_count") == [(None, 2), ("Velmora", 2)]


def test_user_estimates_merge_across_restarts(run, stored):
    run(jobs.user_counts, make_post("J", "00:01", "ann"), make_post("P", "00:01", None))
    second_batch = [
        make_post("J", "00:02", "ann"),
        make_post("J", "00:02", "Ann"),
        make_post("P", "00:02", ""),
        make_post("J", "00:06"),
    ]
    run(jobs.user_counts, *second_batch)
    assert stored("country", "post_count", "user_estimate") == [
        ("J", 3, 2),
        ("P", 2, 0),
    ]


def test_hourly_peaks_are_emitted_after_window_closes(run, stored):
    run(
        jobs.hourly_peaks,
        make_post("J", "00:01"),
        make_post("J", "00:20"),
        make_post("J", "00:21"),
        make_post("J", "00:55"),
    )
    run(jobs.hourly_peaks, make_post("J", "00:59"), make_post("P", "01:00:59"))
    assert stored("place") == []
    run(jobs.hourly_peaks, make_post("P", "01:01"))
    assert stored("*") == [("J", DAY, 5, 3, 2, at("00:20"))]


def test_surge_alert_requires_count_above_archive_baseline(run, stored, tmp_path):
    archive_path = table_path(
        write_data_folder(
            tmp_path, post_archive=[("u", "J", "m", format_creation_time(DAY))] * 3
        ),
        "post_archive",
    )
    run(
        jobs.surge_alerts,
        *[make_post(place, "00:01") for place in "JJJPPQQ"],
        archive=archive_path,
    )
    run(
        jobs.surge_alerts,
        make_post("P", "00:02"),
        *[make_post("J", "00:05")] * 4,
        make_post("J", "00:11"),
        archive=archive_path,
    )
    assert stored("*") == [("J", at("00:05"), 4, 3), ("P", DAY, 3, 0)]


def test_silence_alert_fires_when_other_places_advance_watermark_past_timeout(
    run, stored
):
    run(
        jobs.silence_alerts,
        *[make_post("J", "00:00")] * 4,
        *[make_post("Q", "00:00")] * 4,
    )
    run(
        jobs.silence_alerts,
        make_post("J", "00:25"),
        make_post("Q", "00:25:01"),
        make_post("P", "00:51"),
    )
    assert stored("place") == []
    run(jobs.silence_alerts, make_post("P", "00:51:01"))
    assert stored("*") == [("J", at("00:50"), DAY, 5)]


def test_feed_is_degraded_by_malformed_records_but_not_missing_places(
    feed, run, stored
):
    # The values without a closing brace are intentionally malformed.
    feed.add_records(
        make_timed_records([("00:01", b"{")] * 4 + [("00:02", make_post("J", "00:02"))])
    )
    run(jobs.feed_quality)
    feed.add_records(
        make_timed_records(
            [("00:04", None), *[("00:05", make_post("", "00:05"))] * 9, ("00:11", b"{")]
        )
    )
    run(jobs.feed_quality)
    assert stored("*") == [
        (DAY, 6, 1, 1, 4, 0, 0, 0, True),
        (at("00:05"), 9, 0, 0, 0, 9, 0, 0, False),
    ]


def test_session_spans_restarts_and_closes_on_watermark_from_posts_with_user(
    run, stored
):
    run(jobs.sessions, make_post("B", "00:00"), make_post("A", "00:00"))
    run(
        jobs.sessions,
        make_post("C", "00:30"),
        make_post("D", "00:30"),
        make_post("P", "01:00:59", "bob"),
        make_post("P", "09:00", None),
    )
    assert stored("user_name") == []
    run(jobs.sessions, make_post("P", "01:01", "bob"))
    assert stored("*") == [("ann", DAY, at("00:30"), 4, "A", "D")]


def test_replies_join_across_batches_and_expired_state_is_evicted(run, stored):
    run(
        jobs.replies,
        make_post("A", "00:15", "ann", "@bob @bob"),
        make_post("B", "00:15", "bob", "@ann"),
    )
    run(
        jobs.replies,
        make_post("B", "00:25", "bob", "@ann"),
        make_post("A", "00:25:01", "ann", "@bob"),
    )
    assert stored("post_offset", "reply_offset", "post_place", "reply_seconds") == [
        (0, 2, "A", 600),
        (2, 3, "B", 1),
    ]
    assert run(jobs.replies, make_post("A", "00:37", "ann", "no mention")) == 0


def make_multi_user_posts(
    event_time, num_users, message, places=("Dock", "new velmora")
):
    """Build one synthetic post per user, cycling through places (by default, a venue and its parent city)."""
    return [
        make_post(places[i % len(places)], event_time, f"fan{i}", message)
        for i in range(num_users)
    ]


def make_background_posts(first_window, last_window):
    """Build baseline traffic in which 30 users post the same message in every window."""
    window_starts = [
        DAY + timedelta(minutes=5 * window_index)
        for window_index in range(first_window, last_window + 1)
    ]
    return [
        post
        for start in window_starts
        for post in make_multi_user_posts(
            start, 30, "good morning", ["Velmora", "elsewhere"]
        )
    ]


def test_event_accumulates_across_restarts_and_gap_starts_new_event(
    spark, run, target, checkpoint, directory
):
    single_user_posts = [
        make_post("Loop", "00:01", "ann", f"#goal {i}") for i in range(20)
    ]
    first_batch = [
        *make_background_posts(-24, 1),
        *single_user_posts,
        *make_multi_user_posts("00:01", 15, "#Goal"),
        *make_multi_user_posts("00:06", 16, "#goal !"),
    ]
    run(jobs.events, *first_batch, directory=directory)
    run(
        jobs.events,
        *make_background_posts(2, 2),
        *make_multi_user_posts("00:11", 17, "what a #goal"),
        directory=directory,
    )
    remove_last_commit(checkpoint)
    earthquake_posts = [
        *make_multi_user_posts("00:26", 12, "an earthquake here"),
        *make_multi_user_posts("00:26", 3, "earthquake"),
    ]
    other_area_posts = make_multi_user_posts("00:26", 15, "earthquake", ["Loop"])
    final_batch = [
        *make_background_posts(3, 5),
        *make_multi_user_posts("00:21", 10, "#goal"),
        *earthquake_posts,
        *other_area_posts,
        make_post("Dock", "00:31"),
    ]
    run(jobs.events, *final_batch, directory=directory, min_lift=6)
    reports_df = read_reports(spark, target).select(
        "area", "term", "started_at", "report_no", "post_count", "other_areas"
    )
    assert collect_sorted_rows(reports_df) == [
        ("Loop", "earthquake", at("00:25"), 1, 15, 1),
        ("New Velmora", "#goal", DAY, 1, 15, 0),
        ("New Velmora", "#goal", DAY, 2, 31, 0),
        ("New Velmora", "#goal", DAY, 3, 48, 0),
        ("New Velmora", "#goal", at("00:20"), 1, 10, 0),
        ("New Velmora", "earthquake", at("00:25"), 1, 15, 1),
    ]


def test_events_are_detected_after_startup_and_outage_without_raw_messages_in_state(
    spark, run, target, checkpoint, directory
):
    posts_after_startup, posts_after_outage = make_multi_user_posts(
        "00:06", 200, "#earthquake"
    ), make_multi_user_posts("03:21", 200, "地震")
    open_window_post = make_post("Dock", "03:31", msg="Kept, Verbatim?!")
    background_posts = [
        *make_background_posts(0, 2),
        *make_multi_user_posts("00:01", 6, "ahoy", ["Loop"]),
        *make_background_posts(39, 41),
    ]
    run(
        jobs.events,
        *background_posts,
        *posts_after_startup,
        *posts_after_outage,
        open_window_post,
        directory=directory,
    )
    assert collect_sorted_rows(
        read_reports(spark, target).select("term", "started_at", "new_users")
    ) == [
        ("#earthquake", at("00:05"), 200),
        ("地震", at("03:20"), 200),
    ]
    [state] = spark.read.format("statestore").load(checkpoint).collect()
    assert "verbatim" in str(state) and "Kept, Verbatim?!" not in str(state)


def test_saved_model_predicts_country_for_streamed_posts_without_place(
    spark, run, target, directory, tmp_path
):
    training_posts = [make_post("Loop", "00:00", msg="ring")] * 3 + [
        make_post("Dock", "00:00", msg="harbour")
    ] * 2
    model_dir = str(tmp_path / "model")
    predict_countries(
        make_posts_df(spark, training_posts),
        spark.read.parquet(directory),
        at("00:00", 1).date(),
        model_dir,
    )
    incoming_posts = [
        make_post("", "09:00", msg="Harbour!"),
        make_post(None, "09:00", msg=None),
        make_post("Dock", "09:00"),
    ]
    run(jobs.attribute_placeless, *incoming_posts, model_dir=model_dir)
    predictions_df = spark.read.parquet(f"{target}/*").select(
        "record_offset", "predicted_country"
    )
    assert collect_sorted_rows(predictions_df) == [(0, "Velmora"), (1, "Ring")]


def test_input_files_are_counted_exactly_once_regardless_of_age(
    spark, tmp_path, target, checkpoint
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "a.json").write_bytes(
        b"\n".join(
            [make_post("J", "00:01"), b"", b"broken", make_post("P", at("00:01", 30))]
        )
    )
    count_folder(spark, str(drop_dir), target, checkpoint, idle_seconds=0)
    remove_last_commit(checkpoint)
    (drop_dir / "b.json").write_bytes(
        make_post("J", "00:01") + b"\r\n" + make_post("J", "00:01")
    )
    os.utime(drop_dir / "b.json", ((DAY - timedelta(days=999)).timestamp(),) * 2)
    counts_df = count_folder(spark, str(drop_dir), target, checkpoint, idle_seconds=0)
    assert collect_sorted_rows(counts_df.select("country", "post_count")) == [
        ("J", 3),
        ("P", 1),
    ]
    with pytest.raises(ValueError, match="again"):
        count_folder(
            spark,
            str(drop_dir),
            target,
            str(tmp_path / "new checkpoint"),
            idle_seconds=0,
        )


def test_preview_can_be_queried_while_running(spark, tmp_path):
    query = start_preview(spark, str(tmp_path), "previewed", trigger_seconds=0.1)
    try:
        for batch_number in (1, 2):
            (tmp_path / "_landing").write_text(
                f'{{"place": {{"cell": {batch_number}}}}}\n \nbroken\n'
            )
            (tmp_path / "_landing").rename(tmp_path / f"{batch_number}.json")
            while (
                len(
                    [
                        progress
                        for progress in query.recentProgress
                        if progress.numInputRows
                    ]
                )
                < batch_number
            ):
                query.processAllAvailable()
            expected_places = [(None,)] * batch_number + [
                (f'{{"cell":{cell + 1}}}',) for cell in range(batch_number)
            ]
            assert (
                collect_sorted_rows(spark.sql("SELECT place FROM previewed"))
                == expected_places
            )
    finally:
        query.stop()
