"""Tests for the main streaming job and the country lookup, using scripted micro-batches."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from placetally import FolderTopic, follow_country, publish_counts
from placetally.defaults import DEFAULT_COUNTRY_SETTING
from placetally.operators.results import decode_results
from placetally.sources.folders import Folder
from placetally.streaming.progress import batch_history, read_reports
from placetally.streaming.recovery import recover_counts
from placetally.streaming.runner import Run, run_stream
from placetally.streaming.state import state_defaults
from tests.building import (
    RESULT_KEY,
    TopicFeeder,
    make_timed_records,
    at,
    remove_last_commit,
    make_post,
    result,
    settings,
)
from tests.comparing import collect_sorted_rows

# Input batches and the expected output per mode. "J05=2" means 2 posts for place J in the window starting at 00:05.
MICRO_BATCH_STEPS = [
    (
        [
            make_post("J", "00:01"),
            make_post("J", "00:04:59"),
            make_post("J", "00:05:50"),
            make_post("P", "00:02"),
        ],
        {"append": "", "update": "J00=2 J05=1 P00=1", "complete": "J00=2 J05=1 P00=1"},
    ),
    (
        [make_post("J", "00:00:30"), make_post("", "00:30"), make_post("P", "00:06")],
        {
            "append": "J00=3 P00=1",
            "update": "J00=3 P05=1",
            "complete": "J00=3 J05=1 P00=1 P05=1",
        },
    ),
    (
        [make_post("J", "00:03"), make_post("J", "00:07"), make_post("P", "00:40")],
        {
            "append": "J05=2 P05=1",
            "update": "J05=2 P40=1",
            "complete": "J00=4 J05=2 P00=1 P05=1 P40=1",
        },
    ),
]


@pytest.fixture
def publish(spark, feed, target, checkpoint):
    """Return a function that runs the job once and summarizes the counts published by that run."""
    results_topic = FolderTopic(target)

    def run_job(**options):
        first_offset = results_topic.end_offset(spark)
        options = {"start": "earliest", "idle_seconds": 0} | options
        run_job.query = publish_counts(
            spark, feed.topic, results_topic, checkpoint, **options
        )
        published_df = decode_results(
            results_topic.read(spark).filter(f"record_offset >= {first_offset}")
        )
        rows = collect_sorted_rows(
            published_df.select("country", "window_start", "post_count")
        )
        return " ".join(f"{place}{start:%M}={count}" for place, start, count in rows)

    return run_job


@pytest.mark.parametrize("output_mode", ["append", "update", "complete"])
def test_each_output_mode_publishes_expected_counts_across_restarts(
    feed, publish, output_mode
):
    for batch, expected_by_mode in MICRO_BATCH_STEPS:
        feed.add(*batch)
        assert publish(output_mode=output_mode) == expected_by_mode[output_mode]
    assert publish(output_mode=output_mode) == ""


def test_replayed_batch_is_not_published_twice(feed, publish, checkpoint):
    feed.add(make_post("J", "00:01"), make_post("J", "00:06"))
    assert publish() == "J00=1"
    remove_last_commit(checkpoint)
    feed.add(make_post("J", "00:11"))
    assert publish() == "J05=1"


def test_new_checkpoint_republishes_to_same_target(spark, feed, target, tmp_path):
    feed.add(make_post("J", "00:01"), make_post("J", "00:06"))
    for name in ("first", "second"):
        publish_counts(
            spark,
            feed.topic,
            FolderTopic(target),
            str(tmp_path / name),
            start="earliest",
            idle_seconds=0,
        )
    assert (
        FolderTopic(target)
        .read(spark)
        .select("record_partition", "record_offset")
        .distinct()
        .count()
        == 2
    )


def test_start_latest_skips_backlog_only_on_first_run(feed, publish):
    feed.add(make_post("J", "00:01"), make_post("J", "09:00"))
    assert publish(start="latest") == ""
    feed.add(make_post("J", "00:02"), make_post("P", "00:06"))
    assert publish(start="latest") == "J00=1"


def test_start_latest_does_not_read_backlog_files(feed, publish):
    with open(f"{feed.topic.path}/backlog.parquet", "wb") as corrupt_file:
        corrupt_file.write(b"not Parquet, on purpose")
    assert publish(start="latest") == ""


def test_start_latest_on_empty_topic_loses_no_data_after_restart(feed, publish):
    assert publish(start="latest") == ""
    feed.add(make_post("J", "00:02"), make_post("P", "00:06"))
    assert publish(start="latest") == "J00=1"


@pytest.mark.parametrize("has_committed", [True, False])
def test_failure_while_skipping_backlog_loses_no_data(
    feed, publish, checkpoint, monkeypatch, has_committed
):
    def fail(folder, name):
        raise OSError("crashed")

    feed.add(make_post("J", "00:01"), make_post("J", "09:00"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "mark", fail)
        publish(start="latest")
    if not has_committed:
        remove_last_commit(checkpoint)
    feed.add(make_post("J", "00:02"), make_post("P", "00:06"))
    assert publish(start="latest") == "J00=1"


def test_file_with_old_mtime_is_processed_after_restart(feed, publish):
    feed.add(make_post("J", "00:01"))
    assert publish() == ""
    files_before = set(Path(feed.topic.path).iterdir())
    feed.add(make_post("J", "00:02"), make_post("J", "00:06"))
    [new_file] = set(Path(feed.topic.path).iterdir()) - files_before
    os.utime(new_file, (time.time() - 400 * 86_400,) * 2)
    assert publish() == "J00=2"


def test_first_batch_drops_no_late_data_and_nonstandard_windows_stay_aligned(
    feed, publish
):
    feed.add(
        make_post("J", datetime(1969, 12, 31, 23, 47)),
        make_post("P", datetime(1970, 1, 1, 0, 7)),
        make_post("J", "00:00"),
    )
    assert publish(window_minutes=7) == "J46=1 P07=1"


def test_future_dated_posts_are_quarantined_exactly_once(
    spark, feed, publish, checkpoint, tmp_path
):
    future_post = make_post("J", "00:02:01")
    far_future_post = make_post("P", datetime(9999, 1, 1))
    feed.add_records(
        make_timed_records(
            [
                ("00:01", make_post("J", "00:02")),
                ("00:01:00.9", future_post),
                ("00:01", make_post("", "09:00")),
            ]
        )
    )
    assert publish(set_aside=str(tmp_path / "ahead")) == ""
    remove_last_commit(f"{checkpoint}/set-aside")
    feed.add_records(
        [
            (1, 0, at("00:06"), None, make_post("J", "00:06")),
            (1, 1, at("00:06"), None, far_future_post),
        ]
    )
    assert publish(set_aside=str(tmp_path / "ahead"), idle_seconds=0.2) == "J00=1"
    quarantined_df = spark.read.parquet(str(tmp_path / "ahead")).select(
        "record_partition", "record_offset", "record_value"
    )
    assert (
        collect_sorted_rows(quarantined_df)
        == [(0, 1, future_post), (1, 1, far_future_post)]
        and spark.streams.active == []
    )


def test_open_window_counts_are_recovered_once_and_still_published_on_close(
    spark, feed, publish, checkpoint, tmp_path
):
    def read_checkpoint_files():
        return {
            path: path.read_bytes()
            for path in Path(checkpoint).rglob("*")
            if path.is_file()
        }

    feed.add(
        make_post("J", "00:01"),
        make_post("J", "00:06"),
        make_post("J", "00:07"),
        make_post("P", "00:05"),
    )
    assert publish() == "J00=1"
    recovery_topic = FolderTopic(str(tmp_path / "recovered"))
    files_before = read_checkpoint_files()
    for _ in range(2):
        recover_counts(spark, checkpoint, recovery_topic.path)
    counts_df = decode_results(recovery_topic.read(spark)).select(
        "country", "window_start", "post_count"
    )
    assert (
        collect_sorted_rows(counts_df) == [("J", at("00:05"), 2), ("P", at("00:05"), 1)]
        and read_checkpoint_files() == files_before
    )
    feed.add(make_post("J", "00:08"), make_post("J", "00:11"))
    assert publish() == "J05=3 P05=1"


def test_progress_is_reported_under_continuous_input(spark, feed, checkpoint, target):
    report_counts = []

    def process_batch_and_add_input(batch_df, batch_id):
        batch_df.count()
        time.sleep(0.5)
        report_counts.append(read_reports(spark, target).count())
        if batch_id < 2:
            feed.add(*[b"more"] * (batch_id + 2))

    feed.add(b"first")
    writer = feed.topic.stream(spark).writeStream.foreachBatch(
        process_batch_and_add_input
    )
    run_stream(
        spark, writer, "busy", Run(checkpoint, 0.1, report_seconds=0.1, reports=target)
    )
    reports_df = read_reports(spark, target)
    first, *_, last = reports_df.orderBy("reported_at").collect()
    assert 0 < report_counts[0] < report_counts[1] < report_counts[2]
    assert (first.is_active, first.last_input_rows, last.is_active) == (
        True,
        None,
        False,
    )
    assert collect_sorted_rows(batch_history(reports_df)) == [
        (1, 1, 1, None),
        (2, 2, 3, None),
        (3, 3, 6, None),
    ]


def test_long_report_interval_records_every_batch(spark, feed, publish, tmp_path):
    for values in (
        [make_post("", "09:00")],
        [make_post("J", "00:30"), None],
        [make_post("J", "00:10")],
    ):
        feed.add(*values)
        time.sleep(0.02)
    publish(batch_size=1, reports=str(tmp_path / "reports"))
    history_df = batch_history(read_reports(spark, str(tmp_path / "reports")))
    assert collect_sorted_rows(history_df) == [
        (1, 1, 1, None),
        (2, 2, 3, at("00:30")),
        (3, 1, 4, at("00:30")),
    ]


def test_small_batches_publish_incrementally_and_evict_closed_window_state(
    feed, publish
):
    for minute in (0, 10, 20, 30):
        feed.add(make_post("J", f"00:{minute:02d}"))
        time.sleep(0.02)
    assert publish(batch_size=1) == "J00=1 J10=1 J20=1"
    batches = publish.query.recentProgress
    assert [batch.numInputRows for batch in batches] == [1, 1, 1, 1, 0]
    assert [batch.stateOperators[0].numRowsTotal for batch in batches] == [
        1,
        2,
        2,
        2,
        1,
    ]


def test_window_duration_and_lateness_are_configurable(feed, publish):
    feed.add(
        make_post("J", "00:01"),
        make_post("J", "00:09"),
        make_post("J", "00:10"),
        make_post("J", "00:22"),
    )
    assert publish(window_minutes=10, lateness_minutes=3) == "J00=2"


@pytest.mark.parametrize(
    ("max_ahead_minutes", "published"), [(None, ["J00=1", ""]), (10, ["", "J00=2"])]
)
def test_future_dated_post_advances_watermark_unless_filtered(
    feed, publish, max_ahead_minutes, published
):
    batches = [
        [make_post("J", "00:01"), make_post("P", "23:00")],
        [make_post("J", "00:02"), make_post("J", "00:06")],
    ]
    for batch, expected in zip(batches, published):
        feed.add(*batch)
        assert publish(max_ahead_minutes=max_ahead_minutes) == expected


@pytest.mark.parametrize(
    "options", [{"start": "middle"}, {"output_mode": "all"}, {"idle_seconds": -1}]
)
def test_invalid_options_are_rejected(publish, options):
    with pytest.raises(ValueError):
        publish(**options)


def test_cluster_defaults_to_rocksdb_and_200_shuffle_partitions():
    defaults = state_defaults("yarn", cores=2)
    assert defaults["spark.sql.shuffle.partitions"] == "200"
    assert "RocksDB" in defaults["spark.sql.streaming.stateStore.providerClass"]


def test_state_defaults_do_not_override_checkpoint_safeguards():
    assert not any(
        ".checkpoint" in name for name in state_defaults("local[2]", cores=2)
    )


def test_session_state_config_overrides_defaults_and_is_restored(spark, feed, publish):
    overrides = state_defaults("yarn", cores=2)
    del overrides["spark.sql.shuffle.partitions"]
    conf_before = spark.conf.getAll
    with settings(spark, overrides):
        for batch, expected_by_mode in MICRO_BATCH_STEPS[:2]:
            feed.add(*batch)
            assert publish() == expected_by_mode["append"]
    assert (
        "rocksdbGetCount" in publish.query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == conf_before


def test_job_without_input_stops_after_idle_timeout(spark, publish):
    start_time = time.monotonic()
    assert publish(idle_seconds=1) == ""
    assert time.monotonic() - start_time >= 1
    assert spark.streams.active == []


def test_slow_batch_does_not_count_toward_idle_timeout(spark, feed, checkpoint):
    batch_sizes = []

    def process_batch_slowly(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        if batch_id == 0:
            feed.add(b"waiting")
            time.sleep(1)

    feed.add(b"one", b"two")
    writer = feed.topic.stream(spark).writeStream.foreachBatch(process_batch_slowly)
    run_stream(spark, writer, "slow", Run(checkpoint, 0.2, trigger_seconds=1))
    assert batch_sizes == [2, 1]


@pytest.mark.parametrize("idle_seconds", [0, 30])
def test_failure_propagates_and_leaves_no_active_streams(
    spark, feed, checkpoint, idle_seconds
):
    def fail(batch_df, batch_id):
        raise OSError("the target is gone")

    feed.add(b"anything")
    writer = feed.topic.stream(spark).writeStream.foreachBatch(fail)
    with pytest.raises(StreamingQueryException, match="the target is gone"):
        run_stream(spark, writer, "failing", Run(checkpoint, idle_seconds))
    assert spark.streams.active == []


def test_non_matching_records_reset_lookup_idle_timeout(spark, tmp_path):
    results_feed = TopicFeeder(tmp_path / "results", RESULT_KEY)
    reported_dfs = []
    with ThreadPoolExecutor(1) as pool:
        lookup_future = pool.submit(
            follow_country,
            spark,
            results_feed.topic,
            "VELMORA",
            start="earliest",
            idle_seconds=2.5,
            report=reported_dfs.append,
        )
        for value in (
            None,
            b"broken",
            result("Elsewhere", "00:00", 1),
            result("Velmora", "00:00", 1),
        ):
            time.sleep(1)
            results_feed.add(value)
        last_input_time = time.monotonic()
        matches_df = lookup_future.result()
    assert time.monotonic() - last_input_time >= 2.5
    assert (
        [collect_sorted_rows(matches_df)]
        == [collect_sorted_rows(df) for df in reported_dfs]
        == [[(0, 3, value.decode())]]
    )


def test_lookup_defaults_to_latest_offset_and_configured_country(spark, tmp_path):
    results_feed = TopicFeeder(tmp_path / "results", RESULT_KEY)
    with settings(spark, {DEFAULT_COUNTRY_SETTING: "elsewhere"}):
        for _ in ("backlog", "news"):
            results_feed.add(
                result("Velmora", "00:00", 1), result("Elsewhere", "00:00", 1)
            )
            matches_df = follow_country(
                spark,
                results_feed.topic,
                idle_seconds=0,
                work_dir=str(tmp_path / "lookup"),
            )
    assert collect_sorted_rows(matches_df.select("record_offset")) == [(3,)]
