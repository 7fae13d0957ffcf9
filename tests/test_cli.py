"""Tests for the CLI, run in-process against the shared test SparkSession."""

import pytest

from placetally import FolderTopic
from placetally.cli import main
from placetally.loads.archive import merge_posts
from placetally.loads.retention import read_post_history
from tests.building import (
    DAY,
    write_data_folder,
    make_post,
    make_posts_df,
    make_records,
)
from tests.comparing import collect_sorted_rows

FULL_BACKLOG_ARGS = ["--start", "earliest", "--idle-seconds", "0"]


def test_publish_with_args_file_then_lookup(
    spark, feed, target, checkpoint, tmp_path, capsys
):
    feed.add(
        make_post("Japan", "00:01"),
        make_post("Paris", "00:02"),
        make_post("Paris", "00:11"),
    )
    args_file = tmp_path / "job.args"
    args_file.write_text(
        f"# topics\n--source {feed.topic.path}\n--target {target}\n--window-minutes 10\n"
    )
    main(
        [
            "publish",
            f"@{args_file}",
            "--checkpoint",
            checkpoint,
            "--time-zone",
            "+08:00",
            *FULL_BACKLOG_ARGS,
        ]
    )
    main(["lookup", "--source", target, "-c", "JAPAN", *FULL_BACKLOG_ARGS])
    stdout = capsys.readouterr().out
    assert (
        '"end":"2024-03-10T08:10:00.000+08:00"' in stdout
        and "1 matches" in stdout
        and "Paris" not in stdout
    )


def test_recover_writes_open_window_counts_from_checkpoint(
    spark, feed, target, checkpoint, tmp_path
):
    feed.add(make_post("Japan", "00:01"))
    main(
        [
            "publish",
            "--source",
            feed.topic.path,
            "--target",
            target,
            "--checkpoint",
            checkpoint,
            *FULL_BACKLOG_ARGS,
        ]
    )
    main(["recover", "--checkpoint", checkpoint, "--target", f"{tmp_path}/open"])
    assert [
        FolderTopic(path).read(spark).count() for path in (target, f"{tmp_path}/open")
    ] == [0, 1]


def test_expire_entire_archive_is_idempotent(spark, tmp_path, target):
    merge_posts(make_posts_df(spark, [make_post("Japan", "00:01")]), "topic", target)
    for _ in range(2):
        main(
            [
                "expire",
                "--archive",
                target,
                "--counts",
                f"{tmp_path}/counts",
                "--cutoff",
                "2024-03-10T08:02+08:00",
            ]
        )
    assert collect_sorted_rows(
        read_post_history(spark, target, f"{tmp_path}/counts")
    ) == [("Japan", DAY, 1, 0)]


def test_follow_runs_leaderboard_job(spark, feed, target, checkpoint):
    feed.add(make_post("A", "00:01"), make_post("B", "00:01"), make_post("B", "00:01"))
    path_args = [
        "--source",
        feed.topic.path,
        "--target",
        target,
        "--checkpoint",
        checkpoint,
    ]
    main(["follow", "leaderboard", "--size", "1", *path_args, *FULL_BACKLOG_ARGS])
    assert collect_sorted_rows(
        spark.read.parquet(target).select("place", "post_count")
    ) == [("B", 2)]


def test_preview_and_count_folder_read_drop_folder(
    spark, tmp_path, target, checkpoint, capsys
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "posts.json").write_bytes(make_post("Japan", "00:01"))
    main(
        [
            "preview",
            "--folder",
            str(drop_dir),
            "--table",
            "dropped",
            "--trigger-seconds",
            "0",
            "--idle-seconds",
            "0",
        ]
    )
    assert "Japan" in capsys.readouterr().out
    main(
        [
            "count-folder",
            "--folder",
            str(drop_dir),
            "--target",
            target,
            "--checkpoint",
            checkpoint,
            "--idle-seconds",
            "0",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(target).select("country", "post_count")
    ) == [("Japan", 1)]


def test_query_accepts_parameters_as_options(spark, tmp_path, target):
    input_dir = write_data_folder(
        tmp_path, post_records=make_records([make_post("Japan", "00:01")])
    )
    main(
        [
            "query",
            "counts_by_window_length",
            "--data-dir",
            input_dir,
            "--lengths",
            "2,30",
            "--output",
            target,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(target).select("window_minutes")) == [
        (2,),
        (30,),
    ]


@pytest.mark.parametrize(
    "arguments", [[], ["query", "no_such_query"], ["publish", "--source", "kafka://"]]
)
def test_invalid_arguments_exit_with_usage(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "usage" in capsys.readouterr().err
