"""Tests for mention replies over a stored topic: filtering records before parsing must not drop reply pairs."""

import pytest

from placetally.streaming import queries
from tests.building import TopicFeeder, write_data_folder, make_post, make_records
from tests.comparing import collect_sorted_rows


def test_one_off_run_filters_for_mentions_before_parsing_json(
    spark, empty_dir, monkeypatch, capsys
):
    monkeypatch.setattr(queries, "append_to_folder", lambda stream_df, *_: stream_df)
    queries.stream_mention_replies(spark, empty_dir).explain()
    _, upstream_plan = capsys.readouterr().out.split("from_json")
    assert "Contains(cast(record_value" in upstream_plan


@pytest.mark.parametrize("resumable", [False, True])
def test_matches_replies_among_escaped_duplicate_and_malformed_records(
    spark, tmp_path, resumable
):
    # All posts are synthetic, and the last four payloads are intentionally malformed.
    reply = make_post("B", "00:01", "bob", "@ann")
    payloads = [
        make_post("A", "00:00", "ann", "@bob"),
        reply,
        reply,
        reply.replace(b"@", rb"\u0040"),
        make_post("C", "00:02", "bob", ["@ann"]),
        *[
            make_post("@ann", "00:01", "bob", message)
            for message in (None, "", "ann", "@", "@bob", "@Ann", "a\\b")
        ],
        *[make_post(place, "00:01", "bob", "@ann") for place in (None, "")],
        *[make_post("B", "00:01", user, "@ann") for user in (None, "")],
        None,
        b"",
        reply[:-1],
        reply.replace(b"@ann", b"@ann \xff"),
    ]
    records = make_records(payloads)
    input_dir = write_data_folder(tmp_path, post_records=[*records, records[1]])
    pairs_df = queries.stream_mention_replies(
        spark, input_dir, str(tmp_path / "work") if resumable else None
    )
    expected_replies = [(0, 0, 0, offset, "A", "B", 60) for offset in (1, 1, 2, 3)]
    assert collect_sorted_rows(pairs_df) == [
        *expected_replies,
        (0, 0, 0, 4, "A", "C", 120),
    ]


def test_topic_without_mentions_has_no_replies(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path, post_records=make_records([make_post("A", "00:00"), None])
    )
    assert collect_sorted_rows(queries.stream_mention_replies(spark, input_dir)) == []


def test_resumed_runs_join_across_batches_and_post_without_mention_evicts_state(
    spark, tmp_path
):
    # All posts are synthetic.
    feed = TopicFeeder(tmp_path / "post_records.parquet")
    work_dir = str(tmp_path / "work")
    left_state_reader = spark.read.format("statestore").option("joinSide", "left")

    def append_and_run(payload):
        feed.add(payload)
        pairs_df = queries.stream_mention_replies(spark, str(tmp_path), work_dir)
        return (
            pairs_df.count(),
            not left_state_reader.load(f"{work_dir}/checkpoint").isEmpty(),
        )

    assert append_and_run(make_post("A", "00:15", "ann", "@bob")) == (0, True)
    assert append_and_run(make_post("B", "00:20", "bob", "@ann")) == (1, True)
    assert append_and_run(make_post("A", "00:37", "ann", "no mention")) == (1, False)
