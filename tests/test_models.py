"""Tests for the models, using held-out sample data and synthetic posts with known patterns."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from placetally.models import queries
from placetally.models.automation import SIGNAL_WEIGHTS, compute_automation_scores
from placetally.models.country import (
    predict_countries,
    load_model,
    filter_posts_without_place,
    with_predicted_country,
)
from placetally.models.forecast import forecast_week
from placetally.models.rhythm import cluster_profiles, hourly_profiles
from placetally.models.themes import compute_theme_distribution
from placetally.plans.joins import BROADCAST_BYTES_SETTING
from placetally.plans.lineage import shared_folder
from placetally.sources.tables import SCHEMAS
from tests import brute_force
from tests.awkward import DIRECTORY
from tests.building import DAY, at, make_df, make_post, make_posts_df, settings
from tests.comparing import assert_same_rows, query_duckdb, collect_sorted_rows


@pytest.fixture
def directory(spark):
    return make_df(spark, DIRECTORY, SCHEMAS["place_directory"])


def test_predicts_countries_for_held_out_posts_and_posts_without_place(spark, data_dir):
    reference_sql = """SELECT record_partition, record_offset, if(is_counted, country_name, NULL) AS label, coalesce(msg, '')
               FROM topic_posts LEFT JOIN directory_entries USING (folded_place)
               WHERE if(is_counted, label IS NOT NULL AND event_time >= '2024-03-11', event_time IS NOT NULL)"""
    expected = query_duckdb(data_dir, reference_sql)
    predicted = collect_sorted_rows(queries.predict_missing_country(spark, data_dir))
    assert [row[:3] for row in predicted] == [row[:3] for row in expected]
    message_predictions = {
        (expected_row[3], row[3]) for expected_row, row in zip(expected, predicted)
    }
    assert len(message_predictions) == len(
        {message for message, _ in message_predictions}
    )


def test_country_predictions_beat_majority_class_baseline(spark, sample_dir):
    held_out = [
        row[2:]
        for row in collect_sorted_rows(
            queries.predict_missing_country(spark, sample_dir)
        )
        if row[2]
    ]
    baseline_accuracy = max(Counter(label for label, _ in held_out).values()) / len(
        held_out
    )
    assert (
        np.mean([label == prediction for label, prediction in held_out])
        > baseline_accuracy + 0.15
    )


@pytest.mark.parametrize(
    ("training", "prediction"),
    [
        ([], None),
        ([("Loop", None), ("Loop", "once"), ("Dock", "")], "Ring"),
        ([("Loop", "ring")] * 3 + [("Dock", "harbour")] * 2, "Velmora"),
    ],
)
def test_held_out_posts_do_not_leak_into_training(
    spark, directory, training, prediction
):
    values = [
        make_post(place, at("23:59:59", -1), msg=message) for place, message in training
    ]
    values += [make_post("🌍", "00:00", msg="harbour")] * 9 + [
        make_post("", at("00:00", -5), msg="harbour")
    ]
    predicted_df = predict_countries(
        make_posts_df(spark, values), directory, DAY.date()
    )
    assert [row[2:] for row in collect_sorted_rows(predicted_df)] == [
        ("Globe", prediction)
    ] * 9 + [(None, prediction)]


def test_rarest_term_in_large_vocabulary_can_determine_country(spark, directory):
    common_messages = [
        " ".join(f"w{n}" for n in range(start, start + 20_000)) for start in (0, 20_000)
    ]
    values = [
        make_post("Loop", at("12:00", -1), msg=message)
        for message in common_messages * 3
    ]
    values += [
        make_post("Dock", at("12:00", -1), msg="quay"),
        make_post("", "00:00", msg="quay"),
        make_post("", "00:00", msg="new"),
    ]
    predicted_df = predict_countries(
        make_posts_df(spark, values), directory, DAY.date()
    )
    assert [row[3] for row in collect_sorted_rows(predicted_df)] == ["Velmora", "Ring"]


@pytest.mark.parametrize(
    "limit", [0, 1000, 10**6], ids=["no term fits", "some terms fit", "all terms fit"]
)
def test_country_scores_are_exact_and_not_shuffled_at_any_broadcast_limit(
    spark, directory, target, capsys, limit
):
    rng = random.Random(0)
    messages = [
        [*rng.sample("abcdef", 3), f"rare{rng.randrange(150)}", f"long{n % 7}" * 20]
        for n in range(300)
    ]
    places = rng.choices(["Loop", "Dock", "🌍"], k=200) + [""] * 100
    values = [
        make_post(place, at("12:00", -1), msg=" ".join(words))
        for place, words in zip(places, messages)
    ]
    with settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        predicted_df = predict_countries(
            make_posts_df(spark, values), directory, DAY.date(), target
        )
        predicted_df.explain("formatted")
        predictions = [row[3] for row in collect_sorted_rows(predicted_df)]
    shuffle_columns = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_columns and not re.search("sum|score|vector", str(shuffle_columns))

    weights = Counter(
        {
            (row.term, row.country): row.weight
            for row in spark.read.parquet(target).collect()
        }
    )
    assert predictions == [
        max(
            ["Globe", "Ring", "Velmora"],
            key=lambda country: sum(weights[term, country] for term in ["", *words]),
        )
        for words in messages[200:]
    ]


def test_model_loads_from_weights_alone_and_breaks_ties_alphabetically(spark, target):
    weights = [("", "B", -7), ("", "A", -7), ("", "C", -9), ("quay", "C", 3)]
    make_df(spark, weights, "term STRING, country STRING, weight BIGINT").write.parquet(
        target
    )
    posts_df = filter_posts_without_place(
        make_posts_df(
            spark,
            [make_post("", "00:00", msg="new"), make_post("", "00:00", msg="quay")],
        )
    )
    predicted_df = with_predicted_country(posts_df, load_model(spark, target))
    assert collect_sorted_rows(predicted_df.select("msg", "predicted_country")) == [
        ("new", "A"),
        ("quay", "C"),
    ]


def test_country_training_uses_less_shared_storage_than_raw_messages(spark, directory):
    def list_shared_files():
        folder = Path(shared_folder(spark).removeprefix("file:"))
        return {path for path in folder.rglob("*") if path.is_file()}

    message = " ".join(f"w{n}" for n in range(100))
    posts_df = make_posts_df(
        spark, [make_post("Dock", at("12:00", -1), msg=message)] * 2000
    )
    files_before = list_shared_files()
    predict_countries(posts_df, directory, DAY.date())
    assert (
        0
        < sum(path.stat().st_size for path in list_shared_files() - files_before)
        < 2000 * len(message)
    )


def test_forecasts_preserve_volume_per_place_and_match_hourly_mean_baseline(
    spark, data_dir
):
    reference_sql = """SELECT place, date_diff('hour', TIMESTAMP '2024-02-11', event_time) AS hour, count(*)
               FROM counted_archive WHERE hour BETWEEN 0 AND 671 GROUP BY ALL"""
    counts = defaultdict(lambda: np.zeros(672))
    for place, hour, count in query_duckdb(data_dir, reference_sql):
        counts[place][hour] = count
    places = sorted(place for place in counts if counts[place][:504].sum() >= 20)
    training, actual = np.split(
        np.array([counts[place] for place in places]), [504], axis=1
    )

    rows = collect_sorted_rows(queries.forecast_hourly_counts(spark, data_dir))
    hours = [datetime(2024, 3, 3) + timedelta(hours=hour) for hour in range(168)]
    assert (
        [row[:2] for row in rows]
        == [(place, hour) for place in places for hour in hours]
        != []
    )
    assert [row[2] for row in rows] == actual.ravel().tolist()
    forecast = np.array([row[3] for row in rows]).reshape(actual.shape)
    assert forecast.min() >= 0 and forecast.sum(axis=1) == pytest.approx(
        training.sum(axis=1) / 3
    )
    hourly_means = np.tile(training.reshape(-1, 21, 24).mean(axis=1), 7)
    assert abs(forecast - actual).sum() <= 1.02 * abs(hourly_means - actual).sum()


def test_forecast_leaves_steady_peak_unsmoothed_and_ignores_future_data(spark):
    values = [make_post("J", at("09:30", -day)) for day in range(1, 22)] + [
        make_post("J", "15:00")
    ] * 50
    forecasts = [
        (row[1].hour, row[3])
        for row in collect_sorted_rows(
            forecast_week(make_posts_df(spark, values), DAY.date())
        )
    ]
    assert [forecast for _, forecast in forecasts] == pytest.approx(
        [float(hour == 9) for hour, _ in forecasts]
    )


def test_rhythm_clustering_assigns_nearest_centroid_and_reduces_variance(
    spark, sample_dir
):
    reference_sql = """SELECT place_id, list(hour(event_time + to_minutes(utc_offset_minutes)))
               FROM counted_archive JOIN directory_entries USING (folded_place)
               WHERE utc_offset_minutes IS NOT NULL GROUP BY 1 HAVING count(*) >= 10"""
    hourly_counts = {
        place: np.bincount(hours, minlength=24)
        for place, hours in query_duckdb(sample_dir, reference_sql)
    }
    rows = collect_sorted_rows(queries.cluster_places_by_rhythm(spark, sample_dir))
    assert [row[:3] for row in rows] == [
        (place, counts.sum(), counts.argmax())
        for place, counts in hourly_counts.items()
    ]

    profiles = np.array([counts / counts.sum() for counts in hourly_counts.values()])
    clusters = np.array([row[3] for row in rows])
    assert set(clusters) == {0, 1, 2}
    distances = np.array(
        [
            ((profiles - profiles[clusters == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(3)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).all()
    assert (
        distances.min(axis=0).sum()
        <= 0.95 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("utc_clocks", "groups"),
    [
        (["11:00", "15:30", "06:15", "00:00"], [{1, 3, 4, 7}]),
        (["11:00", "15:30", "06:14", "23:00"], [{1, 3}, {4, 7}]),
        (["11:00", "15:30", "06:14", "05:00"], [{1, 3}, {4}, {7}]),
    ],
)
def test_places_with_the_same_local_hours_share_a_cluster(
    spark, directory, utc_clocks, groups
):
    values = [
        make_post(place, utc_time)
        for place, utc_time in zip(
            ["Velmora", "New Velmora", "Dock", "Loop"], utc_clocks
        )
    ] * 10
    clustered_df = cluster_profiles(
        hourly_profiles(make_posts_df(spark, values), directory)
    )
    assert brute_force.group_nodes_by_label(
        collect_sorted_rows(clustered_df.select("place_id", "cluster_no"))
    ) == set(map(frozenset, groups))


def test_recovers_known_themes_from_synthetic_posts(spark):
    rng = random.Random(0)
    vocabularies = {
        name: [f"{name}{letter}" for letter in "abcdefghij"]
        for name in ("sport", "food", "rain")
    }
    values = [
        make_post(place, "12:00", msg="the " + " ".join(rng.sample(words, 4)))
        for name, words in vocabularies.items()
        for place in [name, "mixed"] * 60
    ]
    rows = collect_sorted_rows(
        compute_theme_distribution(
            make_posts_df(spark, [*values, make_post("silent", "12:00", msg=None)]),
            themes=3,
        )
    )
    rows.remove(("silent", DAY.date(), None, None, 1.0, 1))
    shares = {
        (place, words.split()[0][:-1]): share for place, _, _, words, share, _ in rows
    }
    assert shares == pytest.approx(
        {
            (place, name): 1 / 3 if place == "mixed" else float(place == name)
            for place, name in shares
        },
        abs=0.06,
    )
    assert len(shares) == 4 * 3


def test_saved_model_keeps_theme_numbers_stable_for_new_posts(spark, target):
    messages = {
        "pitch": "goal match keeper",
        "kitchen": "soup bread onion",
        "coast": "wave sand gull",
        "peak": "snow",
    }
    history = [
        make_post(place, at("12:00", -day), msg=message)
        for place, message in messages.items()
        for day in range(20)
    ]
    training_rows = collect_sorted_rows(
        compute_theme_distribution(
            make_posts_df(spark, history), themes=4, model_dir=target
        )
    )
    inference_rows = collect_sorted_rows(
        compute_theme_distribution(
            make_posts_df(spark, [make_post("pitch", "13:00", msg=messages["pitch"])]),
            model_dir=target,
        )
    )
    assert len(inference_rows) == 4
    assert_same_rows(
        inference_rows,
        [row for row in training_rows if row[:2] == ("pitch", DAY.date())],
    )


def test_theme_shares_sum_to_one_for_each_place_and_day(spark, data_dir):
    reference_sql = (
        "SELECT place, event_time::DATE, count(*) FROM counted_archive GROUP BY ALL"
    )
    expected_counts = {
        (place, day): count
        for place, day, count in query_duckdb(data_dir, reference_sql)
    }
    totals = Counter()
    for place, day, _, _, share, post_count in collect_sorted_rows(
        queries.message_themes_by_place(spark, data_dir)
    ):
        totals[place, day] += share
        assert share >= 0 and post_count == expected_counts[place, day]
    assert totals == pytest.approx(dict.fromkeys(expected_counts, 1))


def test_assigns_theme_to_every_post_with_large_vocabulary(spark):
    posts_df = spark.range(60_000).selectExpr(
        "string(id DIV 20000) AS place",
        "'w' || id % 20000 AS msg",
        "timestamp_seconds(0) AS event_time",
    )
    themes_df = compute_theme_distribution(posts_df, themes=2).filter(
        "theme_no IS NOT NULL"
    )
    assert sum(
        row.theme_share * row.post_count for row in themes_df.collect()
    ) == pytest.approx(60_000)


def test_each_bot_type_triggers_its_signal_and_scores_above_humans(spark):
    rng = random.Random(0)

    def random_daytime_timestamp():
        return at("08:00", rng.randrange(7)) + timedelta(
            seconds=rng.randrange(12 * 3600)
        )

    def random_message():
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(5))

    copied_messages = [random_message() for _ in range(60)]
    burst_times = [
        at("09:00", n // 6) + timedelta(seconds=60 * (n % 6) + rng.randrange(50))
        for n in range(60)
    ]
    values = [
        make_post("J", random_daytime_timestamp(), f"person{n % 10}", random_message())
        for n in range(600)
    ]
    for n in range(60):
        values += [
            make_post(
                "J",
                DAY + timedelta(hours=n, seconds=rng.randrange(3600)),
                "sleepless",
                random_message(),
            ),
            make_post(
                "J",
                at("09:00", n // 12) + timedelta(seconds=rng.randrange(300)),
                "flooding",
                random_message(),
            ),
            make_post(
                "J",
                at("09:00") + timedelta(minutes=7 * n),
                "clockwork",
                random_message(),
            ),
            make_post(f"place{n}", burst_times[n], "hopping", random_message()),
            make_post(
                "J",
                random_daytime_timestamp(),
                "repeating",
                f"Offer number {n} ends today https://shop.example/{n}",
            ),
            *[
                make_post("J", random_daytime_timestamp(), user, copied_messages[n])
                for user in ("copying", "copying too", "copying as well")
            ],
        ]
    values += [make_post("J", "12:00", "resent", copied_messages[0][::-1])] * 50 + [
        make_post("J", "12:00", None),
        b'{"user":"no time"}',
    ]

    scores = {
        row.user_name: row
        for row in compute_automation_scores(make_posts_df(spark, values)).collect()
    }
    assert len(scores) == 10 + 8 + 1
    for signal in SIGNAL_WEIGHTS:
        assert max(SIGNAL_WEIGHTS, key=scores[signal].__getitem__) == signal
        assert scores[signal].automation_score > 0.5
    assert all(
        row.automation_score < 0.1
        for user, row in scores.items()
        if user.startswith(("person", "resent"))
    )


def test_discounted_counts_weight_posts_by_account_automation_score(spark, data_dir):
    scores = {
        row[0]: row[-1]
        for row in collect_sorted_rows(
            queries.score_automated_accounts(spark, data_dir)
        )
    }
    assert all(0 <= score < 1 for score in scores.values())
    weights = defaultdict(list)
    for place, window, user in query_duckdb(
        data_dir, "SELECT place, window_start, user_name FROM counted_posts"
    ):
        weights[place, window].append(1 - scores[user] if user else 1.0)
    expected = [
        (*group, len(post_weights), sum(post_weights))
        for group, post_weights in weights.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.discount_automated_posts(spark, data_dir)), expected
    )
