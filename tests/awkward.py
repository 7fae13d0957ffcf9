"""Generate a small synthetic dataset of edge cases: ties, boundary values, skew and malformed payloads."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import (
    RESULT_KEY,
    at,
    format_creation_time,
    write_data_folder,
    make_post,
    result,
)

USERS = ["ann", "ann", "ann", "Ann", "bob", "bob", "cy_1", "dee", "eve", "ü", "", None]
PLACES = [
    *["Velmora"] * 6,
    *[
        "VELMORA",
        " Velmora ",
        "Velmorb",
        "Velmor",
        "New  Velmora",
        "new velmora",
        "Dock",
        "Loop",
    ],
    *['Cafe "X"', "A\\B", "Ré", "Ré", "～", "🌍", " ", "", None, None],
]
MESSAGES = [
    *[
        "@ann @bob @bob #Rain",
        "@ann #rain #RAIN #été_1",
        "@cy_1 #a #b #c #d",
        "@dee (@eve)",
        "@Ann x@ann",
    ],
    *["Buy  NOW", " buy now ", "#", "long " * 3000 + "#end", " ", "", None],
]
UNESCAPED_PLACES = ['a"b', "c\\", "d\\n"]
BROKEN_VALUES = [
    None,
    b"",
    b"  ",
    b"null",
    b"7",
    b'"text"',
    b"plain text",
    b"{}",
    b'{"place":"Velmora"',
    b"\xff\xfe{",
]
BROKEN_TIMES = [
    None,
    "",
    "Sun Mar 10 24:00:00 +0000 2024",
    "Fri Feb 30 10:00:00 +0000 2024",
    "Sat Mar 9 10:00:00 +0000 2024",
    "Sun Mar 10 10:00:00 +0000 2024\n",
]

DIRECTORY = [
    (1, "Velmora", "country", None, "Velmora", 60),
    (2, "velmora ", "city", 1, "Elsewhere", 0),
    (3, "New Velmora", "city", 1, "Velmora", -210),
    (4, "Dock", "venue", 3, "Velmora", 345),
    (5, "Ré", "city", 99, None, 0),
    (6, "🌍", None, 6, "Globe", None),
    (7, "Loop", "region", 8, "Ring", 720),
    (8, "Loop Two", "region", 9, "Ring", 720),
    (9, "Loop Three", "region", 7, "Ring", 720),
    (10, 'Cafe "X"', "venue", 8, "Ring", 720),
    (11, " ", "venue", 4, "Blank", 0),
]


def write_edge_case_folder(folder: Path, seed: int = 0) -> str:
    """Write the edge-case dataset to ``folder`` and return its path."""
    rng = random.Random(seed)
    post_records = _generate_post_records(rng)
    lines = [
        record[-1].decode()
        for record in post_records[::5]
        if record[-1] and record[-1].isascii()
    ]
    return write_data_folder(
        folder,
        post_records=post_records,
        post_file_lines=[
            (index % 4, index // 4 + 1, line)
            for index, line in enumerate([*lines, "", " \t"])
        ],
        post_archive=_generate_archive(rng),
        result_records=_generate_result_records(rng),
        lookup_requests=_generate_requests(rng),
        place_directory=DIRECTORY,
        skewed_post_records=_generate_skewed_records(rng),
    )


def _random_boundary_time(rng: random.Random, days: list[int]) -> datetime:
    """Pick a time on or next to a window boundary near midnight or noon, so gaps often hit thresholds exactly."""
    anchor = at(rng.choice(["00:00", "12:00"]), rng.choice(days))
    return anchor + timedelta(
        minutes=rng.choice([-65, -35, -10, 0, 1, 5, 30, 60]),
        seconds=rng.choice([-1, 0, 0, 1]),
    )


def _as_records(
    rng: random.Random, arrivals: list[tuple[datetime, bytes | None, bytes | None]]
) -> list[tuple]:
    offsets = {0: 2**31 - 50, 1: 4090, 7: 0}
    rows = []
    for arrival in arrivals:
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 40 + [2, 4096, 2**29])
        rows.append((partition, offsets[partition], *arrival))
    return rows


def _generate_post_records(rng: random.Random) -> list[tuple]:
    arrivals = []
    for _ in range(600):
        event_time = _random_boundary_time(rng, [-1, 0, 1])
        fields = json.loads(
            make_post(
                rng.choice(PLACES), event_time, rng.choice(USERS), rng.choice(MESSAGES)
            )
        )
        if rng.random() < 0.2:
            schema_mismatches = [
                {"place": {"cell": [1, 2]}},
                {"place": 5},
                {"user": True},
                {"Place": "x"},
                {"a b": 1.5},
            ]
            fields |= rng.choice(
                [*schema_mismatches, *({"creationTime": time} for time in BROKEN_TIMES)]
            )
        value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        if rng.random() < 0.06:
            value = rng.choice([*BROKEN_VALUES, b"[" + value + b"]"])
        delay = timedelta(
            seconds=rng.choice([-2, 0, 0, 0, 0.5, 180, 300, 360, 359.999, 90000])
        )
        arrivals.append(
            (event_time + delay, rng.choice([None, b"", b"k", b"\xff"]), value)
        )
    duplicates = [
        (at("12:05"), b"k", make_post("Velmora", "12:04", "ann", "@bob #Rain"))
    ] * 300
    burst = [
        (at("12:20"), None, make_post("Dock", f"12:{n // 2:02d}", f"fan{n}", "#goal"))
        for n in range(40)
    ]
    burst += [
        (at("12:20"), None, make_post("Dock", "12:14", f"guest{n}", "#goal"))
        for n in range(40)
    ]
    return _as_records(rng, arrivals + duplicates + burst)


def _generate_skewed_records(rng: random.Random) -> list[tuple]:
    clock_skews = {
        "ann": 3_600,
        "bob": -7_200,
        "cy_1": 61,
        "dee": 60,
        "eve": 60_000_000_000,
        "ü": -1_710_000_000,
    }
    arrivals = []
    for _ in range(500):
        event_time = _random_boundary_time(rng, [-1, 0, 1])
        user = rng.choice(USERS)
        skew_seconds = clock_skews.get(user, 0) * rng.choice(
            [0, 0.5, 1, 1, 1, 1]
        ) + rng.choice([0, 0, 0, 60, 61])
        value = make_post(
            rng.choice(PLACES), event_time + timedelta(seconds=int(skew_seconds)), user
        )
        arrivals.append(
            (
                event_time + timedelta(seconds=rng.choice([0, 0, 0.5, 1, 180, 90000])),
                None,
                value,
            )
        )
    return _as_records(
        rng, arrivals + [(at("12:00"), None, value) for value in BROKEN_VALUES]
    )


def _generate_archive(rng: random.Random) -> list[tuple]:
    def generate_creation_time() -> str | None:
        event_time = _random_boundary_time(rng, [-29, -28, -20, -8, -7, -6, -1])
        return (
            rng.choice(BROKEN_TIMES)
            if rng.random() < 0.05
            else format_creation_time(event_time)
        )

    rows = [
        (
            rng.choice(USERS),
            rng.choice(PLACES),
            rng.choice(MESSAGES),
            generate_creation_time(),
        )
        for _ in range(500)
    ]
    return (
        rows
        + [("ann", "A\\B", "again", format_creation_time(at("12:00", -8)))] * 250
        + [(None, None, None, None)] * 2
    )


def _generate_result_records(rng: random.Random) -> list[tuple]:
    arrivals = []
    for _ in range(700):
        midnight = at("00:00", rng.choice([-8, -7, -1, 0]))
        start = midnight + timedelta(minutes=5 * rng.choice([-25, -13, *range(-3, 4)]))
        place, count = rng.choice(PLACES), rng.choice([1, 1, 2, 2, 3, 10, 2**31 - 1])
        value = result(place, start, count, rng.choice([0, 8, -3]))
        if rng.random() < 0.25:
            period = json.dumps(json.loads(value)["time_period"], separators=(",", ":"))
            unescaped = [
                f'{{ "country":"{raw}", "count":{count}, "time_period":{period}}}'
                for raw in UNESCAPED_PLACES
            ]
            bad_counts = [
                result(place, start, bad)
                for bad in (0, -1, 2**31, 2**63, 1.0, "7", None)
            ]
            bad_fields = [
                result(7, start, 1),
                result(place, start, 1, minutes=10),
                result(place, at("00:01"), 1),
            ]
            bad_times = [
                value.replace(b".000", b"", 1),
                value.replace(b"-03-", b"-13-"),
            ]
            value = rng.choice(
                [
                    *BROKEN_VALUES,
                    *map(str.encode, unescaped),
                    *bad_counts,
                    *bad_fields,
                    *bad_times,
                ]
            )
        key = rng.choice([RESULT_KEY] * 20 + [None, b"COUNTRY_COUNT"])
        arrivals.append(
            (start + timedelta(minutes=rng.choice([5, 5, 30, 1440])), key, value)
        )
    return _as_records(rng, arrivals)


def _generate_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(150):
        start = _random_boundary_time(rng, [-9, -7, -1, 0, 2])
        minutes = rng.choice([None, -60, 0, 5, 30, 1440])
        end = None if minutes is None else start + timedelta(minutes=minutes)
        rows.append((request_id, rng.choice(PLACES), start, end))
    mistyped = [
        "Velmorx",
        "velmoraa",
        "elmora",
        "  VELMORA",
        "Dock ",
        "Dack",
        "Vlemora",
        "new velmor🌍",
    ]
    rows += [
        (request_id, country, at("00:05"), None)
        for request_id, country in enumerate(mistyped, 150)
    ]
    return (
        rows
        + rows[:20]
        + [(request_id, None, at("00:05"), None) for request_id in range(200, 280)]
    )
