"""Edge-case test tables: ties, duplicates, boundary timestamps, hot keys and malformed text.

All data is synthetic, including the malformed payloads, timestamps and settings.
"""

from __future__ import annotations

import json
import random

from ratebreaker.functions.time import DAY, HOUR, MICROS
from tests.builders import START, at

_TOKENS = [
    "a",
    "A",
    "a ",
    "",
    "None",
    "7",
    7,
    True,
    "é",
    "ｚ",
    "📟",
    'q"t',
    "x#y",
    None,
]
_DATA = [
    ["x"],
    [],
    ["x", None, "x"],
    [1, {"k": [2]}, False],
    ["y"] * 30,
    "text",
    {"k": 1},
    None,
]
_BAD_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "no json",
    "404",
    "null",
    "{}",
    '[{"device_token":"a"}]',
    '{"Device_Token":"a","on":true}',
    '{"body":{"device_token":"a"}}',
    '{"device_token":"a","data":["x"',
]
_BAD_STAMPS = [
    None,
    "",
    "soon",
    "12.5",
    " 17",
    "17\n",
    "-4",
    "٣",
    "9" * 18,
    "9" * 19,
    "2025-03-02",
]

# Traffic clusters around these times: midnights, the planned restart, and the DST transition.
_ANCHOR_TIMES = [DAY, 2 * DAY, 3 * DAY + 12 * HOUR + 300, 5 * DAY, 6 * DAY + 2.5 * HOUR]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "stream_records": make_edge_case_records(seed),
        "state_writes": _make_state_writes(rng),
        "breaker_state": _make_breaker_state(rng),
        "gate_checks": _make_gate_checks(rng),
        "device_reviews": _make_device_reviews(rng),
        "job_settings": _make_settings(),
        "events": _make_events(rng),
    }


def make_edge_case_records(seed: int = 1, count: int = 2200) -> list[dict]:
    rng = random.Random(seed)
    deliveries: dict[tuple[int, int], dict] = {}

    def add_delivery(
        record_id: int, sender: str, fetched_at: int, payload: str | None
    ) -> None:
        lag = rng.choice(
            [0, 0, 0, 1, 60, 299, 300, 600, 900, 1800, DAY, -2, -900, None]
        )
        deliveries[record_id, fetched_at] = {
            "record_id": record_id,
            "shard": rng.choice(["s", "S", "t"]),
            "sender_key": sender,
            "event_time": None if lag is None else fetched_at - lag * MICROS,
            "fetched_at": fetched_at,
            "payload": payload,
        }

    sender, payload = "s-hot", None
    for i in range(count):
        if rng.random() > 0.55:
            sender, payload = _random_sender_and_payload(rng)
        fetched_at = _random_time_near(rng, rng.choice(_ANCHOR_TIMES))
        add_delivery(3 * i, sender, fetched_at, payload)
        while rng.random() < 0.1:
            fetched_at += rng.choice([1, 30 * MICROS, HOUR * MICROS, HOUR * MICROS + 1])
            add_delivery(
                3 * i, sender, fetched_at, rng.choice([payload, payload, "{}"])
            )

    # Devices that trip in overlapping sets of windows and are chained by shared sender keys.
    for device_index, windows in enumerate(
        ["012", "012", "0123", "12345", "2345", "0145", "67"]
    ):
        message = json.dumps({"device_token": f"pack-{device_index}"})
        for window in windows:
            for _ in range(11):
                timestamp = at(
                    4 * DAY + 600 * int(window) + rng.choice([0, 10, 290, 599])
                )
                sender = f"s-pack-{device_index + rng.randrange(2)}"
                add_delivery(10**12 + len(deliveries), sender, timestamp, message)

    rows = [
        row
        for row in deliveries.values()
        for _ in range(rng.choice([1] * 40 + [2, 2, 12]))
    ]
    rng.shuffle(rows)
    return rows


def _random_time_near(rng: random.Random, anchor_seconds: float) -> int:
    """Return a timestamp within 20 minutes of the anchor, usually on or next to a boundary."""
    step = rng.choice([1, 30, 30, 300])
    return at(anchor_seconds + rng.randrange(-1200, 1200, step)) + rng.choice(
        [0, 0, 0, 1, -1, 500_000]
    )


def _random_sender_and_payload(rng: random.Random) -> tuple[str, str | None]:
    if rng.random() < 0.1:
        return "s-broken", rng.choice(_BAD_PAYLOADS)
    token = rng.choice(["hot", rng.choice(_TOKENS), f"rare-{rng.randrange(40)}"])
    sender = f"s-{rng.randrange(3)}" if token in _TOKENS else f"s-{token}"
    json_options = rng.choice(
        [{"separators": (",", ":"), "ensure_ascii": False}, {"indent": 1}]
    )
    return sender, json.dumps(
        {"device_token": token, "data": rng.choice(_DATA)}, **json_options
    )


def _random_breaker_id(rng: random.Random) -> str:
    edge_case_ids = [
        "device#None",
        "device#",
        "device#a",
        "device#A",
        "Device#a",
        "odd",
        "device#7",
    ]
    return rng.choice(
        ["db", "device#hot", rng.choice(edge_case_ids), f"device#r{rng.randrange(60)}"]
    )


def _make_state_writes(rng: random.Random) -> list[tuple]:
    timestamps = sorted(
        _random_time_near(rng, rng.choice([-2 * DAY, -DAY, -DAY / 2]))
        for _ in range(700)
    )
    rows = []
    for i, timestamp in enumerate(timestamps):
        window_start = (
            timestamp - timestamp % (600 * MICROS) - rng.choice([0, 0, 0, 600]) * MICROS
        )
        timestamp -= rng.choice([0] * 8 + [1, 400]) * MICROS
        write_fields = (
            i**3 - 1000,
            rng.randrange(2),
            rng.randrange(4),
            _random_breaker_id(rng),
        )
        window = (
            window_start + rng.choice([0, 0, 7]),
            window_start + rng.choice([0, 600 * MICROS]),
        )
        rows.append(
            (*write_fields, *window, rng.randrange(5), rng.random() < 0.7, timestamp)
        )
    rng.shuffle(rows)
    return rows


def _make_breaker_state(rng: random.Random) -> list[tuple]:
    def random_ts() -> str | None:
        valid_ts = str(START - DAY // 2 + rng.choice([-600, -1, 0, 1, 600]))
        return rng.choice(_BAD_STAMPS) if rng.random() < 0.25 else valid_ts

    breaker_ids = sorted(
        {_random_breaker_id(rng) for _ in range(300)} | {"device#retired", "device#é"}
    )
    counts = [None, 0, 3, 4, 99]
    flags = [None, True, True, False]
    return [
        (
            breaker_id,
            random_ts(),
            random_ts(),
            rng.choice(counts),
            rng.choice(flags),
            random_ts(),
            random_ts(),
        )
        for breaker_id in breaker_ids
    ]


def _make_gate_checks(rng: random.Random) -> list[tuple]:
    tokens = ["hot", "hot", None, "None", "", "a", "unknown", "r1", "r2"]
    anchor_times = [-3 * DAY, -2 * DAY, -DAY, -DAY / 2, DAY]
    rows = [
        (n, rng.choice(tokens), _random_time_near(rng, rng.choice(anchor_times)))
        for n in range(600)
    ]
    return rows + rng.choices(rows, k=40)


def _make_device_reviews(rng: random.Random) -> list[tuple]:
    tokens = ["hot", "a", "", "never-sent", *(f"rare-{n}" for n in range(20))]
    days = [8, 10, 11, 11.5]
    verdicts = [True, False, False, None]
    return [
        (n, rng.choice(tokens), at(rng.choice(days) * DAY), rng.choice(verdicts))
        for n in range(60)
    ]


def _make_settings() -> list[tuple]:
    def make_json(
        trigger: object = 30, window: object = 10, db: object = 100, device: object = 10
    ):
        return (
            f'{{"trigger_interval_sec": {trigger}, "window_size_minute": {window},\n'
            f'"db_threshold": {db}, "device_threshold": {device}, "note": "x"}}'
        )

    versions = [
        (DAY + 0.000001, make_json(window=1, db=5, device=2)),
        (DAY, make_json(db='"100"')),
        (5 * DAY, make_json(db=1, device=1)),
        (2 * DAY, make_json(window=2147483647, db=2147483647)),
        (2 * DAY, make_json(db=2147483648)),
        (2 * DAY, make_json(window=10.0)),
        (2 * DAY, make_json(trigger="3e1")),
        (2 * DAY, make_json(trigger="true", device="null")),
        (2 * DAY, make_json(db=0, device=-1)),
        (2 * DAY, make_json().upper()),
        (2 * DAY, make_json()[:40]),
        (2 * DAY, "[30, 10, 100, 10]"),
        (2 * DAY, ""),
        (5 * DAY, make_json(window=7, db=60, device=4)),
    ]
    return [
        (version, at(seconds), text) for version, (seconds, text) in enumerate(versions)
    ]


def _make_events(rng: random.Random) -> list[tuple]:
    user_ids = [None, -1, 0, 1, 1, 1, *range(2, 30)]
    timestamps = (
        rng.choice([None, *[_random_time_near(rng, rng.choice(_ANCHOR_TIMES))] * 9])
        for _ in range(160)
    )
    return [
        (n // 2, timestamp, rng.choice(user_ids), "x")
        for n, timestamp in enumerate(timestamps)
    ]
