"""Tests for each branch of message validation, using synthetic malformed payloads."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.operators.messages import MessageRules, validate_messages, route_messages
from tests import samples
from tests.samples import ABSENT, RECEIVED_AT, STRANGER, TEN_AM, A, B, rows_of, utc
from tests.samples import make_heartbeat_message as heartbeat
from tests.samples import make_reading_message as reading

TOPIC, VALID = reading()

REJECTED_MESSAGES = {
    "bad_topic": [
        (topic, VALID)
        for topic in (
            "",
            f"telemetry/sensor/{A}",
            f"{TOPIC}/",
            f"/{TOPIC}",
            TOPIC.capitalize(),
        )
    ],
    "unsupported_type": [
        (TOPIC.replace("data", kind), b"{") for kind in ("status", "Data", "")
    ],
    "bad_payload": [
        (TOPIC, payload)
        for payload in (
            None,
            b"",
            b" ",
            b"null",
            b"5",
            b'"text"',
            b"[" + VALID + b"]",
            b"\xef\xbb\xbf" + VALID,
            VALID[:-1],
            VALID[:-1] + b",}",
            VALID[:-1] + b', "unit": "\xb0C"}',
            VALID[:-1] + b', "note": "raw\ttab"}',
            VALID.replace(b'"', b"'"),
            VALID.replace(b"21.5", b"NaN"),
            VALID.replace(b"21.5", b"021"),
            VALID.replace(b"21.5", b"0" * 1100),
            VALID[:-1] + b', "too deep": ' + b"[" * 1100 + b"]" * 1100 + b"}",
            *(
                VALID + tail
                for tail in (b" ok", b"}", b"]", b"] x", b",", b",1]", b"\x00", VALID)
            ),
        )
    ],
    "device_mismatch": [
        *(
            reading(device_id=bad_id)
            for bad_id in (ABSENT, None, A.lower(), f"{A} ", B, [A])
        ),
        reading("123", device_id=123),
        reading(device_id=ABSENT, nested={"device_id": A}),
    ],
    "missing_field": [
        reading(""),
        heartbeat(""),
        reading(humidity=None),
        reading(humidity=ABSENT, temperature="hot"),
        *(
            reading(timestamp=blank)
            for blank in (ABSENT, None, "", 0, 0.0, False, [], {})
        ),
    ],
    "bad_number": [
        *(
            reading(temperature=v)
            for v in ("hot", "", "21,5", "nan", "inf", "true", "1d", [1], {})
        ),
        reading(STRANGER, temperature="hot"),
    ],
    "unknown_device": [
        reading(STRANGER),
        reading(A.lower()),
        reading(STRANGER, temperature=1e39),
        heartbeat(STRANGER, rssi="weak"),
    ],
    "bad_column_value": [
        *(
            reading(temperature=value)
            for value in (1e39, -1e39, "1e39", "1e999", 1e-50, 10**60)
        ),
        reading(temperature=10**1100),
        *(
            reading(timestamp=text)
            for text in ("garbageZ", "TBD", "2024-02-30T00:00:00Z")
        ),
        *(
            heartbeat(timestamp=f"2024-01-15{t}")
            for t in ("Z", "T24:00:00Z", "T10:00:60+00:00")
        ),
        *(
            heartbeat(rssi=value)
            for value in ("weak", "", True, "-60.5", "1e2", [1], 1e30)
        ),
        *(
            heartbeat(uptime=value)
            for value in (2**31, -(2**31) - 1, 2**31 - 0.5, str(2**31))
        ),
        *(heartbeat(ntp_sync=value) for value in (1, 0, "pending", "", [True])),
    ],
}

INVALID_TIMESTAMPS = [
    "garbage",
    "2024",
    "10:00:00",
    "0",
    "2024-02-30",
    "2024-1-5 1:2:3",
    1705312800,
    20240115,
]
TEN_AM_UTC_TIMESTAMPS = [
    "2024-01-15T10:00:00+00:00",
    "2024-01-15T12:00:00+02:00",
    "2024-01-15T15:30+0530",
    "2024-01-16 09:00+23",
    "2024-01-15 10:00:00",
    "2024-01-15T10:00Z",
    "20240115T100000",
    "20240115T1000Z",
    "2024-01-15T10:00:00.000000999",
    "2024-01-15T10:00:00-05:00",
]
DEFAULT_METRICS = {"rssi": -999, "free_heap": 0, "uptime": 0, "min_heap": 0}

ACCEPTED_MESSAGES = [
    (
        reading(extra={"temperature": 9}),
        {"time": TEN_AM, "temperature": 21.5, "humidity": 40},
    ),
    (reading(note='\\"' + "7" * 1100, extra=10**1100), {"temperature": 21.5}),
    ((TOPIC, VALID.replace(b"21.5", b"21.5" + b"0" * 1100)), {"temperature": 21.5}),
    (
        (TOPIC, VALID[:-1] + b', "deep": ' + b"[" * 900 + b"]" * 900 + b"}"),
        {"temperature": 21.5},
    ),
    *(
        ((TOPIC, VALID.replace(b"21.5", v)), {"temperature": 0})
        for v in (b"1e-400", b'"1e-400"')
    ),
    (reading(B), {"device_mac_addr": B}),
    (
        (TOPIC, b" \r\n" + VALID.replace(b"02:", b"02\\u003a") + b"\t\n"),
        {"device_mac_addr": A},
    ),
    *(
        (reading(temperature=raw), {"temperature": expected})
        for raw, expected in (
            (0, 0),
            (True, 1),
            (False, 0),
            (999, 999),
            (" +2.5e1 ", 25),
            (".5", 0.5),
        )
    ),
    *((reading(timestamp=text), {"time": TEN_AM}) for text in TEN_AM_UTC_TIMESTAMPS),
    *(
        (reading(timestamp=value), {"time": RECEIVED_AT})
        for value in INVALID_TIMESTAMPS
    ),
    *(
        (reading(timestamp=text), {"time": RECEIVED_AT})
        for text in (" 2024-01-15", "2024-01-15 10:00:00\n", "2024-0115", "0000-01-01")
    ),
    (reading(timestamp="2024-01-15"), {"time": utc("2024-01-15")}),
    (
        reading(timestamp="2024-01-15T10:00:00.1234569Z"),
        {"time": utc("2024-01-15 10:00:00.123456")},
    ),
    (reading(timestamp="2024-03-10 02:30:00"), {"time": utc("2024-03-10 02:30")}),
    (reading(timestamp="1970-01-01 01:00:02"), {"time": RECEIVED_AT}),
    (reading(timestamp="1970-01-01 01:00:03"), {"time": utc("1970-01-01 01:00:03")}),
    (heartbeat(timestamp="1970-01-01 01:00:02"), {"time": utc("1970-01-01 01:00:02")}),
    (heartbeat(), {**DEFAULT_METRICS, "ntp_sync": False, "time": RECEIVED_AT}),
    (
        heartbeat(**dict.fromkeys([*DEFAULT_METRICS, "ntp_sync", "timestamp"])),
        {**DEFAULT_METRICS, "ntp_sync": None, "time": RECEIVED_AT},
    ),
    *(
        (heartbeat(rssi=raw), {"rssi": expected})
        for raw, expected in (
            (0, 0),
            (" -60 ", -60),
            (-60.5, -61),
            (2.5, 3),
            (1e-7, 0),
            (-(2**31), -(2**31)),
        )
    ),
    *(
        (heartbeat(ntp_sync=raw), {"ntp_sync": True})
        for raw in (True, " ON ", "y", "1", "True")
    ),
    *(
        (heartbeat(ntp_sync=raw), {"ntp_sync": False})
        for raw in (False, "off", "F", "0", "No")
    ),
    (heartbeat(temperature="hot"), {"temperature": None}),
    (reading(rssi="weak"), {"rssi": None}),
]


def check(spark, messages, rules=MessageRules()) -> list[dict]:
    validated_df = validate_messages(
        samples.make_messages_df(spark, *messages), samples.devices(spark), rules
    )
    return validated_df.toArrow().sort_by("seq").to_pylist()


@pytest.fixture(scope="module")
def verdicts(spark):
    messages = [
        *(m for group in REJECTED_MESSAGES.values() for m in group),
        *(m for m, _ in ACCEPTED_MESSAGES),
    ]
    return dict(zip(messages, check(spark, messages), strict=True))


@pytest.mark.parametrize(
    ("reason", "message"),
    [(r, m) for r in REJECTED_MESSAGES for m in REJECTED_MESSAGES[r]],
)
def test_rejection_reports_first_failure_and_preserves_payload(
    verdicts, reason, message
):
    result = verdicts[message]
    assert (result["reject_reason"], result["topic"], result["payload"]) == (
        reason,
        *message,
    )


@pytest.mark.parametrize(("message", "values"), ACCEPTED_MESSAGES)
def test_accepted_with_converted_values(verdicts, message, values):
    expected = {**values, "reject_reason": None}
    assert {name: verdicts[message][name] for name in expected} == expected


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(2, 1, 1), datetime(9998, 12, 31)),
            st.integers(-1439, 1439),
            st.sampled_from("T "),
        ),
        min_size=40,
    )
)
def test_timestamps_round_trip_when_negative_offsets_are_applied(spark, cases):
    timestamps = [
        dt.replace(tzinfo=timezone(timedelta(minutes=offset)))
        for dt, offset, _ in cases
    ]
    messages = [
        heartbeat(timestamp=ts.isoformat(sep))
        for ts, (*_, sep) in zip(timestamps, cases)
    ]
    results = check(spark, messages, MessageRules(apply_negative_offsets=True))
    assert [row["time"] for row in results] == timestamps


def test_namespace_is_matched_literally(spark):
    messages = [
        (TOPIC.replace("telemetry", name), VALID) for name in ("it's.here", "it's here")
    ]
    results = check(spark, [*messages, reading()], MessageRules("it's.here"))
    assert [row["reject_reason"] for row in results] == [None, "bad_topic", "bad_topic"]


@pytest.mark.parametrize("namespace", ["", "two/segments"])
def test_namespace_must_be_one_segment(namespace):
    with pytest.raises(ValueError, match="namespace"):
        MessageRules(namespace)


def test_routing_splits_readings_and_heartbeats(spark):
    messages_df = samples.make_messages_df(
        spark, reading(), heartbeat(B, rssi=-60), reading(STRANGER)
    )
    readings_df, heartbeats_df = route_messages(
        validate_messages(messages_df, samples.devices(spark))
    )
    assert rows_of(readings_df) == [(0, TEN_AM, A, 21.5, 40, RECEIVED_AT)]
    assert rows_of(heartbeats_df) == [
        (1, RECEIVED_AT, B, -60, 0, 0, 0, False, RECEIVED_AT)
    ]
