"""Generate a small synthetic extract in which nearly every row is a boundary case or invalid.

Timestamps follow a five-minute grid with up to one microsecond of jitter, and values are drawn
from the thresholds that the queries check. The corrupted payloads are synthetic test data.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from dewline.plans.extract import SCHEMAS, SNAPSHOT_TIME, TRAFFIC_END
from tests.samples import (
    ABSENT,
    MINUTE,
    arrow_table,
    make_heartbeat_message,
    make_reading_message,
    utc,
)

BUSY = "02:A7:5E:4B:1D:C3"
BUSY_SITE = "LOC-0000001"
SITES = [BUSY_SITE, "loc-0000001", "", "Café ", "unused", "s" * 50, "s" * 51]
DEVICE_SITES = {
    BUSY: BUSY_SITE,
    **{f"02:00:00:00:00:0{n}": BUSY_SITE for n in range(1, 6)},
    **{f"02-00-00-00-01-0{n}": "" for n in range(3)},
    "02:a7:5e:4b:1d:c3": "loc-0000001",
    "é": "Café ",
    "": None,
    "homeless": None,
    "lost": "demolished",
    "long site": "s" * 51,
    "m" * 18: BUSY_SITE,
}
UNREGISTERED_MACS = ["02a75e4b1dc3", f" {BUSY}", "::", "nobody"]
SENDERS = [*DEVICE_SITES, *UNREGISTERED_MACS, *[BUSY] * 10]

TEMPERATURES = [
    None,
    math.nan,
    -127.0,
    -40.0,
    -0.0,
    0.0,
    20.5,
    25.5,
    26.0,
    28.0,
    28.5,
    31.0,
    80.0,
    85.0,
]
HUMIDITIES = [None, math.nan, -1.0, 0.0, 40.0, 40.0, 55.5, 95.0, 100.0, 255.0]
RSSI_VALUES = [None, -999, -90, -81, -80, -60, -45, 0]
EDGE_CASE_TIMES = [
    utc(text)
    for text in (
        "1969-12-31 23:59:59.999999",
        "1970-01-01 01:00:02",
        "1999-12-31 23:59:59",
        "2023-01-29 23:59:59",
        "2023-01-30 00:00",
        "2023-07-29 23:59:59",
        "2023-07-30 00:00",
        "2024-01-16 18:10",
        "2024-01-23 18:20",
        "2024-01-23 22:40",
        "2024-01-24 02:20",
        "2024-01-24 06:05",
        "2024-01-24 06:45",
        "2024-01-24 07:00",
        "2024-01-26 09:30",
        "2024-01-29 15:00",
        "2024-01-29 18:10",
        "2024-01-30 17:40",
        "2024-01-30 18:05",
        "2024-01-30 18:10",
        "2036-02-07 06:28:16",
    )
]

EDGE_CASE_TOPICS = [
    "",
    "telemetry/sensor/x",
    "telemetry/sensor/x/data/",
    "other/sensor/x/data",
    "telemetry/sensor/x/status",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[1]",
    b'{"a":',
    b"{'a':1}",
    b'{"a":nan}',
    b'{"a":1} ok',
    b'{"a":"\xb0"}',
    b"{}",
]
EDGE_CASE_MEASURES = [
    ABSENT,
    None,
    0,
    " 21.5 ",
    "2e1",
    True,
    "hot",
    "",
    [1],
    1e39,
    1e-50,
]
EDGE_CASE_METRICS = [
    ABSENT,
    None,
    "-60",
    -60.5,
    "-60.5",
    True,
    "weak",
    2**31,
    2**31 - 1,
]
EDGE_CASE_FLAGS = [ABSENT, None, " On ", "F", "pending", 1]
EDGE_CASE_TIMESTAMPS = [
    ABSENT,
    None,
    "",
    0,
    False,
    1705312800,
    "1970-01-01 01:00:02",
    "NOTSET",
    "no clock",
    "2024-02-30T00:00:00Z",
    "2024-01-30",
]
TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%d %H:%M:%S",
    "%Y%m%dT%H%M%S",
    "%Y-%m-%dT%H:%M+05:30",
    "%Y-%m-%dT%H:%M:%S-05:00",
]


def write(output_dir: Path, seed: int = 0) -> None:
    for name, rows in _FleetGenerator(seed).tables().items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet")


class _FleetGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        macs = [*DEVICE_SITES, "nobody"]
        readings = [
            row for mac in macs if mac != "homeless" for row in self.readings(mac)
        ]
        heartbeats = [row for mac in macs if mac != "é" for row in self.heartbeats(mac)]
        creation_times = [
            None,
            SNAPSHOT_TIME,
            SNAPSHOT_TIME + 60 * MINUTE,
            TRAFFIC_END - 60 * MINUTE,
        ]
        names = [None, "Hall", "é" * 255, "Hall", "n" * 256]
        new_sites = [*SITES, None, "new", "new ", "é" * 50]
        return {
            "sites": [
                (n, ref, names[n % 5], None, None, None) for n, ref in enumerate(SITES)
            ],
            "devices": [
                (3 * n, mac, site, creation_times[n % 4], None)
                for n, (mac, site) in enumerate(
                    {**DEVICE_SITES, "mute": BUSY_SITE}.items()
                )
            ],
            "sensor_data": readings,
            "device_heartbeats": heartbeats,
            "sensor_messages": [
                self.message(seq, ts) for seq, ts in self.traffic(1500)
            ],
            "reading_arrivals": self.arrivals(readings, TEMPERATURES, HUMIDITIES),
            "heartbeat_arrivals": self.arrivals(
                heartbeats,
                RSSI_VALUES,
                [None, 0, 9],
                [None, 7],
                [None, 5],
                [None, True, False],
            ),
            "site_requests": [
                (n, self.choice(new_sites), self.choice(names), f"note {n}")
                for n in range(40)
            ],
            "device_requests": [
                (
                    n,
                    self.choice([None, BUSY, *UNREGISTERED_MACS]),
                    self.choice([*new_sites, "demolished"]),
                )
                for n in range(20)
            ],
        }

    def jitter(self) -> timedelta:
        return timedelta(microseconds=self.choice([0, 0, 0, 0, 0, 0, 1, -1]))

    def times(self, mac: str) -> list:
        """Return dense runs of recent event times, plus a few clock-error and boundary values."""
        timestamps = set(
            self.sample(EDGE_CASE_TIMES, len(EDGE_CASE_TIMES) if mac == BUSY else 4)
        )
        for event_time in (utc("2024-01-28 21:00"), utc("2024-01-29 21:00")):
            for _ in range(150 if mac == BUSY else 25):
                event_time += MINUTE * self.choice(
                    [1, 4, 5, 5] if mac == BUSY else [5, 5, 10, 15, 30, 35]
                )
                timestamps.add(event_time + self.jitter())
            timestamps.add(event_time + MINUTE * self.choice([30, 360, 390]))
        return sorted(timestamps)

    def reception(self, time):
        delays = [
            0,
            0,
            0,
            0,
            -1,
            5,
            6,
            7 * 1440,
            7 * 1440 + 1,
            30 * 1440,
            30 * 1440 + 1,
        ]
        return None if self.random() < 0.05 else time + MINUTE * self.choice(delays)

    def readings(self, mac: str):
        measures = (20.5, 40.0)
        for time in self.times(mac):
            if self.random() < 0.25:
                measures = (self.choice(TEMPERATURES), self.choice(HUMIDITIES))
            yield time, mac, *measures, self.reception(time)

    def heartbeats(self, mac: str):
        boot_time = None
        for time in self.times(mac):
            if (
                boot_time is None
                or self.random() < 0.03
                or time - boot_time > timedelta(days=9000)
            ):
                boot_time = (
                    time.replace(minute=0, second=0, microsecond=0)
                    - self.randrange(8) * MINUTE
                )
            uptime = (time - boot_time) // timedelta(seconds=1)
            heap = max(200_000 - uptime * (len(mac) % 2) + self.randrange(500), 1)
            metrics = [
                self.usually(value, [None, 0, -1]) for value in (heap, uptime, heap - 1)
            ]
            ntp_synced = self.usually(True, [None, False])
            yield time, mac, self.choice(
                RSSI_VALUES
            ), *metrics, ntp_synced, self.reception(time)

    def traffic(self, count: int) -> list[tuple]:
        """Return ``(seq, received_at)`` pairs with sequence gaps and tied or past-cutoff times."""
        times = [
            SNAPSHOT_TIME + 5 * MINUTE * self.randrange(148) + self.jitter()
            for _ in range(count)
        ]
        return [(7 * n - 20, time) for n, time in enumerate(sorted(times))]

    def arrivals(self, existing_rows: list[tuple], *choices: list) -> list[tuple]:
        rows = []
        for seq, received_at in self.traffic(700):
            key = (
                received_at - MINUTE * self.choice([0, 0, 0, 5, 30, 31, -30]),
                self.choice(SENDERS),
            )
            edge_case_keys = [
                (None, key[1]),
                (key[0], None),
                (self.choice(EDGE_CASE_TIMES), key[1]),
            ]
            key = self.usually(
                key, [*edge_case_keys, self.choice(existing_rows)[:2]], odds=0.3
            )
            rows.append(
                (seq, *key, *(self.choice(values) for values in choices), received_at)
            )
        rows += self.choices(rows, k=60)
        self.shuffle(rows)
        return rows

    def message(self, seq: int, received_at) -> tuple:
        mac = self.choice(SENDERS)
        timestamp = self.usually(received_at, EDGE_CASE_TIMES).strftime(
            self.choice(TIMESTAMP_FORMATS)
        )
        common_fields = {
            "device_id": self.usually(mac, [ABSENT, 5, mac.lower()], odds=0.03),
            "timestamp": self.usually(timestamp, EDGE_CASE_TIMESTAMPS),
        }
        if self.random() < 0.5:
            measures = {
                name: self.usually(seq % 90, EDGE_CASE_MEASURES)
                for name in ("temperature", "humidity")
            }
            topic, payload = make_reading_message(mac, **common_fields, **measures)
        else:
            metrics = {
                name: self.usually(seq, EDGE_CASE_METRICS)
                for name in ("rssi", "free_heap", "uptime")
            }
            ntp_synced = self.usually(True, EDGE_CASE_FLAGS, odds=0.3)
            topic, payload = make_heartbeat_message(
                mac, **common_fields, **metrics, ntp_sync=ntp_synced, extra={"a": []}
            )
        topic = self.usually(topic, EDGE_CASE_TOPICS, odds=0.04)
        return seq, received_at, topic, self.usually(payload, EDGE_CASE_PAYLOADS)

    def usually(self, value, alternatives: list, odds: float = 0.1):
        return self.choice(alternatives) if self.random() < odds else value
