"""Small synthetic edge-case dataset with many ties, nulls, and timestamps near the Unix epoch and midnight."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from windrow import schemas
from windrow.plans import data

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND
_MIDNIGHT_US = 20_541 * _DAY
_USERS = ["hot"] * 6 + ["a", "A", "a ", "", "7", "unknown", 'q"\\%s', "😀", "￿"]
_ACTIONS = [
    "view",
    "view",
    "add_to_cart",
    "add_to_cart",
    "checkout",
    "pay",
    "scroll",
    None,
    ["pay"],
]
_SCHEMAS = {
    **dict.fromkeys(data.LOGS, schemas.RECORD),
    "offset_commits": schemas.OFFSET_COMMIT,
    "event_archive": schemas.ARCHIVED_EVENT,
    "event_backfill": schemas.UPLOADED_EVENT,
    "event_outbox": schemas.EVENT,
    "events": schemas.SITE_EVENT,
}


def write_data_folder(output_dir: Path, size: int, seed: int = 0) -> str:
    """Generate every table from `size` rows and write each as a directory of two Parquet files."""
    for table_name, rows in _TableGenerator(size, seed).all().items():
        path = Path(data.path_of(str(output_dir), table_name))
        path.mkdir(parents=True)
        for part in (0, 1):
            pq.write_table(
                create_arrow_table(rows[part::2], _SCHEMAS[table_name]),
                path / f"part-{part}.parquet",
            )
    return str(output_dir)


def _is_relayed(record: tuple) -> bool:
    """Check whether a record is relayed: partition 5 starts on the second day and partition 1 stops before the last."""
    _, partition, _, arrival_us, *_ = record
    return {1: arrival_us < _MIDNIGHT_US + _DAY, 5: arrival_us >= _MIDNIGHT_US}.get(
        partition, True
    )


class _TableGenerator:
    def __init__(self, size: int, seed: int):
        self.rows = range(size)
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def all(self) -> dict[str, list[tuple]]:
        archive = [self.archived(record_id) for record_id in self.rows]
        uploads = [
            self.pick([self.pick(archive)[1:4], self.event(self.arrival())])
            for _ in self.rows
        ]
        results = self.log(
            [*schemas.RESULT_TOPICS.values(), "elsewhere"], self.result_payload
        )
        return {
            "event_log": self.log([schemas.EVENT_TOPIC], self.event_payload),
            "action_log": self.log([schemas.TEXT_TOPIC], self.action_payload),
            "result_log": results + results[:40],
            "metric_log": self.log([schemas.METRIC_TOPIC], self.metric_payload),
            "offset_commits": [self.commit() for _ in self.rows],
            "event_archive": archive,
            "event_backfill": [
                (*self.pick(uploads), self.arrival()) for _ in self.rows
            ],
            "event_outbox": [self.event(self.arrival()) for _ in self.rows],
            "events": [self.site_event() for _ in self.rows],
            "relay_log": list(
                filter(_is_relayed, self.log([schemas.EVENT_TOPIC], self.event_payload))
            ),
        }

    def arrival(self) -> int:
        seconds = self.pick(
            [5 * self.chance.randint(-40, 40), 30 * self.chance.randint(-60, 60)]
        )
        return (
            _MIDNIGHT_US
            + self.pick([0, _DAY])
            + seconds * _SECOND
            + self.pick([0, 0, 0, 400, 1000])
        )

    def event_time(self, arrival_us: int) -> int:
        lag = self.pick([0, 0, 0, 0, 2, 3, 8, 12, 30, 45, 62, 400]) - 90 * (
            self.chance.random() < 0.01
        )
        near_epoch_us = 5 * self.chance.randint(-9, 9) * _SECOND
        return self.pick(
            [arrival_us - lag * _SECOND] * 15 + [near_epoch_us]
        ) + self.pick([0, 0, 0, -1, 999, 1000])

    def event(self, arrival_us: int) -> tuple:
        edge_case_value = self.pick([None, -0.0, math.nan, math.inf, -math.inf, 5000.0])
        value = (
            edge_case_value
            if self.chance.random() < 0.05
            else self.chance.randint(-4, 20) / 4
        )
        return (
            self.pick([*_USERS, None]),
            self.pick([self.event_time(arrival_us)] * 30 + [None]),
            value,
        )

    def archived(self, record_id: int) -> tuple:
        arrival_us = self.arrival()
        return (
            record_id - 50,
            *self.event(arrival_us),
            arrival_us,
            self.pick([0, 0, 1, 5]),
        )

    def site_event(self) -> tuple:
        user, ts, value = self.event(self.arrival())
        return (
            self.chance.randint(-3, 40),
            ts,
            self.pick([1, 2, None]),
            self.pick(["x", "X", None]),
            value,
            user,
        )

    def commit(self) -> tuple:
        topic = self.pick([schemas.EVENT_TOPIC, schemas.TEXT_TOPIC])
        offset = self.pick([None, 2**33 + self.pick(self.rows)])
        return (
            self.pick(["sum-tumbling", "other"]),
            topic,
            self.pick([0, 1, 9]),
            offset,
            self.arrival(),
        )

    def log(self, topics: list[str], make_payload) -> list[tuple]:
        rows = []
        for offset in self.rows:
            arrival_us = self.arrival()
            encoded = make_payload(arrival_us).encode()
            payload = self.pick(
                [encoded] * 40
                + [None, b"", encoded[:-3], encoded + b" x", b"\xff" + encoded]
            )
            metadata = (
                self.pick(topics),
                self.pick([0, 0, 0, 1, 5]),
                2**33 + offset,
                arrival_us,
            )
            rows.append((*metadata, self.pick([*_USERS, None]), payload))
        return rows

    def event_payload(self, arrival_us: int) -> str:
        value = self.pick([1.5, 1.5, -2, "1.5", 0, -0.0, None])
        user = self.pick([*_USERS, 7])
        return self.spell(
            {
                "id": user,
                "timestamp": self.stamp(self.event_time(arrival_us)),
                "value": value,
            }
        )

    def action_payload(self, arrival_us: int) -> str:
        return self.spell(
            {"userId": self.pick([*_USERS, None, 7]), "action": self.pick(_ACTIONS)}
        )

    def result_payload(self, arrival_us: int) -> str:
        window_start = (
            self.pick([0, _MIDNIGHT_US])
            + self.pick([0, 10, 15, 50, 80, -10, -120]) * _SECOND
        )
        window_start += self.pick([0, 0, 0, 1])
        return self.spell(
            {
                "key": self.pick(_USERS),
                "value": self.pick([2.675, 2.6750001, -0.001, 0.125, 1e22]),
                "windowStart": self.stamp(window_start),
                "windowEnd": self.stamp(
                    window_start + self.pick([10, 10, 10, 30, 35, -5]) * _SECOND
                ),
                "windowType": self.pick([*schemas.RESULT_TOPICS, "session"]),
            }
        )

    def metric_payload(self, arrival_us: int) -> str:
        count = self.pick([0, 1, 1, 2, 2**40, -1, "3", 4.0, None])
        return self.spell(
            {
                "metric": self.pick([schemas.TOTAL_MESSAGES] * 5 + ["other"]),
                "count": count,
            }
        )

    def stamp(self, epoch_us: int) -> str | float:
        dt = datetime(1970, 1, 1) + timedelta(microseconds=epoch_us)
        return self.pick(
            [
                f"{dt.isoformat()}Z",
                f"{(dt + timedelta(hours=2)).isoformat()}+02:00",
                epoch_us / _SECOND,
            ]
        )

    def spell(self, fields: dict) -> str:
        separators = self.pick([(",", ":")] * 3 + [None])
        return json.dumps(
            fields, separators=separators, ensure_ascii=self.pick([True, False])
        )
