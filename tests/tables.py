"""Builders for small test input tables. All rows, including the corrupted ones, are synthetic.

Timestamps are epoch microseconds.
"""

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SECOND = 1_000_000
_TIMESTAMP = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()

COLUMNS = {
    "sensor_readings": {
        "seq": _LONG,
        "ts": _TIMESTAMP,
        "sensor_id": _LONG,
        "speeds": pa.list_(_DOUBLE),
        "arrival_ts": _TIMESTAMP,
    },
    "speed_events": {"sensor_id": _LONG, "ts_ms": _LONG, "speed_kmh": _DOUBLE},
    "topic_records": {
        "record_offset": _LONG,
        "topic": _TEXT,
        "partition_no": _INT,
        "record_ts": _TIMESTAMP,
        "record_key": pa.binary(),
        "record_value": pa.binary(),
    },
    "sensor_lines": {"line_id": _LONG, "file_name": _TEXT, "line_text": _TEXT},
    "offset_commits": {
        "commit_id": _LONG,
        "group_name": _TEXT,
        "topic": _TEXT,
        "partition_no": _INT,
        "next_offset": _LONG,
        "commit_ts": _TIMESTAMP,
    },
    "sensor_sites": {
        "sensor_id": _LONG,
        "route_id": _LONG,
        "next_sensor_id": _LONG,
        "segment_m": _INT,
        "limit_kmh": _INT,
    },
    "jam_reports": {
        "report_id": _LONG,
        "sensor_id": _LONG,
        "start_ts": _TIMESTAMP,
        "end_ts": _TIMESTAMP,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "value": _DOUBLE,
    },
}


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = COLUMNS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    pq.write_table(make_arrow_table(table_name, rows), path)


def make_on_time_readings(
    *readings: tuple[float, int, list[float] | None]
) -> list[tuple]:
    """Build ``sensor_readings`` rows with no arrival delay from ``(second, sensor_id, speeds)``."""
    return [
        (seq, round(second * SECOND), sensor_id, speeds, round(second * SECOND))
        for seq, (second, sensor_id, speeds) in enumerate(readings)
    ]


def make_sensor_line(epoch_s: int, sensor_id: object, *speeds: object) -> str:
    """Format a sensor log line timestamped ``epoch_s`` seconds after the epoch."""
    timestamp = datetime(1970, 1, 1) + timedelta(seconds=epoch_s)
    return f"{timestamp.isoformat()}Z;{sensor_id};{';'.join(map(str, speeds))}"


@cache
def awkward_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables in arrival order, with ties, boundary values, nulls and duplicates.

    Timestamps straddle the epoch because truncation and flooring differ for negative values.
    """
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    lines = [_generate_line(rng, *reading[1:4]) for reading in readings]
    records = _generate_records(rng, lines, [reading[4] for reading in readings])
    return {
        "sensor_readings": readings,
        "speed_events": _generate_speed_events(rng),
        "topic_records": records,
        "sensor_lines": [
            (3 * n, f"gate {n // 6}.log", line) for n, line in enumerate(lines)
        ],
        "offset_commits": _commits(rng, records),
        "sensor_sites": _SITES,
        "jam_reports": [
            (
                n,
                _random_sensor_id(rng),
                _random_timestamp(rng),
                _maybe_null(rng, _random_timestamp(rng)),
            )
            for n in range(60)
        ],
        "events": _generate_user_events(rng),
    }


# Covers two merging roads, a cycle, a self-loop, a dangling link, and null lengths and limits.
_SITES = [
    (1, 10, 2, 500, 100),
    (2, 10, 3, None, 120),
    (3, 10, 99, 250, 120),
    (4, 11, 2, -5, None),
    (5, 12, 5, 100, 130),
    (7, 13, 8, 0, 0),
    (8, 13, 7, 300, 50),
    (9, 13, 7, 300, 50),
    (10, 14, None, 800, 80),
]
_BAD_SPEEDS = (0.0, -3.5, math.nan, math.inf, -math.inf, None)
_BAD_LINES = (
    None,
    "",
    ";;",
    "time;sensor;speeds",
    "1970;1;2.0",
    "1970-02-30T00:00:00Z;1;2.0",
)


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.03 else value


def _random_sensor_id(rng: random.Random) -> int | None:
    return _maybe_null(rng, rng.choice((1, 2, 2, 2, 3, 4, 5, 6)))


def _random_timestamp(rng: random.Random) -> int:
    """Return a timestamp on a jittered five-second grid, with occasional distant outliers."""
    max_steps = rng.choice((40, 40, 40, 40, 40, 120, 900))
    jitter = rng.choice((0, 0, 0, 1, -1, 999, 1_000, rng.randrange(5 * SECOND)))
    return rng.randint(-max_steps, max_steps) * 5 * SECOND + jitter


def _speed(rng: random.Random) -> float | None:
    if rng.random() < 0.03:
        return rng.choice(_BAD_SPEEDS)
    return rng.choice((2.0, 30.0, round(rng.uniform(1, 40), 3)))


def _generate_readings(rng: random.Random) -> list[tuple]:
    readings = []
    for _ in range(700):
        ts = _random_timestamp(rng)
        speeds = [_speed(rng) for _ in range(rng.choice((0, 1, 1, 2, 3, 5)))]
        if rng.random() < 0.2:
            speeds = [30.0] * rng.choice((4, 7, 40)) + speeds[:1]
        delay = rng.choice((0, 0, 1, 2, 5, 5, 6, 35, -70, 2_000)) * SECOND
        payload = _maybe_null(rng, ts), _random_sensor_id(rng), _maybe_null(rng, speeds)
        for attempt in range(rng.choice((1, 1, 1, 1, 1, 2, 3))):
            readings.append((*payload, ts + delay + attempt * SECOND))
    readings.sort(key=lambda reading: reading[3])
    return [(n * 10_007 - 3_000_000, *reading) for n, reading in enumerate(readings)]


def _generate_speed_events(rng: random.Random) -> list[tuple]:
    events = []
    for _ in range(900):
        speed = _speed(rng)
        ts_ms = _maybe_null(rng, _random_timestamp(rng) // 1_000)
        events += [(_random_sensor_id(rng), ts_ms, speed and speed * 3)] * rng.choice(
            (1, 1, 1, 2)
        )
    return events


def _generate_line(
    rng: random.Random, ts: int | None, sensor_id: int | None, speeds: list | None
):
    if ts is None or speeds is None:
        return rng.choice(_BAD_LINES)
    tz = timezone(timedelta(minutes=rng.choice((0, 0, 60, -210))))
    event_time = datetime.fromtimestamp(0, tz) + timedelta(microseconds=ts)
    id_format = rng.choice(
        ("{}",) * 12 + ("0{}", "+{}", " {}", "Süd-{}", "9999999999{}")
    )
    special_values = {
        "nan": "NaN",
        "inf": "Infinity",
        "-inf": "-Infinity",
        "None": "n/a",
    }
    fields = [
        event_time.isoformat().replace("+00:00", "Z"),
        "" if sensor_id is None else id_format.format(sensor_id),
        *(
            special_values.get(str(speed), str(speed)) + rng.choice(("", "", " "))
            for speed in speeds
        ),
    ]
    return ";".join(fields) + rng.choice(("", "", "", ";", ";;"))


def _generate_records(
    rng: random.Random, lines: list, arrival_times: list[int]
) -> list[tuple]:
    records, last_offsets = [], {}
    for line, arrival_ts in zip(lines, arrival_times, strict=True):
        topic_partition = rng.choice(
            ("Sensoren",) * 20 + ("sensoren", "", "a/b=c")
        ), rng.randrange(3)
        offset = last_offsets.get(topic_partition, 2**32 - 100) + rng.choice(
            (1,) * 9 + (2, 64, 70)
        )
        last_offsets[topic_partition] = offset
        value = None if line is None else line.encode()
        records.append(
            (
                offset,
                *topic_partition,
                arrival_ts,
                _maybe_null(rng, b"SpeedSensor"),
                value,
            )
        )
    return records + rng.sample(records, 60)


def _commits(rng: random.Random, records: list[tuple]) -> list[tuple]:
    groups = ("night_replay", "Night_Replay", "archiver")
    commits = [
        (
            commit_id,
            rng.choice(groups),
            topic,
            partition,
            offset + rng.choice((0, 1)),
            0,
        )
        for commit_id, (offset, topic, partition, *_) in enumerate(
            rng.sample(records, 50)
        )
        if partition != 2
    ]
    return [
        *commits,
        (90, "idle", "gone", 0, 5, 0),
        (91, "ahead", "Sensoren", 0, 2**40, 0),
    ]


def _generate_user_events(rng: random.Random) -> list[tuple]:
    events = []
    for _ in range(200):
        ts = _maybe_null(
            rng, rng.randint(-60, 60) * 6 * 3_600 * SECOND + rng.choice((0, -1))
        )
        value = _speed(rng)
        event = (
            rng.randrange(5),
            ts,
            _maybe_null(rng, rng.randrange(2)),
            value and value * 4,
        )
        events += [event] * rng.choice((1, 1, 3))
    return events
