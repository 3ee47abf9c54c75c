"""Scan cost and report output across micro-batches with late data. All input is synthetic."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from roadpace.functions.reports import alert_line, route_line
from roadpace.jobs.anchored_route import AnchoredRouteJob
from roadpace.jobs.line_frames import InstantRouteJob, JamAlertJob
from roadpace.plans import jobs, streams
from roadpace.sources.files import Location
from roadpace.sources.store import Store
from roadpace.streaming.episodes import JamEpisodes
from roadpace.streaming.landing import DeduplicateReadings
from tests.compare import assert_matches_sql
from tests.feeds import JobHarness
from tests.tables import SECOND, make_sensor_line, write_table

N_BATCHES, BATCH_S = 8, 420


def make_batches(table):
    """Yield seven-minute batches for 20 sensors, each with 20 late readings at random times."""
    rng, seq = random.Random(3), iter(range(10**6))
    for start in range(0, N_BATCHES * BATCH_S, BATCH_S):
        events = [
            (second, n)
            for second in range(start, start + BATCH_S, 14)
            for n in range(20)
        ]
        events += [(rng.randint(0, start), n) for n in range(20)]
        yield [
            make_row(table, next(seq), *event, rng.choice((20.0, 21.0, 3.0)))
            for event in events
        ]


def make_row(table, seq, second, sensor_id, speed):
    line = make_sensor_line(second, sensor_id, speed)
    return {
        "sensor_readings": (seq, second * SECOND, sensor_id, [speed], seq * SECOND),
        "sensor_lines": (seq, "gate.log", line),
        "topic_records": (seq, "Sensoren", 0, seq * SECOND, None, line.encode()),
    }[table]


@pytest.fixture
def scanned(monkeypatch):
    """Count the rows read from the store per commit, after pushed-down filters."""
    counts, original_commit = [0], Store.commit

    def with_row_count(read_fn):
        def wrapper(*args):
            df = read_fn(*args)
            counts[-1] += df.count()
            return df

        return wrapper

    for name in ("read", "read_between", "_scan_around"):
        monkeypatch.setattr(Store, name, with_row_count(getattr(Store, name)))
    monkeypatch.setattr(
        Store, "commit", lambda *args: (original_commit(*args), counts.append(0))
    )
    return counts


@pytest.mark.parametrize(
    ("job", "table", "sql", "report"),
    [
        (JamAlertJob(), "sensor_lines", jobs.JAM_ALERT_JOB_SQL, "alert_report"),
        (InstantRouteJob(), "sensor_lines", jobs.INSTANT_ROUTE_JOB_SQL, None),
        (JamEpisodes(), "sensor_readings", streams.STREAM_JAM_EPISODES_SQL, None),
        (
            DeduplicateReadings(),
            "sensor_readings",
            streams.STREAM_DROP_RESENDS_SQL,
            None,
        ),
        (
            AnchoredRouteJob(),
            "topic_records",
            jobs.ANCHORED_ROUTE_JOB_SQL,
            "route_report",
        ),
    ],
    ids=["alerts", "instants", "episodes", "resends", "anchored"],
)
def test_rows_scanned_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, scanned, job, table, sql, report
):
    harness = JobHarness(spark, tmp_path, job, table)
    batches = list(make_batches(table))
    result = harness.run(*batches)
    assert max(scanned[2:N_BATCHES]) <= 1.2 * max(scanned[:2])
    write_table(
        tmp_path / f"{table}.parquet",
        table,
        [row for batch in batches for row in batch],
    )
    assert_matches_sql(result, sql, tmp_path)
    if report:
        format_line = {"alert_report": alert_line, "route_report": route_line}[report]
        assert harness.lines(report) == sorted(
            row.line for row in result.select(format_line()).collect()
        )


@pytest.mark.parametrize("moves_before_crash", [0, 1])
def test_report_recovers_after_crash(spark, tmp_path, monkeypatch, moves_before_crash):
    harness = JobHarness(spark, tmp_path, JamAlertJob(), "sensor_lines")
    harness.run(
        [
            (0, "a.log", make_sensor_line(10, 1, 10, 30)),
            (1, "a.log", make_sensor_line(4_000, 2, 10, 30)),
        ]
    )
    original_move = Location.move
    remaining_moves = iter(range(moves_before_crash))

    def failing_move(*args):
        if next(remaining_moves, None) is None:
            raise OSError("the machine is gone")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="is gone"):
        patch.setattr(Location, "move", failing_move)
        harness.run([(2, "b.log", make_sensor_line(5, 1, *[20] * 9))])
    harness.run()
    report = spark.read.text(f"{harness.output}/alert_report")
    assert [row.value for row in report.collect()] == [
        "SpeedDrop: 4000000;2;36.0;72.0;36.0"
    ]


def test_live_job_applies_late_rows_without_new_input(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, JamAlertJob(), "sensor_lines")
    harness.run([(0, "a.log", make_sensor_line(10, 1, 10))])
    harness.deliver(
        [
            (n, "b.log", make_sensor_line(11 if n == 1 else 9_000, n, 30))
            for n in range(1, 9)
        ]
    )
    locations = harness.source, harness.output, harness.progress
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            harness.job.run, spark, *locations, every_s=0.2, catch_up_s=1
        )
        try:
            deadline = time.monotonic() + 180
            while not any(tmp_path.glob("output/alert_report/*=*")):
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 1
