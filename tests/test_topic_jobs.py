"""Tests for the side outputs of the Kafka topic jobs. All records are synthetic."""

import pytest

from roadpace.jobs.anchored_route import AnchoredRouteJob
from roadpace.jobs.topic_windows import (
    ArrivalMeanJob,
    GroupedSpeedsJob,
    TumblingSpeedJob,
)
from roadpace.streaming.records import ArchiveRecords, ReplayTopic
from tests.compare import assert_rows_equal
from tests.feeds import JobHarness
from tests.tables import SECOND, make_sensor_line


def make_topic_record(offset, arrival_s, line, partition=0):
    return (
        offset,
        "Sensoren",
        partition,
        arrival_s * SECOND,
        b"SpeedSensor",
        line and line.encode(),
    )


@pytest.fixture
def feed_for(spark, tmp_path):
    return lambda job: JobHarness(spark, tmp_path, job, "topic_records")


def test_tumbling_job_quarantines_bad_records_and_reports_every_update(feed_for):
    harness = feed_for(TumblingSpeedJob())
    harness.run(
        [
            make_topic_record(0, 5, make_sensor_line(0, "a", 10)),
            make_topic_record(1, 6, make_sensor_line(0, "a", 99)),
            make_topic_record(2, 6, "noise"),
            make_topic_record(3, 6, make_sensor_line(6, "a", -1)),
        ],
        [make_topic_record(4, 7, make_sensor_line(7, "b", 20))],
    )
    quarantine_df = harness.read("quarantine").select(
        "record_offset", "record_value", "reason"
    )
    assert_rows_equal(
        quarantine_df,
        [(1, make_sensor_line(0, "a", 99), "delayed"), (2, "noise", "too_short")],
    )
    assert harness.lines("sensor_report") == [
        "Average for a: 36.0",
        "Average for b: 72.0",
    ]
    assert harness.lines("route_report") == [
        "Time: 1970-01-01T00:00:00Z, Average: 36.0",
        "Time: 1970-01-01T00:00:00Z, Average: 54.0",
    ]
    assert_rows_equal(harness.read("route_means"), [(0, 2, 54.0)])


def test_grouped_job_normalizes_numeric_ids_and_quarantines_others(feed_for):
    harness = feed_for(GroupedSpeedsJob())
    result_df = harness.run(
        [
            make_topic_record(0, 0, make_sensor_line(0, "07", 20, 10)),
            make_topic_record(1, 0, make_sensor_line(0, "K7", 10)),
        ],
        [make_topic_record(2, 9_999, make_sensor_line(1, "+7", 10))],
    )
    assert_rows_equal(result_df, [(0, 30 * SECOND, 7, 3, [36.0, 36.0, 72.0])])
    assert_rows_equal(
        harness.read("quarantine").select("record_offset", "reason"),
        [(1, "bad_sensor")],
    )


def test_arrival_job_audits_all_records_without_cleaning(feed_for):
    harness = feed_for(ArrivalMeanJob())
    lines = [
        "no time;a;0.1;0.2;-0.3",
        make_sensor_line(0, "a"),
        make_sensor_line(0, "a", "x"),
        None,
    ]
    result_df = harness.run(
        [make_topic_record(offset, 31, line) for offset, line in enumerate(lines)]
    )
    assert_rows_equal(result_df, [(30 * SECOND, 60 * SECOND, "a", 1, 3, 0.0)])
    expected_audit = [
        ("Sensoren", 0, n, "SpeedSensor", line, 31 * SECOND)
        for n, line in enumerate(lines)
    ]
    assert_rows_equal(harness.read("audit"), expected_audit)
    assert harness.lines("sensor_report") == [
        "Time: 1970-01-01T00:00:30Z, Average for a: 0.0"
    ]


def test_anchored_job_keeps_anchor_until_earlier_event_arrives(feed_for):
    def select_route_means(df):
        return df.selectExpr("unix_seconds(window_start)", "route_avg")

    harness = feed_for(AnchoredRouteJob())
    result_df = harness.run(
        [make_topic_record(0, 0, "noise")],
        [make_topic_record(1, 0, make_sensor_line(20, 1, 5))],
    )
    assert_rows_equal(select_route_means(result_df), [(20, 0.0)])
    result_df = harness.run(
        [
            make_topic_record(2, 0, make_sensor_line(21, 1, 15)),
            make_topic_record(3, 0, make_sensor_line(110, 1, 20)),
        ]
    )
    assert_rows_equal(select_route_means(result_df), [(20, 54.0), (50, 0.0), (80, 0.0)])
    result_df = harness.run([make_topic_record(4, 0, make_sensor_line(10, 1, 99))])
    assert_rows_equal(
        select_route_means(result_df), [(10, 36.0), (40, 0.0), (70, 0.0), (100, 72.0)]
    )
    assert len(harness.lines("route_report")) == 4
    assert_rows_equal(
        harness.read("audit").select("record_offset"), [(1,), (2,), (3,), (4,)]
    )
    assert_rows_equal(harness.read("quarantine").select("record_offset"), [(0,)])


@pytest.mark.parametrize(
    ("start", "first"), [({}, 1), ({0: 2}, 3)], ids=["replay", "resume"]
)
def test_replay_resumes_without_data_loss_or_duplicates(feed_for, start, first):
    harness = feed_for(ReplayTopic(start=start))
    records = [
        make_topic_record(offset, offset * 1_000, "x") for offset in (1, 3, 4, 5)
    ]
    harness.run([*records[:3], make_topic_record(0, 0, None, partition=1)])
    assert_rows_equal(
        harness.read("positions"), [("Sensoren", 0, 5), ("Sensoren", 1, 1)]
    )
    delivered_df = harness.run(records).select("partition_no", "record_offset")
    assert_rows_equal(
        delivered_df, [(1, 0), *((0, o) for o in (1, 3, 4, 5) if o >= first)]
    )
    assert_rows_equal(
        harness.read("positions"), [("Sensoren", 0, 6), ("Sensoren", 1, 1)]
    )


def test_archive_preserves_raw_bytes_and_partitions_by_topic_and_date(
    feed_for, tmp_path
):
    harness = feed_for(ArchiveRecords())
    record = (7, "007", 1, -1, None, b"\xff\x00")
    harness.run([record], [record])
    assert_rows_equal(harness.read("records").drop("record_date"), [record])
    assert (tmp_path / "output/records/topic=007/record_date=1969-12-31").is_dir()
