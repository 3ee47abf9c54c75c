"""When streaming jobs emit results and how they update them. All input is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from roadpace.jobs.line_frames import InstantRouteJob, JamAlertJob
from roadpace.streaming.closing import ClosedWindowMeans
from roadpace.streaming.episodes import JamEpisodes
from roadpace.streaming.landing import LandReadings
from roadpace.streaming.moving import LiveMovingMeans
from roadpace.streaming.sensors import SensorBoard, SilentSensors
from roadpace.streaming.windows import RouteMeans
from tests.compare import assert_rows_equal
from tests.feeds import JobHarness
from tests.tables import SECOND, awkward_rows, make_sensor_line, make_on_time_readings


def make_reading(seq, event_time_s, sensor_id, speeds, arrival_time_s):
    return seq, event_time_s * SECOND, sensor_id, speeds, arrival_time_s * SECOND


def test_windows_close_on_arrival_time_despite_clock_skew(spark, tmp_path):
    def select_means(df):
        return df.selectExpr("unix_seconds(window_start)", "sensor_id", "avg_speed")

    harness = JobHarness(
        spark, tmp_path, ClosedWindowMeans(disorder_s=0), "sensor_readings"
    )
    result = harness.run(
        [make_reading(0, 1, 1, [10.0], 1), make_reading(1, 900, 2, [5.0], 2)]
    )
    assert_rows_equal(result, [])
    result = harness.run(
        [make_reading(2, 29, 1, [20.0], 34), make_reading(3, 2, 1, [99.0], 35)]
    )
    assert_rows_equal(select_means(result), [(0, 1, 54.0)])
    assert_rows_equal(
        select_means(harness.run(end_of_input=True)), [(0, 1, 54.0), (900, 2, 18.0)]
    )
    assert harness.run(end_of_input=True).count() == 2
    with pytest.raises(StreamingQueryException, match="after its end"):
        harness.run([make_reading(4, 901, 2, [7.0], 901)])


def test_on_time_reading_for_closed_window_is_quarantined(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, ClosedWindowMeans(disorder_s=0), "sensor_readings"
    )
    harness.run([make_reading(1, 100, 1, [10.0], 100)])
    harness.run([make_reading(0, 1, 1, [10.0], 1)])
    assert harness.run(end_of_input=True).count() == 1
    assert_rows_equal(
        harness.read("quarantine"),
        [(*make_reading(0, 1, 1, [10.0], 1), "out_of_order")],
    )


def test_windows_close_at_end_of_input_without_out_of_order_bound(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, ClosedWindowMeans(), "sensor_readings")
    assert_rows_equal(harness.run([make_reading(1, 100, 1, [10.0], 100)]), [])
    result = harness.run([make_reading(0, 1, 1, [20.0], 1)], end_of_input=True)
    assert_rows_equal(
        result.selectExpr("bigint(window_start)", "avg_speed"), [(0, 72.0), (90, 36.0)]
    )


def test_windows_accept_out_of_order_readings_within_tolerance(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, ClosedWindowMeans(disorder_s=100), "sensor_readings"
    )
    harness.run([make_reading(1, 100, 1, [10.0], 100)])
    assert (
        harness.run([make_reading(0, 1, 1, [10.0], 1)], end_of_input=True).count() == 2
    )


def test_out_of_order_tolerance_can_increase_on_restart(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, ClosedWindowMeans(disorder_s=0), "sensor_readings"
    )
    harness.run([make_reading(0, 1, 1, [10.0], 1)])
    harness.job = ClosedWindowMeans(disorder_s=100)
    newer = make_reading(2, 100, 1, [10.0], 100)
    older = make_reading(1, 2, 1, [20.0], 2)
    result = harness.run([newer], [older], end_of_input=True)
    assert_rows_equal(result.select("avg_speed"), [(54.0,), (36.0,)])


def test_late_events_update_windows_of_any_age(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, RouteMeans(), "speed_events")
    harness.run([(1, 30_000, 40.0), (1, 240_000, 10.0), (2, 300_000, 50.0)])
    result = harness.run([(1, 31_000, 80.0), (1, 241_000, 30.0)])
    expected = [(30, 60.0), (240, 20.0), (300, 50.0)]
    assert_rows_equal(
        result.selectExpr("unix_seconds(window_start)", "route_avg"), expected
    )


@pytest.mark.parametrize(
    "job", [RouteMeans(), SensorBoard()], ids=["aggregate", "board"]
)
def test_nanosecond_timestamp_is_quarantined(spark, tmp_path, job):
    harness = JobHarness(spark, tmp_path, job, "speed_events")
    assert harness.run([(1, 0, 40.0), (2, 1_741_734_000 * 10**9, 50.0)]).count() == 1
    quarantine = harness.read("quarantine").select(
        "sensor_id", "ts_ms", "speed_kmh", "reason"
    )
    assert_rows_equal(
        quarantine, [(2, 1_741_734_000 * 10**9, 50.0, "time_out_of_range")]
    )


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    harness = JobHarness(spark.newSession(), tmp_path, RouteMeans(), "speed_events")
    harness.run([(1, 0, 40.0)])
    assert (
        "RocksDBStateStoreProvider" in Path(harness.progress, "offsets/0").read_text()
    )
    assert harness.spark.conf.get(conf_key, None) is None


def test_moving_means_are_written_once_and_flushed_for_idle_sensors(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, LiveMovingMeans(disorder_s=0), "sensor_readings"
    )
    assert_rows_equal(harness.run([], [make_reading(0, 10, 1, [10.0], 10)]), [])
    result = harness.run(
        [
            make_reading(1, 7, 1, [20.0], 12),
            make_reading(2, 6, 1, [99.0], 12),
            make_reading(3, 90, 2, [5.0], 16),
        ]
    )
    assert_rows_equal(result.select("seq", "avg_speed"), [(1, 72.0), (0, 54.0)])
    assert_rows_equal(harness.read("set_aside").select("seq"), [(2,)])
    harness.run(end_of_input=True)
    raw_output = spark.read.parquet(f"{harness.output}/moving_means")
    assert_rows_equal(raw_output.select("seq"), [(0,), (1,), (3,)])


def test_late_lines_update_alert_reports(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, JamAlertJob(), "sensor_lines")
    lines = [
        make_sensor_line(10, 1, 10, 30),
        make_sensor_line(10, 2, 10, 30),
        make_sensor_line(10, "K", 1),
        "noise",
    ]
    harness.run([(line_id, "a.log", line) for line_id, line in enumerate(lines)])
    initial_alerts = [
        "SpeedDrop: 10000;1;36.0;72.0;36.0",
        "SpeedDrop: 10000;2;36.0;72.0;36.0",
    ]
    assert harness.lines("alert_report") == initial_alerts
    quarantine = harness.read("quarantine").select("line_id", "reason")
    assert_rows_equal(quarantine, [(2, "bad_sensor"), (3, "too_short")])

    retracting_line = make_sensor_line(5, 1, *[20] * 9)
    alerting_line = make_sensor_line(29, 2, 20)
    result = harness.run([(4, "b.log", retracting_line), (5, "b.log", alerting_line)])
    assert_rows_equal(result.select("line_id", "pos"), [(1, 1), (5, 0)])
    assert harness.lines("withdrawn_log") == initial_alerts[:1]
    assert harness.lines("raised_log") == [
        *initial_alerts,
        "SpeedDrop: 29000;2;36.0;72.0;36.0",
    ]
    assert harness.lines("alert_report") == harness.lines("raised_log")[1:]


def test_streams_plain_text_logs_without_deduplicating(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, JamAlertJob(plain_text=True), "sensor_lines")
    lines = [
        make_sensor_line(0, 1, 10),
        make_sensor_line(1, 1, 40),
        make_sensor_line(1, 1, 40),
    ]
    Path(harness.source, "gate.log").write_text("\n".join(lines))
    assert_rows_equal(harness.run().select("max_speed"), [(90.0,), (108.0,)])


def test_instant_job_reports_means_and_routes(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, InstantRouteJob(), "sensor_lines")
    harness.run(
        [
            (0, "a.log", make_sensor_line(1, 1, 5, 15)),
            (1, "a.log", make_sensor_line(1, 2, 20)),
        ]
    )
    assert harness.lines("mean_report") == [
        "AverageSpeed: 1000;1;36.0",
        "AverageSpeed: 1000;2;72.0",
    ]
    assert harness.lines("route_report") == [
        "Time: 1970-01-01T00:00:01Z, Average: 54.0"
    ]


def test_late_reading_merges_two_episodes(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, JamEpisodes(), "sensor_readings")
    readings = make_on_time_readings(
        (3_580, 1, [1.0, 40.0]), (3_620, 1, [1.0, 40.0]), (3_600, 1, [40.0])
    )
    assert harness.run(readings[:2]).count() == 2
    assert_rows_equal(
        harness.run(readings[2:]).select("start_ms", "end_ms"), [(3_580_000, 3_620_000)]
    )


def test_late_readings_split_and_close_reporting_gaps(spark, tmp_path):
    def select_gaps(df):
        return df.selectExpr("sensor_id", "bigint(silent_from)", "bigint(resumed_ts)")

    harness = JobHarness(spark, tmp_path, SilentSensors(), "sensor_readings")
    result = harness.run(
        make_on_time_readings((0, 1, []), (500, 1, None), (319, 2, [1.0]))
    )
    assert_rows_equal(select_gaps(result), [(1, 0, 500), (2, 319, None)])
    result = harness.run([], make_on_time_readings((181, 1, []), (320, 2, [])))
    assert_rows_equal(select_gaps(result), [(1, 0, 181), (1, 181, 500)])
    assert_rows_equal(
        select_gaps(harness.run(make_on_time_readings((1, 1, [])))), [(1, 181, 500)]
    )


def test_every_typed_reading_is_stored_or_quarantined_exactly_once(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, LandReadings(), "sensor_readings")
    readings = awkward_rows()["sensor_readings"]
    harness.run(readings[::2], readings[1::2])
    stored = harness.read("readings")
    quarantine = harness.read("quarantine")
    assert_rows_equal(
        stored.drop("event_date").union(quarantine.drop("reason")), readings
    )
    assert quarantine.filter("reason IS NULL").isEmpty()
