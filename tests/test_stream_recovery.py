"""Tests that batch boundaries, restarts and crashes do not affect final streaming results."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from roadpace.cli import main
from roadpace.jobs.anchored_route import AnchoredRouteJob
from roadpace.jobs.line_frames import InstantRouteJob, JamAlertJob
from roadpace.jobs.topic_windows import (
    ArrivalMeanJob,
    GroupedSpeedsJob,
    TumblingSpeedJob,
)
from roadpace.plans import jobs, records, streams
from roadpace.plans.shared_sql import READINGS_SQL, window_sql
from roadpace.sources.files import Location
from roadpace.sources.store import Store
from roadpace.streaming.closing import ClosedWindowMeans
from roadpace.streaming.episodes import JamEpisodes
from roadpace.streaming.landing import DeduplicateReadings, LandReadings
from roadpace.streaming.moving import LiveJamAlerts, LiveMovingMeans
from roadpace.streaming.records import ArchiveRecords
from roadpace.streaming.sensors import SensorBoard, SilentSensors
from roadpace.streaming.windows import (
    ActiveSensors,
    AnchoredMeans,
    NamedRouteMeans,
    RevisedMeans,
    RouteMeans,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeds import JobHarness
from tests.tables import awkward_rows, make_on_time_readings

# The approximate distinct count of sensors is exact at this low cardinality.
ACTIVE_SENSORS_SQL = f"""
WITH {READINGS_SQL}
SELECT {window_sql(width_s=300)} AS window_start, count(*) AS n_readings,
       count(DISTINCT sensor_id) AS approx_sensors
FROM valid GROUP BY ALL"""

ORDER_INDEPENDENT_CASES = [
    (TumblingSpeedJob(), "topic_records", jobs.TUMBLING_SPEED_JOB_SQL),
    (GroupedSpeedsJob(), "topic_records", jobs.GROUPED_SPEEDS_JOB_SQL),
    (AnchoredRouteJob(), "topic_records", jobs.ANCHORED_ROUTE_JOB_SQL),
    (ArrivalMeanJob(), "topic_records", jobs.ARRIVAL_MEAN_JOB_SQL),
    (JamAlertJob(), "sensor_lines", jobs.JAM_ALERT_JOB_SQL),
    (InstantRouteJob(), "sensor_lines", jobs.INSTANT_ROUTE_JOB_SQL),
    (ArchiveRecords(), "topic_records", records.ARCHIVE_TOPIC_ONCE_SQL),
    (LandReadings(), "sensor_readings", streams.SOURCE_TYPED_SQL),
    (DeduplicateReadings(), "sensor_readings", streams.STREAM_DROP_RESENDS_SQL),
    (RevisedMeans(), "sensor_readings", streams.STREAM_LATE_DATA_SQL),
    (RouteMeans(), "speed_events", streams.STREAM_ROUTE_AVG_SQL),
    (
        AnchoredMeans(anchor=streams.DEFAULT_ANCHOR),
        "speed_events",
        streams.STREAM_ANCHORED_AVG_SQL,
    ),
    (ActiveSensors(), "sensor_readings", ACTIVE_SENSORS_SQL),
    (ClosedWindowMeans(), "sensor_readings", streams.STREAM_TUMBLING_AVG_SQL),
    (LiveMovingMeans(), "sensor_readings", streams.STREAM_SLIDING_AVG_SQL),
    (LiveJamAlerts(), "sensor_readings", streams.STREAM_SPEED_DROP_SQL),
    (JamEpisodes(), "sensor_readings", streams.STREAM_JAM_EPISODES_SQL),
    (SensorBoard(), "speed_events", streams.STREAM_SENSOR_BOARD_SQL),
    (SilentSensors(), "sensor_readings", streams.STREAM_SILENT_SENSORS_SQL),
]
ORDER_DEPENDENT_CASES = [
    (
        ClosedWindowMeans(disorder_s=0),
        "sensor_readings",
        streams.STREAM_TUMBLING_AVG_SQL,
    ),
    (LiveJamAlerts(disorder_s=0), "sensor_readings", streams.STREAM_SPEED_DROP_SQL),
    (JamEpisodes(), "sensor_readings", streams.STREAM_JAM_EPISODES_SQL),
    (SilentSensors(), "sensor_readings", streams.STREAM_SILENT_SENSORS_SQL),
    (AnchoredRouteJob(), "topic_records", jobs.ANCHORED_ROUTE_JOB_SQL),
]


def make_job_params(cases):
    return [pytest.param(*case, id=type(case[0]).__name__) for case in cases]


def split_into_thirds(rows, shuffled):
    if shuffled:
        rows = random.Random(1).sample(rows, len(rows))
    size = len(rows) // 3
    return rows[:size], rows[size : 2 * size], rows[2 * size :]


def run_with_restart(harness, shuffled):
    first, second, third = split_into_thirds(awkward_rows()[harness.table], shuffled)
    harness.run(first, second)
    return harness.run(third, end_of_input=True)


@pytest.mark.parametrize(
    ("job", "table", "sql"), make_job_params(ORDER_INDEPENDENT_CASES)
)
def test_out_of_order_input_matches_reference_after_restart(
    spark, tmp_path, awkward_dir, job, table, sql
):
    result_df = run_with_restart(JobHarness(spark, tmp_path, job, table), shuffled=True)
    assert_matches_sql(result_df, sql, awkward_dir)


@pytest.mark.parametrize(
    ("job", "table", "sql"), make_job_params(ORDER_DEPENDENT_CASES)
)
def test_arrival_order_input_matches_reference_after_restart(
    spark, tmp_path, awkward_dir, job, table, sql
):
    result_df = run_with_restart(
        JobHarness(spark, tmp_path, job, table), shuffled=False
    )
    assert_matches_sql(result_df, sql, awkward_dir)


@pytest.mark.parametrize(
    "job", [LiveMovingMeans(), LiveJamAlerts()], ids=["means", "alerts"]
)
def test_out_of_order_input_writes_no_duplicates_to_output_files(spark, tmp_path, job):
    harness = JobHarness(spark, tmp_path, job, "sensor_readings")
    result_df = run_with_restart(harness, shuffled=True).select("seq", "pos")
    raw_output_df = spark.read.parquet(f"{harness.output}/{job.table.name}")
    assert_rows_equal(raw_output_df.select("seq", "pos"), set(collect_rows(result_df)))


def test_named_route_means_match_reference_after_restart(spark, tmp_path, awkward_dir):
    job = NamedRouteMeans(sites=f"{awkward_dir}/sensor_sites.parquet")
    result_df = run_with_restart(
        JobHarness(spark, tmp_path, job, "sensor_readings"), shuffled=True
    )
    assert_matches_sql(result_df, streams.STREAM_NAMED_ROUTE_AVG_SQL, awkward_dir)


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, awkward_dir, monkeypatch, committed
):
    harness = JobHarness(spark, tmp_path, RouteMeans(), "speed_events")
    first, second, third = split_into_thirds(
        awkward_rows()["speed_events"], shuffled=True
    )
    harness.run(first)
    create_marker = Location.create_text

    def simulate_crash(*args):
        if committed:
            create_marker(*args)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(Location, "create_text", simulate_crash)
        harness.run(second)
    assert_matches_sql(harness.run(third), streams.STREAM_ROUTE_AVG_SQL, awkward_dir)


def test_job_resumes_after_output_compaction(spark, tmp_path, awkward_dir, capsys):
    harness = JobHarness(spark, tmp_path, TumblingSpeedJob(), "topic_records")
    first, second, third = split_into_thirds(
        awkward_rows()["topic_records"], shuffled=True
    )
    harness.run(first, second)
    report = harness.lines("route_report")
    main(["compact", harness.output])
    obsolete_paths = [
        path.removeprefix("file:") for path in capsys.readouterr().out.split()
    ]
    assert obsolete_paths and harness.lines("route_report") == report
    result_df = harness.run(third)
    assert not any(
        path in file for path in obsolete_paths for file in result_df.inputFiles()
    )
    assert_matches_sql(result_df, jobs.TUMBLING_SPEED_JOB_SQL, awkward_dir)


def test_running_job_processes_new_input_until_stopped(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, LandReadings(), "sensor_readings")
    locations = harness.source, harness.output, harness.progress
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(harness.job.run, spark, *locations, every_s=0.2)
        try:
            for batch_id in range(2):
                harness.deliver(make_on_time_readings((0, batch_id, [1.0])))
                wait_for_batch(harness, batch_id)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job_future.result().count() == 2


def wait_for_batch(harness, batch_id):
    deadline = time.monotonic() + 120
    while Store(harness.spark, harness.output).state.get("batch_id") != batch_id:
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_empty_source_returns_no_rows_until_files_arrive(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, LandReadings(), "sensor_readings")
    assert harness.run().collect() == []
    assert harness.run(make_on_time_readings((0, 1, [1.0]))).count() == 1


def test_restart_rejects_mismatched_config_checkpoint_or_output(spark, tmp_path):
    job = AnchoredMeans(anchor="1970-01-01T00:00:17Z")
    harness = JobHarness(spark, tmp_path, job, "speed_events")
    harness.run([(1, 0, 50.0)])
    other_dir = str(tmp_path / "elsewhere")
    reconfigured_job = AnchoredMeans(anchor="1970-01-01T00:00:18Z")
    with pytest.raises(ValueError, match="belongs to the job"):
        reconfigured_job.run(spark, harness.source, harness.output, harness.progress)
    with pytest.raises(ValueError, match="another progress folder"):
        job.run(spark, harness.source, harness.output, other_dir)
    with pytest.raises(ValueError, match="does not hold"):
        job.run(spark, harness.source, other_dir, harness.progress)
