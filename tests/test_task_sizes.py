"""Tests that trailing-window queries scale their task count with input size and stay correct."""

import random
import time
from functools import partial

import pytest

from roadpace.operators.trailing import Series
from roadpace.plans.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql
from tests.tables import SECOND, make_on_time_readings, write_table

N_READINGS = 3_000
LOW_SKEW_THRESHOLD_SERIES = partial(Series, crowded_rows=90)
QUERIES = [
    "alert_threshold_sweep",
    "stream_jam_episodes",
    "stream_speed_drop",
    "sliding_avg_range",
    "speed_drop_alerts",
    "speed_fall_alerts",
    "jam_spread_upstream",
    "alert_report_match",
    "stream_sliding_avg",
    "route_avg_instant",
    "latest_sensor_avg",
    "sliding_sensor_avg",
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write synthetic traffic for many sensors, one with a burst of readings in one millisecond."""
    rng, sensors = random.Random(5), range(100)
    reading_keys = [
        (rng.uniform(0, 200), rng.choice(sensors)) for _ in range(N_READINGS)
    ]
    reading_keys += [(100, 2)] * 150
    tables = {
        "sensor_readings": make_on_time_readings(
            *((*key, [rng.uniform(1, 40)]) for key in reading_keys)
        ),
        "sensor_sites": [(sensor, 1, sensor + 1, 500, 100) for sensor in sensors],
        "jam_reports": [
            (sensor, sensor, 80 * SECOND, 150 * SECOND) for sensor in sensors
        ],
    }
    data_dir = tmp_path_factory.mktemp("busy")
    for table, rows in tables.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def run_marker_job(spark, job_group):
    """Run a trivial Spark job and return its ID. Job IDs increase across all threads."""
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1, numPartitions=1).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    for _ in range(200):
        if job_ids := context.statusTracker().getJobIdsForGroup(job_group):
            return max(job_ids)
        time.sleep(0.05)
    raise TimeoutError(f"no job was reported for {job_group}")


@pytest.mark.parametrize("name", QUERIES)
def test_task_count_scales_with_reading_count(spark, monkeypatch, busy_dir, name):
    monkeypatch.setattr("roadpace.operators.alerts.Series", LOW_SKEW_THRESHOLD_SERIES)
    query = all_queries()[name]
    tracker = spark.sparkContext.statusTracker()
    first_job_id = run_marker_job(spark, f"before {name}")
    assert_matches_sql(query(spark, busy_dir), get_reference_sql(query), busy_dir)
    jobs = map(
        tracker.getJobInfo, range(first_job_id, run_marker_job(spark, f"after {name}"))
    )
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    max_tasks = max(stage.numTasks for stage in stages if stage)
    assert N_READINGS / max_tasks <= 2 * LOW_SKEW_THRESHOLD_SERIES().crowded_rows
