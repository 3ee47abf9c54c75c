"""Tests that the data held by each task is bounded regardless of input distribution."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from roadpace.operators import alerts
from roadpace.operators.trailing import Series
from roadpace.plans.catalog import all_queries, get_reference_sql
from roadpace.streaming import episodes, moving
from tests.compare import assert_matches_sql
from tests.tables import SECOND, make_on_time_readings, write_table
from tests.test_task_sizes import run_marker_job

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
JOBS = [
    episodes.JamEpisodes,
    moving.LiveJamAlerts,
    moving.LiveMovingMeans,
]
DATAFRAME_OPERATORS = [
    (alerts.speed_ranges, 0),
    (alerts.jam_alerts, 1),
    (alerts.fall_alerts, 1),
    (alerts.moving_speeds, 0),
]
ALERT_QUERIES = [
    "jam_spread_upstream",
    "alert_report_match",
]


@pytest.fixture
def heavy_files(spark):
    """Set a 16 MB file open cost and pack partitions as if files far outnumbered cores."""
    overrides = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.minPartitionNum": "1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize("job", JOBS)
def test_backfill_limits_files_sorted_per_task(spark, heavy_files, tmp_path, job):
    readings = make_on_time_readings(
        *((second, second % 7, [10.0]) for second in range(80))
    )
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.mkdir()
    for n in range(8):
        write_table(
            source / f"{n}.parquet", "sensor_readings", readings[n * 10 : n * 10 + 10]
        )
    job().run(
        spark, str(source), str(output), str(tmp_path / "progress"), end_of_input=True
    )
    rows_per_task = [
        pq.read_metadata(part_file).num_rows
        for part_file in output.glob("readings/*/*/*.parquet")
    ]
    assert sum(rows_per_task) == 80 and max(rows_per_task) <= 20
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(alerts, "Series", partial(Series, crowded_rows=200))


def count_rows_per_partition(df):
    return [n for _, n in df.groupBy(spark_partition_id()).count().collect()]


def make_slowdown_readings(spark, n_sensors, n_speeds):
    """Build one reading per sensor in which every speed after the first triggers an alert."""
    speeds_expr = f"concat(array(40D), array_repeat(1D, {n_speeds - 1})) AS speeds"
    columns = "id AS seq", "timestamp_seconds(id) AS ts", "id AS sensor_id", speeds_expr
    return spark.range(n_sensors).selectExpr(*columns)


@pytest.mark.parametrize(("operator", "n_quiet"), DATAFRAME_OPERATORS)
def test_rows_per_task_are_bounded_for_large_speed_arrays(
    spark, small_tasks, operator, n_quiet
):
    rows_per_task = count_rows_per_partition(
        operator(make_slowdown_readings(spark, 300, 120))
    )
    assert sum(rows_per_task) == 300 * (120 - n_quiet) and max(rows_per_task) < 4_500


def test_oversized_reading_is_split_across_partitions_in_order(spark, small_tasks):
    readings_df = make_slowdown_readings(spark, 1, 6_000).union(
        make_slowdown_readings(spark, 300, 1).filter("seq > 0")
    )
    ranges_df = alerts.speed_ranges(readings_df).withColumn(
        "task", spark_partition_id()
    )
    actual = sorted(row for row in ranges_df.collect() if row.seq == 0)
    expected_means = [3.6 * (40 + pos) / (pos + 1) for pos in range(6_000)]
    assert [row.avg_speed for row in actual] == pytest.approx(expected_means)
    assert [row.min_speed for row in actual] == pytest.approx(expected_means)
    assert [row.max_speed for row in actual] == pytest.approx([144.0] * 6_000)
    assert len({row.task for row in actual}) >= 4


def test_skewed_sensor_timestamps_are_split_across_partitions(spark, small_tasks):
    columns = (
        "id AS seq",
        "timestamp_millis(id * 100 - 5000) AS ts",
        "array(id + 1D) AS speeds",
    )
    readings_df = spark.range(4_900).selectExpr(*columns, "id div 4900 AS sensor_id")
    latest_means_df = alerts.compute_latest_means(readings_df)
    expected_means = [3.6 * (max(n - 299, 1) + n) / 2 for n in range(1, 4_901)]
    assert [
        row.avg_speed for row in sorted(latest_means_df.collect())
    ] == pytest.approx(expected_means)
    assert (
        max(count_rows_per_partition(latest_means_df.filter("avg_speed > 0")))
        < 4_900 / 3
    )


@pytest.mark.parametrize("name", ALERT_QUERIES)
def test_alert_query_task_count_scales_with_speed_array_size(
    spark, small_tasks, tmp_path, name
):
    sensors = range(100)
    tables = {
        "sensor_readings": make_on_time_readings(
            *((200 - n, n, [40.0] + [1.0] * 599) for n in sensors)
        ),
        "sensor_sites": [(n, 1, n + 1, 500, 100) for n in sensors],
        "jam_reports": [(n, n, 80 * SECOND, 150 * SECOND) for n in sensors],
    }
    for table, rows in tables.items():
        write_table(tmp_path / f"{table}.parquet", table, rows)
    query = all_queries()[name]
    tracker = spark.sparkContext.statusTracker()
    first_job_id = run_marker_job(spark, f"before long {name}")
    assert_matches_sql(
        query(spark, str(tmp_path)), get_reference_sql(query), str(tmp_path)
    )
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, run_marker_job(spark, f"after long {name}")),
    )
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 60_000 / max(stage.numTasks for stage in stages if stage) <= 2_400
