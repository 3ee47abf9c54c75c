"""Tests that sketch estimates stay within their stated error bounds."""

import math

import pytest

from roadpace.operators.sketches import (
    approx_count_sensors,
    find_heavy_hitter_sensors,
    estimate_hourly_percentiles,
    build_route_sketches,
)
from roadpace.plans import estimates
from roadpace.plans.shared_sql import EVENTS_SQL, window_sql
from tests.compare import collect_rows, run_sql
from tests.tables import make_df


def assert_within_rank_tolerance(estimate, sorted_values, percent, slack):
    n = len(sorted_values)
    min_rank = math.floor((percent - slack) * n / 100)
    max_rank = math.ceil((percent + slack) * n / 100)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_sensor_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"WITH {EVENTS_SQL} SELECT sensor_id, list(kmh ORDER BY kmh) FROM usable GROUP BY ALL"
    speeds_by_sensor = dict(collect_rows(run_sql(sql, data_dir)))
    actual = collect_rows(estimates.approx_speed_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (s, len(v)) for s, v in speeds_by_sensor.items()
    )
    for sensor, _, *percentiles in actual:
        for estimate, percent in zip(percentiles, (15, 50, 85), strict=True):
            assert_within_rank_tolerance(
                estimate, speeds_by_sensor[sensor], percent, slack=1
            )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_route_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""WITH {EVENTS_SQL}
        SELECT route_id, {window_sql(width_s=3600)}, list(kmh ORDER BY kmh)
        FROM usable JOIN sensor_sites USING (sensor_id) GROUP BY ALL"""
    speeds_by_route_hour = {
        (route, hour): speeds
        for route, hour, speeds in collect_rows(run_sql(sql, data_dir))
    }
    actual = collect_rows(estimates.approx_route_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in speeds_by_route_hour.items()
    )
    for route, hour, _, *percentiles in actual:
        for estimate, percent in zip(percentiles, (50, 85), strict=True):
            assert_within_rank_tolerance(
                estimate, speeds_by_route_hour[route, hour], percent, slack=2
            )


def test_route_sketch_size_is_bounded(spark):
    speeds_df = spark.range(1_000_000).selectExpr(
        "id % 2 AS sensor_id", "timestamp_seconds(0) AS ts", "double(id) AS speed_kmh"
    )
    sites_df = make_df(spark, "sensor_sites", [(0, 5, None, 1, 1), (1, 5, None, 1, 1)])
    sketches_df = build_route_sketches(speeds_df, sites_df)
    assert len(sketches_df.first().summary) < 25_000
    assert estimate_hourly_percentiles(sketches_df).first().p85 == pytest.approx(
        850_000, abs=20_000
    )


def test_approx_sensor_count_is_accurate_at_high_cardinality(spark):
    readings_df = spark.range(600_000).selectExpr("id div 2 AS sensor_id")
    (estimate,) = readings_df.agg(approx_count_sensors()).first()
    assert estimate == pytest.approx(300_000, rel=0.05)


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = {row.sensor_id: row.approx_readings for row in actual}
    assert len(approx_counts) == len(actual) and {row.n_total for row in actual} == {
        total
    }
    assert {sensor for sensor, n in exact_counts.items() if n > total / 100} <= set(
        approx_counts
    )
    for sensor, estimate in approx_counts.items():
        assert (
            exact_counts[sensor] >= total / 200 >= abs(estimate - exact_counts[sensor])
        )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_heavy_hitters_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT sensor_id, count(*) FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY ALL"
    actual = estimates.approx_busiest_sensors(spark, data_dir).collect()
    assert_heavy_hitters(actual, dict(collect_rows(run_sql(sql, data_dir))))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    hot_key_cases = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 201 = 2 THEN -3"
    readings_df = spark.range(200_000).selectExpr(
        f"{hot_key_cases} ELSE id END AS sensor_id"
    )
    exact_counts = dict(collect_rows(readings_df.groupBy("sensor_id").count()))
    assert_heavy_hitters(find_heavy_hitter_sensors(readings_df).collect(), exact_counts)
