"""Tests for ML models: holdout accuracy, data leakage and edge-case input."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from roadpace.functions.times import epoch_us
from roadpace.learning.faults import rank_for_maintenance, compute_fault_metrics
from roadpace.learning.forecast import forecast_speeds
from roadpace.learning.jams import score_jams
from roadpace.learning.neighbours import estimate_from_neighbours
from roadpace.learning.profiles import cluster_profiles
from roadpace.plans import estimates
from roadpace.plans.estimates import DEFAULT_TRAIN_UNTIL
from roadpace.plans.inputs import read_usable_events
from roadpace.plans.shared_sql import EVENTS_SQL, event_means_sql
from roadpace.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.tables import SECOND, make_df

EPOCH = "1970-01-01T00:00:00Z"
TRAIN_UNTIL_US = epoch_us(DEFAULT_TRAIN_UNTIL)
PERIODS = [
    ("larger_dir", DEFAULT_TRAIN_UNTIL),
    ("awkward_dir", EPOCH),
    pytest.param("awkward_dir", "1960-01-01T00:00:00Z", id="nothing to learn from"),
]


def with_slowdown_from(speeds, from_us):
    return speeds.withColumn(
        "speed_kmh", expr(f"if(unix_micros(ts) < {from_us}, speed_kmh, 3D)")
    )


@pytest.mark.parametrize(("tables", "until"), PERIODS)
def test_every_window_with_predecessor_has_finite_forecast(
    spark, request, tables, until
):
    data_dir = request.getfixturevalue(tables)
    forecast = estimates.forecast_sensor_speed(spark, data_dir, until)
    sql = f"""WITH {event_means_sql(300)}
        SELECT b.sensor_id, b.window_start, a.avg_speed AS previous_speed,
               b.avg_speed AS actual_speed
        FROM means a JOIN means b
            ON a.sensor_id = b.sensor_id AND a.window_start + INTERVAL 5 MINUTE = b.window_start
        WHERE epoch_us(b.window_start) >= {epoch_us(until)}"""
    assert_matches_sql(forecast.drop("predicted_speed"), sql, data_dir)
    assert all(math.isfinite(row.predicted_speed) for row in forecast.collect())


def test_forecast_beats_persistence_baseline(spark, larger_dir):
    forecast = estimates.forecast_sensor_speed(spark, larger_dir)
    model_rmse, baseline_rmse = forecast.selectExpr(
        "sqrt(avg(pow(predicted_speed - actual_speed, 2)))",
        "sqrt(avg(pow(previous_speed - actual_speed, 2)))",
    ).first()
    assert model_rmse < 0.9 * baseline_rmse


def test_forecast_has_no_leakage_from_target_window(spark, sample_dir):
    speeds = read_usable_events(spark, sample_dir)
    start_us = TRAIN_UNTIL_US + 600 * SECOND

    def forecast_until_cutoff(df):
        forecast = forecast_speeds(df, DEFAULT_TRAIN_UNTIL).drop("actual_speed")
        return forecast.filter(f"unix_micros(window_start) <= {start_us}")

    assert_rows_equal(
        forecast_until_cutoff(with_slowdown_from(speeds, start_us)),
        collect_rows(forecast_until_cutoff(speeds)),
    )


@pytest.mark.parametrize(("tables", "until"), PERIODS)
def test_every_minute_with_neighbour_data_has_estimate(spark, request, tables, until):
    data_dir = request.getfixturevalue(tables)
    estimated = estimates.estimate_silent_sensors(spark, data_dir, until)
    sql = f"""WITH {event_means_sql(60)},
        usual AS (
            SELECT sensor_id, avg(kmh) AS usual_speed FROM usable
            WHERE epoch_us(ts) < {epoch_us(until)} GROUP BY ALL),
        heard AS (
            SELECT DISTINCT a.sensor_id, window_start
            FROM sensor_sites a JOIN sensor_sites b ON a.sensor_id != b.sensor_id
                AND (a.next_sensor_id = b.sensor_id OR b.next_sensor_id = a.sensor_id)
            JOIN means m ON m.sensor_id = b.sensor_id
            WHERE epoch_us(window_start) >= {epoch_us(until)})
        SELECT sensor_id, window_start, usual_speed, avg_speed AS actual_speed
        FROM heard JOIN usual USING (sensor_id) LEFT JOIN means USING (sensor_id, window_start)"""
    assert_matches_sql(estimated.drop("estimated_speed"), sql, data_dir)
    assert all(0 < row.estimated_speed < math.inf for row in estimated.collect())


def test_neighbour_estimate_beats_historical_mean_baseline(spark, data_root):
    estimated = estimates.estimate_silent_sensors(spark, str(data_root / "sf0.1"))
    model_rmse, baseline_rmse = estimated.selectExpr(
        "sqrt(avg(pow(estimated_speed - actual_speed, 2)))",
        "sqrt(avg(pow(usual_speed - actual_speed, 2)))",
    ).first()
    assert model_rmse < 0.85 * baseline_rmse


def test_estimate_has_no_leakage_from_target_sensor_holdout_speeds(spark, sample_dir):
    speeds = read_usable_events(spark, sample_dir)
    sites = read_table(spark, sample_dir, "sensor_sites")

    def estimate_target_sensor(df):
        estimated = estimate_from_neighbours(df, sites, DEFAULT_TRAIN_UNTIL)
        return estimated.filter("sensor_id = 2").drop("actual_speed")

    masked_speeds = speeds.filter(
        f"sensor_id != 2 OR unix_micros(ts) < {TRAIN_UNTIL_US}"
    )
    assert (expected := collect_rows(estimate_target_sensor(speeds)))
    assert_rows_equal(estimate_target_sensor(masked_speeds), expected)


@pytest.mark.parametrize(("tables", "until"), PERIODS)
def test_every_holdout_minute_has_label_and_score(spark, request, tables, until):
    data_dir = request.getfixturevalue(tables)
    scored = estimates.classify_jam_windows(spark, data_dir, until)
    sql = f"""WITH {event_means_sql(60)}
        SELECT sensor_id, window_start, EXISTS (
            FROM jam_reports r WHERE r.sensor_id = means.sensor_id
            AND epoch_us(window_start) + 30000000 BETWEEN epoch_us(start_ts) AND epoch_us(end_ts)
        ) AS reported
        FROM means WHERE epoch_us(window_start) >= {epoch_us(until)}"""
    assert_matches_sql(scored.drop("jam_score"), sql, data_dir)
    assert all(0 <= row.jam_score <= 1 for row in scored.collect())


def test_jam_classifier_has_high_roc_auc(spark, larger_dir):
    scored = estimates.classify_jam_windows(spark, larger_dir).collect()
    pos_scores = np.array([[row.jam_score] for row in scored if row.reported])
    neg_scores = np.array([row.jam_score for row in scored if not row.reported])
    assert (
        np.mean(pos_scores > neg_scores) + np.mean(pos_scores == neg_scores) / 2 > 0.93
    )


def test_jam_score_has_no_leakage_from_future_speeds_or_labels(spark, sample_dir):
    speeds = read_usable_events(spark, sample_dir)
    end_us = TRAIN_UNTIL_US + 600 * SECOND
    reports = read_table(spark, sample_dir, "jam_reports")
    future_reports = make_df(
        spark,
        "jam_reports",
        [(n, n, TRAIN_UNTIL_US, 2 * TRAIN_UNTIL_US) for n in range(9)],
    )

    def score_before_cutoff(df, labels):
        scored = score_jams(df, labels, DEFAULT_TRAIN_UNTIL).drop("reported")
        return scored.filter(f"unix_micros(window_start) < {end_us}")

    actual = score_before_cutoff(
        with_slowdown_from(speeds, end_us), reports.union(future_reports)
    )
    assert_rows_equal(actual, collect_rows(score_before_cutoff(speeds, reports)))


def compute_exact_profiles(data_dir):
    sql = f"""WITH {EVENTS_SQL}
        SELECT sensor_id, hour(ts) * 4 + minute(ts) // 15,
               if(count(*) < 10, 1, avg(kmh) / any_value(overall))
        FROM (SELECT *, avg(kmh) OVER (PARTITION BY sensor_id) AS overall FROM usable)
        GROUP BY ALL"""
    profiles = {}
    for sensor_id, slot, value in collect_rows(run_sql(sql, data_dir)):
        profiles.setdefault(sensor_id, np.ones(96))[slot] = value
    return profiles


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_clusters_are_compact_and_centroid_distances_are_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_profiles = compute_exact_profiles(data_dir)
    clustered = estimates.cluster_sensor_profiles(spark, data_dir)
    sensor_ids, _, labels, distances = map(
        np.array, zip(*collect_rows(clustered), strict=True)
    )
    assert sorted(sensor_ids) == sorted(exact_profiles) and set(labels) == {0, 1, 2, 3}
    profiles = np.array([exact_profiles[sensor_id] for sensor_id in sensor_ids])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert (distances**2).sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("rare", "n_clusters"), [([], 1), ([2.0], 2), ([1.000001, 1.001, 1_000.0], 4)]
)
def test_cluster_count_matches_distinct_profiles_up_to_k(spark, rare, n_clusters):
    rows = [
        (sensor_id, 10, [value, 1.0])
        for sensor_id, value in enumerate([1.0] * 50 + rare)
    ]
    profiles = spark.createDataFrame(
        rows, "sensor_id int, n_speeds int, profile array<double>"
    )
    clustered = cluster_profiles(profiles).collect()
    assert len({row.cluster_id for row in clustered}) == n_clusters
    assert max(row.distance for row in clustered) < 1e-12


def test_injected_faults_rank_above_healthy_sensors(spark):
    faults = {
        3: "rejected_share",
        8: "delayed_share",
        13: "ahead_share",
        18: "frozen_share",
        23: "spike_share",
        28: "silent_share",
        33: "neighbour_gap",
    }
    rng, readings = random.Random(8), []
    for sensor_id in set(range(40)) - {28}:
        for arrival_us in range(0, 1_800 * SECOND, 20 * SECOND):
            speeds = [rng.gauss(20, 1) for _ in range(3)]
            faulty_speeds = {3: [-1.0], 18: [19.0] * 3, 23: [*speeds, 90.0]}
            speeds = (
                faulty_speeds.get(sensor_id, speeds) if rng.random() < 0.5 else speeds
            )
            speeds = [speed / 2 for speed in speeds] if sensor_id == 33 else speeds
            ts = arrival_us + {8: -3_600, 13: 60}.get(sensor_id, -1) * SECOND
            readings.append((len(readings), ts, sensor_id, speeds, arrival_us))
    sites = make_df(spark, "sensor_sites", [(n, 0, n + 1, 100, 80) for n in range(40)])
    fault_metrics = compute_fault_metrics(
        make_df(spark, "sensor_readings", readings), sites
    )
    ranked = sorted(
        rank_for_maintenance(fault_metrics).collect(), key=lambda row: row.priority
    )
    assert len(ranked) == 40
    assert {row.sensor_id: row.main_symptom for row in ranked[:7]} == faults
    for row in ranked:
        assert row.priority == 1 + sum(
            other.fault_score > row.fault_score for other in ranked
        )


def test_every_known_sensor_has_finite_fault_score(spark, awkward_dir):
    ranked = estimates.score_faulty_sensors(spark, awkward_dir).collect()
    assert sorted(row.sensor_id for row in ranked) == list(range(1, 11))
    assert all(math.isfinite(row.fault_score) for row in ranked)


def test_sensors_with_fault_tickets_rank_higher(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ticketed_ids = set(run_sql("FROM sensor_faults", data_dir)["sensor_id"].to_pylist())
    ranked = (
        estimates.score_faulty_sensors(spark, data_dir).orderBy("priority").collect()
    )
    has_ticket = [row.sensor_id in ticketed_ids for row in ranked]
    assert np.mean(has_ticket[:100]) > 1.5 * np.mean(has_ticket)
