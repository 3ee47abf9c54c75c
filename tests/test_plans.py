"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from roadpace.plans import (
    alerts,
    cleaning,
    health,
    records,
    roads,
    series,
    storage,
    windows,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (cleaning.parse_readings, 0),
        (cleaning.encode_readings, 0),
        (storage.generate_readings, 0),
        (windows.tumbling_sensor_avg, 1),
        (windows.event_vs_arrival_means, 1),
        (windows.anchored_window_avg, 1),
        (windows.route_avg_tumbling, 2),
        (alerts.sliding_sensor_avg, 1),
        (alerts.speed_drop_alerts, 1),
        (alerts.latest_sensor_avg, 2),
        (series.fill_window_gaps, 2),
        (health.stuck_sensor_runs, 1),
    ],
)
def test_core_queries_run_in_jvm_with_expected_shuffle_count(
    plan_of, query, n_shuffles
):
    plan = plan_of(query)
    assert plan.count("Exchange") == n_shuffles
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        alerts.alert_report_match,
        alerts.jam_spread_upstream,
        records.consumer_lag,
        series.route_avg_carried,
        windows.route_avg_anchored,
    ],
)
def test_range_queries_avoid_cartesian_and_nested_loop_joins(plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query))


def test_threshold_sweep_shuffles_readings_once_for_all_widths(plan_of):
    post_shuffle, _, pre_shuffle = plan_of(alerts.alert_threshold_sweep).rpartition(
        "Exchange"
    )
    assert (
        "explode([15000,30000,60000])" in post_shuffle and "width_ms" not in pre_shuffle
    )


def test_lateness_sweep_scans_readings_once_after_computing_totals(plan_of):
    assert plan_of(health.lateness_loss_sweep).count("speeds:array<double>") == 1


def test_delay_profile_semi_joins_bins_before_aggregating(plan_of):
    assert (
        "LeftSemi"
        in plan_of(health.arrival_delay_profile).rpartition("partial_count")[2]
    )


def test_means_prune_and_aggregate_before_shuffle(plan_of):
    pre_shuffle = plan_of(windows.tumbling_sensor_avg).partition("Exchange")[2]
    assert "partial_sum" in pre_shuffle
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(sensor_id)" in pre_shuffle
    assert (
        "ReadSchema: struct<ts:timestamp,sensor_id:bigint,speeds:array<double>>"
        in pre_shuffle
    )


def test_filtered_lines_are_parsed_only_once(plan_of):
    assert plan_of(cleaning.rewrite_lines_kmh).count("RLIKE") == 2


def test_slowest_sensors_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of(roads.slowest_sensors))
