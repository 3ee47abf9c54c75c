"""Tests for traffic flow, delay, speeding and queue heads against hand-computed results."""

import pytest

from roadpace.operators.means import compute_sensor_means
from roadpace.operators.readings import filter_usable_events
from roadpace.operators.traffic import (
    find_queue_heads,
    compute_route_delays,
    count_speeding_vehicles,
    compute_traffic_states,
)
from tests.compare import assert_rows_equal
from tests.tables import SECOND, make_df

MINUTE_MS = 60_000


@pytest.fixture
def sites(spark):
    """Return a route 1 -> 2 -> 3 of 2 km segments, the last of which has no speed limit."""
    rows = [(1, 7, 2, 2_000, 100), (2, 7, 3, 2_000, 100), (3, 7, None, 2_000, None)]
    return make_df(spark, "sensor_sites", rows)


@pytest.fixture
def speeds(spark):
    return lambda *events: filter_usable_events(make_df(spark, "speed_events", events))


def test_density_uses_harmonic_mean_speed(speeds):
    states_df = compute_traffic_states(
        speeds((1, 0, 30.0), (1, 299_999, 60.0), (1, 5, None))
    )
    assert_rows_equal(states_df, [(0, 1, 2, 24.0, 45.0, 40.0, 0.6)])


def test_speeding_does_not_offset_earlier_delay(speeds, sites):
    states_df = compute_traffic_states(
        speeds((1, 0, 20.0), (1, 5 * MINUTE_MS, 200.0), (3, 0, 1.0))
    )
    assert_rows_equal(compute_route_delays(states_df, sites), [(7, 0, 4.0, 0.11, 0.08)])


def test_speeding_thresholds_are_exclusive(speeds, sites):
    speeds_kmh = (99.0, 100.0, 100.01, 110.0, 110.5, 120.0, 120.01, 1e300)
    report_df = count_speeding_vehicles(
        speeds(*((1, 0, speed) for speed in speeds_kmh), (3, 0, 500.0)), sites
    )
    assert_rows_equal(report_df, [(1, 100, 8, 6, 4, 2, 0.75)])


def test_queue_head_is_furthest_downstream_slow_sensor(speeds, sites):
    speeds_by_minute = {
        0: (20, 25, 90),
        1: (20, 15, 90),
        2: (20, 20, 50),
        3: (20, 80, 90),
    }
    events = [
        (sensor, minute * MINUTE_MS, float(speed))
        for minute, sensor_speeds in speeds_by_minute.items()
        for sensor, speed in enumerate(sensor_speeds, 1)
    ]
    queue_heads_df = find_queue_heads(
        compute_sensor_means(speeds(*events), width_s=60), sites, width_s=60
    )
    expected = [
        (2, 3, 0, 120 * SECOND, 2, 15.0),
        (1, 2, 180 * SECOND, 240 * SECOND, 1, 20.0),
    ]
    assert_rows_equal(queue_heads_df, expected)
