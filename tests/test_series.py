"""Tests for sigma clipping, smoothing and change point detection against brute-force references."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpace.operators.clipping import compute_sigma_clipped_means
from roadpace.operators.kernels import find_optimal_segments
from roadpace.operators.means import compute_sensor_means
from roadpace.operators.readings import filter_usable_events
from roadpace.operators.series import smooth_exponentially
from roadpace.plans import series
from roadpace.plans.shared_sql import EVENTS_SQL, event_means_sql, window_sql
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.tables import make_df


def reference_sigma_clip(speeds):
    inliers, iterations = np.array(speeds), 0
    while (
        is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return len(speeds), len(inliers), float(inliers.mean()), iterations


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_clipped_sensor_avg_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""WITH {EVENTS_SQL}
        SELECT sensor_id, {window_sql(width_s=900)}, list(kmh) FROM usable GROUP BY ALL"""
    expected = [
        (*group_key, *reference_sigma_clip(speeds))
        for *group_key, speeds in collect_rows(run_sql(sql, data_dir))
    ]
    assert_rows_equal(series.clipped_sensor_avg(spark, data_dir), expected)


@pytest.mark.parametrize("values_per_row", [1_000, 2], ids=["in rows", "in passes"])
def test_clipping_removes_outliers_iteratively(spark, values_per_row):
    speeds_by_sensor = {
        1: [50.0, 51.0, 52.0] * 10 + [1e2, 1e4, 1e6, 1e12],
        2: [0.1] * 7,
        3: [10.0] * 9 + [20.0],
        4: [10.0] * 10 + [20.0],
        5: [80.0, 81.0, 82.0] * 20 + [1.0, 160.0],
    }
    events = [
        (sensor, 0, speed)
        for sensor, speeds in speeds_by_sensor.items()
        for speed in speeds
    ]
    speeds_df = filter_usable_events(make_df(spark, "speed_events", events))
    expected = [
        (sensor, 0, *reference_sigma_clip(values))
        for sensor, values in speeds_by_sensor.items()
    ]
    assert [row[-1] for row in expected] == [4, 0, 0, 1, 1]
    assert_rows_equal(
        compute_sigma_clipped_means(speeds_df, values_per_row=values_per_row), expected
    )


@pytest.mark.parametrize("values_per_row", [1_000, 2], ids=["in rows", "in passes"])
def test_clipping_does_not_overflow_on_extreme_outliers(spark, values_per_row):
    events = [
        (1, 0, speed) for speed in [50.0, 51.0, 52.0] * 10 + [1e200, 1.7e308, 1.7e308]
    ]
    speeds_df = filter_usable_events(make_df(spark, "speed_events", events))
    assert_rows_equal(
        compute_sigma_clipped_means(speeds_df, values_per_row=values_per_row),
        [(1, 0, 33, 30, 51.0, 2)],
    )


def test_smoothing_handles_multi_day_series_with_long_gaps_and_extreme_value(spark):
    rng = random.Random(4)
    epoch_s = -200_000 * 30
    smoothed = 0.0
    events = []
    expected = []
    for step in range(400):
        gap_s = 30 * rng.choice((1, 1, 1, 2, 9, 300, 1_000))
        speed = 1e250 if step == 50 else rng.uniform(1, 130)
        decay = 0.5 ** (gap_s / 60) if step else 0.0
        epoch_s = epoch_s + gap_s
        smoothed = decay * smoothed + (1 - decay) * speed
        events.append((1, epoch_s * 1_000, speed))
        expected.append((1, epoch_s * 1_000_000, speed, smoothed))
    means_df = compute_sensor_means(
        filter_usable_events(make_df(spark, "speed_events", events))
    )
    assert_rows_equal(smooth_exponentially(means_df), expected)


def segment_cost(values, penalty):
    return penalty + float(np.var(values)) * len(values)


def min_segmentation_cost(values, penalty):
    min_costs = [0.0]
    for end in range(1, len(values) + 1):
        min_costs.append(
            min(min_costs[i] + segment_cost(values[i:end], penalty) for i in range(end))
        )
    return min_costs[-1]


def segmentation_cost(values, starts, penalty):
    assert starts[0] == 0
    return sum(
        segment_cost(values[i:j], penalty) for i, j in pairwise([*starts, len(values)])
    )


speed_level_strategy = st.sampled_from([10.0, 11.0, 60.0, 1e9]) | st.floats(1, 130)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(speed_level_strategy, min_size=1, max_size=14), min_size=1, max_size=4
    )
)
def test_pruning_preserves_optimal_segmentation(all_series):
    lengths = np.array([len(values) for values in all_series])
    costs, is_segment_start = find_optimal_segments(
        np.concatenate(all_series), lengths, 300.0
    )
    masks = np.split(is_segment_start, np.cumsum(lengths)[:-1])
    for values, cost, mask in zip(all_series, costs, masks, strict=True):
        assert cost == pytest.approx(min_segmentation_cost(values, 300.0))
        assert cost == pytest.approx(
            segmentation_cost(values, np.flatnonzero(mask), 300.0)
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_speed_change_points_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    means_by_sensor = defaultdict(dict)
    sql = f"WITH {event_means_sql(60)} FROM means ORDER BY window_start"
    for window_start, sensor, mean in collect_rows(run_sql(sql, data_dir)):
        means_by_sensor[sensor][window_start] = mean
    actual = collect_rows(series.speed_change_points(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(means_by_sensor)
    for sensor, n_windows, cost, starts in actual:
        windows, values = list(means_by_sensor[sensor]), list(
            means_by_sensor[sensor].values()
        )
        assert n_windows == len(values)
        assert cost == pytest.approx(min_segmentation_cost(values, 1000))
        assert cost == pytest.approx(
            segmentation_cost(values, [windows.index(s) for s in starts], 1000)
        )
