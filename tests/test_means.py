"""Tumbling and anchored window means, checked against hand-computed values."""

import pytest

from roadpace.operators.anchored import (
    AnchoredWindows,
    compute_anchored_sensor_means,
    build_route_series,
)
from roadpace.operators.lines import is_accepted
from roadpace.operators.means import (
    compute_pooled_means,
    roll_up_windows,
    compute_sensor_means,
)
from roadpace.operators.offsets import parse_records
from roadpace.operators.readings import explode_readings, explode_valid_readings
from tests.compare import assert_rows_equal
from tests.tables import SECOND, make_df, make_on_time_readings

SAMPLE_READINGS = make_on_time_readings(
    (0, 1, [1]), (10, 1, [5, 15]), (20, 2, [20]), (30, 1, [25]), (70, 2, [10])
)


def test_computes_window_mean_from_topic_records(spark):
    lines = [
        "2024-01-01T00:00:00.000Z;1;32.2;12.20;12.2",
        "2024-01-02T12:30:00.000Z;7;-12.2;99.20;0.00",
        "2024-03-12T12:30:00.000Z;7;",
        "2024-01-01T00:00:00.000Z;1;32.2;12.20;32.2",
    ]
    records = [
        (offset, "test", 0, 0, None, line.encode()) for offset, line in enumerate(lines)
    ]
    parsed = parse_records(make_df(spark, "topic_records", records))
    accepted = parsed.filter(is_accepted())
    assert explode_readings(parsed).count() == 9
    assert_rows_equal(accepted.select("record_offset"), [(0,), (3,)])
    means = compute_sensor_means(explode_readings(accepted))
    assert_rows_equal(means.select("sensor_id", "avg_speed"), [("1", 79.92)])


def test_pooled_mean_weights_all_speeds_equally(spark):
    readings = make_on_time_readings((0, 1, [1]), (99, 1, [2, 3, 4]))
    speeds = explode_valid_readings(make_df(spark, "sensor_readings", readings))
    assert_rows_equal(compute_pooled_means(speeds).select("avg_speed"), [(2.5 * 3.6,)])


@pytest.mark.parametrize(
    ("open_start", "expected"),
    [
        (True, [(0, 2, 3, 54.0), (30, 0, 0, 0.0), (60, 1, 1, 36.0)]),
        (False, [(0, 2, 4, 48.6), (30, 1, 1, 90.0), (60, 1, 1, 36.0)]),
    ],
)
def test_anchored_route_series(spark, open_start, expected):
    speeds = explode_valid_readings(make_df(spark, "sensor_readings", SAMPLE_READINGS))
    windows = AnchoredWindows.covering(speeds, open_start=open_start)
    series = build_route_series(
        compute_anchored_sensor_means(speeds, windows), windows.starts(spark)
    )
    assert_rows_equal(series, [(second * SECOND, *rest) for second, *rest in expected])


@pytest.mark.parametrize(
    ("span_us", "n_open", "n_half_open"),
    [
        (-1, 0, 0),
        (0, 1, 1),
        (30 * SECOND - 1, 1, 1),
        (30 * SECOND, 1, 2),
        (30 * SECOND + 1, 2, 2),
    ],
)
def test_anchored_window_count(span_us, n_open, n_half_open):
    assert AnchoredWindows(7, 7 + span_us, open_start=True).count == n_open
    assert AnchoredWindows(7, 7 + span_us).count == n_half_open


def test_rollup_window_sizes_must_be_multiples(spark):
    with pytest.raises(ValueError, match="multiples"):
        roll_up_windows(
            explode_valid_readings(make_df(spark, "sensor_readings", SAMPLE_READINGS)),
            (20, 30),
        )
