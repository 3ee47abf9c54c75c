"""Validation, unit conversion and maximum delay enforcement for typed readings."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from roadpace.operators.readings import (
    enforce_max_delay,
    convert_speeds_to_kmh,
    is_valid,
    rejection_reason,
)
from tests.compare import assert_rows_equal
from tests.tables import SECOND, make_df, make_on_time_readings


def test_is_valid_is_consistent_with_rejection_reason(spark):
    cases = [
        ((0, 1, [1.0, math.inf]), None),
        ((0, None, [1.0]), "no_sensor"),
        ((None, 1, []), "no_time"),
        ((0, 1, []), "empty"),
        ((0, 1, None), "empty"),
        ((0, 1, [-1.0, None]), "unreadable"),
        ((0, 1, [None]), "unreadable"),
        ((0, 1, [1.0, math.nan]), "unreadable"),
        ((0, 1, [5.0, 0.0]), "non_positive"),
        ((0, 1, [-math.inf]), "non_positive"),
    ]
    readings = make_df(
        spark, "sensor_readings", [(n, *c[0], 0) for n, c in enumerate(cases)]
    )
    expected = [(n, reason is None, reason) for n, (_, reason) in enumerate(cases)]
    assert_rows_equal(readings.select("seq", is_valid(), rejection_reason()), expected)


def test_conversion_to_kmh(spark):
    readings = make_df(
        spark, "sensor_readings", make_on_time_readings((0, 1, [1.0, 2.0, 3.0, 4.0]))
    )
    assert convert_speeds_to_kmh(readings).first().speeds_kmh == [3.6, 7.2, 10.8, 14.4]


@pytest.fixture
def delayed(spark):
    timestamps = [
        (0, 5 * SECOND),
        (0, 5 * SECOND + 1),
        (9 * SECOND, 0),
        (None, 99 * SECOND),
    ]
    rows = [
        (seq, ts, 1, [1.0], arrival_us)
        for seq, (ts, arrival_us) in enumerate(timestamps)
    ]
    return make_df(spark, "sensor_readings", rows)


def test_flags_delay_one_microsecond_over_limit(delayed):
    expected = [(0, False), (1, True), (2, False), (3, False)]
    assert_rows_equal(enforce_max_delay(delayed).select("seq", "breach"), expected)


def test_drop_mode_removes_late_readings(delayed):
    assert_rows_equal(
        enforce_max_delay(delayed, on_breach="drop").select("seq"), [(0,), (2,), (3,)]
    )
    assert_rows_equal(
        enforce_max_delay(delayed, 0.5, "drop").select("seq"), [(2,), (3,)]
    )


def test_fail_mode_raises_on_late_readings_unless_delay_is_unlimited(delayed):
    assert enforce_max_delay(delayed, None, "fail").count() == 4
    with pytest.raises(SparkRuntimeException, match="5000001 microseconds behind"):
        enforce_max_delay(delayed, on_breach="fail").count()
    with pytest.raises(ValueError, match="on_breach"):
        enforce_max_delay(delayed, on_breach="ignore")
