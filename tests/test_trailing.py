"""Test trailing windows and alerting against fixed scenarios and a brute-force reference."""

import math
import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from roadpace.functions.speeds import exceeds_threshold
from roadpace.operators.alerts import (
    fall_alerts,
    jam_alerts,
    compute_latest_means,
    moving_speeds,
    detect_series_alerts,
)
from roadpace.operators.readings import filter_valid_readings
from roadpace.operators.trailing import Series, moving_means, compute_moving_ranges
from tests.compare import assert_rows_equal
from tests.tables import make_df, make_on_time_readings


def repeat_every_second(seconds, *readings):
    return [(second, *reading) for second in range(seconds) for reading in readings]


def make_valid_readings_df(spark, readings):
    return filter_valid_readings(
        make_df(spark, "sensor_readings", make_on_time_readings(*readings))
    )


@pytest.mark.parametrize(
    ("readings", "means", "n_alerts"),
    [
        pytest.param(
            [*repeat_every_second(30, (1, [1, 1, 1])), (30, 1, [2, 2, 2])],
            [3.6] * 90 + [3.640909, 3.680899, 3.72],
            0,
            id="a step moves the mean slowly",
        ),
        pytest.param(
            [(0, 1, [1, 1, 1]), (30, 1, [2, 2, 2])],
            [3.6] * 3 + [7.2] * 3,
            0,
            id="speeds expire",
        ),
        pytest.param(
            repeat_every_second(32, (1, []), (1, [-1, 1, 1]), (1, [1, 1, 1])),
            [3.6] * 96,
            0,
            id="invalid readings are ignored",
        ),
        pytest.param(
            repeat_every_second(32, (1, [1]), (2, [20])),
            [3.6, 72.0] * 32,
            0,
            id="sensors are separate",
        ),
        pytest.param(
            [(0, 1, [1, 20, 3])], [3.6, 37.8, 28.8], 2, id="ties enter one at a time"
        ),
    ],
)
def test_moving_means_and_alert_counts(spark, readings, means, n_alerts):
    actual_rows = moving_speeds(make_valid_readings_df(spark, readings)).collect()
    assert [row.avg_speed for row in sorted(actual_rows)] == pytest.approx(means)
    assert jam_alerts(make_valid_readings_df(spark, readings)).count() == n_alerts


def test_alternating_speeds_alert_until_first_mean_expires(spark):
    alerts_df = jam_alerts(
        make_valid_readings_df(spark, repeat_every_second(32, (1, [1]), (1, [20])))
    )
    expected = [(seq, 3.6, 37.8) for seq in range(1, 60)]
    assert_rows_equal(alerts_df.select("seq", "min_speed", "max_speed"), expected)


def test_fall_alerts_trigger_only_on_speed_drops(spark):
    readings_df = make_valid_readings_df(spark, [(0, 1, [1, 40]), (0, 2, [40, 1])])
    assert_rows_equal(fall_alerts(readings_df), [(1, 1, 0, 2, 73.8, 144.0, 70.2)])


def test_keeps_latest_mean_per_millisecond(spark):
    readings_df = make_valid_readings_df(spark, [(0, 1, [1, 20]), (0.0009, 1, [3])])
    assert_rows_equal(compute_latest_means(readings_df), [(0, 1, 28.8, 1, 3)])


def test_threshold_comparison_rounds_to_six_decimals(spark):
    differences = [20.0, 20.0000004, 20.0000006, math.inf, math.nan]
    actual_row = (
        spark.range(1)
        .select(*(exceeds_threshold(lit(value), 20) for value in differences))
        .first()
    )
    assert list(actual_row) == [False, False, True, True, False]


def test_series_alerts_support_custom_column_names(spark):
    tanks_df = spark.sql("""SELECT n, `tank name`, timestamp_seconds(s) AS at, litres
        FROM VALUES (1, 'a', 0, 10), (2, 'a', 9, 30), (3, 'a', 19, 90)
        AS t(n, `tank name`, s, litres)""")
    alerts_df = detect_series_alerts(
        tanks_df, "tank name", "at", "litres", "n", width_s=10, threshold=5
    )
    assert alerts_df.columns == ["n", "tank name", "ts_ms", "min_avg", "max_avg"]
    assert_rows_equal(alerts_df, [(2, "a", 9_000, 10.0, 20.0)])


def make_edge_case_rows():
    """Generate rows with timestamp ties, duplicates, long arrays and infinities.

    Also include values large enough to cause floating-point precision loss, and skew the
    timestamps toward a single millisecond.
    """
    rng = random.Random(3)
    rows = []
    for seq in rng.sample(range(-5_000, 5_000), 500):
        ts_ms = rng.choice((41, rng.randint(-300, 300), rng.randint(-30, 30) * 10))
        length = rng.choice((1, 1, 2, 3, 6, 7, 12) if seq % 5 else (1, 35))
        values = [rng.uniform(1, 100) for _ in range(length)]
        values[0] = rng.choice([values[0]] * 150 + [math.inf, 1e30])
        rows.append(
            (rng.choice((1, 1, 1, 1, 2, rng.randint(3, 30))), ts_ms, seq, values)
        )
    return rows + [(1, 42, 7, [50.0])] * 3


def compute_brute_force_windows(rows, width_ms):
    frames_by_sensor, results = {}, []
    for sensor, ts_ms, seq, values in sorted(rows):
        frame = frames_by_sensor[sensor] = [
            entry
            for entry in frames_by_sensor.get(sensor, [])
            if ts_ms - entry[0] < width_ms
        ]
        for pos, value in enumerate(values):
            mean = (sum(entry[1] for entry in frame) + value) / (len(frame) + 1)
            frame.append((ts_ms, value, mean))
            means = [entry[2] for entry in frame]
            results.append(
                ((sensor, ts_ms, seq, pos), len(frame), mean, min(means), max(means))
            )
    return results


@pytest.mark.parametrize("crowded_rows", [1_000_000, 12], ids=["no crowds", "crowds"])
@pytest.mark.parametrize("width_ms", [1, 10])
def test_trailing_windows_match_brute_force(spark, width_ms, crowded_rows):
    rows = make_edge_case_rows()
    input_df = spark.createDataFrame(
        rows, "sensor_id int, ts_ms bigint, seq bigint, speeds_kmh array<double>"
    )
    series = Series(width_ms, crowded_rows=crowded_rows)
    expected = compute_brute_force_windows(rows, width_ms)
    assert_rows_equal(
        moving_means(input_df, series),
        [(*key, n, mean) for key, n, mean, *_ in expected],
    )
    assert_rows_equal(
        compute_moving_ranges(input_df, series),
        [(*key, *means) for key, _, *means in expected],
    )


def test_handles_duplicate_rows_when_skewed_chunks_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("roadpace.operators.crowds._BROADCAST_CROWDS", 1)
    duplicate_rows = [(sensor, 5, "b", [90.0]) for sensor in (1, 2, 3)] * 40
    rows = [
        (1, 0, "a", [10.0, 20.0]),
        *duplicate_rows,
        (1, 5, "c", [1.0]),
        (1, 14, "a", [5.0]),
    ]
    input_df = spark.createDataFrame(
        rows, "sensor_id int, ts_ms bigint, seq string, speeds_kmh array<double>"
    )
    expected = [
        (*key, *means) for key, _, *means in compute_brute_force_windows(rows, 10)
    ]
    assert_rows_equal(
        compute_moving_ranges(input_df, Series(10, crowded_rows=12)), expected
    )


@pytest.mark.parametrize(
    ("ts_ms", "seq"),
    [("id * 1000", "id"), ("0L", "id * id * id"), ("0L", "0L")],
    ids=["over hours", "in one millisecond", "as copies of one row"],
)
def test_skewed_sensor_is_distributed_across_partitions(
    spark, many_partitions, ts_ms, seq
):
    columns = (
        "1 AS sensor_id",
        f"{ts_ms} AS ts_ms",
        f"{seq} AS seq",
        "array(50D) AS speeds_kmh",
    )
    skewed_df = spark.range(60_000, numPartitions=1).selectExpr(*columns)
    means_df = moving_means(skewed_df, Series(crowded_rows=1_000)).filter(
        "moving_mean = 50"
    )
    partition_sizes = [
        n for _, n in means_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 3


@pytest.mark.parametrize(
    "widths_ms", [(5, 10, 20), (7, 10)], ids=["multiples", "coprime"]
)
def test_multiple_window_widths_match_brute_force_on_skewed_chunks(spark, widths_ms):
    rows = make_edge_case_rows()
    input_df = spark.createDataFrame(
        rows, "sensor_id int, ts_ms bigint, seq bigint, speeds_kmh array<double>"
    )
    expected = [
        (sensor, width_ms, *sort_key, *means)
        for width_ms in widths_ms
        for (sensor, *sort_key), _, *means in compute_brute_force_windows(
            rows, width_ms
        )
    ]
    assert_rows_equal(
        compute_moving_ranges(
            input_df, Series(max(widths_ms), crowded_rows=90), widths_ms
        ),
        expected,
    )


def test_partition_sizing_accounts_for_number_of_window_widths(spark):
    columns = (
        "id % 1000 AS sensor_id",
        "id AS ts_ms",
        "id AS seq",
        "array(50D) AS speeds_kmh",
    )
    input_df = spark.range(20_000).selectExpr(*columns)
    ranges_df = compute_moving_ranges(
        input_df, Series(crowded_rows=1_000), (10_000, 20_000, 30_000)
    )
    partition_sizes_df = (
        ranges_df.filter("highest_mean = 50").groupBy(spark_partition_id()).count()
    )
    partition_sizes = [n for _, n in partition_sizes_df.collect()]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 4_000
