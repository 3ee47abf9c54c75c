"""Test clock skew correction and outage and stuck sensor detection. All readings are synthetic."""

import random
from itertools import groupby

import pytest

from roadpace.operators.health import (
    estimate_clock_errors,
    correct_clocks,
    detect_outages,
)
from roadpace.operators.stuck import find_stuck_runs
from roadpace.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.tables import SECOND, make_df, make_on_time_readings, write_table


def test_corrects_clock_skew_but_not_isolated_late_readings(spark):
    delays_s = {
        1: (3_600, 3_600, 3_900),
        2: (-40, -40, -39),
        3: (0, 5, 900),
        None: (70,),
    }
    readings = [
        (0, (1_000 - delay) * SECOND, sensor_id, [1.0], 1_000 * SECOND)
        for sensor_id, delays in delays_s.items()
        for delay in delays
    ]
    readings_df = make_df(spark, "sensor_readings", readings)
    corrected_df = correct_clocks(readings_df, estimate_clock_errors(readings_df))
    expected = {
        1: (1_000, 1_000, 700),
        2: (1_000, 1_000, 999),
        3: (1_000, 995, 100),
        None: (930,),
    }
    assert_rows_equal(
        corrected_df.selectExpr("sensor_id", "unix_seconds(ts)"),
        [
            (sensor_id, second)
            for sensor_id, seconds in expected.items()
            for second in seconds
        ],
    )


def test_readings_from_few_sensors_do_not_end_outage(spark):
    normal_readings = [
        (second, sensor_id, [])
        for second in (-30, 0, 120, 150)
        for sensor_id in range(8)
    ]
    outage_readings = [(60, 1, [])] * 50 + [(61, 2, []), (62, None, [])]
    outages_df = detect_outages(
        make_df(
            spark,
            "sensor_readings",
            make_on_time_readings(*normal_readings, *outage_readings),
        )
    )
    assert_rows_equal(outages_df, [(30 * SECOND, 120 * SECOND, 90, 8)])


@pytest.mark.parametrize("crowded_rows", [1, 200, 10_000], ids=["all", "one", "none"])
def test_stuck_runs_match_brute_force_regardless_of_skew_threshold(
    spark, tmp_path, capsys, many_partitions, crowded_rows
):
    rng = random.Random(8)
    readings = make_on_time_readings(
        *(
            (
                rng.randrange(200),
                sensor_id,
                rng.choices((1.0, 2.0), k=rng.randint(1, 5)),
            )
            for sensor_id in rng.choices((1, 2, 3), weights=(8, 1, 1), k=900)
        )
    )
    speed_rows = sorted(
        (sensor_id, ts, seq, pos, speed)
        for seq, ts, sensor_id, speeds, _ in readings
        for pos, speed in enumerate(speeds)
    )
    expected = []
    for (sensor_id, speed), group in groupby(speed_rows, lambda row: (row[0], row[4])):
        run = list(group)
        if len(run) >= 4:
            _, first_ts, first_seq, first_pos, _ = run[0]
            expected.append(
                (first_seq, first_pos, sensor_id, first_ts, run[-1][1], speed, len(run))
            )
    write_table(tmp_path / "sensor_readings.parquet", "sensor_readings", readings)
    runs_df = find_stuck_runs(
        read_table(spark, str(tmp_path), "sensor_readings"), 4, crowded_rows
    )
    runs_df.explain()
    assert ("rangepartitioning" in capsys.readouterr().out) == (
        crowded_rows < len(readings)
    )
    assert_rows_equal(runs_df, expected)
