"""Test each query's boundary conditions against hand-computed results. All input is synthetic."""

import math

import pytest

from roadpace.plans import (
    alerts,
    cleaning,
    health,
    records,
    roads,
    series,
    storage,
    streams,
    windows,
)
from tests.compare import assert_rows_equal
from tests.tables import SECOND, make_sensor_line, make_on_time_readings, write_table

# The moving means are 36 and 72 km/h, so the second speed triggers an alert.
JUMP_SPEEDS = [10.0, 30.0]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for table_name, rows in tables.items():
            write_table(tmp_path / f"{table_name}.parquet", table_name, rows)
        return query(spark, str(tmp_path))

    return run_query


def make_readings_with_arrival_times(*readings):
    """Build ``sensor_readings`` rows from ``(event_s, sensor, speeds, arrival_s)`` tuples."""
    return [
        (seq, round(event_s * SECOND), sensor, speeds, round(arrival_s * SECOND))
        for seq, (event_s, sensor, speeds, arrival_s) in enumerate(readings)
    ]


def test_report_matches_alerts_from_one_minute_before_start_through_end(run):
    intervals = [(160, 200), (160.001, 200), (0, 100), (0, 99.999), (200, 100)]
    reports = [
        (n, 1, round(start * SECOND), round(end * SECOND))
        for n, (start, end) in enumerate(intervals)
    ]
    readings = make_on_time_readings((100, 1, JUMP_SPEEDS))
    actual_df = run(
        alerts.alert_report_match, sensor_readings=readings, jam_reports=reports
    )
    assert_rows_equal(
        actual_df,
        [(0, 1, 1, -60_000), (1, 1, 0, None), (2, 1, 1, 100_000), (3, 1, 0, None)],
    )


def test_jam_spread_requires_positive_lag_of_at_most_300000_ms(run):
    readings = make_on_time_readings(
        (0, 9, JUMP_SPEEDS),
        (300, 1, JUMP_SPEEDS),
        (300.001, 2, JUMP_SPEEDS),
        (0, 3, JUMP_SPEEDS),
    )
    sites = [(sensor, 0, 9, 100, 50) for sensor in (1, 2, 3, 9)]
    actual_df = run(
        alerts.jam_spread_upstream, sensor_readings=readings, sensor_sites=sites
    )
    assert_rows_equal(actual_df, [(1, 300_000, 9, 300_000)])


def test_threshold_sweep_treats_window_start_and_threshold_as_exclusive(run):
    # The range of moving means is 36 km/h for sensor 1 in windows wider than 30 seconds,
    # and exactly 20 km/h for sensor 2.
    readings = make_on_time_readings(
        (0, 1, [10.0]), (30, 1, [30.0]), (0, 2, [10 / 3.6, 50 / 3.6])
    )
    counts = {(15, 10): 1, (30, 10): 1, (60, 10): 2, (60, 20): 1, (60, 30): 1}
    rules = [
        (width, threshold) for width in (15, 30, 60) for threshold in (10, 20, 30, 40)
    ]
    expected = [(*rule, counts.get(rule, 0), counts.get(rule, 0)) for rule in rules]
    assert_rows_equal(
        run(alerts.alert_threshold_sweep, sensor_readings=readings), expected
    )


def test_quality_report_counts_readings_by_first_failed_check(run):
    speed_arrays = [None, [], [math.nan, -1.0], [None], [0.0, 5.0], [math.inf], [5.0]]
    readings = [
        *make_on_time_readings(*((0, 1, speeds) for speeds in speed_arrays)),
        (9, None, 1, [], 0),
    ]
    sites = [(2, 0, None, 100, 50)]
    actual_df = run(
        health.sensor_quality_report, sensor_readings=readings, sensor_sites=sites
    )
    assert_rows_equal(
        actual_df,
        [(1, False, 8, 1, 2, 2, 1, 2, 0.25), (2, True, 0, 0, 0, 0, 0, 0, None)],
    )


def test_reading_is_dropped_once_watermark_reaches_window_end(run):
    readings = make_on_time_readings(
        *((event_s, 1, [1.0]) for event_s in (34.999999, 1, 35, 2, 60, 3, 59, 60))
    )
    expected = [(0, 4, 2, 0.5), (5, 2, 1, 0.25), (30, 1, 1, 0.125)]
    expected += [(120, 0, 0, 0.0), (600, 0, 0, 0.0)]
    assert_rows_equal(
        run(health.lateness_loss_sweep, sensor_readings=readings), expected
    )


def test_consumer_lag_uses_rewound_commit_and_deduplicates_offsets(run):
    topic_records = [
        (offset, "t", 0, (100 - offset) * SECOND, None, None)
        for offset in (3, 4, 4, 70)
    ]
    commits = [(1, "a", "t", 0, 71, 9), (2, "a", "t", 0, 4, 0), (3, "b", "t", 0, 71, 0)]
    actual_df = run(
        records.consumer_lag, topic_records=topic_records, offset_commits=commits
    )
    assert_rows_equal(
        actual_df, [("a", "t", 0, 4, 2, 30 * SECOND), ("b", "t", 0, 71, 0, None)]
    )


def test_sources_merge_on_parsed_values_and_raw_sensor_id(run):
    topic_records = [
        (offset, "Sensoren", 0, 0, None, make_sensor_line(0, 7, 5).encode())
        for offset in (1, 1, 2)
    ]
    texts = [
        "1970-01-01T01:00:00.000+01:00;7;0.5e1;",
        make_sensor_line(0, "07", 5),
        make_sensor_line(0, 7, 0),
    ]
    lines = [(n, "a.log", text) for n, text in enumerate(texts)]
    actual_df = run(
        records.merge_topic_and_files, topic_records=topic_records, sensor_lines=lines
    )
    assert_rows_equal(actual_df, [(0, "7", [5.0], 2, 1), (0, "07", [5.0], 0, 1)])


def test_equivalent_integer_strings_normalize_to_same_sensor_key(run):
    raw_ids = ["7", "7", "07", "+7", " 7", "2147483648"]
    lines = [
        (n, "a.log", make_sensor_line(0, raw_id, 1)) for n, raw_id in enumerate(raw_ids)
    ]
    valid_rows = [("7", 7, 2, 3, 4), ("07", 7, 1, 3, 4), ("+7", 7, 1, 3, 4)]
    invalid_rows = [(" 7", None, 1, None, None), ("2147483648", None, 1, None, None)]
    assert_rows_equal(
        run(cleaning.key_by_sensor, sensor_lines=lines), valid_rows + invalid_rows
    )


def test_interpolates_gaps_up_to_10_windows_and_ignores_out_of_range_timestamps(run):
    events = [(1, 0, 10.0), (1, 330_000, 120.0), (1, 690_000, 50.0), (1, 2**62, 50.0)]
    filled_rows = [(1, n * 30 * SECOND, 10.0 + 10 * n, 0 < n < 11) for n in range(12)]
    actual_df = run(series.fill_window_gaps, speed_events=events)
    assert_rows_equal(actual_df, [*filled_rows, (1, 690 * SECOND, 50.0, False)])


def test_forward_fills_mean_for_up_to_10_windows(run):
    events = [(1, 0, 40.0), (2, 300_000, 80.0), (2, 330_000, 90.0)]
    filled_rows = [(n * 30 * SECOND, 0, 1, 40.0) for n in range(1, 10)]
    boundary_rows = [
        (0, 1, 0, 40.0),
        (300 * SECOND, 1, 1, 60.0),
        (330 * SECOND, 1, 0, 90.0),
    ]
    assert_rows_equal(
        run(series.route_avg_carried, speed_events=events), filled_rows + boundary_rows
    )


def test_slowest_sensors_breaks_tenth_place_tie_by_lowest_sensor_id(run):
    events = [(n, 0, float(n)) for n in range(1, 10)] + [
        (10, 0, 50 + 1e-9),
        (11, 0, 50.0),
    ]
    sites = [(n, 0, None, 100, 100) for n in range(1, 12)] + [(12, 0, None, 100, 0)]
    actual_df = run(
        roads.slowest_sensors, speed_events=[*events, (12, 0, 0.1)], sensor_sites=sites
    )
    assert_rows_equal(
        actual_df, [(0, n, n, speed, speed / 100) for n, _, speed in events[:10]]
    )


def test_travel_time_includes_only_segments_with_readings(run):
    events = [(1, 0, 30.0), (1, 299_999, 42.0), (2, 300_000, 72.0), (3, 0, 1.0)]
    sites = [(1, 5, 2, 100, 50), (2, 5, 3, 400, 50), (3, 5, None, 0, 50)]
    actual_df = run(roads.route_travel_time, speed_events=events, sensor_sites=sites)
    assert_rows_equal(
        actual_df, [(5, 0, 10.0, 100, 500), (5, 300 * SECOND, 20.0, 400, 500)]
    )


def test_jam_regions_connect_cells_adjacent_in_time_or_space_but_not_diagonally(run):
    events = [(2, 0, 30.0), (2, 60_000, 20.0), (1, 60_000, 49.0), (3, 120_000, 9.0)]
    sites = [(1, 0, 2, 100, 100), (2, 0, 3, 100, 100), (3, 0, None, 100, 100)]
    actual_df = run(
        roads.jam_regions,
        speed_events=[*events, (2, 120_000, 50.0)],
        sensor_sites=sites,
    )
    isolated_region = (120 * SECOND, 3, 180 * SECOND, 1, 1, 9.0)
    assert_rows_equal(actual_df, [(0, 2, 120 * SECOND, 3, 2, 20.0), isolated_region])


def test_assigns_reading_to_one_event_time_and_one_arrival_time_window(run):
    readings = make_readings_with_arrival_times(
        (29, 1, [10.0, 20.0], 30), (30, 1, [30.0], 31)
    )
    actual_df = run(windows.event_vs_arrival_means, sensor_readings=readings)
    assert_rows_equal(
        actual_df, [(0, 1, 2, 54.0, 0, None), (30 * SECOND, 1, 1, 108.0, 3, 72.0)]
    )


@pytest.mark.parametrize(
    ("last", "spans", "n_windows"),
    [(29.999999, False, 1), (30, True, 1), (30.000001, True, 2)],
)
def test_readings_at_least_30_seconds_apart_span_full_window(
    run, last, spans, n_windows
):
    readings = make_on_time_readings((0, 1, [1.0]), (last, 1, [1.0]), (99, 1, [0.0]))
    actual_df = run(windows.event_time_bounds, sensor_readings=readings)
    assert_rows_equal(actual_df, [(2, 0, round(last * SECOND), spans, n_windows)])


def test_average_history_sorts_sensors_numerically_within_window(run):
    readings = make_on_time_readings(
        (0, 10, [5.0]), (1, 9, [10.0, 10.0]), (29, 9, [40.0])
    )
    means = [{"sensor_id": 9, "avg_speed": 72.0}, {"sensor_id": 10, "avg_speed": 18.0}]
    assert_rows_equal(
        run(storage.scan_average_history, sensor_readings=readings), [(0, 2, means)]
    )


def test_coarse_rollups_weight_means_by_sample_count(run):
    events = [(1, 0, 10.0), (1, 299_999, 20.0), (1, 300_000, 90.0)]
    fine_rows = [
        (300, 0, 1, 2, 15.0, 10.0, 20.0),
        (300, 300 * SECOND, 1, 1, 90.0, 90.0, 90.0),
    ]
    coarse_rows = [(width, 0, 1, 3, 40.0, 10.0, 90.0) for width in (3_600, 86_400)]
    assert_rows_equal(
        run(storage.speed_rollup_levels, speed_events=events), fine_rows + coarse_rows
    )


def test_late_load_fully_overwrites_only_affected_window(run):
    readings = make_readings_with_arrival_times(
        (0, 1, [10.0], 0), (30, 1, [5.0], 1_799), (29, 2, [20.0], 1_800)
    )
    overwritten_rows = [
        (0, 1, 1, 36.0, 1_800 * SECOND, 2),
        (0, 2, 1, 72.0, 1_800 * SECOND, 2),
    ]
    actual_df = run(storage.replace_history_windows, sensor_readings=readings)
    assert_rows_equal(actual_df, [*overwritten_rows, (30 * SECOND, 1, 1, 18.0, 0, 1)])


def test_sensor_board_excludes_speed_exactly_30_seconds_old(run):
    events = [
        (1, 30_000, 10.0),
        (1, 30_000, 20.0),
        (1, 1, 60.0),
        (1, 0, 999.0),
        (2, -5, 7.0),
    ]
    actual_df = run(streams.stream_sensor_board, speed_events=events)
    assert_rows_equal(actual_df, [(1, 30_000, 3, 30.0, 4), (2, -5, 1, 7.0, 1)])


def test_reading_arriving_at_least_5_seconds_after_window_end_is_late(run):
    readings = make_readings_with_arrival_times(
        (0, 1, [10.0], 34.999999),
        (1, 1, [20.0, 30.0], 35),
        (0, 2, [5.0], 99),
        (0, 3, [5.0], 0),
    )
    actual_df = run(streams.stream_late_data, sensor_readings=readings)
    assert_rows_equal(actual_df, [(0, 1, 1, 36.0, 3, 72.0), (0, 2, 1, None, 1, 18.0)])


def test_named_route_average_weights_reporting_sensors_equally(run):
    readings = make_on_time_readings((0, 1, [10.0] * 9), (0, 2, [20.0]), (0, 99, [1.0]))
    sites = [(sensor, 5, None, 100, 50) for sensor in (1, 2, 3)]
    actual_df = run(
        streams.stream_named_route_avg, sensor_readings=readings, sensor_sites=sites
    )
    assert_rows_equal(actual_df, [(0, 5, 2, 3, 54.0)])


def test_deduplication_requires_exact_timestamp_and_speed_order(run):
    near_duplicates = [(6, 1, 1, [1.0, 2.0], 0), (7, 0, 1, [2.0, 1.0], 0)]
    readings = [
        (5, 0, 1, [1.0, 2.0], 3),
        (4, 0, 1, [1.0, 2.0], 10**12),
        *near_duplicates,
    ]
    actual_df = run(streams.stream_drop_resends, sensor_readings=readings)
    assert_rows_equal(
        actual_df.select("seq", "arrival_ts"), [(4, 10**12), (6, 0), (7, 0)]
    )


def test_streaming_windows_exclude_readings_over_5_seconds_late(run):
    initial_readings = [(0, 1, [10.0], 5), (0, 2, [10.0], 5.000001)]
    readings = make_readings_with_arrival_times(
        *initial_readings, (6, 1, [30.0], 6), (6, 2, [30.0], 6)
    )
    actual_df = run(streams.stream_speed_drop, sensor_readings=readings)
    assert_rows_equal(actual_df, [(2, 0, 6_000, 1, 36.0, 72.0, 36.0)])
