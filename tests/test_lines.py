"""Parsing, rewriting and encoding of sensor lines. All lines are synthetic; some are malformed."""

import math
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from roadpace.functions.times import epoch_us
from roadpace.jobs.publishing import encode_readings
from roadpace.operators.lines import is_accepted, parse_lines, rewrite_in_kmh
from roadpace.operators.offsets import build_audit_trail
from roadpace.plans import cleaning
from roadpace.plans.shared_sql import ACCEPTED_SQL, parsed_sql
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.tables import SECOND, make_df

T = "2024-01-01T00:00:00Z"
T_US = epoch_us(T)


def lines(spark, texts):
    return make_df(
        spark, "sensor_lines", [(n, "a.log", text) for n, text in enumerate(texts)]
    )


def test_parses_well_formed_lines(spark):
    expected = {
        f"{T};1;32.2;12.20": (T_US, "1", [32.2, 12.2], True),
        f"{T};7;-12.2;99.2": (T_US, "7", [-12.2, 99.2], False),
        f"{T};7;0.00": (T_US, "7", [0.0], False),
        f"{T};7;NaN;-NaN": (T_US, "7", [math.nan, math.nan], False),
        f"{T};7;Infinity;+Infinity;1e999": (T_US, "7", [math.inf] * 3, True),
        f"{T};7;": (T_US, "7", [], False),
        f"{T};7": (T_US, "7", [], False),
        f"{T};7;1.0;;;": (T_US, "7", [1.0], True),
        f"{T};;1": (T_US, "", [1.0], True),
        f"{T}; Süd ;12.;.5;\t1.25E+01 \r\n": (T_US, " Süd ", [12.0, 0.5, 12.5], True),
        "2024-01-01T01:00:00.123456999+01:00;1;1": (T_US + 123_456, "1", [1.0], True),
        "2023-12-31T06:00:00-18:00;1;1": (T_US, "1", [1.0], True),
        "1969-12-31T23:59:59.9999999Z;1;1": (-1, "1", [1.0], True),
    }
    parsed = parse_lines(lines(spark, expected), strict=True)
    actual = parsed.select("line_text", "ts", "sensor_id", "speeds", is_accepted())
    assert_rows_equal(actual, [(text, *reading) for text, reading in expected.items()])


def test_malformed_lines_return_first_error_and_null_fields(spark):
    bad_timestamps = [
        "2024",
        "2024-01-01 00:00:00Z",
        "2024-01-01t00:00:00z",
        "2024-01-01T00:00:00",
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01T00:00:00.Z",
        "2024-01-01T00:00:00.0123456789Z",
        "2024-01-01T00:00:00+18:01",
        "２０２４-01-01T00:00:00Z",
        f" {T}",
        f"{T}\n",
        "",
    ]
    bad_speeds = [
        "abc",
        "inf",
        "nan",
        "1,5",
        "1d",
        "1f",
        "0x1p3",
        ".",
        "1e",
        "- 1",
        " ",
        ";1",
        "٣",
    ]
    expected = {
        **dict.fromkeys([None, "", ";;;", T, f"{T};", "bad"], "too_short"),
        **{f"{timestamp};7;abc": "bad_time" for timestamp in bad_timestamps},
        **{f"{T};7;1;{speed}": "bad_speed" for speed in bad_speeds},
    }
    actual = parse_lines(lines(spark, expected)).drop("line_id", "file_name")
    assert_rows_equal(
        actual, [(text, None, None, None, error) for text, error in expected.items()]
    )


def test_parses_integer_sensor_ids(spark):
    ids = {
        "7": 7,
        "07": 7,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "7": 7,
        "-2147483648": -(2**31),
    }
    ids |= dict.fromkeys(["2147483648", " 7", "7 ", "7.0", "K7", "", "+"])
    parsed = parse_lines(
        lines(spark, [f"{T};{text};1" for text in ids]), integer_ids=True
    )
    expected = [
        (n, i, "bad_sensor" if i is None else None) for n, i in enumerate(ids.values())
    ]
    assert_rows_equal(parsed.select("line_id", "sensor_id", "error"), expected)


def test_strict_parsing_fails_even_if_no_field_is_used(spark):
    with pytest.raises(SparkRuntimeException, match=r"malformed line \(bad_speed\)"):
        parse_lines(lines(spark, [f"{T};1;1", f"{T};1;x"]), strict=True).count()


def test_parses_very_long_lines_without_truncation(spark):
    long_line = f"{T};1" + ";12.5" * 100_000
    parsed = parse_lines(
        lines(spark, [long_line, long_line + "x", f"{T};1;{'1' * 100_000}x"])
    )
    actual = parsed.selectExpr("line_id", "array_size(speeds)", "error")
    assert_rows_equal(
        actual, [(0, 100_000, None), (1, None, "bad_speed"), (2, None, "bad_speed")]
    )


def test_undecodable_bytes_become_replacement_characters(spark):
    values = [
        f"{T};".encode() + bad_bytes + b";1"
        for bad_bytes in (b"\xff", b"\xe2\x80", b"\xed\xa0\x80")
    ]
    records = make_df(
        spark, "topic_records", [(0, "t", 0, 0, b"\xc0", value) for value in values]
    )
    expected = [
        ("t", 0, 0, "\ufffd", value.decode(errors="replace"), True) for value in values
    ]
    assert_rows_equal(build_audit_trail(records), expected)


def format_shortest_double(value):
    if math.isinf(value):
        return "Infinity"
    if 1e-3 <= value < 1e7:
        return repr(value)
    digits, _, exponent = f"{Decimal(repr(value)).normalize():E}".partition("E")
    return f"{digits if '.' in digits else digits + '.0'}E{int(exponent)}"


def test_rewriting_uses_shortest_representation_at_every_magnitude(spark):
    speeds = [
        10.0,
        12.21,
        1e-4,
        1e7,
        2e23 / 3.6,
        2.0**-44 / 3.6,
        1e308,
        1e7 / 3.6,
        1e-3 / 3.6,
    ]
    prefix = "2024-01-01T01:00:00.50+01:00; 07"
    rewritten = rewrite_in_kmh(
        lines(spark, [f"{prefix};{speed!r} ;" for speed in speeds])
    )
    expected = [
        (f"{prefix};{format_shortest_double(speed * 3.6)}",) for speed in speeds
    ]
    assert_rows_equal(rewritten.select("line_kmh"), expected)


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_rewriting_matches_reference_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"WITH {parsed_sql('sensor_lines')} SELECT line_id, f, speeds FROM parsed"
    expected = [
        (
            line_id,
            ";".join(
                fields[:2] + [format_shortest_double(speed * 3.6) for speed in speeds]
            ),
        )
        for line_id, fields, speeds in collect_rows(
            run_sql(f"{sql} WHERE {ACCEPTED_SQL}", data_dir)
        )
    ]
    assert_rows_equal(cleaning.rewrite_lines_kmh(spark, data_dir), expected)


def encode_reading(ts, sensor_id, speeds):
    def format_speed(speed):
        if not math.isfinite(speed):
            return str(Decimal(speed))
        return str(
            Decimal(repr(speed)).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(400))
        )

    precision = (
        "microseconds" if ts % 1_000 else "milliseconds" if ts % SECOND else "seconds"
    )
    timestamp = (datetime(1970, 1, 1) + timedelta(microseconds=ts)).isoformat(
        timespec=precision
    )
    return f"{timestamp}Z;{sensor_id};{';'.join(map(format_speed, speeds))}"


def test_encoding_edge_cases(spark):
    speeds = [
        1.005,
        2.675,
        -0.004,
        -0.0,
        0.125,
        12345678.995,
        2e23,
        math.nan,
        -math.inf,
    ]
    readings = [
        (0, T_US, 7, speeds, 0),
        (1, T_US + 500_000, -1, [], 0),
        (2, T_US + 10, 0, [3], 0),
    ]
    assert_rows_equal(
        encode_readings(make_df(spark, "sensor_readings", readings)).select("line"),
        [
            (
                f"{T};7;1.01;2.68;-0.00;-0.00;0.13;12345679.00;2{'0' * 23}.00;NaN;-Infinity",
            ),
            ("2024-01-01T00:00:00.500Z;-1;",),
            ("2024-01-01T00:00:00.000010Z;0;3.00",),
        ],
    )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_encoding_matches_reference_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings = collect_rows(
        run_sql("SELECT seq, ts, sensor_id, speeds FROM sensor_readings", data_dir)
    )
    non_null_rows = [row for row in readings if None not in row and None not in row[3]]
    expected = [(seq, encode_reading(*reading)) for seq, *reading in non_null_rows]
    assert_rows_equal(cleaning.encode_readings(spark, data_dir), expected)


timestamp_strategy = st.datetimes(timezones=st.just(UTC)).map(
    lambda dt: epoch_us(dt.isoformat())
)
three_decimal_strategy = st.integers(-(10**9), 10**9).map(lambda n: n / 1_000)
reading_strategy = st.tuples(
    timestamp_strategy,
    st.integers(-9, 2**40),
    st.lists(st.floats() | three_decimal_strategy),
)


@settings(max_examples=15, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(reading_strategy, min_size=20, max_size=40))
def test_encode_parse_round_trip(spark, readings):
    df = make_df(
        spark,
        "sensor_readings",
        [(n, *reading, 0) for n, reading in enumerate(readings)],
    )
    parsed = parse_lines(encode_readings(df).select("line"), "line", strict=True)
    expected = []
    for ts, sensor_id, speeds in readings:
        line = encode_reading(ts, sensor_id, speeds)
        expected.append(
            (
                line,
                ts,
                str(sensor_id),
                [float(f) for f in line.split(";")[2:] if f],
                None,
            )
        )
    assert_rows_equal(parsed, expected)
