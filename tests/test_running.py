"""Running aggregates, global ordering and runs that span partition boundaries."""

import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from roadpace.operators.offsets import compute_offset_coverage
from roadpace.operators.ordering import export_sorted
from roadpace.operators.running import Measure, compute_exclusive_scan
from roadpace.operators.stuck import find_stuck_runs
from roadpace.plans import health
from roadpace.plans.inputs import read_valid_readings
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.tables import make_df, make_on_time_readings


@pytest.mark.parametrize("piece_bits", [(), (3,), (2, 2), (20, 22)])
def test_running_aggregates_are_independent_of_bucket_size(spark, piece_bits):
    rng = random.Random(5)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(-150, 150), 120)]
    rows = [
        (rng.randrange(2), pos, rng.choice((None, 1, -4, 9, 30))) for pos in positions
    ]
    df = spark.createDataFrame(rows, "team int, at bigint, x bigint").selectExpr(
        "*", "x AS y"
    )
    measures = Measure("sum", "x", "total"), Measure("max", "y", "peak")
    expected = []
    for team, pos, _ in rows:
        preceding = [x for t, p, x in rows if t == team and p < pos and x is not None]
        expected.append(
            (
                team,
                pos,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
    actual = compute_exclusive_scan(df, ["team"], ["at"], measures, piece_bits)
    assert_rows_equal(actual.select("team", "at", "total", "peak"), expected)


def test_export_is_sorted_within_and_across_files(spark, tmp_path, many_partitions):
    rng = random.Random(2)
    rows = [
        (seq, rng.randrange(40), 1, [1.0], 0) for seq in rng.sample(range(9_999), 500)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[0]))
    output_dir = tmp_path / "export"
    numbered = export_sorted(
        make_df(spark, "sensor_readings", rows), ["ts", "seq"], str(output_dir), "n"
    )
    assert_rows_equal(numbered, [(n, *row) for n, row in enumerate(sorted_rows, 1)])
    files = sorted(output_dir.glob("*.parquet"))
    assert len(files) > 1
    assert [
        row for file in files for row in collect_rows(pq.read_table(file))
    ] == sorted_rows


def test_stuck_runs_are_merged_across_range_partitions(
    spark, awkward_dir, many_partitions
):
    actual = find_stuck_runs(read_valid_readings(spark, awkward_dir), crowded_rows=1)
    assert_matches_sql(actual, health.STUCK_SENSOR_RUNS_SQL, awkward_dir)


def test_stuck_run_can_span_all_range_partitions(spark, many_partitions):
    readings = make_on_time_readings(
        (0, 1, [1.0, 7.0]), *((s, 1, [7.0]) for s in range(1, 99)), (99, 1, [2.0])
    )
    runs = find_stuck_runs(make_df(spark, "sensor_readings", readings), crowded_rows=1)
    assert_rows_equal(runs, [(0, 1, 1, 0, 98_000_000, 7.0, 99)])


def test_offset_gaps_at_bitmap_word_boundaries(spark):
    offsets = [-65, -64, -1, 0, 63, 64, 127, 129, *range(190, 400), 448]
    records = make_df(
        spark, "topic_records", [(o, "t", 0, 0, None, b"ab") for o in offsets]
    )
    n_runs = len(list(groupby(offset - index for index, offset in enumerate(offsets))))
    n = len(offsets)
    assert_rows_equal(
        compute_offset_coverage(records),
        [("t", 0, n, -65, 448, 514 - n, n_runs - 1, 2 * n)],
    )
