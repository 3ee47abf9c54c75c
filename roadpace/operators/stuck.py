"""Detect stuck sensors: long runs of identical speeds that pass cleaning and mask congestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from roadpace.operators.crowds import HOT_KEY_ROWS, find_hot_keys
from roadpace.operators.readings import explode_readings
from roadpace.session import get_shuffle_partitions

_RUN_COLUMNS = (
    "first_seq",
    "first_pos",
    "sensor_id",
    "first_ts",
    "last_ts",
    "speed_mps",
    "n_speeds",
)


def find_stuck_runs(
    readings: DataFrame, min_run_length: int = 10, crowded_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Find each sensor's runs of at least ``min_run_length`` identical speeds in valid readings.

    This takes one shuffle, by sensor. Only hot keys (sensors with more than ``crowded_rows``
    readings) are split across tasks instead, which gives the same result.
    """
    readings = readings.select("sensor_id", "ts", "seq", "speeds")
    hot_keys = find_hot_keys(readings, ["sensor_id"], crowded_rows)
    non_skewed = (
        readings
        if hot_keys is None
        else readings.join(hot_keys, "sensor_id", "left_anti")
    )
    runs = _find_runs_within_groups(non_skewed, ["sensor_id"], min_run_length).select(
        *_RUN_COLUMNS
    )
    if hot_keys is not None:
        skewed = readings.join(hot_keys, "sensor_id", "left_semi")
        runs = runs.union(
            _find_runs_across_partitions(skewed, min_run_length).select(*_RUN_COLUMNS)
        )
    return runs.filter(col("n_speeds") >= min_run_length)


def _find_runs_within_groups(
    readings: DataFrame, group_cols: Sequence[str], min_run_length: int
) -> DataFrame:
    """Find candidate runs per group, including all long runs and the group's first and last."""
    speeds = explode_readings(
        _suspects(readings, group_cols, min_run_length)
    ).selectExpr(
        "*",
        "ts AS first_ts",
        "seq AS first_seq",
        "pos AS first_pos",
        "ts AS last_ts",
        "1L AS n_speeds",
    )
    return _merge_adjacent_runs(speeds, group_cols, expr("pos > 0 OR repeats_previous"))


def _find_runs_across_partitions(readings: DataFrame, min_run_length: int) -> DataFrame:
    """Split the readings into balanced range partitions and find the runs in each.

    Only a sensor's first and last run in a partition can cross a partition boundary, so only those
    are grouped together and merged.
    """
    group_cols = ["sensor_id", "piece"]
    is_boundary = col("opens") | col("closes")
    candidates = (
        _find_runs_within_groups(_range_partition(readings), group_cols, min_run_length)
        .filter(is_boundary | (col("n_speeds") >= min_run_length))
        .withColumn("piece", when(~is_boundary, col("piece")))
    )
    return _merge_adjacent_runs(candidates, group_cols, col("opens"))


def _range_partition(readings: DataFrame) -> DataFrame:
    """Range-partition by sensor, time and ``seq``, adding the partition ID as ``piece``."""
    n_partitions = get_shuffle_partitions(readings.sparkSession)
    return (
        readings.repartitionByRange(n_partitions, "sensor_id", "ts", "seq")
        .withColumn("piece", spark_partition_id())
        .repartitionById(n_partitions, "piece")
    )


def _suspects(
    readings: DataFrame, group_cols: Sequence[str], min_run_length: int
) -> DataFrame:
    """Filter to the few readings that may belong to a long run, before they are exploded.

    A reading qualifies if it has at least ``min_run_length`` speeds, shares a boundary speed with
    an adjacent reading, or is the first or last in its group.
    """
    group_window = Window.partitionBy(*group_cols).orderBy("ts", "seq")
    first = element_at("speeds", 1)
    last = element_at("speeds", -1)
    return readings.withColumns(
        {
            "repeats_previous": first == coalesce(lag(last).over(group_window), first),
            "repeated_next": last == coalesce(lead(first).over(group_window), last),
        }
    ).filter(f"size(speeds) >= {min_run_length} OR repeats_previous OR repeated_next")


def _merge_adjacent_runs(
    runs: DataFrame, group_cols: Sequence[str], can_merge: Column
) -> DataFrame:
    """Merge consecutive equal-speed runs; ``opens``/``closes`` flag a group's first/last run."""
    start_cols = ("first_ts", "first_seq", "first_pos")
    group_window = Window.partitionBy(*group_cols).orderBy(*start_cols)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    continues = can_merge & col("speed_mps").eqNullSafe(
        lag("speed_mps").over(group_window)
    )
    run_start = struct(*start_cols, expr("n_so_far - n_speeds AS n_before"))
    return (
        runs.withColumns(
            {"continues": continues, "n_so_far": F.sum("n_speeds").over(running_window)}
        )
        .withColumns(
            {
                "head": F.last(
                    when(~col("continues"), run_start), ignorenulls=True
                ).over(running_window),
                "goes_on": lead("continues").over(group_window),
            }
        )
        .filter("goes_on IS NOT TRUE")
        .selectExpr(
            *group_cols,
            "speed_mps",
            *(f"head.{name}" for name in start_cols),
            "last_ts",
            "n_so_far - head.n_before AS n_speeds",
            "head.n_before = 0 AS opens",
            "goes_on IS NULL AS closes",
        )
    )
