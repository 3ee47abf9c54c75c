"""Approximate aggregates using mergeable, bounded-size sketches built before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
)

from roadpace.functions.times import HOUR_S, window_start

# Rank error is at most 0.1 percent per sensor, and about 0.4 percent in a stored sketch.
_PERCENTILE_ACCURACY = 1_000
_KLL_SKETCH_SIZE = 800
# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14
# With this many sensors tracked, the count error is less than 0.2 percent of all rows.
_MAX_TRACKED_SENSORS = 2_000
_MERGE_FAN_IN = 256


def _percentile_columns(percentiles: Sequence[int]) -> list[str]:
    return [
        f"estimates[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]


def estimate_speed_percentiles(
    speeds: DataFrame, percentiles: Sequence[int] = (15, 50, 85)
) -> DataFrame:
    """Return the exact count and approximate percentiles of each sensor's speeds."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("speed_kmh", quantiles, _PERCENTILE_ACCURACY).alias(
        "estimates"
    )
    per_sensor = speeds.groupBy("sensor_id").agg(
        expr("count(*) AS n_speeds"), estimates
    )
    return per_sensor.selectExpr(
        "sensor_id", "n_speeds", *_percentile_columns(percentiles)
    )


def build_route_sketches(
    speeds: DataFrame, sites: DataFrame, width_s: int = 900
) -> DataFrame:
    """Build one KLL sketch of the speeds per registered route and window.

    Speeds are pre-aggregated per sensor, so a high-volume sensor cannot skew the registry join.
    """
    return (
        speeds.groupBy("sensor_id", window_start("ts", width_s).alias("window_start"))
        .agg(kll_sketch_agg_double("speed_kmh", _KLL_SKETCH_SIZE).alias("summary"))
        .join(sites.select("sensor_id", "route_id"), "sensor_id")
        .groupBy("route_id", "window_start")
        .agg(kll_merge_agg_double("summary", _KLL_SKETCH_SIZE).alias("summary"))
    )


def estimate_hourly_percentiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 85)
) -> DataFrame:
    """Merge route sketches by hour and extract their counts and percentiles."""
    quantiles = lit([percentile / 100 for percentile in percentiles])
    return (
        sketches.groupBy(
            "route_id", window_start("window_start", HOUR_S).alias("hour_start")
        )
        .agg(kll_merge_agg_double("summary", _KLL_SKETCH_SIZE).alias("summary"))
        .withColumn("estimates", kll_sketch_get_quantile_double("summary", quantiles))
        .selectExpr(
            "route_id",
            "hour_start",
            "kll_sketch_get_n_double(summary) AS n_speeds",
            *_percentile_columns(percentiles),
        )
    )


def approx_count_sensors() -> Column:
    """Return the aggregate ``approx_sensors``, a HyperLogLog count of distinct sensors."""
    sketch = hll_sketch_agg("sensor_id", _HLL_PRECISION_BITS)
    return hll_sketch_estimate(sketch).alias("approx_sensors")


def find_heavy_hitter_sensors(
    readings: DataFrame, min_fraction: float = 0.0075
) -> DataFrame:
    """Find sensors estimated to send more than ``min_fraction`` of all readings, in one pass.

    Each task builds a frequent-items sketch. These are merged in a two-level tree aggregation, so
    no single task has to merge them all.
    """
    partial_sketches = (
        readings.filter("sensor_id IS NOT NULL")
        .select(
            "sensor_id", expr(f"spark_partition_id() div {_MERGE_FAN_IN} AS branch")
        )
        .groupBy("branch")
        .agg(
            expr(
                f"approx_top_k_accumulate(sensor_id, {_MAX_TRACKED_SENSORS}) AS summary"
            ),
            expr("count(*) AS n"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {_MAX_TRACKED_SENSORS}) AS summary"),
        expr("sum(n) AS n_total"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(summary, {_MAX_TRACKED_SENSORS}))"
    estimates = merged.selectExpr(
        f"{top_k_sql} AS (sensor_id, approx_readings)", "n_total"
    )
    return estimates.filter(col("approx_readings") > col("n_total") * min_fraction)
