"""Traffic jam alerts based on the range of a sensor's moving mean speed in a trailing window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    unix_millis,
)
from pyspark.sql.types import TimestampNTZType

from roadpace.functions.speeds import KMH_PER_MPS, exceeds_threshold, is_finite_positive
from roadpace.functions.times import MS_PER_S, WINDOW_S, assume_utc
from roadpace.operators.crowds import repartition_by_group, find_hot_keys
from roadpace.operators.readings import explode_readings
from roadpace.operators.running import Measure
from roadpace.operators.trailing import (
    Series,
    estimate_chunk_skew,
    moving_means,
    compute_moving_ranges,
    compute_trailing_totals,
)

# An alert fires when the range of moving means in a window is strictly greater than this.
JAM_THRESHOLD_KMH = 20.0

_SPEED = ("seq", "pos", "ts_ms", "sensor_id")
_TICK = ["ts_ms", "sensor_id"]


def _with_ts_ms(readings: DataFrame) -> DataFrame:
    return readings.withColumn("ts_ms", unix_millis("ts"))


def _kmh_series(width_ms: int) -> Series:
    return Series(width_ms, values="speeds", factor=KMH_PER_MPS)


def moving_speeds(readings: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Return the trailing window's count and mean (km/h) for each speed in valid readings."""
    means = moving_means(_with_ts_ms(readings), _kmh_series(width_s * MS_PER_S))
    return means.selectExpr(
        *_SPEED, "frame_size AS n_speeds", "moving_mean AS avg_speed"
    )


def speed_ranges(readings: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Return the moving mean and its trailing-window range for each speed in valid readings."""
    return compute_moving_ranges(
        _with_ts_ms(readings), _kmh_series(width_s * MS_PER_S)
    ).selectExpr(
        *_SPEED,
        "moving_mean AS avg_speed",
        "lowest_mean AS min_speed",
        "highest_mean AS max_speed",
        "highest_mean - lowest_mean AS speed_difference",
    )


def jam_alerts(
    readings: DataFrame,
    width_s: int = WINDOW_S,
    threshold_kmh: float = JAM_THRESHOLD_KMH,
) -> DataFrame:
    """Return speeds whose moving mean range exceeds the threshold, whether rising or falling."""
    ranges = speed_ranges(readings, width_s).drop("avg_speed")
    return ranges.filter(exceeds_threshold("speed_difference", threshold_kmh))


def fall_alerts(
    readings: DataFrame,
    width_s: int = WINDOW_S,
    threshold_kmh: float = JAM_THRESHOLD_KMH,
) -> DataFrame:
    """Return speeds whose moving mean is more than the threshold below its trailing-window peak."""
    speed_drops = speed_ranges(readings, width_s).selectExpr(
        *_SPEED,
        "avg_speed",
        "max_speed AS peak_speed",
        "max_speed - avg_speed AS speed_fall",
    )
    return speed_drops.filter(exceeds_threshold("speed_fall", threshold_kmh))


def compute_latest_means(readings: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Return the moving mean as of the last speed for each millisecond and sensor.

    That window frame covers the whole millisecond, so speeds are pre-aggregated per millisecond.
    """
    series = Series(width_s * MS_PER_S)
    df = _with_ts_ms(readings).select(*_TICK, "seq", "speeds")
    skew_stats = estimate_chunk_skew(df, series)
    hot_keys = (
        None
        if skew_stats.crowds is None
        else find_hot_keys(df, _TICK, series.crowded_rows)
    )
    # Most milliseconds have one reading, so only hot keys are aggregated before the shuffle.
    non_hot = df if hot_keys is None else df.join(hot_keys, _TICK, "left_anti")
    ticks = _aggregate_by_tick(
        repartition_by_group(non_hot, _TICK, skew_stats.n_rows, series.task_rows)
    )
    if hot_keys is not None:
        ticks = ticks.unionByName(
            _aggregate_by_tick(df.join(hot_keys, _TICK, "left_semi"))
        )
    measures = Measure("sum", "n_updates", "n_before"), Measure(
        "sum", "speed_sum", "sum_before"
    )
    return compute_trailing_totals(ticks, series, measures, skew_stats).selectExpr(
        "ts_ms",
        "sensor_id",
        "(coalesce(sum_before, 0) + speed_sum) / (coalesce(n_before, 0) + n_updates) AS avg_speed",
        "last_seq",
        "n_updates",
    )


def _aggregate_by_tick(readings: DataFrame) -> DataFrame:
    aggs = (
        "count(*) AS n_updates",
        "sum(speed_kmh) AS speed_sum",
        "max(seq) AS last_seq",
    )
    return explode_readings(readings).groupBy(*_TICK).agg(*map(expr, aggs))


def sweep_thresholds(
    readings: DataFrame, widths_s: Sequence[int], thresholds_kmh: Sequence[float]
) -> DataFrame:
    """Count alerts and distinct alerting sensors for each window width and threshold."""
    widths_ms = [width * MS_PER_S for width in widths_s]
    ranges = compute_moving_ranges(
        _with_ts_ms(readings), _kmh_series(max(widths_ms)), widths_ms
    )
    difference = expr("highest_mean - lowest_mean")
    alerts = (
        ranges.filter(exceeds_threshold(difference, min(thresholds_kmh)))
        .select("*", explode(lit(list(thresholds_kmh))).alias("threshold_kmh"))
        .filter(exceeds_threshold(difference, col("threshold_kmh")))
        .groupBy(expr(f"int(width_ms div {MS_PER_S}) AS width_s"), "threshold_kmh")
        .agg(
            expr("count(*) AS n_alerts"), expr("count(DISTINCT sensor_id) AS n_sensors")
        )
    )
    rules = [
        _rule(width, threshold) for width in widths_s for threshold in thresholds_kmh
    ]
    rules_df = readings.sparkSession.range(1).select(inline(array(*rules)))
    return rules_df.join(alerts, ["width_s", "threshold_kmh"], "left").fillna(0)


def _rule(width_s: int, threshold_kmh: float) -> Column:
    return struct(
        lit(width_s).alias("width_s"), lit(threshold_kmh).alias("threshold_kmh")
    )


def detect_series_alerts(
    rows: DataFrame,
    key: str,
    time: str,
    value: str,
    row_id: str,
    width_s: int,
    threshold: float,
) -> DataFrame:
    """Apply the alert rule to any keyed time series of scalar values, without unit conversion.

    Only rows with a non-null key and time and a finite positive value are used. Timestamps without
    a time zone are treated as UTC, and ties are broken by ``row_id``, then by value. Returns the
    id, key, ``ts_ms``, and minimum and maximum moving mean of each alerting row.
    """
    is_ntz = isinstance(rows.schema[time].dataType, TimestampNTZType)
    valid_df = rows.filter(
        isnotnull(key) & isnotnull(time) & is_finite_positive(value)
    ).select(
        col(key).alias("series_key"),
        unix_millis(assume_utc(time) if is_ntz else time).alias("ts_ms"),
        col(row_id).alias("row_id"),
        col(value).cast("double").alias("value"),
    )
    series = Series(
        width_s * MS_PER_S, ("series_key",), order=("row_id", "value"), values="single"
    )
    ranges = compute_moving_ranges(
        valid_df.withColumn("single", array("value")), series
    )
    return ranges.filter(
        exceeds_threshold(expr("highest_mean - lowest_mean"), threshold)
    ).select(
        col("row_id").alias(row_id),
        col("series_key").alias(key),
        "ts_ms",
        col("lowest_mean").alias("min_avg"),
        col("highest_mean").alias("max_avg"),
    )
