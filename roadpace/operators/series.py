"""Time series operators on each sensor's window means.

All take the output of ``means.compute_sensor_means``. It has one row per sensor and window
regardless of reading volume, so the series have similar lengths and none can overload a task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadpace.functions.times import WINDOW_S, floor_div, plus_seconds

_SENSOR_WINDOW_SPEC = "OVER (PARTITION BY sensor_id ORDER BY window_start)"

# Weights within a time bucket span a factor of 2^256, well inside the range of a double. Over the
# lookback, the largest double decays to less than the smallest, so truncating there loses nothing.
_HALF_LIVES_PER_BUCKET = 256
_LOOKBACK_BUCKETS = 9


def _with_steps_to_next(means: DataFrame, width_s: int) -> DataFrame:
    """Add the sensor's next mean (``next_speed``) and the number of windows to it (``steps``)."""
    gap_seconds = f"unix_seconds(lead(window_start) {_SENSOR_WINDOW_SPEC}) - unix_seconds(window_start)"
    return means.selectExpr(
        "*",
        f"({gap_seconds}) div {width_s} AS steps",
        f"lead(avg_speed) {_SENSOR_WINDOW_SPEC} AS next_speed",
    )


def interpolate_gaps(
    means: DataFrame, width_s: int = WINDOW_S, max_gap: int = 10
) -> DataFrame:
    """Fill gaps of at most ``max_gap`` windows by linear interpolation."""
    last_step = f"if(steps <= {max_gap + 1}, steps - 1, 0)"
    return (
        _with_steps_to_next(means, width_s)
        .selectExpr("*", f"explode(sequence(0L, {last_step})) AS step")
        .select(
            "sensor_id",
            plus_seconds("window_start", col("step") * width_s).alias("window_start"),
            expr(
                "if(step = 0, avg_speed, avg_speed + (next_speed - avg_speed) * (step / steps))"
            ).alias("avg_speed"),
            expr("step > 0 AS interpolated"),
        )
    )


def compute_forward_filled_route_means(
    means: DataFrame, width_s: int = WINDOW_S, fill_limit: int = 10
) -> DataFrame:
    """Return the route speed after forward-filling each sensor for up to ``fill_limit`` windows."""
    last_window = means.select(F.max("window_start")).scalar()
    return (
        _with_steps_to_next(means, width_s)
        .selectExpr(
            "*", f"explode(sequence(0L, least(steps - 1, {fill_limit}))) AS step"
        )
        .withColumn("window_start", plus_seconds("window_start", col("step") * width_s))
        .filter(col("window_start") <= last_window)
        .groupBy("window_start")
        .agg(
            expr("count_if(step = 0) AS n_fresh"),
            expr("count_if(step > 0) AS n_carried"),
            expr("avg(avg_speed) AS route_avg"),
        )
    )


def smooth_exponentially(means: DataFrame, half_life_s: int = 60) -> DataFrame:
    """Add ``smoothed_speed``, an exponential moving average with a half-life of ``half_life_s``.

    The recurrence unrolls into a running sum of weighted terms scaled to a common reference time.
    Using the end of a time bucket (``era``) as that reference keeps the scale finite; each bucket's
    total is decayed and carried over to later buckets.
    """
    bucket_s = half_life_s * _HALF_LIVES_PER_BUCKET
    elapsed = f"seconds - unix_seconds(lag(window_start) {_SENSOR_WINDOW_SPEC})"
    weighted = (
        means.selectExpr("*", "unix_seconds(window_start) AS seconds")
        .withColumn("era", floor_div("seconds", bucket_s))
        .selectExpr(
            "*",
            f"1 - coalesce(pow(0.5D, ({elapsed}) / {half_life_s}), 0) AS weight",
            f"pow(0.5D, ((era + 1) * {bucket_s} - seconds) / {half_life_s}) AS scale",
        )
        .selectExpr("*", "avg_speed * weight * scale AS share")
    )
    carryover = (
        weighted.groupBy("sensor_id", "era")
        .agg(expr("sum(share) AS total"))
        .selectExpr("*", f"explode(sequence(1, {_LOOKBACK_BUCKETS})) AS age")
        .groupBy("sensor_id", expr("era + age AS era"))
        .agg(
            expr(
                f"sum(pow(2D, log2(total) - age * {_HALF_LIVES_PER_BUCKET})) AS inherited"
            )
        )
    )
    running_sum = (
        "sum(share) OVER (PARTITION BY sensor_id, era ORDER BY window_start) AS own"
    )
    return (
        weighted.selectExpr("*", running_sum)
        .join(carryover, ["sensor_id", "era"], "left")
        .selectExpr(
            "sensor_id",
            "window_start",
            "avg_speed",
            "(own + coalesce(inherited, 0)) / scale AS smoothed_speed",
        )
    )
