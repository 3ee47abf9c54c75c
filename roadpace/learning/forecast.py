"""Forecast a sensor's mean speed one window ahead."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, unix_micros, when

from roadpace.functions.times import US_PER_S, epoch_us, plus_seconds
from roadpace.learning.linear import build_training_set, linear_predictor
from roadpace.operators.means import compute_sensor_means
from roadpace.session import materialize

# Features capture the end-of-window speed trend and the deviation from the sensor's baseline.
# Jams build up and clear at different rates, hence the one-sided terms.
_FEATURES = (
    "recent_speed - previous_speed",
    "greatest(recent_speed - previous_speed, 0)",
    "usual_speed - previous_speed",
    "greatest(usual_speed - recent_speed, 0)",
    "spread",
)
# Number of times the recency weight for ``recent_speed`` doubles over one window.
_RECENCY_DOUBLINGS = 15


def forecast_speeds(
    speeds: DataFrame, train_until: str, width_s: int = 300, clip_kmh: float = 150
) -> DataFrame:
    """Train on speeds before the ``train_until`` timestamp and forecast every later window.

    A window is scored if its sensor has speeds in both that window and the previous one. A single
    ridge regression for all sensors predicts the change from the previous mean; with no training
    data, the forecast is the previous mean. Training uses every window before the cutoff, with
    features and labels clipped to plus or minus ``clip_kmh``.
    """
    examples = materialize(_build_examples(speeds, width_s), "forecast-examples")
    start_us = unix_micros("window_start")
    cutoff_us = epoch_us(train_until)
    training_examples = examples.filter(start_us + width_s * US_PER_S <= cutoff_us)
    training_set = build_training_set(
        training_examples, _FEATURES, "actual_speed - previous_speed", clip_kmh
    )
    forecast = previous_speed = col("previous_speed")
    if not training_set.isEmpty():
        model = LinearRegression(solver="normal", regParam=0.1).fit(training_set)
        forecast = greatest(
            previous_speed + linear_predictor(model, _FEATURES), lit(0.0)
        )
    return examples.filter(start_us >= cutoff_us).select(
        "sensor_id",
        "window_start",
        "previous_speed",
        "actual_speed",
        when(forecast < math.inf, forecast)
        .otherwise(previous_speed)
        .alias("predicted_speed"),
    )


def _build_examples(speeds: DataFrame, width_s: int) -> DataFrame:
    """Pair each window's mean speed with the features available at the start of that window."""
    elapsed_fraction_sql = f"pmod(unix_seconds(ts), {width_s}) / {width_s}"
    weighted = speeds.selectExpr(
        "*", f"pow(2D, {_RECENCY_DOUBLINGS} * ({elapsed_fraction_sql} - 1)) AS weight"
    )
    means = compute_sensor_means(
        weighted,
        expr("sum(speed_kmh * weight) / sum(weight) AS recent_speed"),
        expr("stddev_pop(speed_kmh) AS spread"),
        width_s=width_s,
    )
    over_clause = "OVER (PARTITION BY sensor_id ORDER BY window_start)"
    return (
        means.withColumn("previous_end", plus_seconds("window_start", width_s))
        .selectExpr(
            "sensor_id",
            "previous_end",
            "avg_speed AS previous_speed",
            "recent_speed",
            "spread",
            f"avg(avg_speed) {over_clause} AS usual_speed",
            f"lead(avg_speed) {over_clause} AS actual_speed",
            f"lead(window_start) {over_clause} AS window_start",
        )
        .filter("window_start = previous_end")
    )
