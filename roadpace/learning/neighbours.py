"""Estimate the speed at a non-reporting sensor from its neighbours on the road."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    unix_micros,
)

from roadpace.functions.times import US_PER_S, epoch_us, plus_seconds
from roadpace.learning.linear import build_training_set, linear_predictor
from roadpace.operators.means import compute_sensor_means
from roadpace.session import materialize

_LAGS = 3
# Downstream and upstream neighbours' deviations from baseline speed, in current and lagged windows.
_NEIGHBOUR_LAG_COLUMNS = [
    f"{side}_{lag}" for side in ("down", "up") for lag in range(_LAGS)
]
# Congestion propagates upstream, so each side has its own weights. A side gets extra weight when
# it is the only one reporting.
_FEATURES = (
    *(f"coalesce({name}, 0)" for name in _NEIGHBOUR_LAG_COLUMNS),
    *(f"least({name} + 0.2, 0)" for name in _NEIGHBOUR_LAG_COLUMNS),
    "if(up_0 IS NULL, coalesce(down_0, 0), 0)",
    "if(down_0 IS NULL, coalesce(up_0, 0), 0)",
    "coalesce(down_0 * up_0, 0)",
)
_MIN_SPEED_RATIO = 0.05


def estimate_from_neighbours(
    speeds: DataFrame, sites: DataFrame, train_until: str, width_s: int = 60
) -> DataFrame:
    """Train on speeds before ``train_until`` and estimate each sensor's speed in later windows.

    A window is scored if a neighbour has speeds in it. A single ridge regression for all sensors
    predicts the relative deviation from ``usual_speed``. A sensor's own speeds after the cutoff
    are never used in its estimate. With no training data, the estimate is ``usual_speed``.
    """
    start_us = unix_micros("window_start")
    cutoff_us = epoch_us(train_until)
    is_training = start_us + width_s * US_PER_S <= cutoff_us
    means = compute_sensor_means(speeds, width_s=width_s).join(
        sites, "sensor_id", "left_semi"
    )
    means = materialize(means, "site-means")
    baselines = means.filter(is_training).groupBy("sensor_id")
    baselines = baselines.agg(expr("sum(speed_sum) / sum(n_speeds) AS usual_speed"))
    actuals = means.selectExpr("sensor_id", "window_start", "avg_speed AS actual_speed")
    examples = _build_neighbour_features(
        means.join(baselines, "sensor_id", "left"), sites, width_s
    )
    examples = examples.join(baselines, "sensor_id").join(
        actuals, ["sensor_id", "window_start"], "left"
    )
    examples = materialize(examples, "neighbour-examples")
    training_examples = examples.filter(is_training & isnotnull("actual_speed"))
    training_set = build_training_set(
        training_examples, _FEATURES, "actual_speed / usual_speed - 1", largest=1
    )
    estimate = col("usual_speed")
    if not training_set.isEmpty():
        model = LinearRegression(solver="normal", regParam=0.001).fit(training_set)
        estimate *= greatest(
            1 + linear_predictor(model, _FEATURES), lit(_MIN_SPEED_RATIO)
        )
    clipped = least(
        greatest(estimate, lit(math.ulp(0))), lit(math.nextafter(math.inf, 0))
    )
    return examples.filter(start_us >= cutoff_us).select(
        "sensor_id",
        "window_start",
        "usual_speed",
        "actual_speed",
        clipped.alias("estimated_speed"),
    )


def _build_neighbour_features(
    means: DataFrame, sites: DataFrame, width_s: int
) -> DataFrame:
    """Build ``_NEIGHBOUR_LAG_COLUMNS`` for each sensor and window in which a neighbour has data."""
    links = sites.filter("next_sensor_id != sensor_id").selectExpr(
        """stack(2, sensor_id, next_sensor_id, 'down', next_sensor_id, sensor_id, 'up')
            AS (sensor_id, neighbour_id, side)"""
    )
    deviation_sql = (
        "if(avg_speed > 2 * usual_speed, 1, avg_speed / usual_speed - 1) AS change"
    )
    deviations = means.selectExpr(
        "sensor_id AS neighbour_id", "window_start", deviation_sql
    )
    lagged = deviations.join(links, "neighbour_id").withColumn(
        "lag", explode(lit([*range(_LAGS)]))
    )
    shifted_start = plus_seconds("window_start", col("lag") * width_s).alias(
        "window_start"
    )
    lag_aggs = (
        f"avg(change) FILTER (WHERE side || '_' || lag = '{name}') AS {name}"
        for name in _NEIGHBOUR_LAG_COLUMNS
    )
    features = lagged.groupBy("sensor_id", shifted_start).agg(
        F.min("lag").alias("lag"), *map(expr, lag_aggs)
    )
    return features.filter("lag = 0").drop("lag")
