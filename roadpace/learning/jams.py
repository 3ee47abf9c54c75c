"""Detect traffic jams from windowed speeds, using reported jams as training labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, timestamp_micros, unix_micros

from roadpace.functions.times import US_PER_S, epoch_us, window_start
from roadpace.learning.linear import build_training_set, linear_predictor
from roadpace.operators.means import compute_sensor_means
from roadpace.session import materialize

# ``level`` is the mean log speed, which is robust to a single spike. The current and previous
# windows are compared with the sensor's baseline so that a slow street is not classified as a jam.
_FEATURES = ("level", "level - usual_level", "previous_level - usual_level")
# Used when the training set has fewer than two classes: probability 0.5 at half the baseline speed.
_FALLBACK_LOG_ODDS = "4 * (usual_level - level - ln(2))"


def score_jams(
    speeds: DataFrame, reports: DataFrame, train_until: str, width_s: int = 60
) -> DataFrame:
    """Train on windows that start before ``train_until`` and score all later windows.

    ``reported`` is true if a jam report for the sensor covers the window's midpoint. ``jam_score``
    is the logistic regression probability of that label, given the speeds up to the window's end.
    """
    examples = materialize(_build_examples(speeds, reports, width_s), "jam-examples")
    is_training = unix_micros("window_start") < epoch_us(train_until)
    training_set = build_training_set(
        examples.filter(is_training), _FEATURES, "reported", largest=1_000
    )
    log_odds = expr(_FALLBACK_LOG_ODDS)
    if training_set.selectExpr("min(label) < max(label)").first()[0]:
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-3).fit(
            training_set
        )
        log_odds = linear_predictor(model, _FEATURES)
    jam_score = (1 / (1 + exp(-log_odds))).alias("jam_score")
    return examples.filter(~is_training).select(
        "sensor_id", "window_start", "reported", jam_score
    )


def _build_examples(speeds: DataFrame, reports: DataFrame, width_s: int) -> DataFrame:
    """Build the log-speed features and label for each window.

    To avoid a range join, reports are unioned with the sensor's windows. Each report is assigned to
    the first window whose midpoint is at or after its start, and a running maximum carries its end
    time forward.
    """
    half_width_us = width_s * US_PER_S // 2
    shifted_start = timestamp_micros(unix_micros("start_ts") + (half_width_us - 1))
    report_intervals = (
        reports.filter("sensor_id IS NOT NULL AND start_ts <= end_ts")
        .groupBy(
            "sensor_id", window_start(shifted_start, width_s).alias("window_start")
        )
        .agg(expr("unix_micros(max(end_ts)) AS end_us"))
    )
    means = compute_sensor_means(
        speeds, expr("avg(ln(speed_kmh)) AS level"), width_s=width_s
    )
    window_spec = "PARTITION BY sensor_id ORDER BY window_start, level NULLS FIRST"
    preceding_spec = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    midpoint_us = f"unix_micros(window_start) + {half_width_us}"
    return (
        means.unionByName(report_intervals, allowMissingColumns=True)
        .selectExpr(
            "sensor_id",
            "window_start",
            "level",
            f"avg(level) OVER ({window_spec}) AS usual_level",
            f"coalesce(last(level) IGNORE NULLS OVER ({preceding_spec}), level) AS previous_level",
            f"coalesce(max(end_us) OVER ({window_spec}) >= {midpoint_us}, false) AS reported",
        )
        .filter("level IS NOT NULL")
    )
