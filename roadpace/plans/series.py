"""Queries that clean, smooth and segment each sensor's time series of mean speeds."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators.changes import detect_change_points
from roadpace.operators.clipping import compute_sigma_clipped_means
from roadpace.operators.means import compute_sensor_means
from roadpace.operators.series import (
    compute_forward_filled_route_means,
    interpolate_gaps,
    smooth_exponentially,
)
from roadpace.plans.inputs import read_usable_events
from roadpace.plans.shared_sql import event_means_sql


def route_avg_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route speed, forward-filling each sensor's last mean for up to five minutes.

    Without the fill, the route speed jumps whenever a fast or slow sensor misses a window. Returns
    one row per 30-second window with any value, up to the last window with measurements;
    ``n_fresh`` and ``n_carried`` count the sensors with measured and forward-filled values.
    """
    return compute_forward_filled_route_means(
        compute_sensor_means(read_usable_events(spark, data_dir))
    )


ROUTE_AVG_CARRIED_SQL = f"""
WITH {event_means_sql(30)},
latest AS (
    SELECT window_start + to_seconds(30 * age) AS window_start, sensor_id, min(age) AS age,
           arg_min(avg_speed, age) AS speed
    FROM (SELECT *, unnest(range(11)) AS age FROM means) GROUP BY 1, 2)
SELECT window_start, count(*) FILTER (age = 0) AS n_fresh, count(*) FILTER (age > 0) AS n_carried,
       avg(speed) AS route_avg
FROM latest WHERE window_start <= (SELECT max(window_start) FROM means) GROUP BY ALL"""


def fill_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to five minutes in each sensor's 30-second means.

    Models and charts need an evenly spaced series, and filling with zero would imply stopped
    traffic. Returns one row per sensor and ``window_start``, with ``interpolated`` flagging the
    filled rows. Longer gaps are left unfilled.
    """
    return interpolate_gaps(compute_sensor_means(read_usable_events(spark, data_dir)))


FILL_WINDOW_GAPS_SQL = f"""
WITH {event_means_sql(30)},
pairs AS (
    SELECT *, lead(avg_speed) OVER w AS next_speed,
           date_diff('second', window_start, lead(window_start) OVER w) // 30 AS steps
    FROM means WINDOW w AS (PARTITION BY sensor_id ORDER BY window_start))
SELECT sensor_id, window_start, avg_speed, false AS interpolated FROM means
UNION ALL
SELECT sensor_id, window_start + to_seconds(30 * step),
       (avg_speed * (steps - step) + next_speed * step) / steps, true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM pairs WHERE steps <= 11)"""


def smoothed_sensor_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a one-minute half-life to each sensor's 30-second means.

    A mean of two or three vehicles is noisy. Returns one row per sensor and non-empty window, with
    ``smoothed_speed`` and ``avg_speed``. Weights decay with elapsed time, so values from before a
    long gap have little effect.
    """
    return smooth_exponentially(
        compute_sensor_means(read_usable_events(spark, data_dir))
    )


SMOOTHED_SENSOR_SPEED_SQL = f"""
WITH RECURSIVE {event_means_sql(30)},
steps AS (
    SELECT *, row_number() OVER w AS n,
           pow(0.5, date_diff('second', lag(window_start) OVER w, window_start) / 60) AS keep
    FROM means WINDOW w AS (PARTITION BY sensor_id ORDER BY window_start)),
smoothed AS (
    SELECT sensor_id, n, avg_speed AS smoothed_speed FROM steps WHERE n = 1
    UNION ALL
    SELECT s.sensor_id, s.n, keep * smoothed_speed + (1 - keep) * avg_speed
    FROM smoothed p JOIN steps s ON s.sensor_id = p.sensor_id AND s.n = p.n + 1)
SELECT sensor_id, window_start, avg_speed, smoothed_speed
FROM steps JOIN smoothed USING (sensor_id, n)"""


def clipped_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's 15-minute mean after removing outliers by iterative sigma clipping.

    Spikes pass validation and can shift a mean by many km/h. Speeds more than three standard
    deviations from the mean are dropped until none remain. Returns one row per sensor and
    ``window_start``, with the counts before (``n_speeds``) and after (``n_kept``) clipping and the
    number of iterations.
    """
    return compute_sigma_clipped_means(read_usable_events(spark, data_dir))


def speed_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points that split each sensor's one-minute means into steady-speed segments.

    This also finds changes that are too gradual for the jam alert rule. Returns one row per sensor,
    with the ``stretch_starts`` of the optimal segmentation and its ``total_cost``: a penalty of
    1000 per segment, plus the squared deviations of the one-minute means from their segment mean.
    """
    return detect_change_points(
        compute_sensor_means(read_usable_events(spark, data_dir), width_s=60)
    )
