"""Tumbling-window batch queries over stored readings."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators.anchored import (
    AnchoredWindows,
    compute_anchored_sensor_means,
    build_route_series,
    compute_time_bounds,
)
from roadpace.operators.means import (
    compute_arrival_totals,
    count_readings,
    compute_event_and_arrival_means,
    compute_pooled_means,
    compute_raw_means,
    route_means,
    compute_sensor_means,
    count_speed_frequencies,
    with_window_end,
)
from roadpace.operators.readings import explode_readings
from roadpace.plans.inputs import read_valid_speeds, read_valid_readings
from roadpace.plans.shared_sql import READINGS_SQL, SINGLE_SPEEDS_SQL, window_sql
from roadpace.sources.tables import read_table


def tumbling_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean speed in km/h per 30-second window.

    This is the baseline history, recomputed from stored readings regardless of arrival time.
    Returns one row per window and sensor with valid readings, containing the reading count, the
    speed count and ``avg_speed``.
    """
    means_df = compute_sensor_means(
        read_valid_speeds(spark, data_dir), count_readings()
    )
    return with_window_end(means_df.drop("speed_sum"))


TUMBLING_SENSOR_AVG_SQL = f"""
WITH {READINGS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_id,
       count(DISTINCT seq) AS n_readings, count(*) AS n_speeds, avg(kmh) AS avg_speed
FROM single GROUP BY ALL"""


def tumbling_collect_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each speed in km/h per sensor and 30-second window.

    Batch equivalent of ``grouped_speeds_job``, for windows too large to collect into one array.
    Returns one row per window, sensor and distinct ``speed_kmh``, with the vehicle count in
    ``n_speeds``. Use ``collect_sorted_speeds`` to convert any subset of the result to arrays.
    """
    return with_window_end(count_speed_frequencies(read_valid_speeds(spark, data_dir)))


TUMBLING_COLLECT_SPEEDS_SQL = f"""
WITH {READINGS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_id,
       kmh AS speed_kmh, count(*) AS n_speeds
FROM single GROUP BY ALL"""


def pooled_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's overall mean speed, weighting all speeds equally.

    This is the baseline for comparing a sensor's windowed means. Returns one row per sensor with
    valid readings, containing ``n_readings``, ``n_speeds`` and ``avg_speed`` in km/h.
    """
    return compute_pooled_means(
        read_valid_speeds(spark, data_dir), count_readings()
    ).drop("speed_sum")


POOLED_SENSOR_AVG_SQL = f"""
WITH {READINGS_SQL}
SELECT sensor_id, count(DISTINCT seq) AS n_readings, count(*) AS n_speeds, avg(kmh) AS avg_speed
FROM single GROUP BY ALL"""


def route_avg_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route speed per 30-second window as the unweighted mean of the sensor means.

    Pooling all speeds would bias the result toward the busiest sensor. Returns one row per window
    with valid readings; the route consists of the ``n_sensors`` that reported in that window.
    """
    return with_window_end(
        route_means(compute_sensor_means(read_valid_speeds(spark, data_dir)))
    )


ROUTE_AVG_TUMBLING_SQL = f"""
SELECT window_start, window_end, count(*) AS n_sensors, avg(avg_speed) AS route_avg
FROM ({TUMBLING_SENSOR_AVG_SQL}) GROUP BY ALL"""


def event_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-time range of the valid readings and whether it spans a full window.

    Useful for sizing a backfill and detecting large clock skew. Always returns one row;
    ``n_windows`` is the number of 30-second windows that cover the range, or 0 without readings.
    """
    return compute_time_bounds(read_valid_readings(spark, data_dir))


EVENT_TIME_BOUNDS_SQL = f"""
WITH {READINGS_SQL}
SELECT count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(last_ts >= first_ts + INTERVAL 30 SECOND, false) AS spans_window,
       greatest(sign(n_readings), ceil((epoch_us(last_ts) - epoch_us(first_ts)) / 30e6))::BIGINT
           AS n_windows
FROM valid"""


def anchored_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor means in open-interval windows anchored at the earliest valid reading.

    Use this to align windows to the start of a recording rather than to the wall clock. Returns
    one row per 30-second window and sensor. Readings exactly on a boundary, including the first
    reading, are dropped; ``AnchoredWindows`` can be configured to keep them.
    """
    readings_df = read_valid_readings(spark, data_dir)
    windows = AnchoredWindows.covering(readings_df, open_start=True)
    means_df = compute_anchored_sensor_means(explode_readings(readings_df), windows)
    return with_window_end(means_df.drop("speed_sum"))


_ANCHORED_SPEEDS_SQL = f"""{READINGS_SQL},
anchored AS (
    SELECT {window_sql(anchor_us="(SELECT epoch_us(min(ts)) FROM valid)")} AS window_start,
           ts, sensor_id, kmh
    FROM single)"""

ANCHORED_WINDOW_AVG_SQL = f"""
WITH {_ANCHORED_SPEEDS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_id,
       count(*) AS n_speeds, avg(kmh) AS avg_speed
FROM anchored WHERE ts > window_start GROUP BY ALL"""


def route_avg_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gapless, zero-filled route speed series anchored at the earliest valid reading.

    Returns one row per 30-second window up to the latest valid reading. Window starts are
    inclusive, so no reading is dropped. An empty window has a speed of 0.0; its ``n_sensors`` and
    ``n_speeds`` of 0 distinguish it from stopped traffic.
    """
    readings_df = read_valid_readings(spark, data_dir)
    windows = AnchoredWindows.covering(readings_df)
    means_df = compute_anchored_sensor_means(explode_readings(readings_df), windows)
    return with_window_end(build_route_series(means_df, windows.starts(spark)))


ROUTE_AVG_ANCHORED_SQL = f"""
WITH {_ANCHORED_SPEEDS_SQL},
means AS (
    SELECT window_start, sensor_id, count(*) AS n, avg(kmh) AS mean FROM anchored GROUP BY ALL),
starts AS (
    SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 30 SECOND)) AS window_start FROM valid)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, count(mean) AS n_sensors,
       coalesce(sum(n), 0)::BIGINT AS n_speeds, coalesce(avg(mean), 0) AS route_avg
FROM starts LEFT JOIN means USING (window_start) GROUP BY ALL"""


def processing_time_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's raw mean speed in m/s per 30-second arrival-time window.

    Batch equivalent of ``arrival_mean_job``. Returns one row per window and sensor with speeds.
    Negative and NaN speeds are included; null speeds are ignored.
    """
    readings_df = read_table(spark, data_dir, "sensor_readings").filter(
        "sensor_id IS NOT NULL"
    )
    return with_window_end(
        compute_raw_means(
            compute_arrival_totals(explode_readings(readings_df), "arrival_ts")
        )
    )


PROCESSING_TIME_AVG_SQL = f"""
WITH valid AS (
    SELECT seq, arrival_ts AS ts, sensor_id, speeds FROM sensor_readings WHERE sensor_id NOT NULL),
{SINGLE_SPEEDS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_id,
       count(DISTINCT seq) AS n_readings, count(mps) AS n_speeds,
       if(abs(avg(mps)) <= 1e-9, 0, avg(mps)) AS avg_mps
FROM single GROUP BY ALL"""


def event_vs_arrival_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sensor means by event time with those by arrival time.

    Shows how much processing-time windowing would distort the results. Returns one row per
    30-second window and sensor with valid readings by either timestamp, with a count and a mean
    for each. A side without speeds has a count of 0 and a null mean.
    """
    return compute_event_and_arrival_means(read_valid_speeds(spark, data_dir))


EVENT_VS_ARRIVAL_MEANS_SQL = f"""
WITH {READINGS_SQL},
e AS (SELECT window_start, sensor_id, count(*) AS n, avg(kmh) AS mean FROM single GROUP BY ALL),
a AS (
    SELECT {window_sql("arrival_ts")} AS window_start, sensor_id, count(*) AS n, avg(kmh) AS mean
    FROM single GROUP BY ALL)
SELECT window_start, sensor_id, coalesce(e.n, 0) AS n_event, e.mean AS event_avg,
       coalesce(a.n, 0) AS n_arrival, a.mean AS arrival_avg
FROM e FULL JOIN a USING (window_start, sensor_id)"""
