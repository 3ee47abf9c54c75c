"""Sliding-window queries on stored readings: moving averages and traffic jam alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadpace.functions.times import DAY_S
from roadpace.operators.alerts import (
    fall_alerts,
    jam_alerts,
    compute_latest_means,
    moving_speeds,
    detect_series_alerts,
    speed_ranges,
    sweep_thresholds,
)
from roadpace.operators.episodes import (
    aggregate_alert_blocks,
    merge_into_episodes,
    match_reports,
    find_upstream_propagation,
)
from roadpace.operators.means import route_means
from roadpace.plans.inputs import read_valid_readings
from roadpace.plans.shared_sql import READINGS_SQL, frames_sql
from roadpace.sources.tables import read_table, table_path

SWEPT_WIDTHS_S = (15, 30, 60)
SWEPT_THRESHOLDS_KMH = (10, 20, 30, 40)


def sliding_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's trailing 30-second moving average at every speed measurement.

    The average updates per vehicle, whereas a tumbling window updates only twice a minute. Returns
    one row per speed in a valid reading, keyed by ``seq`` and array index ``pos``, with the window
    frame's count ``n_speeds`` and average ``avg_speed``. Speeds from the same reading enter the
    frame one at a time.
    """
    return moving_speeds(read_valid_readings(spark, data_dir))


SLIDING_SENSOR_AVG_SQL = f"""
WITH {READINGS_SQL}, {frames_sql()}
SELECT seq, pos, ts_ms, sensor_id, n_speeds, avg_speed FROM moving"""


def sliding_avg_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each sensor's moving average over the trailing 30 seconds.

    This is the metric behind the jam alert rule, reported for every speed so that near misses can
    be analysed. Returns one row per ``seq`` and ``pos``, with ``min_speed``, ``max_speed`` and
    ``speed_difference``. Differences below 1e-6 are floating-point noise and are set to 0.
    """
    difference = expr("if(speed_difference < 1e-6, 0D, speed_difference)")
    ranges_df = speed_ranges(read_valid_readings(spark, data_dir))
    return ranges_df.drop("avg_speed").withColumn("speed_difference", difference)


SLIDING_AVG_RANGE_SQL = f"""
WITH {READINGS_SQL}, {frames_sql()}
SELECT seq, pos, ts_ms, sensor_id, min_speed, max_speed,
       if(speed_difference < 1e-6, 0, speed_difference) AS speed_difference
FROM frames"""


def speed_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts where a sensor's moving average varies by more than 20 km/h within 30 seconds.

    Use this to backfill jam alerts from stored readings for days when no streaming job ran. Returns
    one row per alerting ``seq`` and ``pos``, with the moving average range that triggered it. The
    rule ignores direction and does not suppress repeats: a recovery alerts just like a slowdown,
    and every subsequent speed alerts while the range exceeds the threshold.
    """
    return jam_alerts(read_valid_readings(spark, data_dir))


SPEED_DROP_ALERTS_SQL = f"""
WITH {READINGS_SQL}, {frames_sql()}
SELECT seq, pos, ts_ms, sensor_id, min_speed, max_speed, speed_difference FROM alerts"""


def speed_fall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts where a moving average is more than 20 km/h below its 30-second peak.

    Unlike the standard jam alert rule, this does not fire when traffic recovers. Returns one row
    per alerting ``seq`` and ``pos``, with the moving average ``avg_speed``, the window frame's
    ``peak_speed`` and their difference ``speed_fall``.
    """
    return fall_alerts(read_valid_readings(spark, data_dir))


SPEED_FALL_ALERTS_SQL = f"""
WITH {READINGS_SQL}, {frames_sql()}
SELECT seq, pos, ts_ms, sensor_id, avg_speed, max_speed AS peak_speed,
       max_speed - avg_speed AS speed_fall
FROM frames WHERE round(speed_fall, 6) > 20 AND NOT isnan(speed_fall)"""


def latest_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest moving average for each sensor and millisecond.

    A history keyed by timestamp holds one value per key, so only the average after the
    millisecond's last speed is kept. Returns one row per ``ts_ms`` and ``sensor_id``; ``last_seq``
    identifies the reading that produced the value and ``n_updates`` counts the speeds.
    """
    return compute_latest_means(read_valid_readings(spark, data_dir))


LATEST_SENSOR_AVG_SQL = f"""
WITH {READINGS_SQL}, {frames_sql()}
SELECT ts_ms, sensor_id, arg_max(avg_speed, place) AS avg_speed, arg_max(seq, place) AS last_seq,
       count(*) AS n_updates
FROM moving GROUP BY ALL"""


def route_avg_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route speed per millisecond from the sensors that reported in that millisecond.

    Returns one row per ``ts_ms``, with ``n_sensors`` and the unweighted mean of their latest moving
    averages. Most timestamps have only one sensor, so prefer ``route_avg_carried`` for a smoother
    signal.
    """
    return route_means(
        compute_latest_means(read_valid_readings(spark, data_dir)), by=("ts_ms",)
    )


ROUTE_AVG_INSTANT_SQL = f"""
SELECT ts_ms, count(*) AS n_sensors, avg(avg_speed) AS route_avg
FROM ({LATEST_SENSOR_AVG_SQL}) GROUP BY ALL"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jam alerts raised by each combination of window width and threshold.

    Use this to assess alert noise before changing the rule. Returns one row per ``width_s`` and
    ``threshold_kmh``, including combinations that never fire, with the number of alerts and of
    distinct alerting sensors.
    """
    return sweep_thresholds(
        read_valid_readings(spark, data_dir), SWEPT_WIDTHS_S, SWEPT_THRESHOLDS_KMH
    )


ALERT_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(f"""(
    WITH {READINGS_SQL}, {frames_sql(width_ms=width_s * 1000)}
    SELECT {width_s} AS width_s, threshold_kmh, count(seq) AS n_alerts,
           count(DISTINCT sensor_id) AS n_sensors
    FROM (SELECT unnest({list(SWEPT_THRESHOLDS_KMH)}) AS threshold_kmh)
    LEFT JOIN frames ON round(speed_difference, 6) > threshold_kmh AND NOT isnan(speed_difference)
    GROUP BY ALL)""" for width_s in SWEPT_WIDTHS_S)


def alert_report_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match alerts to manually reported jams to measure detection coverage and latency.

    Returns one row per report that has a sensor and a start no later than its end. ``n_alerts``
    counts that sensor's alerts from one minute before the start through the end; an alert counts
    toward every report it overlaps. ``delay_ms`` is the time from the start to the first alert:
    negative if the alert came first, null if the jam was not detected.
    """
    reports_df = read_table(spark, data_dir, "jam_reports")
    return match_reports(jam_alerts(read_valid_readings(spark, data_dir)), reports_df)


ALERT_REPORT_MATCH_SQL = f"""
WITH {READINGS_SQL}, {frames_sql()},
r AS (
    SELECT report_id, sensor_id, floor(epoch_us(start_ts) / 1000)::BIGINT AS start_ms,
           floor(epoch_us(end_ts) / 1000)::BIGINT AS end_ms
    FROM jam_reports WHERE sensor_id IS NOT NULL AND start_ts <= end_ts)
SELECT report_id, r.sensor_id, count(ts_ms) AS n_alerts, min(ts_ms - start_ms) AS delay_ms
FROM r LEFT JOIN alerts a ON a.sensor_id = r.sensor_id AND ts_ms BETWEEN start_ms - 60000 AND end_ms
GROUP BY ALL"""


def jam_spread_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jams that start within five minutes after a jam starts at the next downstream sensor.

    Congestion propagates upstream, and the lag indicates how fast. A jam onset is an alert preceded
    by at least 30 seconds without alerts. Returns one row per sensor and ``onset_ms`` that follows
    an onset at ``next_sensor_id``, with the ``lag_ms`` since the most recent downstream onset.
    """
    episodes_df = merge_into_episodes(
        aggregate_alert_blocks(jam_alerts(read_valid_readings(spark, data_dir)))
    )
    return find_upstream_propagation(
        episodes_df, read_table(spark, data_dir, "sensor_sites")
    )


JAM_SPREAD_UPSTREAM_SQL = f"""
WITH {READINGS_SQL}, {frames_sql()},
onsets AS (
    FROM (SELECT DISTINCT sensor_id, ts_ms FROM alerts)
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY ts_ms)
    QUALIFY coalesce(ts_ms - lag(ts_ms) OVER in_time >= 30000, true))
SELECT a.sensor_id, a.ts_ms AS onset_ms, s.next_sensor_id, min(a.ts_ms - b.ts_ms) AS lag_ms
FROM onsets a
JOIN sensor_sites s ON s.sensor_id = a.sensor_id AND s.next_sensor_id != s.sensor_id
JOIN onsets b ON b.sensor_id = s.next_sensor_id AND a.ts_ms - b.ts_ms BETWEEN 1 AND 300000
GROUP BY ALL"""


def keyed_series_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert rule to each user's event values over a 24-hour sliding window.

    The rule is not specific to traffic: ``detect_series_alerts`` accepts any columns, window width
    and threshold. Returns one row per event with a finite positive value where the range of the
    user's moving average exceeds 20, with the minimum and maximum average.
    """
    events_df = spark.read.parquet(table_path(data_dir, "events"))
    return detect_series_alerts(
        events_df, "user_id", "ts", "value", "event_id", width_s=DAY_S, threshold=20
    )


KEYED_SERIES_ALERTS_SQL = f"""
WITH series AS (
    SELECT user_id AS sensor_id, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, event_id AS seq,
           value AS pos, value AS kmh
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value) AND value > 0),
{frames_sql("series", DAY_S * 1000)}
SELECT seq AS event_id, sensor_id AS user_id, ts_ms, min_speed AS min_avg, max_speed AS max_avg
FROM alerts"""
