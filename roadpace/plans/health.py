"""Queries that monitor sensor and feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.operators.health import (
    estimate_clock_errors,
    correct_clocks,
    compute_delay_profile,
    compute_lateness_losses,
    detect_outages,
    build_quality_report,
)
from roadpace.operators.means import compute_sensor_means
from roadpace.operators.readings import explode_valid_readings
from roadpace.operators.stuck import find_stuck_runs
from roadpace.plans.inputs import read_valid_readings
from roadpace.plans.shared_sql import READINGS_SQL, window_sql
from roadpace.sources.tables import read_table

SWEPT_ALLOWANCES_S = (0, 5, 30, 120, 600)


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected readings by sensor and reason, including inactive and unregistered sensors.

    Cleaning drops readings silently, so a faulty sensor would otherwise just look idle. Each
    reading is counted under its first failed check (``n_no_time``, ``n_empty``, ``n_unreadable``,
    ``n_non_positive``) or under ``n_valid``. ``valid_share`` is null if the sensor never reported.
    """
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return build_quality_report(
        readings_df, read_table(spark, data_dir, "sensor_sites")
    )


SENSOR_QUALITY_REPORT_SQL = """
WITH classed AS (
    SELECT sensor_id, CASE
        WHEN ts IS NULL THEN 1
        WHEN coalesce(len(speeds), 0) = 0 THEN 2
        WHEN len([s FOR s IN speeds IF s IS NULL OR isnan(s)]) > 0 THEN 3
        WHEN len([s FOR s IN speeds IF s <= 0]) > 0 THEN 4
        ELSE 5 END AS class
    FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT sensor_id, route_id IS NOT NULL AS registered, count(class) AS n_readings,
       count(*) FILTER (class = 1) AS n_no_time, count(*) FILTER (class = 2) AS n_empty,
       count(*) FILTER (class = 3) AS n_unreadable, count(*) FILTER (class = 4) AS n_non_positive,
       count(*) FILTER (class = 5) AS n_valid, n_valid / nullif(n_readings, 0) AS valid_share
FROM classed FULL JOIN sensor_sites USING (sensor_id) GROUP BY sensor_id, route_id"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor's arrival delay to detect clock skew and evaluate the five-second limit.

    Delay is arrival time minus event time, in microseconds, whether or not the speeds are valid.
    Returns one row per sensor, with the exact median, 99th percentile and maximum, and counts of
    readings whose delay is negative (``n_ahead``) or exceeds the limit (``n_over_limit``).
    """
    return compute_delay_profile(read_table(spark, data_dir, "sensor_readings"))


ARRIVAL_DELAY_PROFILE_SQL = """
SELECT sensor_id, count(*) AS n_readings, count(*) FILTER (delay < 0) AS n_ahead,
       count(*) FILTER (delay > 5000000) AS n_over_limit,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_us,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_us, max(delay) AS max_us
FROM (SELECT sensor_id, epoch_us(arrival_ts) - epoch_us(ts) AS delay FROM sensor_readings)
WHERE sensor_id IS NOT NULL AND delay IS NOT NULL GROUP BY sensor_id"""


def clock_corrected_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-second average speeds per sensor after correcting for clock skew.

    A skewed clock assigns speeds to the wrong window. If a sensor's median delay exceeds five
    seconds in either direction, its timestamps are shifted by that median. Returns one row per
    ``window_start`` and ``sensor_id``; ``error_us`` is the correction that was applied.
    """
    readings_df = read_table(spark, data_dir, "sensor_readings")
    speeds_df = explode_valid_readings(
        correct_clocks(readings_df, estimate_clock_errors(readings_df))
    )
    return compute_sensor_means(speeds_df, F.max("error_us").alias("error_us")).drop(
        "speed_sum"
    )


CLOCK_CORRECTED_AVG_SQL = f"""
WITH {READINGS_SQL},
errors AS (
    SELECT sensor_id, if(abs(p50_us) > 5000000, p50_us, 0) AS error_us
    FROM ({ARRIVAL_DELAY_PROFILE_SQL}))
SELECT {window_sql("ts + to_microseconds(error_us)")} AS window_start, sensor_id, error_us,
       count(*) AS n_speeds, avg(kmh) AS avg_speed
FROM single JOIN errors USING (sensor_id) GROUP BY ALL"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed-wide outages so that they are not mistaken for individual sensor failures.

    The feed is down while at most a quarter of its peak sensor count delivers a reading in a
    30-second window. Returns one row per completed outage, with its start, end and duration.
    """
    return detect_outages(read_table(spark, data_dir, "sensor_readings"))


FEED_OUTAGES_SQL = f"""
WITH up AS (
    SELECT {window_sql("arrival_ts")} AS opens, count(DISTINCT sensor_id) AS n
    FROM sensor_readings GROUP BY 1 QUALIFY 4 * n > max(n) OVER ())
SELECT lag(opens) OVER (ORDER BY opens) + INTERVAL 30 SECOND AS start_ts, opens AS end_ts,
       date_diff('second', start_ts, end_ts) AS down_s, n AS n_sensors_back
FROM up QUALIFY down_s > 0"""


def lateness_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that event-time windows would drop for each allowed lateness.

    Replays readings in arrival order to measure data loss before choosing a watermark delay.
    Returns one row per ``allowance_s``, with the count and fraction of valid readings dropped, and
    ``n_means_hit``, the number of window averages that would be incorrect or missing.
    """
    return compute_lateness_losses(
        read_valid_readings(spark, data_dir), SWEPT_ALLOWANCES_S
    )


LATENESS_LOSS_SWEEP_SQL = f"""
WITH {READINGS_SQL},
clocked AS (
    SELECT seq, ({window_sql()}, sensor_id) AS mean,
           epoch_us(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us({window_sql()}) AS age_us
    FROM valid)
SELECT allowance_s, count(seq) AS n_lost, count(DISTINCT mean) AS n_means_hit,
       n_lost / nullif((SELECT count(*) FROM valid), 0) AS lost_share
FROM (SELECT unnest({list(SWEPT_ALLOWANCES_S)}) AS allowance_s)
LEFT JOIN clocked ON age_us >= (30 + allowance_s) * 1000000 GROUP BY allowance_s"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more identical consecutive speeds, which indicate a stuck sensor.

    A stuck sensor passes cleaning and masks jams. Each sensor's speeds are ordered by timestamp,
    ``seq`` and array index; time gaps and invalid readings do not break a run. Returns one row per
    run, keyed by ``first_seq`` and ``first_pos``, with its time range, speed in m/s and length.
    """
    return find_stuck_runs(read_valid_readings(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {READINGS_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq, pos) AS n,
           n - row_number() OVER (PARTITION BY sensor_id, mps ORDER BY ts, seq, pos) AS run
    FROM single)
SELECT arg_min(seq, n) AS first_seq, arg_min(pos, n) AS first_pos, sensor_id, min(ts) AS first_ts,
       max(ts) AS last_ts, mps AS speed_mps, count(*) AS n_speeds
FROM numbered GROUP BY sensor_id, mps, run HAVING n_speeds >= 10"""
