"""Queries that return estimates from bounded-size sketches or machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.functions.times import utc_date
from roadpace.jobs.exports import save_table
from roadpace.learning.faults import rank_for_maintenance, compute_fault_metrics
from roadpace.learning.forecast import forecast_speeds
from roadpace.learning.jams import score_jams
from roadpace.learning.neighbours import estimate_from_neighbours
from roadpace.learning.profiles import cluster_profiles, build_daily_profiles
from roadpace.operators.sketches import (
    find_heavy_hitter_sensors,
    estimate_hourly_percentiles,
    build_route_sketches,
    estimate_speed_percentiles,
)
from roadpace.plans.inputs import read_usable_events, run_streaming_job
from roadpace.session import new_work_folder
from roadpace.sources.tables import read_table
from roadpace.streaming.windows import ActiveSensors

DEFAULT_TRAIN_UNTIL = "2025-03-12T00:20:00Z"


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's 15th, 50th and 85th percentile speeds, which are robust to outliers.

    The 85th percentile is used to set speed limits. Returns one row per sensor with usable speeds,
    including their exact count. The estimates have a rank error of at most 0.1% and use bounded
    memory regardless of data volume.
    """
    return estimate_speed_percentiles(read_usable_events(spark, data_dir))


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly speed percentiles per route from stored 15-minute sketches.

    Percentiles cannot be averaged, but sketches can be merged, so raw speeds need not be retained.
    Returns one row per ``route_id`` and ``hour_start``, with the exact ``n_speeds`` and approximate
    ``p50`` and ``p85``. Unregistered sensors have no route and are excluded.
    """
    sites_df = read_table(spark, data_dir, "sensor_sites")
    sketches_df = build_route_sketches(read_usable_events(spark, data_dir), sites_df)
    dated_df = sketches_df.withColumn("event_date", utc_date("window_start"))
    stored_df = save_table(
        dated_df, new_work_folder(spark, "summaries"), "summaries", ["event_date"]
    )
    return estimate_hourly_percentiles(stored_df)


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors with valid readings in each five-minute window.

    A drop in this count means route speeds are based on fewer sensors. Readings are streamed, and
    late data is included. Returns one row per ``window_start``, with the exact ``n_readings`` and
    the estimate ``approx_sensors``, whose standard error is below 1%.
    """
    return run_streaming_job(ActiveSensors(), spark, data_dir, "sensor_readings")


def approx_busiest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sensors, always including those with more than 1% of the feed's rows.

    All readings with a sensor ID are counted, valid or not. Returns one row per sensor whose
    estimated count ``approx_readings`` exceeds 0.75% of the exact ``n_total``.
    """
    return find_heavy_hitter_sensors(read_table(spark, data_dir, "sensor_readings"))


def forecast_sensor_speed(
    spark: SparkSession, data_dir: str, train_until: str = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Forecast each sensor's next five-minute average speed after the training cutoff.

    The model is trained only on speeds before ``train_until``. Returns one row per sensor and later
    window, provided the sensor also reported in the previous window, with ``predicted_speed``,
    ``actual_speed`` and the naive baseline ``previous_speed``.
    """
    return forecast_speeds(read_usable_events(spark, data_dir), train_until)


def estimate_silent_sensors(
    spark: SparkSession, data_dir: str, train_until: str = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Estimate each sensor's per-minute speed after the training cutoff from its neighbours only.

    This fills coverage gaps left by failed sensors. Returns one row per registered sensor and
    minute from ``train_until`` onward in which a neighbour reports, with ``estimated_speed``, the
    historical baseline ``usual_speed``, and ``actual_speed`` (null if the sensor did not report).
    """
    sites_df = read_table(spark, data_dir, "sensor_sites")
    return estimate_from_neighbours(
        read_usable_events(spark, data_dir), sites_df, train_until
    )


def classify_jam_windows(
    spark: SparkSession, data_dir: str, train_until: str = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Score each sensor's one-minute windows with a classifier trained on reported jams.

    The threshold rule fires only while speeds change; the model also detects sustained jams.
    Returns one row per sensor and minute from ``train_until`` onward, with a ``jam_score`` between
    0 and 1 and, for comparison, whether a jam was ``reported`` at the window's midpoint.
    """
    reports_df = read_table(spark, data_dir, "jam_reports")
    return score_jams(read_usable_events(spark, data_dir), reports_df, train_until)


def cluster_sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by the time of day at which traffic slows down.

    Sensors with similar congestion patterns can share a signal plan or a warning. A profile is a
    sensor's average speed in each 15-minute interval of the UTC day, relative to its overall
    average. Returns one row per sensor, with its ``cluster_id`` and ``distance`` from the centroid.
    """
    return cluster_profiles(build_daily_profiles(read_usable_events(spark, data_dir)))


def score_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by maintenance priority, with the fault metrics behind each rank.

    Scoring is unsupervised: the baseline is learned from the sensor fleet, without fault tickets.
    Returns one row per registered or reporting sensor, with its ``priority`` (1 is the most
    urgent), ``fault_score``, ``main_symptom`` and every fault metric.
    """
    readings_df = read_table(spark, data_dir, "sensor_readings")
    sites_df = read_table(spark, data_dir, "sensor_sites")
    return rank_for_maintenance(compute_fault_metrics(readings_df, sites_df))
