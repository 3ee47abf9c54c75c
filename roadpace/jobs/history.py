"""List a job's stored history using only its output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, timestamp_millis

from roadpace.jobs.anchored_route import ROUTE_SERIES
from roadpace.jobs.line_frames import MOVING_MEANS
from roadpace.sources.outputs import SENSOR_MEANS
from roadpace.sources.store import Store


def list_history(spark: SparkSession, output: str) -> DataFrame:
    """List the current sensor means by window from any job's output, without modifying it.

    Returns one row per ``window_start`` and sensor, with ``avg_speed`` and the window's
    ``n_sensors``. An empty window in a gap-filled series has one row with a null ``sensor_id``.
    For moving means, each millisecond timestamp is treated as a window.
    """
    store = Store(spark, output)
    if store.has(SENSOR_MEANS):
        means = store.read(SENSOR_MEANS.name)
    elif store.has(MOVING_MEANS):
        means = store.read(MOVING_MEANS.name)
        if "pos" in means.columns:
            latest_mean = expr("max_by(avg_speed, (seq, pos)) AS avg_speed")
            means = means.groupBy("ts_ms", "sensor_id").agg(latest_mean)
        means = means.withColumn("window_start", timestamp_millis("ts_ms"))
    else:
        raise ValueError(f"{output} holds no history of sensor means")
    if store.has(ROUTE_SERIES):
        windows = store.read(ROUTE_SERIES).select("window_start", "n_sensors")
    else:
        windows = means.groupBy("window_start").agg(count("*").alias("n_sensors"))
    history = windows.join(means, "window_start", "left")
    return history.select("window_start", "sensor_id", "avg_speed", "n_sensors")
