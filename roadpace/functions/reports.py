"""Line formatters for text reports. Numbers are unrounded and locale-independent."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string

from roadpace.functions.columns import ColumnOrName
from roadpace.functions.times import format_iso_instant

# Downstream consumers of the reports depend on these formats.
SENSOR_LINE = "Average for %s: %s"
INTERVAL_LINE = "Time: %s, Average for %s: %s"
ROUTE_LINE = "Time: %s, Average: %s"
MOVING_MEAN_LINE = "AverageSpeed: %s;%s;%s"
ALERT_LINE = "SpeedDrop: %s;%s;%s;%s;%s"


def sensor_line() -> Column:
    """Format a sensor's mean speed."""
    return format_string(SENSOR_LINE, "sensor_id", "avg_speed").alias("line")


def interval_line() -> Column:
    """Format a sensor's raw mean in m/s with the start of its arrival-time window."""
    start = format_iso_instant("window_start")
    return format_string(INTERVAL_LINE, start, "sensor_id", "avg_mps").alias("line")


def route_line(ts: ColumnOrName = "window_start") -> Column:
    """Format the route speed at ``ts``."""
    return format_string(ROUTE_LINE, format_iso_instant(ts), "route_avg").alias("line")


def moving_mean_line() -> Column:
    """Format a sensor's moving mean with its millisecond timestamp."""
    return format_string(MOVING_MEAN_LINE, "ts_ms", "sensor_id", "avg_speed").alias(
        "line"
    )


def alert_line() -> Column:
    """Format a jam alert with the range of moving means that triggered it."""
    fields = ("ts_ms", "sensor_id", "min_speed", "max_speed", "speed_difference")
    return format_string(ALERT_LINE, *fields).alias("line")
