"""Clean, convert and explode typed readings. All operators also support streaming DataFrames.

A reading has ``ts``, ``sensor_id`` and ``speeds`` in m/s. It is *valid* if it has a timestamp, a
sensor ID and at least one speed, and every speed is positive.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    timestamp_millis,
    when,
)

from roadpace.functions.speeds import (
    speeds_to_kmh,
    is_finite_positive,
    has_speeds,
    to_kmh,
    has_valid_speeds,
)
from roadpace.functions.times import US_PER_S, micros_between, window_start

# Maximum allowed delay between a reading's event time and its arrival time.
MAX_DELAY_S = 5

# About 140,000 years, so timestamps can be added and subtracted in microseconds without overflow.
# Values beyond this were sent in a different unit.
_MAX_ABS_EPOCH_MS = 2**52
TIME_OUT_OF_RANGE = "time_out_of_range"


def is_valid() -> Column:
    """Return whether a reading is valid; never null."""
    return isnotnull("ts") & isnotnull("sensor_id") & has_valid_speeds("speeds")


def rejection_reason() -> Column:
    """Return the first reason a reading fails validation, or null if it is valid."""
    return expr("""CASE
            WHEN sensor_id IS NULL THEN 'no_sensor'
            WHEN ts IS NULL THEN 'no_time'
            WHEN speeds IS NULL OR size(speeds) = 0 THEN 'empty'
            WHEN array_contains(speeds, double('NaN')) IS NOT FALSE THEN 'unreadable'
            WHEN array_min(speeds) <= 0 THEN 'non_positive'
        END""")


def drop_empty(readings: DataFrame) -> DataFrame:
    """Drop readings without speeds."""
    return readings.filter(has_speeds("speeds"))


def drop_non_positive(readings: DataFrame) -> DataFrame:
    """Drop readings with any speed that is not positive; empty readings are kept."""
    return readings.filter(has_valid_speeds("speeds") | ~has_speeds("speeds"))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the valid readings."""
    return readings.filter(is_valid())


def convert_speeds_to_kmh(readings: DataFrame) -> DataFrame:
    """Replace ``speeds`` with ``speeds_kmh``."""
    return readings.withColumn("speeds_kmh", speeds_to_kmh("speeds")).drop("speeds")


def explode_readings(readings: DataFrame) -> DataFrame:
    """Explode to one row per speed, with its array index ``pos``, ``speed_mps`` and ``speed_kmh``."""
    speeds = readings.select("*", posexplode("speeds").alias("pos", "speed_mps"))
    return speeds.drop("speeds").withColumn("speed_kmh", to_kmh("speed_mps"))


def explode_valid_readings(readings: DataFrame) -> DataFrame:
    """Explode the valid readings to one row per speed."""
    return explode_readings(filter_valid_readings(readings))


def clean_speed_events(speed_events: DataFrame) -> DataFrame:
    """Keep events with a sensor ID, an event time and a finite positive speed, and add ``ts``.

    ``ts`` is null if the event time is outside the supported timestamp range.
    """
    is_complete = (
        isnotnull("sensor_id") & isnotnull("ts_ms") & is_finite_positive("speed_kmh")
    )
    ts = when(_is_time_in_range(), timestamp_millis("ts_ms"))
    return speed_events.filter(is_complete).withColumn("ts", ts)


def filter_usable_events(speed_events: DataFrame) -> DataFrame:
    """Return the events from ``clean_speed_events`` that have a non-null ``ts``."""
    return clean_speed_events(speed_events).filter(_is_time_in_range())


def get_out_of_range_events(speed_events: DataFrame) -> DataFrame:
    """Return otherwise valid events with an out-of-range event time, tagged with that ``reason``."""
    out_of_range = clean_speed_events(speed_events).filter(~_is_time_in_range())
    return out_of_range.drop("ts").withColumn("reason", lit(TIME_OUT_OF_RANGE))


def _is_time_in_range() -> Column:
    return col("ts_ms").between(-_MAX_ABS_EPOCH_MS, _MAX_ABS_EPOCH_MS)


def is_delayed(
    max_delay_s: float | None = MAX_DELAY_S, arrival_col: str = "arrival_ts"
) -> Column:
    """Return whether ``ts`` lags the arrival time by more than ``max_delay_s``.

    False if either timestamp is null or ``max_delay_s`` is ``None``.
    """
    if max_delay_s is None:
        return lit(False)
    return coalesce(
        micros_between("ts", arrival_col) > round(max_delay_s * US_PER_S), lit(False)
    )


def is_late_for_window(width_s: int, lateness_s: int) -> Column:
    """Return whether a reading arrived ``lateness_s`` or more after the end of its window."""
    elapsed_us = micros_between(window_start("ts", width_s), "arrival_ts")
    return elapsed_us >= (width_s + lateness_s) * US_PER_S


def enforce_max_delay(
    readings: DataFrame,
    max_delay_s: float | None = MAX_DELAY_S,
    on_breach: Literal["flag", "drop", "fail"] = "flag",
    arrival_col: str = "arrival_ts",
) -> DataFrame:
    """Handle readings whose event time lags their arrival time by more than ``max_delay_s``.

    ``flag`` adds ``behind_us`` and ``breach``, ``drop`` removes those readings, and ``fail`` fails
    the query on the first breach. A limit of ``None`` allows any delay. Unlike a watermark, the
    check is stateless, so the result does not depend on row order.
    """
    is_breach = is_delayed(max_delay_s, arrival_col)
    if on_breach == "flag":
        return readings.withColumns(
            {"behind_us": micros_between("ts", arrival_col), "breach": is_breach}
        )
    if on_breach == "drop":
        return readings.filter(~is_breach)
    if on_breach == "fail":
        template = "a reading of sensor %s is %s microseconds behind its arrival"
        message = format_string(
            template, "sensor_id", micros_between("ts", arrival_col)
        )
        return readings.filter(when(~is_breach, True).otherwise(raise_error(message)))
    raise ValueError(f"on_breach must be flag, drop or fail, not {on_breach!r}")
