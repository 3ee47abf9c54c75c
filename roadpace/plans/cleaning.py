"""Queries that parse, filter, convert and format readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index, unix_millis

from roadpace.functions import wire
from roadpace.jobs import publishing
from roadpace.operators.lines import (
    parse_lines,
    rewrite_in_kmh,
    count_sensor_id_variants,
)
from roadpace.operators.readings import (
    drop_empty,
    drop_non_positive,
    enforce_max_delay,
    convert_speeds_to_kmh,
    explode_readings,
)
from roadpace.plans.inputs import read_valid_speeds, read_valid_readings
from roadpace.plans.shared_sql import READINGS_SQL, parsed_sql
from roadpace.sources.tables import read_table


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into a typed reading, recording an error code if it is malformed.

    A malformed line must not fail the load, so it gets an ``error`` (``too_short``, ``bad_time`` or
    ``bad_speed``) and null reading fields. Returns one row per ``line_id``. The sensor ID remains
    a raw string, and speeds remain in m/s, unvalidated. To fail on malformed lines instead, call
    ``parse_lines`` with ``strict``.
    """
    parsed_df = parse_lines(read_table(spark, data_dir, "sensor_lines"))
    return parsed_df.select("line_id", "ts", "sensor_id", "speeds", "error")


PARSE_READINGS_SQL = f"""
WITH {parsed_sql("sensor_lines")}
SELECT line_id, ts, sensor_id, speeds, error FROM parsed"""


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event time from each log line's first field, or null if it cannot be parsed.

    A line gets an event time even if its speeds are malformed. Returns one row per ``line_id``,
    with the timestamp ``ts`` and its epoch milliseconds ``ts_ms``.
    """
    ts = wire.parse_timestamp(substring_index("line_text", wire.SEPARATOR, 1))
    event_times_df = read_table(spark, data_dir, "sensor_lines").select(
        "line_id", ts.alias("ts")
    )
    return event_times_df.withColumn("ts_ms", unix_millis("ts"))


_FIRST_FIELDS_SQL = "(SELECT line_id, split_part(line_text, ';', 1) || ';0' AS line_text FROM sensor_lines)"
ASSIGN_EVENT_TIME_SQL = f"""
WITH {parsed_sql(_FIRST_FIELDS_SQL)}
SELECT line_id, ts, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms FROM parsed"""


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that contain at least one speed.

    A sensor that detects no vehicles still reports, with an empty array. This runs only the first
    of the two cleaning filters; a null array is treated as empty.
    """
    return drop_empty(read_table(spark, data_dir, "sensor_readings")).drop("arrival_ts")


FILTER_NON_EMPTY_SQL = f"""
WITH {READINGS_SQL} SELECT seq, ts, sensor_id, speeds FROM readings WHERE len(speeds) > 0"""


def filter_all_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with no null, NaN, zero or negative speeds.

    One invalid speed makes the whole reading unreliable. This runs only the second of the two
    cleaning filters, so empty readings pass.
    """
    return drop_non_positive(read_table(spark, data_dir, "sensor_readings")).drop(
        "arrival_ts"
    )


FILTER_ALL_POSITIVE_SQL = f"""
WITH {READINGS_SQL}
SELECT seq, ts, sensor_id, speeds FROM readings
WHERE coalesce(len([s FOR s IN speeds IF s IS NULL OR isnan(s) OR s <= 0]), 0) = 0"""


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings with their speed arrays converted to km/h.

    This is the validated input for averages and alerts. A reading is dropped if its timestamp,
    sensor ID or speeds are missing, or if any speed is not positive. Returns one row per remaining
    ``seq``, with ``speeds_kmh`` in measurement order. Resent readings are not deduplicated.
    """
    return convert_speeds_to_kmh(read_valid_readings(spark, data_dir)).drop(
        "arrival_ts"
    )


CLEAN_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT seq, ts, sensor_id, [s * 3.6::DOUBLE FOR s IN speeds] AS speeds_kmh FROM valid"""


def convert_kmh_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the speed arrays of all readings, including invalid ones, to km/h.

    Use this to inspect rejected readings in a familiar unit. Returns one row per ``seq``; nulls are
    preserved.
    """
    return convert_speeds_to_kmh(read_table(spark, data_dir, "sensor_readings")).drop(
        "arrival_ts"
    )


CONVERT_KMH_ARRAY_SQL = f"""
WITH {READINGS_SQL}
SELECT seq, ts, sensor_id, [s * 3.6::DOUBLE FOR s IN speeds] AS speeds_kmh FROM readings"""


def explode_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all readings into one row per speed, in both m/s and km/h, without filtering.

    Use this for tools that do not support arrays. Rows are keyed by ``seq`` and array index
    ``pos``. Readings without speeds produce no rows; null and invalid speeds pass through.
    """
    speeds_df = explode_readings(read_table(spark, data_dir, "sensor_readings"))
    return speeds_df.select("seq", "pos", "ts", "sensor_id", "speed_mps", "speed_kmh")


EXPLODE_SPEEDS_SQL = f"""
WITH {READINGS_SQL}
SELECT seq, (generate_subscripts(speeds, 1) - 1)::INT AS pos, ts, sensor_id,
       unnest(speeds) AS speed_mps, unnest(speeds) * 3.6::DOUBLE AS speed_kmh
FROM readings"""


def convert_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid readings to individual speed events in km/h with epoch millisecond timestamps.

    The output follows the layout of ``speed_events``, so queries on that table can also run on
    readings. Returns one row per ``seq`` and ``pos``.
    """
    ts_ms = unix_millis("ts").alias("ts_ms")
    return read_valid_speeds(spark, data_dir).select(
        "seq", "pos", "sensor_id", ts_ms, "speed_kmh"
    )


CONVERT_KMH_SQL = f"""
WITH {READINGS_SQL} SELECT seq, pos, sensor_id, ts_ms, kmh AS speed_kmh FROM single"""


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each reading that has no nulls as a sensor line, with speeds to two decimals.

    These are the lines the publishing job would send. Returns one row per ``seq``; timestamps are
    in UTC, speeds remain in m/s, and no cleaning is applied.
    """
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return publishing.encode_readings(readings_df).select("seq", "line")


def rewrite_lines_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite valid log lines with speeds in km/h, for consumers that expect the line format.

    Returns one row per ``line_id`` that passes cleaning. The timestamp and sensor ID are preserved
    verbatim. Speeds are not rounded and use their shortest round-trip representation.
    """
    return rewrite_in_kmh(read_table(spark, data_dir, "sensor_lines")).select(
        "line_id", "line_kmh"
    )


def key_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw sensor IDs in the logs and show which collide when cast to integers.

    Some jobs key by the string ID and others by the integer; this shows where their results will
    differ. Returns one row per ``sensor_text`` in well-formed lines, with its ``n_lines``. For
    integer IDs, ``n_spellings`` and ``n_lines_merged`` count all string variants and lines that map
    to the same ``sensor_int``.
    """
    return count_sensor_id_variants(
        parse_lines(read_table(spark, data_dir, "sensor_lines"))
    )


KEY_BY_SENSOR_SQL = f"""
WITH {parsed_sql("sensor_lines")},
spellings AS (
    SELECT sensor_id AS sensor_text, sensor_int, count(*) AS n_lines
    FROM parsed WHERE error IS NULL GROUP BY ALL),
merged AS (
    SELECT sensor_int, count(*) AS n_spellings, sum(n_lines)::BIGINT AS n_lines_merged
    FROM spellings GROUP BY ALL)
FROM spellings LEFT JOIN merged USING (sensor_int)"""


def timestamp_skew_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose event time is more than five seconds before their arrival time.

    These were delayed in transit or come from a slow clock, and streaming jobs exclude them.
    Returns one row per late ``seq``, valid or not, with the delay ``behind_us``.
    ``enforce_max_delay`` accepts other limits and can also drop late readings or fail on them.
    """
    flagged_df = enforce_max_delay(read_table(spark, data_dir, "sensor_readings"))
    return flagged_df.filter("breach").select(
        "seq", "sensor_id", "ts", "arrival_ts", "behind_us"
    )


TIMESTAMP_SKEW_GUARD_SQL = f"""
WITH {READINGS_SQL}
SELECT seq, sensor_id, ts, arrival_ts, epoch_us(arrival_ts) - epoch_us(ts) AS behind_us
FROM readings WHERE behind_us > 5000000"""
