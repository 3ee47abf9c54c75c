"""Queries that run each streaming job over an entire input table."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.functions.times import epoch_us
from roadpace.plans.inputs import run_streaming_job
from roadpace.plans.shared_sql import (
    EVENTS_SQL,
    READINGS_SQL,
    event_means_sql,
    frames_sql,
    window_sql,
)
from roadpace.sources.tables import table_path
from roadpace.streaming.closing import ClosedWindowMeans
from roadpace.streaming.episodes import JamEpisodes
from roadpace.streaming.landing import DeduplicateReadings, LandReadings
from roadpace.streaming.moving import LiveJamAlerts, LiveMovingMeans
from roadpace.streaming.sensors import SensorBoard, SilentSensors
from roadpace.streaming.windows import (
    AnchoredMeans,
    NamedRouteMeans,
    RevisedMeans,
    RouteMeans,
)

DEFAULT_ANCHOR = "2025-03-11T23:00:17Z"


def source_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed readings into a validated table and summarize it per date and sensor.

    Downstream queries can then skip validation and read only the dates they need. Each reading is
    written once, to either the table or quarantine. Returns one row per UTC ``event_date`` and
    sensor, with its reading and speed counts and its first and last timestamps.
    """
    return run_streaming_job(LandReadings(), spark, data_dir, "sensor_readings")


SOURCE_TYPED_SQL = f"""
WITH {READINGS_SQL}
SELECT ts::DATE AS event_date, sensor_id, count(DISTINCT seq) AS n_readings, count(*) AS n_speeds,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM single GROUP BY ALL"""


def stream_tumbling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor means over 30-second tumbling windows with a 5-second grace period.

    Intended for consumers that cannot handle retractions: each mean is written once, and readings
    that arrive after the window closes are dropped. Windows close by arrival time, so a sensor
    whose clock runs ahead does not affect the others. Returns one row per window and sensor. A
    table's file order is not guaranteed, so here windows are appended only at the end of the input.
    """
    return run_streaming_job(ClosedWindowMeans(), spark, data_dir, "sensor_readings")


STREAM_TUMBLING_AVG_SQL = f"""
WITH {READINGS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_id,
       count(*) AS n_speeds, avg(kmh) AS avg_speed
FROM single WHERE arrival_ts < window_start + INTERVAL 35 SECOND GROUP BY ALL"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window means before and after including late readings.

    This shows the error that closing windows early would introduce. A reading is late if it arrives
    at least five seconds after its window ends; late readings are never dropped. Returns one row
    per 30-second window and sensor with late readings, with ``n_late``, the mean without them
    (``on_time_avg``, null if all were late) and the final ``avg_speed``.
    """
    return run_streaming_job(RevisedMeans(), spark, data_dir, "sensor_readings")


STREAM_LATE_DATA_SQL = f"""
WITH {READINGS_SQL}
SELECT window_start, sensor_id, count(DISTINCT seq) FILTER (late) AS n_late,
       avg(kmh) FILTER (NOT late) AS on_time_avg, count(*) AS n_speeds, avg(kmh) AS avg_speed
FROM (SELECT *, arrival_ts >= window_start + INTERVAL 35 SECOND AS late FROM single)
GROUP BY ALL HAVING n_late > 0"""


def stream_route_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the route speed per 30-second window as speed events arrive.

    Late events update both their sensor's mean and the route mean. Returns one row per window, with
    the unweighted ``route_avg`` across its ``n_sensors``.
    """
    return run_streaming_job(RouteMeans(), spark, data_dir, "speed_events")


STREAM_ROUTE_AVG_SQL = f"""
WITH {event_means_sql(30)}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS n_sensors,
       avg(avg_speed) AS route_avg
FROM means GROUP BY ALL"""


def stream_named_route_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of every registered route per 30-second window.

    A single job covers the whole network. Late readings are included, and unregistered sensors are
    excluded. Returns one row per ``window_start`` and ``route_id``; ``n_sensors`` out of
    ``n_sites`` gives the sensor coverage of ``route_avg``.
    """
    job = NamedRouteMeans(sites=table_path(data_dir, "sensor_sites"))
    return run_streaming_job(job, spark, data_dir, "sensor_readings")


STREAM_NAMED_ROUTE_AVG_SQL = f"""
WITH {READINGS_SQL},
means AS (SELECT window_start, sensor_id, avg(kmh) AS mean FROM single GROUP BY ALL),
sites AS (SELECT *, count(*) OVER (PARTITION BY route_id) AS n_sites FROM sensor_sites)
SELECT window_start, route_id, count(*) AS n_sensors, n_sites, avg(mean) AS route_avg
FROM means JOIN sites USING (sensor_id) GROUP BY ALL"""


def stream_anchored_avg(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Compute sensor means over 30-second windows aligned to the ``anchor`` timestamp.

    This lets windows line up with an event such as a lane closure. Windows also extend backwards
    from ``anchor``, and late events are included. Returns one row per window and sensor, with
    ``n_speeds`` and ``avg_speed``.
    """
    return run_streaming_job(
        AnchoredMeans(anchor=anchor), spark, data_dir, "speed_events"
    )


STREAM_ANCHORED_AVG_SQL = f"""
WITH {EVENTS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_id,
       count(*) AS n_speeds, avg(kmh) AS avg_speed
FROM (SELECT *, {window_sql(anchor_us=epoch_us(DEFAULT_ANCHOR))} AS window_start FROM usable)
GROUP BY ALL"""


def stream_sliding_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-second mean for every speed that arrives at most 5 seconds late.

    Bounding lateness lets the streaming job emit each mean as final. Later readings are excluded
    from all window frames. The output schema matches ``sliding_sensor_avg``.
    """
    return run_streaming_job(LiveMovingMeans(), spark, data_dir, "sensor_readings")


_PUNCTUAL_FRAMES_SQL = f"""{READINGS_SQL},
punctual AS (FROM single WHERE ts >= arrival_ts - INTERVAL 5 SECOND),
{frames_sql("punctual")}"""

STREAM_SLIDING_AVG_SQL = f"""
WITH {_PUNCTUAL_FRAMES_SQL} SELECT seq, pos, ts_ms, sensor_id, n_speeds, avg_speed FROM moving"""


def stream_speed_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit jam alerts for speeds that arrive at most 5 seconds late.

    An alert is emitted as soon as no on-time reading can change it. The output schema matches
    ``speed_drop_alerts``.
    """
    return run_streaming_job(LiveJamAlerts(), spark, data_dir, "sensor_readings")


STREAM_SPEED_DROP_SQL = f"""
WITH {_PUNCTUAL_FRAMES_SQL}
SELECT seq, pos, ts_ms, sensor_id, min_speed, max_speed, speed_difference FROM alerts"""


def stream_jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated jam alerts into one episode per sensor and incident.

    Operators should be notified once per incident. An episode ends after 30 seconds without an
    alert from its sensor, and late readings are included. Returns one row per sensor and
    ``start_ms``, including ongoing episodes, with ``end_ms``, ``n_alerts`` and the largest range of
    means, ``max_difference``.
    """
    return run_streaming_job(JamEpisodes(), spark, data_dir, "sensor_readings")


STREAM_JAM_EPISODES_SQL = f"""
WITH {READINGS_SQL}, {frames_sql()},
gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY place) AS gap FROM alerts),
numbered AS (
    SELECT *, count(*) FILTER (gap >= 30000) OVER (PARTITION BY sensor_id ORDER BY place) AS episode
    FROM gaps)
SELECT sensor_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n_alerts,
       max(speed_difference) AS max_difference
FROM numbered GROUP BY sensor_id, episode"""


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than three minutes in each sensor's readings.

    This distinguishes a failed sensor from a blocked road. Any reading with a timestamp ends a gap,
    even an invalid one. Returns one row per sensor and ``silent_from``. For an ongoing gap,
    ``resumed_ts`` is null and ``silent_us`` is measured to the latest timestamp across all sensors.
    """
    return run_streaming_job(SilentSensors(), spark, data_dir, "sensor_readings")


STREAM_SILENT_SENSORS_SQL = f"""
WITH {READINGS_SQL}
SELECT sensor_id, ts AS silent_from,
       lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS resumed_ts,
       epoch_us(coalesce(resumed_ts, max(ts) OVER ())) - epoch_us(ts) AS silent_us
FROM readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL QUALIFY silent_us > 180000000"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid readings by dropping retransmissions.

    A resent reading has a new ``seq`` and would be double-counted in every mean. Returns one row
    per distinct sensor, timestamp and speed array, with the ``seq`` and ``arrival_ts`` of its first
    occurrence.
    """
    return run_streaming_job(DeduplicateReadings(), spark, data_dir, "sensor_readings")


STREAM_DROP_RESENDS_SQL = f"""
WITH {READINGS_SQL}
SELECT seq, sensor_id, ts, speeds, arrival_ts
FROM valid QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, ts, speeds)"""


def stream_sensor_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's mean speed over the 30 seconds ending at its latest event.

    This table backs a live map. Returns one row per sensor, including idle ones, with its latest
    event time ``last_ms``, the count and mean for that window, and the all-time count ``n_total``.
    A late event can be included in the window but never moves it backwards.
    """
    return run_streaming_job(SensorBoard(), spark, data_dir, "speed_events")


STREAM_SENSOR_BOARD_SQL = f"""
WITH {EVENTS_SQL}
SELECT sensor_id, last_ms, count(*) FILTER (ts_ms > last_ms - 30000) AS n_speeds,
       avg(kmh) FILTER (ts_ms > last_ms - 30000) AS avg_speed, count(*) AS n_total
FROM (SELECT *, max(ts_ms) OVER (PARTITION BY sensor_id) AS last_ms FROM usable) GROUP BY ALL"""
