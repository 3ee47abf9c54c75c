"""Queries that run each end-to-end job over an entire input table."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.anchored_route import AnchoredRouteJob
from roadpace.jobs.history import list_history
from roadpace.jobs.line_frames import InstantRouteJob, JamAlertJob
from roadpace.jobs.log_files import load_lines
from roadpace.jobs.publishing import PublishStream, publish_readings
from roadpace.jobs.repairs import repair_quarantine
from roadpace.jobs.topic_windows import (
    ArrivalMeanJob,
    GroupedSpeedsJob,
    TumblingSpeedJob,
)
from roadpace.plans.inputs import run_streaming_job
from roadpace.plans.shared_sql import (
    ACCEPTED_SQL,
    SINGLE_SPEEDS_SQL,
    TOPIC_LINES_SQL,
    frames_sql,
    parsed_sql,
)
from roadpace.session import new_work_folder
from roadpace.sources.tables import read_table, table_path


def tumbling_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-second sensor and route averages from the topic, writing history and reports.

    This is the main traffic monitoring view. Lines are included if they pass cleaning and are at
    most five seconds behind the broker timestamp; sensors are keyed by their raw string ID. Returns
    one row per window and sensor, with the sensor's average and the window's ``n_sensors`` and
    ``route_avg``. See ``TumblingSpeedJob`` for the other outputs.
    """
    return run_streaming_job(TumblingSpeedJob(), spark, data_dir, "topic_records")


TUMBLING_SPEED_JOB_SQL = f"""
WITH {parsed_sql(TOPIC_LINES_SQL)},
valid AS (FROM parsed WHERE {ACCEPTED_SQL} AND ts >= record_ts - INTERVAL 5 SECOND),
{SINGLE_SPEEDS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_id,
       count(*) AS n_speeds, avg(kmh) AS avg_speed,
       count(*) OVER route AS n_sensors, avg(avg(kmh)) OVER route AS route_avg
FROM single GROUP BY window_start, sensor_id WINDOW route AS (PARTITION BY window_start)"""


def grouped_speeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the topic's speeds in km/h by integer sensor ID and 30-second window.

    Unlike an average, this preserves the full distribution for analysis. Lines are included if they
    pass cleaning and have an integer sensor ID, regardless of lateness. Returns one row per window
    and sensor, with ``speeds_kmh`` sorted ascending and duplicates kept. See ``GroupedSpeedsJob``.
    """
    return run_streaming_job(GroupedSpeedsJob(), spark, data_dir, "topic_records")


GROUPED_SPEEDS_JOB_SQL = f"""
WITH {parsed_sql(TOPIC_LINES_SQL)},
valid AS (FROM parsed WHERE {ACCEPTED_SQL} AND sensor_int IS NOT NULL),
{SINGLE_SPEEDS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_int AS sensor_id,
       count(*) AS n_speeds, list(kmh ORDER BY kmh) AS speeds_kmh
FROM single GROUP BY ALL"""


def anchored_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled route series from the topic, with windows aligned to the earliest line.

    Charts need a value for every interval, so empty windows get 0.0 with ``n_sensors`` 0. Returns
    one row per 30 seconds from the earliest to the latest line that passes cleaning. Lines exactly
    on a boundary belong to no window. See ``AnchoredRouteJob`` for the other outputs.
    """
    return run_streaming_job(AnchoredRouteJob(), spark, data_dir, "topic_records")


_ANCHORED_MEANS_SQL = f"""{parsed_sql(TOPIC_LINES_SQL)},
valid AS (FROM parsed WHERE {ACCEPTED_SQL}),
{SINGLE_SPEEDS_SQL},
starts AS (
    SELECT unnest(range(
        min(ts), greatest(max(ts), min(ts) + INTERVAL 1 SECOND), INTERVAL 30 SECOND)) AS opens
    FROM valid),
means AS (
    SELECT opens, sensor_id, avg(kmh) AS mean
    FROM starts LEFT JOIN single ON ts > opens AND ts < opens + INTERVAL 30 SECOND GROUP BY ALL)"""

ANCHORED_ROUTE_JOB_SQL = f"""
WITH {_ANCHORED_MEANS_SQL}
SELECT opens AS window_start, opens + INTERVAL 30 SECOND AS window_end, count(mean) AS n_sensors,
       coalesce(avg(mean), 0) AS route_avg
FROM means GROUP BY ALL"""


def list_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``AnchoredRouteJob`` and read the per-sensor averages from its output directory.

    The history shows which sensors lowered a window's average, even after topic retention expires.
    Returns one row per window and raw sensor ID, with the window's ``n_sensors``; an empty window
    has one row with a null sensor ID. ``list_history`` also accepts the output of other jobs.
    """
    work_dir = new_work_folder(spark, "history")
    source_path = table_path(data_dir, "topic_records")
    AnchoredRouteJob().run(
        spark, source_path, f"{work_dir}/output", f"{work_dir}/progress"
    )
    return list_history(spark, f"{work_dir}/output")


LIST_JOB_HISTORY_SQL = f"""
WITH {_ANCHORED_MEANS_SQL}
SELECT opens AS window_start, sensor_id, mean AS avg_speed,
       count(mean) OVER (PARTITION BY opens) AS n_sensors
FROM means"""


def arrival_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the topic's raw speeds in m/s by sensor and 30-second arrival-time window.

    This shows the feed before cleaning and does not depend on sensor clocks. Every line with
    parseable speeds is included, even if they are negative or NaN. Returns one row per window and
    raw sensor ID, with ``n_lines``, ``n_speeds`` and ``avg_mps``. See ``ArrivalMeanJob``.
    """
    return run_streaming_job(ArrivalMeanJob(), spark, data_dir, "topic_records")


_LINES_AT_ANY_TIME_SQL = f"""(
    SELECT record_ts, regexp_replace(line_text, '^[^;]*', '2000-01-01T00:00:00Z') AS line_text
    FROM {TOPIC_LINES_SQL})"""

ARRIVAL_MEAN_JOB_SQL = f"""
WITH {parsed_sql(_LINES_AT_ANY_TIME_SQL)},
valid AS (SELECT record_ts AS ts, sensor_id, speeds FROM parsed),
{SINGLE_SPEEDS_SQL}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, sensor_id,
       count(*) FILTER (pos = 0) AS n_lines, count(*) AS n_speeds,
       if(abs(avg(mps)) <= 1e-9, 0, avg(mps)) AS avg_mps
FROM single GROUP BY ALL"""


def jam_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate traffic jam alerts from raw log lines.

    A sudden change in a sensor's moving average is the first sign of a jam. Lines are included if
    they pass cleaning and have an integer sensor ID, regardless of lateness. Returns one row per
    alerting speed, keyed by ``line_id`` and ``pos``, with the moving average range that triggered
    it. ``JamAlertJob`` also writes each alert as a line of text.
    """
    return run_streaming_job(JamAlertJob(), spark, data_dir, "sensor_lines")


_LINE_FRAMES_SQL = f"""{parsed_sql("sensor_lines")},
valid AS (
    SELECT line_id AS seq, ts, sensor_int AS sensor_id, speeds
    FROM parsed WHERE {ACCEPTED_SQL} AND sensor_int IS NOT NULL),
{SINGLE_SPEEDS_SQL}, {frames_sql()}"""

JAM_ALERT_JOB_SQL = f"""
WITH {_LINE_FRAMES_SQL}
SELECT seq AS line_id, pos, ts_ms, sensor_id, min_speed, max_speed, speed_difference FROM alerts"""


def instant_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and the route speed at each reported millisecond from raw log lines.

    This gives the highest-resolution history the feed supports, using the same lines as the jam
    alerts. Returns one row per ``ts_ms``, with the unweighted mean of the moving averages of the
    ``n_sensors`` that reported at that timestamp. See ``InstantRouteJob``.
    """
    return run_streaming_job(InstantRouteJob(), spark, data_dir, "sensor_lines")


INSTANT_ROUTE_JOB_SQL = f"""
WITH {_LINE_FRAMES_SQL}
SELECT ts_ms, count(*) AS n_sensors, avg(mean) AS route_avg
FROM (SELECT ts_ms, sensor_id, arg_max(avg_speed, place) AS mean FROM moving GROUP BY ALL)
GROUP BY ALL"""


def publish_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as keyed records to a directory and read them back.

    This replays stored readings, including invalid ones, to the topic's consumers; only readings
    containing a null are skipped. Returns one row per published ``seq``, with its topic, partition,
    key and line. ``publish_readings`` can also publish to a broker.
    """
    work_dir = new_work_folder(spark, "publish")
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return publish_readings(readings_df, f"{work_dir}/records", f"{work_dir}/output")


def stream_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings to a directory of topic records and read them back.

    The job can feed the topic's streaming consumers and is safe to stop and restart. Returns one
    row per ``seq`` without nulls, with its line and position in the topic: ``record_offset`` is
    contiguous from 0 within each partition. See ``PublishStream`` for the other outputs.
    """
    job = PublishStream(destination=new_work_folder(spark, "topic"))
    return run_streaming_job(job, spark, data_dir, "sensor_readings")


def repair_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log lines, repair the quarantined ones and add recovered records to the readings.

    This avoids data loss from formatting errors, such as a gateway that uses decimal commas.
    Returns one row per malformed ``line_id``, with the ``outcome`` and, unless it is still
    ``malformed``, the repaired reading in m/s. See ``repair_line`` for the supported repairs.
    """
    output_dir = new_work_folder(spark, "repaired-load")
    load_lines(read_table(spark, data_dir, "sensor_lines"), output_dir)
    return repair_quarantine(spark, output_dir, output_dir).drop("file_name")


_MENDED_LINES_SQL = rf"""(
    WITH {parsed_sql("sensor_lines")},
    bare AS (
        SELECT line_id, regexp_replace(line_text, '^[ \x{{200b}}\x{{feff}}]+', '') AS text,
               string_split(if(contains(text, ';'), text, replace(text, ',', ';')), ';') AS parts
        FROM parsed WHERE error IS NOT NULL)
    SELECT line_id, array_to_string(parts[:2] || [
        replace(regexp_replace(s, ' m/s$', ''), ',', '.') FOR s IN parts[3:] IF s != ''
    ], ';') AS line_text FROM bare)"""

REPAIR_QUARANTINE_JOB_SQL = f"""
WITH mended AS {_MENDED_LINES_SQL}, {parsed_sql("mended")}
SELECT line_id,
       if(error IS NOT NULL, 'malformed', if({ACCEPTED_SQL}, 'recovered', 'dropped')) AS outcome,
       ts, sensor_id, speeds
FROM parsed"""
