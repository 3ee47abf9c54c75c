"""Queries that load, maintain and export stored tables."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.functions.times import utc_date
from roadpace.jobs.exports import save_table, write_report
from roadpace.jobs.loads import DailyTotals, ReplaceWindows, UpsertMeans
from roadpace.jobs.log_files import load_whole_files
from roadpace.operators.means import (
    collect_means_by_window,
    roll_up_windows,
    compute_sensor_means,
)
from roadpace.operators.ordering import export_sorted
from roadpace.plans.inputs import (
    read_usable_events,
    read_valid_speeds,
    read_valid_readings,
)
from roadpace.plans.shared_sql import (
    ACCEPTED_SQL,
    EVENTS_SQL,
    READINGS_SQL,
    parsed_sql,
    window_sql,
)
from roadpace.session import new_work_folder
from roadpace.sources.synthetic import SyntheticFeed
from roadpace.sources.tables import read_table

_LOADS_SQL = f"""{READINGS_SQL},
loads AS (SELECT *, {window_sql("arrival_ts", 1800)} AS slot FROM single)"""


def sink_average_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each half-hourly batch of sensor means into the history table (last write wins).

    This is the cheapest way to maintain the history, but a batch with a few late readings
    overwrites a complete mean; ``replace_history_windows`` combines them instead. Returns one row
    per 30-second window and sensor, with the ``load_start`` of its latest write and ``n_writes``.
    """
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return UpsertMeans().run(readings_df, new_work_folder(spark, "history"))


SINK_AVERAGE_TABLE_SQL = f"""
WITH {_LOADS_SQL}
SELECT window_start, sensor_id, count(*) AS n_speeds, avg(kmh) AS avg_speed, slot AS load_start,
       count(*) OVER entry AS n_writes
FROM loads GROUP BY window_start, sensor_id, slot
WINDOW entry AS (PARTITION BY window_start, sensor_id) QUALIFY slot = max(slot) OVER entry"""


def replace_history_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of sensor means by fully overwriting the windows each batch affects.

    Late readings are included in the correct means, and readers never see a partially updated
    window. Returns one row per 30-second window and sensor. ``load_start`` identifies the latest
    half-hourly batch to overwrite the window, and ``n_versions`` counts the batches that wrote it.
    """
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return ReplaceWindows().run(readings_df, new_work_folder(spark, "history"))


REPLACE_HISTORY_WINDOWS_SQL = f"""
WITH {_LOADS_SQL},
means AS (
    SELECT window_start, sensor_id, count(*) AS n_speeds, avg(kmh) AS avg_speed
    FROM loads GROUP BY ALL),
versions AS (
    SELECT window_start, max(slot) AS load_start, count(DISTINCT slot) AS n_versions
    FROM loads GROUP BY ALL)
FROM means JOIN versions USING (window_start)"""


def merge_sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each batch into daily totals per sensor.

    Only the aggregates are kept between batches, so old readings can be discarded. Returns one row
    per UTC ``event_date`` and sensor, with the count, mean, minimum and maximum of its speeds in
    km/h, and the number of half-hourly batches that contributed (``n_loads``).
    """
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return DailyTotals().run(readings_df, new_work_folder(spark, "totals"))


MERGE_SENSOR_TOTALS_SQL = f"""
WITH {_LOADS_SQL}
SELECT ts::DATE AS event_date, sensor_id, count(*) AS n_speeds, avg(kmh) AS avg_speed,
       min(kmh) AS min_speed, max(kmh) AS max_speed, count(DISTINCT slot) AS n_loads
FROM loads GROUP BY ALL"""


def scan_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of sensor means, then read it back as one row per window.

    Each row is a point-in-time snapshot for rendering a map. ``sensor_means`` holds the 30-second
    window's ``n_sensors`` (sensor, mean) pairs, sorted by ascending sensor ID.
    """
    means_df = compute_sensor_means(read_valid_speeds(spark, data_dir))
    dated_df = means_df.withColumn("event_date", utc_date("window_start"))
    history_df = save_table(
        dated_df, new_work_folder(spark, "history"), "sensor_means", ["event_date"]
    )
    return collect_means_by_window(history_df)


SCAN_AVERAGE_HISTORY_SQL = f"""
WITH {READINGS_SQL}
SELECT window_start, count(*) AS n_sensors,
       list(struct_pack(sensor_id, avg_speed) ORDER BY sensor_id) AS sensor_means
FROM (SELECT window_start, sensor_id, avg(kmh) AS avg_speed FROM single GROUP BY ALL)
GROUP BY ALL"""


def sink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 30-second sensor and route means as text reports, and return their lines.

    The reports are for people and tools that cannot read Parquet. Returns one row per ``line``,
    with its underlying values; ``kind`` is ``sensor``, or ``route`` with a null sensor ID.
    """
    return write_report(
        compute_sensor_means(read_usable_events(spark, data_dir)),
        new_work_folder(spark, "report"),
    )


def speed_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute, hourly and daily speed rollups, partitioned by window width and UTC date.

    Dashboards spanning months can then read daily aggregates instead of raw events. Returns one row
    per ``width_s``, ``window_start`` and sensor, with the count and the mean, minimum and maximum
    speed. Coarser means weight every speed equally; they are not means of finer means.
    """
    rollups_df = roll_up_windows(read_usable_events(spark, data_dir))
    dated_df = rollups_df.withColumn("event_date", utc_date("window_start"))
    stored_df = save_table(
        dated_df, new_work_folder(spark, "rollup"), "levels", ["width_s", "event_date"]
    )
    return stored_df.drop("speed_sum", "event_date")


SPEED_ROLLUP_LEVELS_SQL = f"""
WITH {EVENTS_SQL}
SELECT width_s, {window_sql(width_s="width_s")} AS window_start, sensor_id, count(*) AS n_speeds,
       avg(kmh) AS avg_speed, min(kmh) AS min_speed, max(kmh) AS max_speed
FROM (SELECT *, unnest([300, 3600, 86400]) AS width_s FROM usable) GROUP BY ALL"""


def sort_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and number the valid readings in event-time order, breaking ties by arrival order.

    Reading the files sequentially replays the traffic chronologically. Returns one row per reading,
    with its global 1-based row number in ``replay_no``.
    """
    output_dir = new_work_folder(spark, "replay")
    numbered_df = export_sorted(
        read_valid_readings(spark, data_dir), ["ts", "seq"], output_dir, "replay_no"
    )
    return numbered_df.select("replay_no", "seq", "ts", "sensor_id")


SORT_BY_EVENT_TIME_SQL = f"""
WITH {READINGS_SQL}
SELECT row_number() OVER (ORDER BY ts, seq) AS replay_no, seq, ts, sensor_id FROM valid"""


def load_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the log files with no malformed lines, and report each file's load status.

    A malformed line suggests a corrupt file, which is better refetched than partially loaded.
    Returns one row per ``file_name``, with its total and malformed line counts, the
    ``first_bad_line_id``, and whether it was ``loaded``. ``n_loaded`` counts the lines of a loaded
    file that also passed validation.
    """
    lines_df = read_table(spark, data_dir, "sensor_lines")
    return load_whole_files(lines_df, new_work_folder(spark, "strict-load"))


LOAD_FILES_STRICT_SQL = f"""
WITH {parsed_sql("sensor_lines")}
SELECT file_name, count(*) AS n_lines, count(error) AS n_malformed,
       min(line_id) FILTER (error IS NOT NULL) AS first_bad_line_id, n_malformed = 0 AS loaded,
       if(loaded, count(*) FILTER ({ACCEPTED_SQL}), 0) AS n_loaded
FROM parsed GROUP BY file_name"""


def generate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic feed for load tests, with the same row count as the real readings.

    Ten sensors send three speeds every one to two seconds, with some readings empty and some speeds
    negative. Returns one row per ``line_no``, with typed columns and the raw ``line``. See
    ``SyntheticFeed`` for the parameters.
    """
    return SyntheticFeed().generate(
        spark, read_table(spark, data_dir, "sensor_readings").count()
    )
