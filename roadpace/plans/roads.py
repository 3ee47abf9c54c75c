"""Queries that join sensor speeds to the road network."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators.means import compute_pooled_means, compute_sensor_means
from roadpace.operators.roads import (
    find_bottlenecks,
    compute_paths_to_exit,
    find_congested_regions,
    compute_travel_times,
)
from roadpace.plans.inputs import read_usable_events
from roadpace.plans.shared_sql import EVENTS_SQL, event_means_sql
from roadpace.sources.tables import read_table


def slowest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten worst bottlenecks per five-minute window by mean speed relative to the limit.

    Ranking by ``speed_ratio`` keeps slow urban streets from outranking a congested motorway, so
    only sensors with a speed limit are included. Returns one row per ``window_start`` and
    ``place``, where 1 is the slowest.
    """
    means_df = compute_sensor_means(read_usable_events(spark, data_dir), width_s=300)
    return find_bottlenecks(means_df, read_table(spark, data_dir, "sensor_sites"))


SLOWEST_SENSORS_SQL = f"""
WITH {event_means_sql(300)}
SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY round(avg_speed / limit_kmh, 9), sensor_id))::INT
           AS place,
       sensor_id, avg_speed, avg_speed / limit_kmh AS speed_ratio
FROM means JOIN sensor_sites USING (sensor_id) WHERE limit_kmh > 0 QUALIFY place <= 10"""


def route_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's travel time per five-minute window over the segments with data.

    Travel time is more useful to road users than speed. Returns one row per ``route_id`` and
    ``window_start``. Segments without data are not imputed, so compare ``covered_m`` with the total
    length ``route_m`` before relying on ``travel_s``.
    """
    means_df = compute_sensor_means(read_usable_events(spark, data_dir), width_s=300)
    return compute_travel_times(means_df, read_table(spark, data_dir, "sensor_sites"))


ROUTE_TRAVEL_TIME_SQL = f"""
WITH {event_means_sql(300)},
stretches AS (
    SELECT *, (sum(segment_m) OVER (PARTITION BY route_id))::BIGINT AS route_m
    FROM sensor_sites WHERE segment_m > 0)
SELECT route_id, window_start, sum(segment_m * 3.6::DOUBLE / avg_speed) AS travel_s,
       sum(segment_m)::BIGINT AS covered_m, route_m
FROM means JOIN stretches USING (sensor_id) GROUP BY ALL"""


def travel_time_to_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and travel time from each registered sensor to the end of the road.

    Paths follow the registry's links across routes, using each sensor's all-time mean speed.
    Returns one row per sensor, with its ``exit_sensor_id`` and the path totals; ``n_unmeasured``
    counts segments that add no time because they have no speed data. A path that enters a cycle,
    such as a ring road, has a null exit and null totals.
    """
    means_df = compute_pooled_means(read_usable_events(spark, data_dir))
    return compute_paths_to_exit(means_df, read_table(spark, data_dir, "sensor_sites"))


TRAVEL_TIME_TO_EXIT_SQL = f"""
WITH RECURSIVE {EVENTS_SQL},
stretches AS (
    SELECT sensor_id, next_sensor_id, greatest(segment_m, 0)::BIGINT AS metres,
           coalesce(metres * 3.6::DOUBLE / mean, 0) AS seconds, (mean IS NULL)::BIGINT AS unmeasured
    FROM sensor_sites
    LEFT JOIN (SELECT sensor_id, avg(kmh) AS mean FROM usable GROUP BY ALL) USING (sensor_id)),
paths AS (
    SELECT sensor_id, sensor_id AS exit_sensor_id, 1::BIGINT AS n_segments, metres AS distance_m,
           seconds AS travel_s, unmeasured AS n_unmeasured
    FROM stretches s
    WHERE NOT EXISTS (FROM sensor_sites n WHERE n.sensor_id = s.next_sensor_id)
    UNION ALL
    SELECT s.sensor_id, exit_sensor_id, n_segments + 1, distance_m + metres, travel_s + seconds,
           n_unmeasured + unmeasured
    FROM paths p JOIN stretches s ON s.next_sensor_id = p.sensor_id)
FROM (SELECT sensor_id FROM sensor_sites) LEFT JOIN paths USING (sensor_id)"""


def jam_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group congested sensor-minutes that are adjacent in time or along the road into jams.

    A jam spans many sensors and minutes, so each connected component is counted once. A
    sensor-minute is congested if its mean is below half the speed limit. Returns one row per jam,
    keyed by ``start_ts`` and the lowest sensor ID congested at that time, with its end time, its
    counts of sensor-minutes (``n_cells``) and sensors, and its minimum mean speed.
    """
    means_df = compute_sensor_means(read_usable_events(spark, data_dir), width_s=60)
    return find_congested_regions(
        means_df, read_table(spark, data_dir, "sensor_sites"), width_s=60
    )


JAM_REGIONS_SQL = f"""
WITH RECURSIVE {event_means_sql(60)},
cells AS (
    SELECT *, row_number() OVER (ORDER BY window_start, sensor_id) AS cell
    FROM means JOIN sensor_sites USING (sensor_id) WHERE round(avg_speed, 6) < limit_kmh / 2),
touches AS (
    SELECT a.cell AS a, b.cell AS b FROM cells a JOIN cells b
        ON a.sensor_id = b.sensor_id AND a.window_start + INTERVAL 60 SECOND = b.window_start
    UNION ALL
    SELECT a.cell, b.cell FROM cells a JOIN cells b
        ON a.next_sensor_id = b.sensor_id AND a.window_start = b.window_start),
reached AS (
    SELECT cell, cell AS origin FROM cells
    UNION
    SELECT b, origin FROM reached JOIN (FROM touches UNION ALL SELECT b, a FROM touches) ON a = cell
    WHERE b > origin)
SELECT min(window_start) AS start_ts, arg_min(sensor_id, cell) AS first_sensor_id,
       max(window_start) + INTERVAL 60 SECOND AS end_ts, count(*) AS n_cells,
       count(DISTINCT sensor_id) AS n_sensors, min(avg_speed) AS min_speed
FROM cells JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY ALL) USING (cell)
GROUP BY region"""
