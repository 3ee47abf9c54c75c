"""Traffic engineering queries: flow, delay, speeding and queue head detection."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators.means import compute_sensor_means
from roadpace.operators.traffic import (
    find_queue_heads,
    compute_route_delays,
    count_speeding_vehicles,
    compute_traffic_states,
)
from roadpace.plans.inputs import read_usable_events
from roadpace.plans.shared_sql import EVENTS_SQL, event_means_sql, window_sql
from roadpace.sources.tables import read_table


def traffic_flow_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow, space-mean speed and density per sensor and five-minute window.

    Unlike speed alone, density distinguishes a congested road from one with a single slow vehicle.
    Returns one row per ``window_start`` and ``sensor_id`` with usable speeds.
    """
    return compute_traffic_states(read_usable_events(spark, data_dir))


TRAFFIC_FLOW_DENSITY_SQL = f"""
WITH {EVENTS_SQL}
SELECT {window_sql(width_s=300)} AS window_start, sensor_id, count(*) AS n_vehicles,
       12 * n_vehicles::DOUBLE AS vehicles_per_hour, avg(kmh) AS avg_speed,
       n_vehicles / sum(1 / kmh) AS space_mean_speed,
       vehicles_per_hour / space_mean_speed AS vehicles_per_km
FROM usable GROUP BY 1, 2"""


def route_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle-hours of delay per route and hour.

    This allows routes to be ranked by total time lost rather than by speed. Returns one row per
    ``route_id`` and hour, with vehicle-kilometres, vehicle-hours and the delay relative to driving
    at the speed limit, calculated per segment and five-minute window.
    """
    traffic_states_df = compute_traffic_states(read_usable_events(spark, data_dir))
    return compute_route_delays(
        traffic_states_df, read_table(spark, data_dir, "sensor_sites")
    )


ROUTE_DELAY_HOURS_SQL = f"""
WITH {EVENTS_SQL},
driven AS (
    SELECT route_id, sensor_id, {window_sql(width_s=300)} AS slot, sum(segment_m / 1000) AS km,
           sum(segment_m / 1000 / kmh) AS taken, sum(segment_m / 1000 / limit_kmh) AS needed
    FROM usable JOIN sensor_sites USING (sensor_id)
    WHERE segment_m > 0 AND limit_kmh > 0 GROUP BY ALL)
SELECT route_id, {window_sql("slot", 3600)} AS window_start, sum(km) AS vehicle_km,
       sum(taken) AS vehicle_hours, sum(greatest(taken - needed, 0)) AS delay_hours
FROM driven GROUP BY ALL"""


def speeding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speeding vehicles per sensor to help target enforcement.

    Returns one row per sensor with a speed limit and usable speeds, with the total vehicle count,
    the counts above the limit and more than 10 and 20 km/h above it, and ``speeding_share``.
    """
    return count_speeding_vehicles(
        read_usable_events(spark, data_dir), read_table(spark, data_dir, "sensor_sites")
    )


SPEEDING_REPORT_SQL = f"""
WITH {EVENTS_SQL}
SELECT sensor_id, limit_kmh, count(*) AS n_vehicles,
       count(*) FILTER (kmh > limit_kmh) AS n_speeding,
       count(*) FILTER (kmh > limit_kmh + 10) AS n_over_10,
       count(*) FILTER (kmh > limit_kmh + 20) AS n_over_20,
       n_speeding / n_vehicles AS speeding_share
FROM usable JOIN sensor_sites USING (sensor_id) WHERE limit_kmh > 0 GROUP BY 1, 2"""


def queue_head_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queue heads, where traffic is congested at one sensor but flows freely at the next.

    A jam affects many sensors, but its cause is just downstream of the last one. Returns one row
    per sensor and run of consecutive minutes in which its mean is below half the speed limit and
    the downstream mean is more than 30 km/h higher.
    """
    means_df = compute_sensor_means(read_usable_events(spark, data_dir), width_s=60)
    return find_queue_heads(
        means_df, read_table(spark, data_dir, "sensor_sites"), width_s=60
    )


QUEUE_HEAD_SPELLS_SQL = f"""
WITH {event_means_sql(60)},
heads AS (
    SELECT own.*, next_sensor_id,
           own.window_start - INTERVAL 60 SECOND IS DISTINCT FROM lag(own.window_start)
               OVER (PARTITION BY own.sensor_id ORDER BY own.window_start) AS begins
    FROM means own JOIN sensor_sites USING (sensor_id)
    JOIN means ahead ON ahead.sensor_id = next_sensor_id AND ahead.window_start = own.window_start
    WHERE round(own.avg_speed, 6) < limit_kmh / 2
        AND round(ahead.avg_speed - own.avg_speed, 6) > 30),
spells AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sensor_id ORDER BY window_start) AS spell
    FROM heads)
SELECT s.sensor_id, next_sensor_id, min(window_start) AS start_ts,
       max(window_start) + INTERVAL 60 SECOND AS end_ts, count(*) AS n_vehicles,
       min(avg_speed) AS min_speed
FROM spells s JOIN usable u ON u.sensor_id = s.sensor_id AND {window_sql("u.ts", 60)} = window_start
GROUP BY s.sensor_id, next_sensor_id, spell"""
