"""Traffic engineering metrics from individual speeds: flow, density, delay, speeding and queues.

Each speed represents one passing vehicle. As with the other road operators, speeds are
pre-aggregated per sensor, so a high-volume sensor cannot skew the registry join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, row_number, try_divide

from roadpace.functions.times import HOUR_S, plus_seconds, window_index, window_start
from roadpace.operators.means import SENSOR_WINDOW_KEY, compute_sensor_means

_M_PER_KM = 1_000


def compute_traffic_states(speeds: DataFrame, width_s: int = 300) -> DataFrame:
    """Return the vehicle flow, space-mean speed and density per window and sensor.

    A sensor oversamples fast vehicles compared with a snapshot of the segment, so its arithmetic
    mean overstates the speed along the road. The harmonic mean does not, and flow divided by it is
    the density (Wardrop, 1952).
    """
    pace = expr("avg(1 / speed_kmh) AS hours_per_km")
    flow = f"n_speeds * {HOUR_S} / {width_s}"
    return compute_sensor_means(speeds, pace, width_s=width_s).selectExpr(
        *SENSOR_WINDOW_KEY,
        "n_speeds AS n_vehicles",
        f"{flow} AS vehicles_per_hour",
        "avg_speed",
        "1 / hours_per_km AS space_mean_speed",
        f"{flow} * hours_per_km AS vehicles_per_km",
    )


def compute_route_delays(
    states: DataFrame, sites: DataFrame, width_s: int = HOUR_S
) -> DataFrame:
    """Return vehicle-km, vehicle-hours and delay relative to the speed limit per route and window.

    ``states`` is the output of ``compute_traffic_states``. Only segments with a length and a speed
    limit are included. Time gained by speeding in one state does not offset delay in another.
    """
    segments = sites.filter("segment_m > 0 AND limit_kmh > 0")
    vehicle_km = col("n_vehicles") * col("segment_m") / _M_PER_KM
    vehicle_hours = try_divide(vehicle_km, "space_mean_speed")
    delay_hours = greatest(vehicle_hours - vehicle_km / col("limit_kmh"), lit(0.0))
    return (
        states.join(segments, "sensor_id")
        .groupBy(
            "route_id", window_start("window_start", width_s).alias("window_start")
        )
        .agg(
            F.sum(vehicle_km).alias("vehicle_km"),
            F.sum(vehicle_hours).alias("vehicle_hours"),
            F.sum(delay_hours).alias("delay_hours"),
        )
    )


def count_speeding_vehicles(
    speeds: DataFrame, sites: DataFrame, margins_kmh: Sequence[int] = (10, 20)
) -> DataFrame:
    """Count speeding vehicles per sensor with a speed limit, in total and beyond each margin.

    Limits are integers, so rounding speeds up into a histogram does not change any count.
    """
    histogram = speeds.groupBy(
        "sensor_id", ceil("speed_kmh").alias("up_to_kmh")
    ).count()

    def build_count_sql(margin: int) -> str:
        return f"sum(if(up_to_kmh - {margin} > limit_kmh, count, 0))"

    return (
        histogram.join(sites.filter("limit_kmh > 0"), "sensor_id")
        .groupBy("sensor_id", "limit_kmh")
        .agg(
            expr("sum(count) AS n_vehicles"),
            expr(f"{build_count_sql(0)} AS n_speeding"),
            *(
                expr(f"{build_count_sql(margin)} AS n_over_{margin}")
                for margin in margins_kmh
            ),
        )
        .withColumn("speeding_share", expr("n_speeding / n_vehicles"))
    )


def find_queue_heads(
    means: DataFrame,
    sites: DataFrame,
    width_s: int,
    congestion_ratio: float = 0.5,
    gain_kmh: float = 30,
) -> DataFrame:
    """Find the intervals in which a sensor is at the head of a queue (an active bottleneck).

    In each window of an interval, the sensor's mean is below ``congestion_ratio`` times its speed
    limit while the next sensor downstream is more than ``gain_kmh`` faster (Chen, Skabardonis and
    Varaiya, 2004).
    """
    downstream = means.selectExpr(
        "window_start", "sensor_id AS next_sensor_id", "avg_speed AS next_speed"
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("window_start")
    run_id = window_index("window_start", width_s) - row_number().over(sensor_window)
    return (
        means.join(sites, "sensor_id")
        .filter(F.round("avg_speed", 6) < col("limit_kmh") * congestion_ratio)
        .join(downstream, ["window_start", "next_sensor_id"])
        .filter(F.round(col("next_speed") - col("avg_speed"), 6) > gain_kmh)
        .withColumn("spell", run_id)
        .groupBy("sensor_id", "next_sensor_id", "spell")
        .agg(
            F.min("window_start").alias("start_ts"),
            plus_seconds(F.max("window_start"), width_s).alias("end_ts"),
            F.sum("n_speeds").alias("n_vehicles"),
            F.min("avg_speed").alias("min_speed"),
        )
        .drop("spell")
    )
