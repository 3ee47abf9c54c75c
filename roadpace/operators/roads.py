"""Road network metrics, computed by joining speeds to the sensor registry.

Speeds are aggregated to means before the join. No broadcast hints are used; Spark broadcasts the
registry automatically as long as it is small enough.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, row_number

from roadpace.functions.speeds import KMH_PER_MPS
from roadpace.functions.times import plus_seconds, window_index
from roadpace.operators.components import connected_components
from roadpace.operators.means import route_means
from roadpace.session import materialize

_PATH_TOTALS = ("n_segments", "distance_m", "travel_s", "n_unmeasured")


def compute_named_route_means(means: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the mean speed and number of reporting sensors per window and registered route."""
    site_counts = sites.groupBy("route_id").agg(expr("count(*) AS n_sites"))
    with_route = means.join(sites.select("sensor_id", "route_id"), "sensor_id")
    routes = route_means(with_route, by=("window_start", "route_id")).join(
        site_counts, "route_id"
    )
    return routes.select(
        "window_start", "route_id", "n_sensors", "n_sites", "route_avg"
    )


def find_bottlenecks(means: DataFrame, sites: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each window's slowest sensors relative to their limit, breaking ties by lower ID."""
    rank_window = Window.partitionBy("window_start").orderBy(
        F.round("speed_ratio", 9), "sensor_id"
    )
    return (
        means.join(sites.filter("limit_kmh > 0"), "sensor_id")
        .withColumn("speed_ratio", expr("avg_speed / limit_kmh"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select("window_start", "place", "sensor_id", "avg_speed", "speed_ratio")
    )


def compute_travel_times(means: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the travel time and length of the segments with data, per route and window."""
    segments = sites.filter("segment_m > 0")
    route_lengths = segments.groupBy("route_id").agg(expr("sum(segment_m) AS route_m"))
    return (
        means.join(segments, "sensor_id")
        .groupBy("route_id", "window_start")
        .agg(
            expr(f"sum(segment_m * {KMH_PER_MPS}D / avg_speed) AS travel_s"),
            expr("sum(segment_m) AS covered_m"),
        )
        .join(route_lengths, "route_id")
    )


def compute_paths_to_exit(pooled_means: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the totals along the path from each registered sensor to the end of its road.

    A path ends at the first sensor whose next sensor is null or unregistered. If it reaches a
    cycle, all totals are null. Each iteration extends a path with the path of the sensor it points
    to (pointer jumping), so a road of n sensors takes about log2(n) iterations.
    """
    length_sql = "bigint(greatest(segment_m, 0))"
    paths = sites.join(pooled_means, "sensor_id", "left").selectExpr(
        "sensor_id",
        "sensor_id AS exit_sensor_id",
        "next_sensor_id",
        "1L AS n_segments",
        f"{length_sql} AS distance_m",
        f"coalesce({length_sql} * {KMH_PER_MPS}D / avg_speed, 0D) AS travel_s",
        "bigint(avg_speed IS NULL) AS n_unmeasured",
    )
    registered = sites.selectExpr("sensor_id AS next_sensor_id", "true AS registered")
    paths = (
        paths.join(registered, "next_sensor_id", "left")
        .withColumn("next_sensor_id", expr("if(registered, next_sensor_id, NULL)"))
        .drop("registered")
    )
    # Path lengths on a road are consecutive, so if an iteration completes none, only cycles remain.
    prev_n_unfinished = None
    while True:
        paths = materialize(paths, "paths")
        n_unfinished = paths.filter("next_sensor_id IS NOT NULL").count()
        if n_unfinished in (0, prev_n_unfinished):
            break
        paths = _extend_paths(paths)
        prev_n_unfinished = n_unfinished
    return paths.selectExpr(
        "sensor_id",
        *(
            f"if(next_sensor_id IS NULL, {name}, NULL) AS {name}"
            for name in ("exit_sensor_id", *_PATH_TOTALS)
        ),
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    unfinished = paths.filter("next_sensor_id IS NOT NULL").alias("head")
    joined = unfinished.join(
        paths.alias("tail"), expr("head.next_sensor_id = tail.sensor_id")
    )
    extended = joined.selectExpr(
        "head.sensor_id",
        "tail.exit_sensor_id",
        "tail.next_sensor_id",
        *(f"head.{name} + tail.{name} AS {name}" for name in _PATH_TOTALS),
    )
    return extended.unionByName(paths.filter("next_sensor_id IS NULL"))


def find_congested_regions(
    means: DataFrame, sites: DataFrame, width_s: int, congestion_ratio: float = 0.5
) -> DataFrame:
    """Find connected components of congested cells that are adjacent in time or along the road.

    A cell is one window of one sensor; it is congested if its mean is below ``congestion_ratio``
    times the speed limit. A sensor's consecutive congested cells are first merged into one node to
    keep the graph small.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("window_start")
    run_id = window_index("window_start", width_s) - row_number().over(sensor_window)
    cells = (
        means.join(sites, "sensor_id")
        .filter(F.round("avg_speed", 6) < col("limit_kmh") * congestion_ratio)
        .withColumn("node", concat_ws("/", "sensor_id", run_id))
        .select("node", "sensor_id", "next_sensor_id", "window_start", "avg_speed")
    )
    cells = materialize(cells, "slow-cells")
    downstream = cells.selectExpr(
        "sensor_id AS next_sensor_id", "window_start", "node AS b"
    )
    edges = cells.join(downstream, ["next_sensor_id", "window_start"])
    regions = connected_components(edges.selectExpr("node AS a", "b").distinct())
    per_sensor = (
        cells.join(regions, "node", "left")
        .groupBy(expr("coalesce(component, node) AS region"), "sensor_id")
        .agg(
            expr("min(window_start) AS start_ts"),
            plus_seconds(F.max("window_start"), width_s).alias("end_ts"),
            expr("count(*) AS n_cells"),
            expr("min(avg_speed) AS min_speed"),
        )
    )
    return (
        per_sensor.groupBy("region")
        .agg(
            expr("min(start_ts) AS start_ts"),
            expr("min(struct(start_ts, sensor_id)).sensor_id AS first_sensor_id"),
            expr("max(end_ts) AS end_ts"),
            expr("sum(n_cells) AS n_cells"),
            expr("count(*) AS n_sensors"),
            expr("min(min_speed) AS min_speed"),
        )
        .drop("region")
    )
