"""Sensor-level and route-level mean speeds over tumbling windows.

The input has one row per speed, with ``ts``, ``sensor_id`` and ``speed_kmh``. Means include their
count and sum, so results from separate inputs can be merged exactly. Every aggregation here uses
map-side partial aggregation, so high-volume sensors do not skew the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit, posexplode, struct

from roadpace.functions.times import WINDOW_S, plus_seconds, window_start

SENSOR_WINDOW_KEY = ("window_start", "sensor_id")


def mean_aggs(speed_col: str = "speed_kmh") -> list[Column]:
    """Return the ``n_speeds``, ``speed_sum`` and ``avg_speed`` aggregates for a speed column."""
    return [
        expr(f"count({speed_col}) AS n_speeds"),
        expr(f"sum({speed_col}) AS speed_sum"),
        expr(f"try_divide(sum({speed_col}), count({speed_col})) AS avg_speed"),
    ]


def merged_mean_aggs() -> list[Column]:
    """Return aggregates that merge partial ``mean_aggs`` results, weighting each speed equally."""
    return [
        expr("sum(n_speeds) AS n_speeds"),
        expr("sum(speed_sum) AS speed_sum"),
        expr("try_divide(sum(speed_sum), sum(n_speeds)) AS avg_speed"),
    ]


def count_readings() -> Column:
    """Return the ``n_readings`` aggregate, which counts the source readings of exploded speeds."""
    return expr("count_if(pos = 0) AS n_readings")


def compute_sensor_means(
    speeds: DataFrame, *extra_aggs: Column, width_s: int = WINDOW_S, anchor_us: int = 0
) -> DataFrame:
    """Compute the mean and ``extra_aggs`` per ``window_start`` and sensor (window end exclusive)."""
    windowed = speeds.withColumn("window_start", window_start("ts", width_s, anchor_us))
    return windowed.groupBy(*SENSOR_WINDOW_KEY).agg(*extra_aggs, *mean_aggs())


def compute_pooled_means(speeds: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean and ``extra_aggs`` per sensor over all time."""
    return speeds.groupBy("sensor_id").agg(*extra_aggs, *mean_aggs())


def compute_arrival_totals(
    speeds: DataFrame, arrival_col: str, width_s: int = WINDOW_S
) -> DataFrame:
    """Compute mergeable totals of the raw ``speed_mps`` per sensor and arrival-time window."""
    windowed = speeds.withColumn("window_start", window_start(arrival_col, width_s))
    return windowed.groupBy(*SENSOR_WINDOW_KEY).agg(
        count_readings(), *mean_aggs("speed_mps")
    )


def compute_raw_means(totals: DataFrame) -> DataFrame:
    """Derive ``avg_mps`` from the output of ``compute_arrival_totals``.

    Positive and negative speeds cancel only up to rounding error, so near-zero means are set to 0.
    """
    mean_expr = "if(abs(avg_speed) <= 1e-9, 0D, avg_speed) AS avg_mps"
    return totals.selectExpr(*SENSOR_WINDOW_KEY, "n_readings", "n_speeds", mean_expr)


def route_means(
    means: DataFrame, *extra_aggs: Column, by: tuple[str, ...] = ("window_start",)
) -> DataFrame:
    """Compute ``n_sensors`` and ``route_avg``, the unweighted mean of sensor means, per group."""
    return means.groupBy(*by).agg(
        expr("count(*) AS n_sensors"), *extra_aggs, expr("avg(avg_speed) AS route_avg")
    )


def with_window_end(df: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Add ``window_end``, placing ``window_start`` and ``window_end`` before the other columns."""
    other_cols = [name for name in df.columns if name != "window_start"]
    window_end = plus_seconds("window_start", width_s).alias("window_end")
    return df.select("window_start", window_end, *other_cols)


def collect_means_by_window(means: DataFrame) -> DataFrame:
    """Collect each window's ``(sensor_id, avg_speed)`` pairs into an array sorted by sensor."""
    return means.groupBy("window_start").agg(
        expr("count(*) AS n_sensors"),
        expr("sort_array(collect_list(struct(sensor_id, avg_speed))) AS sensor_means"),
    )


def count_speed_frequencies(speeds: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Count occurrences of each speed per window and sensor; a group can span any number of rows.

    Sensors report few decimal places, so a high-volume sensor's frequency table is far smaller
    than its raw speeds.
    """
    windowed = speeds.withColumn("window_start", window_start("ts", width_s))
    return windowed.groupBy(*SENSOR_WINDOW_KEY, "speed_kmh").agg(
        count("*").alias("n_speeds")
    )


def collect_sorted_speeds(frequencies: DataFrame) -> DataFrame:
    """Expand speed frequencies into one ascending array per window and sensor, keeping duplicates.

    Only the frequencies are shuffled. Each array must fit in a single row; for larger groups, use
    the frequencies directly.
    """
    collected = frequencies.groupBy(*SENSOR_WINDOW_KEY).agg(
        expr("sum(n_speeds) AS n_speeds"),
        expr("sort_array(collect_list(struct(speed_kmh, n_speeds))) AS tally"),
    )
    return collected.selectExpr(
        *SENSOR_WINDOW_KEY,
        "n_speeds",
        "flatten(transform(tally, t -> array_repeat(t.speed_kmh, int(t.n_speeds)))) AS speeds_kmh",
    )


def compute_event_and_arrival_means(
    speeds: DataFrame, width_s: int = WINDOW_S
) -> DataFrame:
    """Compute count and mean per window and sensor, windowing by both ``ts`` and ``arrival_ts``."""
    window_starts = posexplode(
        array(*(window_start(t, width_s) for t in ("ts", "arrival_ts")))
    )
    windowed = speeds.select(
        "sensor_id", "speed_kmh", window_starts.alias("clock", "window_start")
    )
    return windowed.groupBy(*SENSOR_WINDOW_KEY).agg(
        expr("count_if(clock = 0) AS n_event"),
        expr("avg(speed_kmh) FILTER (WHERE clock = 0) AS event_avg"),
        expr("count_if(clock = 1) AS n_arrival"),
        expr("avg(speed_kmh) FILTER (WHERE clock = 1) AS arrival_avg"),
    )


def roll_up_windows(
    speeds: DataFrame, widths_s: tuple[int, ...] = (300, 3_600, 86_400)
) -> DataFrame:
    """Compute the count, mean, minimum and maximum speed per sensor at several window widths.

    Speeds are aggregated once at the smallest width; all other widths must be multiples of it.
    """
    min_width_s = min(widths_s)
    if any(width % min_width_s for width in widths_s):
        raise ValueError(f"all widths must be multiples of the finest, {min_width_s} s")
    min_max_aggs = expr("min(speed_kmh) AS min_speed"), expr(
        "max(speed_kmh) AS max_speed"
    )
    levels = [
        struct(
            lit(width).alias("width_s"),
            window_start("finest", width).alias("window_start"),
        )
        for width in widths_s
    ]
    return (
        compute_sensor_means(speeds, *min_max_aggs, width_s=min_width_s)
        .withColumnRenamed("window_start", "finest")
        .select("*", inline(array(*levels)))
        .groupBy("width_s", *SENSOR_WINDOW_KEY)
        .agg(
            *merged_mean_aggs(),
            expr("min(min_speed) AS min_speed"),
            expr("max(max_speed) AS max_speed"),
        )
    )
