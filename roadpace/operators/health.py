"""Sensor health metrics: rejected readings, delays, clock skew, outages, late data and gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from roadpace.functions.times import (
    US_PER_S,
    WINDOW_S,
    micros_between,
    window_index,
    window_start,
)
from roadpace.operators.readings import MAX_DELAY_S, rejection_reason
from roadpace.operators.running import Measure, compute_exclusive_scan
from roadpace.session import materialize

_REJECTION_REASONS = ("no_time", "empty", "unreadable", "non_positive")


def build_quality_report(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Count valid readings and rejections by reason for each reporting or registered sensor."""
    counts = (
        readings.filter("sensor_id IS NOT NULL")
        .select("sensor_id", rejection_reason().alias("reason"))
        .groupBy("sensor_id")
        .agg(
            expr("count(*) AS n_readings"),
            *(
                expr(f"count_if(reason = '{reason}') AS n_{reason}")
                for reason in _REJECTION_REASONS
            ),
            expr("count_if(reason IS NULL) AS n_valid"),
        )
    )
    return (
        sites.selectExpr("sensor_id", "true AS registered")
        .join(counts, "sensor_id", "full")
        .fillna(False)
        .fillna(0)
        .withColumn("valid_share", try_divide("n_valid", "n_readings"))
    )


def compute_delay_profile(
    readings: DataFrame,
    percents: Sequence[int] = (50, 99),
    max_delay_s: int = MAX_DELAY_S,
) -> DataFrame:
    """Compute exact delay percentiles and count negative or excessive delays for each sensor.

    Delay is arrival time minus event time. A per-sensor histogram, with about 15 bins per second
    of delay, locates the bin containing each target rank. Only the distinct delays in those bins
    are then sorted, at most 65,536 per bin. Neither the histogram nor the sort grows with the
    number of readings per sensor.
    """
    delays = (
        readings.filter("ts IS NOT NULL AND sensor_id IS NOT NULL")
        .select("sensor_id", micros_between("ts", "arrival_ts").alias("delay"))
        .withColumn("bin", shiftright("delay", 16))
    )
    histogram = delays.groupBy("sensor_id", "bin").agg(
        expr("count(*) AS n"),
        expr("count_if(delay < 0) AS n_ahead"),
        expr(f"count_if(delay > {max_delay_s * US_PER_S}) AS n_over_limit"),
        expr("max(delay) AS max_us"),
    )
    over_sensor = "OVER (PARTITION BY sensor_id)"
    target_bins = (
        histogram.selectExpr(
            "sensor_id",
            "bin",
            "n",
            "sum(n) OVER (PARTITION BY sensor_id ORDER BY bin) - n AS n_below",
            f"sum(n) {over_sensor} AS n_readings",
            f"sum(n_ahead) {over_sensor} AS n_ahead",
            f"sum(n_over_limit) {over_sensor} AS n_over_limit",
            f"max(max_us) {over_sensor} AS max_us",
        )
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn(
            "rank_in_bin", expr("(percent * n_readings + 99) div 100 - n_below")
        )
        .filter("rank_in_bin BETWEEN 1 AND n")
    )
    target_bins = materialize(target_bins, "delay-bins")
    over_bin = "OVER (PARTITION BY sensor_id, bin, percent ORDER BY delay)"
    return (
        delays.join(target_bins, ["sensor_id", "bin"], "left_semi")
        .groupBy("sensor_id", "bin", "delay")
        .count()
        .join(target_bins, ["sensor_id", "bin"])
        .selectExpr("*", f"sum(count) {over_bin} AS n_up_to")
        .filter("n_up_to >= rank_in_bin")
        .groupBy("sensor_id", "n_readings", "n_ahead", "n_over_limit")
        .agg(
            *(
                expr(f"min(delay) FILTER (WHERE percent = {p}) AS p{p}_us")
                for p in percents
            ),
            expr("max(max_us) AS max_us"),
        )
    )


def estimate_clock_errors(
    readings: DataFrame, tolerance_s: int = MAX_DELAY_S
) -> DataFrame:
    """Return the clock lag ``error_us`` of sensors whose clock is off by more than ``tolerance_s``.

    Most readings arrive with low latency, so a sensor's median delay estimates its clock offset.
    """
    medians = compute_delay_profile(readings, percents=(50,)).selectExpr(
        "sensor_id", "p50_us AS error_us"
    )
    return medians.filter(F.abs("error_us") > tolerance_s * US_PER_S)


def correct_clocks(readings: DataFrame, clock_errors: DataFrame) -> DataFrame:
    """Add each sensor's ``error_us`` as a column (0 for accurate clocks) and shift ``ts`` by it."""
    # Materializing gives Spark the table size, so it can use a broadcast join where possible and
    # avoid shuffling the readings.
    joined = readings.join(
        materialize(clock_errors, "clock-errors"), "sensor_id", "left"
    )
    corrected_ts = timestamp_micros(unix_micros("ts") + col("error_us"))
    return joined.fillna(0, ["error_us"]).withColumn("ts", corrected_ts)


def detect_outages(
    readings: DataFrame, width_s: int = WINDOW_S, min_coverage: float = 0.25
) -> DataFrame:
    """Detect feed-wide outages by arrival time.

    A window is *up* if its count of reporting sensors exceeds ``min_coverage`` times the peak count
    across all windows. An outage is the gap between two successive, non-adjacent up windows.
    """
    windows = (
        readings.filter("sensor_id IS NOT NULL")
        .groupBy(window_index("arrival_ts", width_s).alias("window_no"))
        .agg(count_distinct("sensor_id").alias("n_sensors"))
    )
    windows = materialize(windows, "coverage")
    up_windows = windows.filter(
        col("n_sensors") > min_coverage * windows.select(F.max("n_sensors")).scalar()
    )
    last_up = Measure("max", "window_no", "last_up")
    return (
        compute_exclusive_scan(
            up_windows, (), ["window_no"], [last_up], piece_bits=(20,)
        )
        .filter("window_no > last_up + 1")
        .selectExpr(
            f"timestamp_seconds((last_up + 1) * {width_s}) AS start_ts",
            f"timestamp_seconds(window_no * {width_s}) AS end_ts",
            f"(window_no - last_up - 1) * {width_s} AS down_s",
            "n_sensors AS n_sensors_back",
        )
    )


def compute_lateness_losses(
    readings: DataFrame, allowances_s: Sequence[int], width_s: int = WINDOW_S
) -> DataFrame:
    """Count the valid readings dropped and the means affected for each allowed lateness.

    The event-time clock is the maximum ``ts`` seen before a reading, in ``seq`` order. The reading
    is dropped if that clock has reached the end of its window plus the allowed lateness.
    """
    with_clock = compute_exclusive_scan(
        readings.select("seq", "ts", "sensor_id"),
        (),
        ["seq"],
        [Measure("max", "ts", "clock")],
    ).withColumn("window_start", window_start("ts", width_s))
    age_us = micros_between("window_start", "clock")
    drop_conditions = {
        f"lost_{s}": age_us >= (width_s + s) * US_PER_S for s in allowances_s
    }
    window_counts = with_clock.groupBy("window_start", "sensor_id").agg(
        expr("count(*) AS n"),
        *(count_if(cond).alias(name) for name, cond in drop_conditions.items()),
    )
    loss_aggs = [expr(f"""named_struct(
                'allowance_s', {s},
                'n_lost', coalesce(sum(lost_{s}), 0),
                'n_means_hit', count_if(lost_{s} > 0),
                'lost_share', sum(lost_{s}) / sum(n))""") for s in allowances_s]
    return window_counts.agg(array(*loss_aggs).alias("outcomes")).select(
        inline("outcomes")
    )


def compute_active_spans(readings: DataFrame, gap_s: int) -> DataFrame:
    """Compute per-sensor spans ``(first_ts, last_ts)``, each too short to hide a ``gap_s`` gap."""
    filtered = readings.filter("ts IS NOT NULL AND sensor_id IS NOT NULL")
    grouped = filtered.groupBy("sensor_id", window_start("ts", gap_s).alias("slot"))
    return grouped.agg(expr("min(ts) AS first_ts"), expr("max(ts) AS last_ts")).drop(
        "slot"
    )


def find_activity_gaps(spans: DataFrame, gap_s: int) -> DataFrame:
    """Find gaps longer than ``gap_s`` between a sensor's active spans, which may overlap.

    Each sensor has about one span per ``gap_s`` regardless of reading volume, which limits skew.
    """
    preceding_window = (
        Window.partitionBy("sensor_id")
        .orderBy("first_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.select(
        "sensor_id",
        F.max("last_ts").over(preceding_window).alias("silent_from"),
        col("first_ts").alias("resumed_ts"),
    ).withColumn("silent_us", micros_between("silent_from", "resumed_ts"))
    return gaps.filter(f"silent_us > {gap_s * US_PER_S}")
