"""Rank sensors for maintenance by their deviation from the fleet baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, count_distinct, expr, try_divide

from roadpace.functions.times import window_start
from roadpace.operators.readings import is_delayed, is_valid
from roadpace.operators.running import Measure, compute_exclusive_scan
from roadpace.session import materialize

# Each metric ranges from 0 to 1; higher is worse.
FAULT_METRICS = (
    "rejected_share",
    "delayed_share",
    "ahead_share",
    "frozen_share",
    "spike_share",
    "silent_share",
    "neighbour_gap",
)

_SLOT_S = 300
# A reading has a spike if the ratio of its maximum to minimum speed exceeds this factor.
_SPIKE_FACTOR = 2.5
# Floor the scale so that near-zero fleet variance cannot turn tiny deviations into large scores.
_MIN_SCALE = 0.02
_IQR_PER_STDDEV = 1.349


def compute_fault_metrics(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute fault metrics for every reporting or registered sensor.

    The metrics are the shares of readings that are rejected, delayed, future-dated, frozen at one
    speed or spiked; the share of the fleet's active time slots with no data from the sensor; and
    the median relative speed difference from its best-matching neighbour on the road. A metric is
    null if there is no data to compute it from.
    """
    slot_stats = materialize(_aggregate_by_slot(readings), "sensor-slots")
    sensor_stats = slot_stats.groupBy("sensor_id").agg(
        expr("sum(n_readings) AS n_readings"),
        expr("count(slot) AS n_slots"),
        expr("1 - sum(n_valid) / sum(n_readings) AS rejected_share"),
        expr("sum(n_delayed) / sum(n_readings) AS delayed_share"),
        expr("sum(n_ahead) / sum(n_readings) AS ahead_share"),
        expr("try_divide(sum(n_frozen), sum(n_valid)) AS frozen_share"),
        expr("try_divide(sum(n_spiked), sum(n_valid)) AS spike_share"),
    )
    n_fleet_slots = slot_stats.select(count_distinct("slot")).scalar()
    return (
        sites.selectExpr("sensor_id", "true AS registered")
        .join(sensor_stats, "sensor_id", "full")
        .fillna({"registered": False, "n_readings": 0, "n_slots": 0})
        .withColumn("silent_share", 1 - try_divide("n_slots", n_fleet_slots))
        .join(_compute_neighbour_gaps(slot_stats, sites), "sensor_id", "left")
        .drop("n_slots")
    )


def rank_for_maintenance(metrics: DataFrame) -> DataFrame:
    """Add ``fault_score``, ``main_symptom`` (its top contributor) and ``priority`` (1 is worst).

    Each metric is converted to a robust z-score using the fleet's median and interquartile range,
    which faulty sensors barely affect. The fault score is the L2 norm of a sensor's positive
    z-scores. Tied scores share a priority.
    """
    metrics = materialize(metrics, "symptoms")
    z_scores = {}
    quartiles = metrics.approxQuantile(FAULT_METRICS, [0.25, 0.5, 0.75], 0.001)
    for name, metric_quartiles in zip(FAULT_METRICS, quartiles, strict=True):
        q1, median, q3 = metric_quartiles or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _IQR_PER_STDDEV, _MIN_SCALE)
        z_scores[name] = f"greatest(({name} - {median!r}D) / {scale!r}D, 0D)"
    sum_of_squares_sql = " + ".join(
        f"pow({z_score}, 2)" for z_score in z_scores.values()
    )
    structs_sql = ", ".join(
        f"struct({z_scores[name]} AS excess, '{name}' AS name)"
        for name in FAULT_METRICS
    )
    scored = metrics.selectExpr(
        "*", f"round(sqrt({sum_of_squares_sql}), 6) AS fault_score"
    ).selectExpr(
        "*",
        f"if(fault_score > 0, greatest({structs_sql}).name, NULL) AS main_symptom",
        "-bigint(round(fault_score * 1e6)) AS position",
    )
    score_counts = scored.groupBy("position").count()
    cumulative_counts = compute_exclusive_scan(
        score_counts, (), ["position"], [Measure("sum", "count", "n_worse")], (20,)
    )
    priorities = cumulative_counts.selectExpr(
        "position", "coalesce(n_worse, 0) + 1 AS priority"
    )
    return scored.join(priorities, "position").select(
        "priority", "fault_score", "main_symptom", *metrics.columns
    )


def _aggregate_by_slot(readings: DataFrame) -> DataFrame:
    """Aggregate counts and speed per sensor and slot, using arrival time to avoid clock skew."""
    flagged = readings.filter("sensor_id IS NOT NULL").select(
        "*",
        is_valid().alias("valid"),
        is_delayed().alias("delayed"),
        array_min("speeds").alias("slowest"),
        array_max("speeds").alias("fastest"),
    )
    return flagged.groupBy(
        "sensor_id", window_start("arrival_ts", _SLOT_S).alias("slot")
    ).agg(
        expr("count(*) AS n_readings"),
        expr("count_if(valid) AS n_valid"),
        expr("count_if(delayed) AS n_delayed"),
        expr("count_if(ts > arrival_ts) AS n_ahead"),
        expr("count_if(valid AND size(speeds) > 1 AND fastest = slowest) AS n_frozen"),
        expr(f"count_if(valid AND fastest > {_SPIKE_FACTOR} * slowest) AS n_spiked"),
        expr(
            "avg(slowest) FILTER (WHERE valid AND slowest < double('Infinity')) AS speed"
        ),
    )


def _compute_neighbour_gaps(slot_stats: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each sensor's median relative speed difference from its best-matching neighbour.

    Speeds are normalized by the speed limit. Taking the minimum across neighbours penalizes a
    sensor only if it disagrees with all of them.
    """
    normalized_speeds = slot_stats.join(
        sites.filter("limit_kmh > 0"), "sensor_id"
    ).selectExpr("sensor_id", "next_sensor_id", "slot", "speed / limit_kmh AS pace")
    downstream = normalized_speeds.selectExpr(
        "sensor_id AS next_sensor_id", "slot", "pace AS next_pace"
    )
    relative_diff_sql = (
        "1 - try_divide(least(pace, next_pace), greatest(pace, next_pace))"
    )
    return (
        normalized_speeds.join(downstream, ["next_sensor_id", "slot"])
        .filter(
            "sensor_id != next_sensor_id AND pace IS NOT NULL AND next_pace IS NOT NULL"
        )
        .groupBy("sensor_id", "next_sensor_id")
        .agg(expr(f"percentile_approx({relative_diff_sql}, 0.5, 100) AS gap"))
        .selectExpr("explode(array(sensor_id, next_sensor_id)) AS sensor_id", "gap")
        .groupBy("sensor_id")
        .agg(expr("min(gap) AS neighbour_gap"))
    )
