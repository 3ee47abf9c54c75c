"""Sessionize alerts into episodes, detect upstream propagation and match alerts to jam reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, timestamp_millis, when

from roadpace.functions.times import MS_PER_S, WINDOW_S, floor_div, window_start
from roadpace.operators.running import Measure, compute_exclusive_scan
from roadpace.session import materialize

_EPISODE_AGGS = (
    "min(start_ms) AS start_ms",
    "max(end_ms) AS end_ms",
    "sum(n_alerts) AS n_alerts",
    "max(max_difference) AS max_difference",
)


def aggregate_alert_blocks(alerts: DataFrame, gap_s: int = WINDOW_S) -> DataFrame:
    """Aggregate alerts by sensor and ``block_start``; a block is too short to span two episodes."""
    block_start = window_start(timestamp_millis("ts_ms"), gap_s).alias("block_start")
    return alerts.groupBy("sensor_id", block_start).agg(
        expr("min(ts_ms) AS start_ms"),
        expr("max(ts_ms) AS end_ms"),
        expr("count(*) AS n_alerts"),
        expr("max(speed_difference) AS max_difference"),
    )


def merge_into_episodes(blocks: DataFrame, gap_s: int = WINDOW_S) -> DataFrame:
    """Merge alert blocks into episodes in which consecutive alerts are less than ``gap_s`` apart.

    Each sensor has at most one block per ``gap_s`` regardless of alert volume, which limits skew.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("start_ms")
    within_gap = col("start_ms") - lag("end_ms").over(sensor_window) < gap_s * MS_PER_S
    return (
        blocks.withColumn("onset_ms", when(within_gap, None).otherwise(col("start_ms")))
        .withColumn("onset_ms", F.max("onset_ms").over(sensor_window))
        .groupBy("sensor_id", "onset_ms")
        .agg(*map(expr, _EPISODE_AGGS))
        .drop("onset_ms")
    )


def find_upstream_propagation(
    episodes: DataFrame, sites: DataFrame, max_lag_s: int = 300
) -> DataFrame:
    """Match each episode's onset to the latest earlier onset at the next sensor downstream.

    Onsets are joined on time buckets of ``max_lag_s``. A sensor's onsets are at least one episode
    gap apart, so each has a small, bounded number of join candidates.
    """
    max_lag_ms = max_lag_s * MS_PER_S
    onsets = materialize(
        episodes.selectExpr("sensor_id", "start_ms AS onset_ms"), "onsets"
    )
    onsets = onsets.withColumn("slot", floor_div("onset_ms", max_lag_ms))
    links = sites.filter("next_sensor_id != sensor_id").select(
        "sensor_id", "next_sensor_id"
    )
    downstream = onsets.selectExpr(
        "sensor_id AS next_sensor_id",
        "onset_ms AS next_onset_ms",
        "explode(array(slot, slot + 1)) AS slot",
    )
    return (
        onsets.join(links, "sensor_id")
        .join(downstream, ["next_sensor_id", "slot"])
        .filter(f"onset_ms - next_onset_ms BETWEEN 1 AND {max_lag_ms}")
        .groupBy("sensor_id", "onset_ms", "next_sensor_id")
        .agg(expr("min(onset_ms - next_onset_ms) AS lag_ms"))
    )


def match_reports(alerts: DataFrame, reports: DataFrame, lead_s: int = 60) -> DataFrame:
    """For each valid jam report, count its sensor's alerts from ``lead_s`` before it to its end.

    Reports can overlap arbitrarily, so a range join is avoided. Instead, report boundaries are
    unioned with the alerts, and a reverse scan gives each boundary the number of subsequent alerts
    and the time of the next one.
    """
    alert_counts = alerts.groupBy("sensor_id", "ts_ms").agg(
        expr("count(*) AS n_alerts")
    )
    alert_counts = materialize(alert_counts, "alerts").selectExpr(
        "*", "ts_ms AS alert_ms"
    )
    boundaries = reports.filter(
        "sensor_id IS NOT NULL AND start_ts <= end_ts"
    ).selectExpr(
        "report_id",
        "sensor_id",
        "unix_millis(start_ts) AS start_ms",
        f"""stack(2,
            1, unix_millis(start_ts) - {lead_s * MS_PER_S},
            -1, unix_millis(end_ts) + 1) AS (sign, ts_ms)""",
    )
    timeline = alert_counts.unionByName(
        boundaries, allowMissingColumns=True
    ).selectExpr("*", "-ts_ms AS back")
    measures = Measure("sum", "n_alerts", "n_later"), Measure(
        "min", "alert_ms", "next_ms"
    )
    return (
        compute_exclusive_scan(
            timeline, ["sensor_id"], ["back", "sign NULLS FIRST"], measures, (20,)
        )
        .filter("report_id IS NOT NULL")
        .groupBy("report_id", "sensor_id")
        .agg(
            expr("sum(sign * coalesce(n_later, 0)) AS n_alerts"),
            expr("min(next_ms - start_ms) AS delay_ms"),
        )
        .withColumn("delay_ms", expr("if(n_alerts > 0, delay_ms, NULL)"))
    )
