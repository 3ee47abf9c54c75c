"""From raw sensor lines to results on trailing frames. Late lines of any age count."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, timestamp_millis

from roadpace.functions.reports import alert_line, moving_mean_line, route_line
from roadpace.jobs.screening import quarantine_and_process
from roadpace.operators.alerts import (
    JAM_THRESHOLD_KMH,
    jam_alerts,
    compute_latest_means,
)
from roadpace.operators.lines import parse_lines
from roadpace.operators.means import route_means
from roadpace.operators.readings import filter_valid_readings
from roadpace.session import cached, ensure_min_parallelism, run_concurrently
from roadpace.sources.logs import stream_logs, with_line_ids
from roadpace.sources.outputs import Table, text_report
from roadpace.sources.store import Store
from roadpace.sources.tables import stream_parquet
from roadpace.streaming.frames import SPEED_KEY, recompute_batch, append_readings
from roadpace.streaming.revising import RevisingJob, refresh_text_report

ALERTS = Table("alerts", key=SPEED_KEY, time="block_start", clustered=True)
RAISED_LOG = text_report("raised_log")
WITHDRAWN_LOG = text_report("withdrawn_log")
MOVING_MEANS = Table(
    "moving_means", key=("ts_ms", "sensor_id"), time="instant", clustered=True
)
INSTANT_ROUTES = Table("route_means", key=("ts_ms",), time="instant")
MEAN_REPORT = text_report("mean_report")


@dataclass(frozen=True, kw_only=True)
class _LinesJob(RevisingJob):
    """Reads Parquet files of sensor lines or, with ``plain_text``, log files.

    Malformed lines and those with an id that is no integer go to ``quarantine``.
    """

    plain_text: bool = False

    def read(
        self, spark: SparkSession, source: str, batch_limit: int | None
    ) -> DataFrame:
        if self.plain_text:
            return stream_logs(spark, source, batch_limit)
        return stream_parquet(spark, source, "sensor_lines", batch_limit)

    def process(self, batch: DataFrame, store: Store) -> None:
        def take(readings: DataFrame) -> None:
            self.take(
                filter_valid_readings(readings).withColumnRenamed("line_id", "seq"),
                store,
            )

        if self.plain_text:
            first_id = store.state.get("next_line_id", 0)
            batch, store.state["next_line_id"] = with_line_ids(batch, first_id)
        quarantine_and_process(
            parse_lines(ensure_min_parallelism(batch), integer_ids=True),
            store,
            take,
            carry=["line_id"],
        )


@dataclass(frozen=True, kw_only=True)
class JamAlertJob(_LinesJob):
    """Raise an alert for every speed whose sensor's moving mean spans more than the threshold.

    Keeps the table ``alerts``, and the text ``alert_report`` with one line for each. Every batch
    also notes its new alerts in ``raised_log``, and in ``withdrawn_log`` those that a late line
    has changed or cancelled.
    """

    threshold_kmh: float = JAM_THRESHOLD_KMH

    def apply(self, readings: DataFrame, store: Store) -> None:
        def alerts_of(context: DataFrame) -> DataFrame:
            return jam_alerts(context, self.width_s, self.threshold_kmh)

        append_readings(store, readings, self.width_s)
        alerts, affected = recompute_batch(store, alerts_of, self.width_s, reach=2)
        if store.has(ALERTS):
            with cached(alerts), cached(store.lookup(ALERTS, affected)) as before:
                withdrawn = _diff_alerts(before, alerts)
                raised = _diff_alerts(alerts, before)
                store.upsert(ALERTS, raised, instead_of=withdrawn)
                store.append(WITHDRAWN_LOG, withdrawn.select(alert_line()))
        else:
            store.append(ALERTS, alerts)
        store.append(RAISED_LOG, store.written(ALERTS).select(alert_line()))

    def report(self, store: Store) -> None:
        refresh_text_report(store, ALERTS, alert_line(), "alert_report")

    def result(self, store: Store) -> DataFrame:
        return (
            store.read(ALERTS).drop("block_start").withColumnRenamed("seq", "line_id")
        )


def _diff_alerts(alerts: DataFrame, others: DataFrame) -> DataFrame:
    """The alerts that ``others`` lacks, or has with a range that differs by more than noise."""
    same_speed = [f"own.{name} = other.{name}" for name in SPEED_KEY]
    same_range = [
        f"(own.{name} = other.{name} OR abs(own.{name} / other.{name} - 1) < 1e-12)"
        for name in ("min_speed", "max_speed")
    ]
    same = expr(" AND ".join(same_speed + same_range))
    return alerts.alias("own").join(others.alias("other"), same, "left_anti")


@dataclass(frozen=True, kw_only=True)
class InstantRouteJob(_LinesJob):
    """Keep each sensor's moving mean per reported millisecond, and the route speed at that instant.

    Only sensors that report at the very millisecond count; earlier means are not carried forward.
    Keeps the tables ``moving_means`` and ``route_means``. The text ``route_report`` has one line
    per row of the second, and ``mean_report`` logs every write to the first.
    """

    def apply(self, readings: DataFrame, store: Store) -> None:
        def means_of(context: DataFrame) -> DataFrame:
            return compute_latest_means(context, self.width_s)

        append_readings(store, readings, self.width_s)
        means, _ = recompute_batch(store, means_of, self.width_s, reach=1)
        write = store.upsert if store.has(MOVING_MEANS) else store.append
        instant = timestamp_millis("ts_ms")
        write(MOVING_MEANS, means.drop("block_start").withColumn("instant", instant))
        mean_lines = store.written(MOVING_MEANS).select(moving_mean_line())
        routes = route_means(
            store.touched(MOVING_MEANS, "instant"), by=("ts_ms", "instant")
        )
        run_concurrently(
            store.spark,
            lambda: store.append(MEAN_REPORT, mean_lines),
            lambda: write(INSTANT_ROUTES, routes),
        )

    def report(self, store: Store) -> None:
        refresh_text_report(
            store, INSTANT_ROUTES, route_line("instant"), "route_report"
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(INSTANT_ROUTES).drop("instant")
