"""Streaming job that builds a gap-filled time series of route speeds from the sensor topic."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from roadpace.functions.reports import route_line
from roadpace.jobs.screening import quarantine_and_process
from roadpace.operators.anchored import (
    AnchoredWindows,
    compute_anchored_sensor_means,
    build_route_series,
)
from roadpace.operators.means import (
    SENSOR_WINDOW_KEY,
    merged_mean_aggs,
    with_window_end,
)
from roadpace.operators.offsets import AUDIT_COLUMNS, parse_records
from roadpace.operators.readings import filter_valid_readings, explode_readings
from roadpace.session import ensure_min_parallelism
from roadpace.sources.outputs import SENSOR_MEANS, Table
from roadpace.sources.store import Store
from roadpace.streaming.job import TopicJob
from roadpace.streaming.revising import RevisingJob, refresh_text_report

AUDIT = Table("audit", time="ts")
ROUTE_SERIES = Table("route_series", key=("window_start",), time="window_start")


@dataclass(frozen=True, kw_only=True)
class AnchoredRouteJob(RevisingJob, TopicJob):
    """Maintain and report route speeds in windows anchored at the topic's earliest valid reading.

    By default both window bounds are exclusive, so readings on a boundary fall in no window;
    disable ``open_start`` to include them. The ``audit`` table stores every valid record with its
    reading, and each batch replaces the affected windows in ``sensor_means`` and ``route_series``.
    A reading older than the anchor shifts every window and triggers a rebuild of both tables. The
    text report ``route_report`` has one line per window in the series.
    """

    open_start: bool = True

    def process(self, batch: DataFrame, store: Store) -> None:
        def process_records(records: DataFrame) -> None:
            self.take(filter_valid_readings(records), store)

        quarantine_and_process(
            parse_records(ensure_min_parallelism(batch)),
            store,
            process_records,
            carry=AUDIT_COLUMNS,
        )

    def apply(self, readings: DataFrame, store: Store) -> None:
        store.append(AUDIT, readings)
        new_readings = store.written(AUDIT)
        windows = AnchoredWindows.covering(new_readings, self.width_s, self.open_start)
        previous_windows = (
            AnchoredWindows(**store.state["windows"])
            if "windows" in store.state
            else None
        )
        windows = windows.joined_with(previous_windows) if previous_windows else windows
        store.state["windows"] = asdict(windows)
        if previous_windows and previous_windows.first_us == windows.first_us:
            means = compute_anchored_sensor_means(
                explode_readings(new_readings), windows
            )
            affected_windows = means.select("window_start")
            means = store.lookup(SENSOR_MEANS, affected_windows).unionByName(means)
            means = means.groupBy(*SENSOR_WINDOW_KEY).agg(*merged_mean_aggs())
            # Also fill in the empty windows up to the new end of the series.
            window_starts = affected_windows.union(
                windows.starts(store.spark, previous_windows.count)
            ).distinct()
            write = store.upsert
        else:
            store.start_over(SENSOR_MEANS, ROUTE_SERIES)
            means = compute_anchored_sensor_means(
                explode_readings(store.read(AUDIT)), windows
            )
            window_starts = windows.starts(store.spark)
            write = store.append
        write(SENSOR_MEANS, means)
        write(
            ROUTE_SERIES, build_route_series(store.written(SENSOR_MEANS), window_starts)
        )

    def report(self, store: Store) -> None:
        refresh_text_report(store, ROUTE_SERIES, route_line(), "route_report")

    def result(self, store: Store) -> DataFrame:
        return with_window_end(store.read(ROUTE_SERIES).drop("n_speeds"), self.width_s)
