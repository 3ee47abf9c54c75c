"""Aggregate the sensor topic over clock-aligned tumbling windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from roadpace.functions.reports import interval_line, route_line, sensor_line
from roadpace.functions.times import WINDOW_S
from roadpace.jobs.screening import quarantine_and_process
from roadpace.operators.lines import parse_fields
from roadpace.operators.means import (
    compute_arrival_totals,
    collect_sorted_speeds,
    compute_raw_means,
    compute_sensor_means,
    count_speed_frequencies,
    with_window_end,
)
from roadpace.operators.offsets import AUDIT_COLUMNS, parse_records
from roadpace.operators.readings import (
    MAX_DELAY_S,
    is_delayed,
    explode_readings,
    explode_valid_readings,
)
from roadpace.session import ensure_min_parallelism, run_concurrently
from roadpace.sources.outputs import (
    ROUTE_MEANS,
    ROUTE_REPORT,
    SENSOR_MEANS,
    SENSOR_REPORT,
    Table,
)
from roadpace.sources.store import Store
from roadpace.sources.topic import decode_records
from roadpace.streaming.job import TopicJob
from roadpace.streaming.merging import merge_sensor_means, refresh_route_means

SPEED_COUNTS = Table("speed_tallies", time="window_start")
AUDIT = Table("audit")


@dataclass(frozen=True, kw_only=True)
class TumblingSpeedJob(TopicJob):
    """Maintain and report mean speeds per sensor and for the route in event-time windows.

    Malformed lines and lines more than ``max_delay_s`` behind the broker timestamp go to
    ``quarantine``. Writes the ``sensor_means`` and ``route_means`` tables, and appends a line to
    ``sensor_report`` or ``route_report`` whenever a mean is inserted or updated.
    """

    width_s: int = WINDOW_S
    max_delay_s: float | None = MAX_DELAY_S

    def process(self, batch: DataFrame, store: Store) -> None:
        def merge_means(readings: DataFrame) -> None:
            merge_sensor_means(
                store,
                compute_sensor_means(
                    explode_valid_readings(readings), width_s=self.width_s
                ),
            )

        def update_routes() -> None:
            refresh_route_means(store)
            store.append(ROUTE_REPORT, store.written(ROUTE_MEANS).select(route_line()))

        error = coalesce(
            "error", when(is_delayed(self.max_delay_s, "record_ts"), "delayed")
        )
        quarantine_and_process(
            parse_records(ensure_min_parallelism(batch)).withColumn("error", error),
            store,
            merge_means,
        )
        report_lines = store.written(SENSOR_MEANS).select(sensor_line())
        run_concurrently(
            store.spark,
            update_routes,
            lambda: store.append(SENSOR_REPORT, report_lines),
        )

    def result(self, store: Store) -> DataFrame:
        """Return each sensor mean joined with the route speed for its window."""
        means = store.read(SENSOR_MEANS).drop("speed_sum")
        return with_window_end(
            means.join(store.read(ROUTE_MEANS), "window_start"), self.width_s
        )


@dataclass(frozen=True, kw_only=True)
class GroupedSpeedsJob(TopicJob):
    """Collect all km/h speeds per integer sensor ID and window, with no lateness limit.

    Malformed lines and non-integer IDs go to ``quarantine``. The ``speed_tallies`` table is
    append-only, so late data costs no more to process than on-time data.
    """

    width_s: int = WINDOW_S

    def process(self, batch: DataFrame, store: Store) -> None:
        def append_speed_counts(readings: DataFrame) -> None:
            store.append(
                SPEED_COUNTS,
                count_speed_frequencies(explode_valid_readings(readings), self.width_s),
            )

        quarantine_and_process(
            parse_records(ensure_min_parallelism(batch), integer_ids=True),
            store,
            append_speed_counts,
        )

    def result(self, store: Store) -> DataFrame:
        return with_window_end(
            collect_sorted_speeds(store.read(SPEED_COUNTS)), self.width_s
        )


@dataclass(frozen=True, kw_only=True)
class ArrivalMeanJob(TopicJob):
    """Maintain and report the raw mean speed in m/s per sensor in arrival-time windows.

    No cleaning or unit conversion is applied, and event time is ignored. Only records without
    parseable speeds are skipped, and they still appear in ``audit``. Windows use broker timestamps
    rather than processing time, so a replay gives the same means. Writes the ``sensor_means``
    table, and appends a line to ``sensor_report`` whenever a mean is inserted or updated.
    """

    width_s: int = WINDOW_S

    def process(self, batch: DataFrame, store: Store) -> None:
        records = decode_records(ensure_min_parallelism(batch))
        store.append(AUDIT, records.select(*AUDIT_COLUMNS, "record_ts"))
        speeds = explode_readings(parse_fields(store.written(AUDIT), "record_value"))
        totals = compute_arrival_totals(speeds, "record_ts", self.width_s)
        merge_sensor_means(store, totals, expr("sum(n_readings) AS n_readings"))
        updated_means = compute_raw_means(store.written(SENSOR_MEANS))
        store.append(SENSOR_REPORT, updated_means.select(interval_line()))

    def result(self, store: Store) -> DataFrame:
        means = compute_raw_means(store.read(SENSOR_MEANS)).withColumnRenamed(
            "n_readings", "n_lines"
        )
        return with_window_end(means, self.width_s)
