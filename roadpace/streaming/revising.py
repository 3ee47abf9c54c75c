"""Jobs that update previously written results when late readings arrive, with no lateness limit."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx, unix_seconds

from roadpace.functions.times import HOUR_S, WINDOW_S, window_index
from roadpace.sources.outputs import Table
from roadpace.sources.reports import replace_report
from roadpace.sources.store import Store
from roadpace.streaming.job import StreamJob

DEFERRED_READINGS = Table("stragglers")


@dataclass(frozen=True, kw_only=True)
class RevisingJob(StreamJob):
    """Accept arbitrarily late readings, but defer those much older than the rest of their batch.

    Even a few such readings per batch would force every batch to reprocess the whole history. They
    are buffered in the ``stragglers`` table and applied together once the job has caught up, or
    within ``catch_up_s`` in a live job.
    """

    width_s: int = WINDOW_S

    @abstractmethod
    def apply(self, readings: DataFrame, store: Store) -> None:
        """Apply valid readings, which may be out of order, to the stored tables."""

    def report(self, store: Store) -> None:
        """Refresh the text reports derived from the job's tables, if any."""

    def take(self, readings: DataFrame, store: Store) -> None:
        """Apply a batch's valid readings, deferring those much older than the rest."""
        if "batch_id" in store.state:
            event_time_s = unix_seconds("ts")
            (quartiles,) = readings.select(
                percentile_approx(event_time_s, [0.25, 0.75])
            ).first()
            q1, q3 = quartiles or (0, 0)
            should_defer = event_time_s < q1 - (q3 - q1) - 2 * self.width_s
            store.append(DEFERRED_READINGS, readings.filter(should_defer))
            readings = readings.filter(~should_defer)
        self.apply(readings, store)
        store.state["caught_up"] = False

    def catch_up(self, store: Store) -> None:
        """Apply the deferred readings and refresh the reports."""

        def apply_deferred() -> None:
            if (
                store.has(DEFERRED_READINGS)
                and not (deferred := store.read(DEFERRED_READINGS)).isEmpty()
            ):
                self.apply(deferred, store)
                store.start_over(DEFERRED_READINGS)
                store.append(DEFERRED_READINGS, deferred.limit(0))
            self.report(store)
            store.state["caught_up"] = True

        if not store.state.get("caught_up", True):
            store.commit(apply_deferred)


def refresh_text_report(
    store: Store, table: Table, line_col: Column, report_name: str
) -> None:
    """Overwrite the hourly report partitions whose source data changed since the last refresh."""
    changed_hours = store.hours_changed(table, store.state.get(report_name))
    epoch_hour = window_index(expr(table.time), HOUR_S).alias("epoch_hour")
    lines = store.read(table, changed_hours).select(line_col, epoch_hour)
    replace_report(lines, store.path, report_name, "epoch_hour", changed_hours)
    store.state[report_name] = store.version
