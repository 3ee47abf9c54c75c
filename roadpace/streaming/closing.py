"""Window means that are emitted once, when their window closes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from roadpace.functions.times import US_PER_S
from roadpace.operators.means import (
    SENSOR_WINDOW_KEY,
    merged_mean_aggs,
    compute_sensor_means,
    with_window_end,
)
from roadpace.operators.readings import (
    MAX_DELAY_S,
    is_late_for_window,
    explode_readings,
)
from roadpace.sources.outputs import Table
from roadpace.sources.store import Store
from roadpace.streaming.settling import FinalizingJob

# Per-batch partial count and sum by window and sensor. A row is read once, when its window closes.
BATCH_TOTALS = Table("batch_totals", time="window_start")


@dataclass(frozen=True, kw_only=True)
class ClosedWindowMeans(FinalizingJob):
    """Append each sensor's final window mean once the window closes.

    A window closes when arrival time is ``lateness_s`` past its end, so a sensor whose clock runs
    ahead does not affect other sensors. Readings that arrive once it has closed are excluded.
    """

    table = Table("sensor_means", time="window_start")

    lateness_s: int = MAX_DELAY_S

    def is_late(self) -> Column:
        return is_late_for_window(self.width_s, self.lateness_s)

    def earliest_us(self, arrival_us: int) -> int:
        cutoff_us = arrival_us - self.lateness_s * US_PER_S
        return cutoff_us - cutoff_us % (self.width_s * US_PER_S)

    def hold(self, readings: DataFrame, store: Store) -> None:
        totals = compute_sensor_means(explode_readings(readings), width_s=self.width_s)
        store.append(BATCH_TOTALS, totals.drop("avg_speed"))

    def results_between(
        self, store: Store, start_us: int | None, end_us: int | None
    ) -> DataFrame:
        totals = store.read_between(BATCH_TOTALS, start_us, end_us)
        means = totals.groupBy(*SENSOR_WINDOW_KEY).agg(*merged_mean_aggs())
        return with_window_end(means.drop("speed_sum"), self.width_s)
