"""Moving means and jam alerts for a live stream, emitted once they are final."""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame

from roadpace.functions.times import US_PER_MS, US_PER_S
from roadpace.operators.alerts import JAM_THRESHOLD_KMH, jam_alerts, moving_speeds
from roadpace.operators.readings import MAX_DELAY_S, is_delayed
from roadpace.sources.outputs import Table
from roadpace.sources.store import Store
from roadpace.streaming.settling import FinalizingJob

READINGS = Table("readings", time="ts")

_EVENT_TIME_EXPR = "timestamp_millis(ts_ms)"


@dataclass(frozen=True, kw_only=True)
class _FinalizedFramesJob(FinalizingJob):
    """Base class for jobs that emit final results over trailing window frames.

    A reading is late if it arrives more than ``max_delay_s`` after its event time. Arrival time
    therefore finalizes the frames of all sensors, including idle ones, and a future-dated reading
    is buffered until the watermark passes it.
    """

    reach: ClassVar[int]

    max_delay_s: int = MAX_DELAY_S

    @abstractmethod
    def compute(self, readings: DataFrame) -> DataFrame:
        """Compute results from valid readings, with a lookback of ``reach`` frame widths."""

    def is_late(self) -> Column:
        return is_delayed(self.max_delay_s)

    def earliest_us(self, arrival_us: int) -> int:
        return arrival_us - arrival_us % US_PER_MS - self.max_delay_s * US_PER_S

    def hold(self, readings: DataFrame, store: Store) -> None:
        store.append(READINGS, readings.drop("arrival_ts"))

    def results_between(
        self, store: Store, start_us: int | None, end_us: int | None
    ) -> DataFrame:
        if start_us is None:
            return self.compute(store.read_between(READINGS, None, end_us))
        lookback_start_us = start_us - self.reach * self.width_s * US_PER_S
        results = self.compute(store.read_between(READINGS, lookback_start_us, end_us))
        return results.filter(f"ts_ms >= {start_us // US_PER_MS}")


@dataclass(frozen=True, kw_only=True)
class LiveMovingMeans(_FinalizedFramesJob):
    """Emit the trailing mean for each speed event in a live stream, tolerating a short delay."""

    table = Table("moving_means", time=_EVENT_TIME_EXPR)
    reach = 1

    def compute(self, readings: DataFrame) -> DataFrame:
        return moving_speeds(readings, self.width_s)


@dataclass(frozen=True, kw_only=True)
class LiveJamAlerts(_FinalizedFramesJob):
    """Emit jam alerts from a live stream of typed readings, tolerating a short delay."""

    table = Table("alerts", time=_EVENT_TIME_EXPR)
    reach = 2

    threshold_kmh: float = JAM_THRESHOLD_KMH

    def compute(self, readings: DataFrame) -> DataFrame:
        return jam_alerts(readings, self.width_s, self.threshold_kmh)
