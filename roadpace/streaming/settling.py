"""Append-only jobs that emit each result once it is final."""

from abc import abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from roadpace.functions.times import US_PER_S, WINDOW_S
from roadpace.operators.readings import filter_valid_readings
from roadpace.session import run_concurrently
from roadpace.sources.outputs import QUARANTINE, Table
from roadpace.sources.store import Store
from roadpace.streaming.job import ReadingsJob

LATE_READINGS = Table("set_aside")


@dataclass(frozen=True, kw_only=True)
class FinalizingJob(ReadingsJob):
    """Append a result once no on-time reading can change it; late readings go to ``set_aside``.

    Advancing the watermark requires a source ordered by arrival time. ``disorder_s`` declares the
    source's maximum out-of-orderness; use 0 for a live feed. Readings that violate this bound and
    fall behind the watermark go to ``quarantine``. If it is unset, results are buffered until the
    end of the input.
    """

    table: ClassVar[Table]

    width_s: int = WINDOW_S
    disorder_s: float | None = field(default=None, compare=False)

    @abstractmethod
    def is_late(self) -> Column:
        """Return a predicate matching readings that arrived too late to be included."""

    @abstractmethod
    def earliest_us(self, arrival_us: int) -> int:
        """Return the event-time watermark for an arrival time.

        On-time readings arriving at or after ``arrival_us`` cannot affect results before it.
        """

    @abstractmethod
    def hold(self, readings: DataFrame, store: Store) -> None:
        """Buffer the data needed to compute results for these readings later."""

    @abstractmethod
    def results_between(
        self, store: Store, start_us: int | None, end_us: int | None
    ) -> DataFrame:
        """Compute the results from ``start_us`` up to ``end_us``; ``None`` means unbounded."""

    def process(self, batch: DataFrame, store: Store) -> None:
        if store.state.get("ended"):
            raise RuntimeError("input arrived after its end was declared")
        written_us = store.state.get("written_us")
        valid = filter_valid_readings(batch)
        on_time = valid.filter(~self.is_late())
        if written_us is not None:
            is_out_of_order = col("ts") < timestamp_micros(lit(written_us))
            reason = lit("out_of_order").alias("reason")
            store.append(
                QUARANTINE, on_time.filter(is_out_of_order).select("*", reason)
            )
            on_time = on_time.filter(~is_out_of_order)
        run_concurrently(
            store.spark,
            lambda: store.append(LATE_READINGS, valid.filter(self.is_late())),
            lambda: self.hold(on_time, store),
        )
        watermark_us = self._settled_us(batch)
        if watermark_us is not None and (
            written_us is None or watermark_us > written_us
        ):
            store.append(
                self.table, self.results_between(store, written_us, watermark_us)
            )
            store.state["written_us"] = watermark_us

    def finish(self, store: Store) -> None:
        """Append all remaining buffered results."""

        def flush() -> None:
            remaining = self.results_between(store, store.state.get("written_us"), None)
            store.append(self.table, remaining)
            store.state["ended"] = True

        if not store.state.get("ended"):
            store.commit(flush)

    def result(self, store: Store) -> DataFrame:
        if store.has(self.table):
            return store.read(self.table)
        return self.results_between(store, 0, 0)

    def _settled_us(self, batch: DataFrame) -> int | None:
        if self.disorder_s is None:
            return None
        (max_arrival_us,) = batch.selectExpr("unix_micros(max(arrival_ts))").first()
        if max_arrival_us is None:
            return None
        return self.earliest_us(max_arrival_us - round(self.disorder_s * US_PER_S))
