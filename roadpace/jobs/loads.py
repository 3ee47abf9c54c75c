"""Incremental load jobs. A load consists of the readings that arrived in one time slot."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, timestamp_micros, unix_seconds

from roadpace.functions.times import (
    DAY_S,
    US_PER_S,
    WINDOW_S,
    epoch_us,
    utc_date,
    window_start,
)
from roadpace.operators.means import SENSOR_WINDOW_KEY, mean_aggs, merged_mean_aggs
from roadpace.operators.readings import explode_valid_readings
from roadpace.session import materialize, run_concurrently
from roadpace.sources.outputs import SENSOR_MEANS, Table
from roadpace.sources.store import Store
from roadpace.streaming.merging import merge_into

LOADS = Table("loads", time="load_start")
VERSIONS = Table("versions", key=("window_start",), time="window_start")
SENSOR_TOTALS = Table("sensor_totals", key=SENSOR_WINDOW_KEY, time="window_start")


@dataclass(frozen=True, kw_only=True)
class LoadJob(ABC):
    """A job that applies incremental loads to a target table in time order, each exactly once.

    Each load commits atomically, so a failed load leaves no partial results and can be retried.
    The ``loads`` table records the applied loads and their speed counts.
    """

    slot_s: int = 1_800
    width_s: int = WINDOW_S

    @abstractmethod
    def apply(self, load: DataFrame, store: Store) -> None:
        """Write one load, given as aggregates per window and sensor with its ``load_start``."""

    @abstractmethod
    def result(self, store: Store) -> DataFrame:
        """Return the target table."""

    def run(
        self, readings: DataFrame, output: str, until: str | None = None
    ) -> DataFrame:
        """Apply the pending loads in ``readings`` and return the target table.

        Each load must be complete; resubmitting one with more speeds raises an error. If the
        source is still receiving data, pass ``until`` to exclude slots that end after that instant.
        The readings are scanned once, regardless of the number of loads.
        """
        spark = readings.sparkSession
        store = Store(spark, output)
        if store.state and not store.has(LOADS):
            raise ValueError(
                f"{output} does not list its loads, so they could count twice"
            )
        if until:
            end_us = epoch_us(until) - epoch_us(until) % (self.slot_s * US_PER_S)
            readings = readings.filter(
                col("arrival_ts") < timestamp_micros(lit(end_us))
            )
        staged = materialize(self._totals(readings), "loads", partition_by=["load_s"])
        pending = staged
        if (last_load_s := store.state.get("last_load_s")) is not None:
            _check_applied(staged.filter(col("load_s") <= last_load_s), store)
            pending = staged.filter(col("load_s") > last_load_s)
        for (load_s,) in sorted(pending.select("load_s").distinct().collect()):
            load = staged.filter(col("load_s") == load_s).drop("load_s")
            store.commit(partial(self._apply_and_note, load, store, load_s))
        if not store.tables:
            store.commit(lambda: self.apply(staged.drop("load_s"), store))
        return self.result(store)

    def _totals(self, readings: DataFrame) -> DataFrame:
        load_col = window_start("arrival_ts", self.slot_s).alias("load_start")
        window_col = window_start("ts", self.width_s).alias("window_start")
        min_max_aggs = expr("min(speed_kmh) AS min_speed"), expr(
            "max(speed_kmh) AS max_speed"
        )
        grouped = explode_valid_readings(readings).groupBy(
            load_col, window_col, "sensor_id"
        )
        return grouped.agg(*mean_aggs(), *min_max_aggs).withColumn(
            "load_s", unix_seconds("load_start")
        )

    def _apply_and_note(self, load: DataFrame, store: Store, load_s: int) -> None:
        run_concurrently(
            store.spark,
            lambda: self.apply(load, store),
            lambda: store.append(LOADS, _count_speeds_per_load(load)),
        )
        store.state["last_load_s"] = load_s


def _count_speeds_per_load(loads: DataFrame) -> DataFrame:
    return loads.groupBy("load_start").agg(F.sum("n_speeds").alias("n_speeds"))


def _check_applied(earlier_loads: DataFrame, store: Store) -> None:
    """Raise ``ValueError`` if skipping any of these earlier loads would lose data."""
    source_counts = _count_speeds_per_load(earlier_loads).withColumnRenamed(
        "n_speeds", "n_offered"
    )
    applied_counts = store.lookup(LOADS, source_counts.select("load_start"))
    mismatches = source_counts.join(applied_counts, "load_start", "left").filter(
        "n_offered > coalesce(n_speeds, 0)"
    )
    if (
        first_mismatch := mismatches.orderBy("load_start")
        .select(unix_seconds("load_start"), "n_speeds")
        .first()
    ):
        load_s, n_applied = first_mismatch
        reason = "grew after it was applied" if n_applied else "comes after a later one"
        raise ValueError(f"the load at epoch second {load_s} {reason}")


@dataclass(frozen=True, kw_only=True)
class UpsertMeans(LoadJob):
    """Upsert each load's own window means into the history, using last-write-wins semantics."""

    def apply(self, load: DataFrame, store: Store) -> None:
        value_columns = ("n_speeds", "avg_speed", "load_start")
        latest_value_aggs = [
            max_by(name, "load_start").alias(name) for name in value_columns
        ]
        aggregates = [*latest_value_aggs, expr("sum(n_writes) AS n_writes")]
        means = load.selectExpr(*SENSOR_WINDOW_KEY, *value_columns, "1L AS n_writes")
        merge_into(store, SENSOR_MEANS, means, aggregates)

    def result(self, store: Store) -> DataFrame:
        return store.read(SENSOR_MEANS)


@dataclass(frozen=True, kw_only=True)
class ReplaceWindows(LoadJob):
    """Overwrite each window affected by a load with the means over all data loaded so far.

    The ``versions`` table tracks each window's latest load and version count.
    """

    def apply(self, load: DataFrame, store: Store) -> None:
        affected_windows = load.selectExpr(
            "window_start", "load_start", "1L AS n_versions"
        ).distinct()
        version_aggs = expr("max(load_start) AS load_start"), expr(
            "sum(n_versions) AS n_versions"
        )

        def replace_means() -> None:
            means = load.select(
                *SENSOR_WINDOW_KEY, "n_speeds", "speed_sum", "avg_speed"
            )
            if store.has(SENSOR_MEANS):
                stored = store.lookup(
                    SENSOR_MEANS, affected_windows.select("window_start")
                )
                means = (
                    stored.unionByName(means)
                    .groupBy(*SENSOR_WINDOW_KEY)
                    .agg(*merged_mean_aggs())
                )
            store.upsert(SENSOR_MEANS, means)

        def update_versions() -> None:
            merge_into(store, VERSIONS, affected_windows, version_aggs)

        run_concurrently(store.spark, replace_means, update_versions)

    def result(self, store: Store) -> DataFrame:
        means = store.read(SENSOR_MEANS).drop("speed_sum")
        return means.join(store.read(VERSIONS), "window_start")


@dataclass(frozen=True, kw_only=True)
class DailyTotals(LoadJob):
    """Merge each load into per-sensor totals by UTC date, without needing earlier readings."""

    width_s: int = DAY_S

    def apply(self, load: DataFrame, store: Store) -> None:
        aggregates = [
            *merged_mean_aggs(),
            expr("min(min_speed) AS min_speed"),
            expr("max(max_speed) AS max_speed"),
            expr("sum(n_loads) AS n_loads"),
        ]
        totals = load.drop("load_start").selectExpr("*", "1L AS n_loads")
        merge_into(store, SENSOR_TOTALS, totals, aggregates)

    def result(self, store: Store) -> DataFrame:
        totals = store.read(SENSOR_TOTALS).drop("speed_sum")
        daily_totals = totals.withColumn("window_start", utc_date("window_start"))
        return daily_totals.withColumnRenamed("window_start", "event_date")
