"""Streaming window aggregations in update mode, with results updated as late data arrives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct, when

from roadpace.functions.times import WINDOW_S, epoch_us, window_start
from roadpace.operators.means import SENSOR_WINDOW_KEY, mean_aggs, with_window_end
from roadpace.operators.readings import (
    MAX_DELAY_S,
    TIME_OUT_OF_RANGE,
    filter_valid_readings,
    is_late_for_window,
    clean_speed_events,
    explode_valid_readings,
)
from roadpace.operators.roads import compute_named_route_means
from roadpace.operators.sketches import approx_count_sensors
from roadpace.session import cached
from roadpace.sources.outputs import ROUTE_MEANS, SENSOR_MEANS, Table
from roadpace.sources.store import Store
from roadpace.sources.tables import read_parquet
from roadpace.streaming.job import ReadingsJob, SpeedEventsJob, StreamJob
from roadpace.streaming.merging import refresh_route_means

NAMED_ROUTE_MEANS = Table(
    "route_means", key=("window_start", "route_id"), time="window_start"
)
OUT_OF_RANGE_EVENTS = Table("quarantine", key=("sensor_id", "ts_ms", "speed_kmh"))
COVERAGE = Table("coverage", key=("window_start",), time="window_start")


@dataclass(frozen=True, kw_only=True)
class _StatefulWindowJob(StreamJob):
    """Aggregates windows in Spark's state and upserts the changed rows into ``sensor_means``.

    Late data is never dropped, so the state store retains one row per aggregate, on disk.
    """

    output_mode = "update"

    width_s: int = WINDOW_S

    def in_windows(self, df: DataFrame, anchor_us: int = 0) -> DataFrame:
        """Add a ``window_start`` column derived from ``ts``."""
        return df.withColumn(
            "window_start", window_start("ts", self.width_s, anchor_us)
        )

    def process(self, batch: DataFrame, store: Store) -> None:
        store.upsert(SENSOR_MEANS, batch)


@dataclass(frozen=True, kw_only=True)
class _SpeedEventWindowJob(_StatefulWindowJob, SpeedEventsJob):
    """Aggregates speed events, counting those with out-of-range timestamps in ``quarantine``."""

    def means(self, events: DataFrame, anchor_us: int = 0) -> DataFrame:
        """Return the mean per window and sensor, plus one row per distinct out-of-range event."""
        speeds = self.in_windows(clean_speed_events(events), anchor_us)
        quarantine_key = when(isnull("ts"), struct("ts_ms", "speed_kmh")).alias("stray")
        return speeds.groupBy(*SENSOR_WINDOW_KEY, quarantine_key).agg(*mean_aggs())

    def process(self, batch: DataFrame, store: Store) -> None:
        with cached(batch):
            super().process(batch.filter("stray IS NULL").drop("stray"), store)
            quarantined = batch.filter("stray IS NOT NULL").selectExpr(
                "sensor_id",
                "stray.*",
                "n_speeds AS n_rows",
                f"'{TIME_OUT_OF_RANGE}' AS reason",
            )
            if quarantined.count():
                store.upsert(OUT_OF_RANGE_EVENTS, quarantined)


@dataclass(frozen=True, kw_only=True)
class RevisedMeans(_StatefulWindowJob, ReadingsJob):
    """Maintain all window means, update them as late readings arrive, and report the corrections.

    A reading is late if it arrives ``lateness_s`` or more after the end of its window.
    """

    lateness_s: int = MAX_DELAY_S

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            self.in_windows(explode_valid_readings(stream))
            .withColumn("late", is_late_for_window(self.width_s, self.lateness_s))
            .groupBy(*SENSOR_WINDOW_KEY)
            .agg(
                expr("count_if(late AND pos = 0) AS n_late"),
                expr("avg(speed_kmh) FILTER (WHERE NOT late) AS on_time_avg"),
                *mean_aggs(),
            )
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(SENSOR_MEANS).filter("n_late > 0").drop("speed_sum")


@dataclass(frozen=True, kw_only=True)
class AnchoredMeans(_SpeedEventWindowJob):
    """Maintain sensor means in tumbling windows aligned to ``anchor``, both before and after it.

    The anchor timestamp is saved with the output; restarting with a different one is rejected.
    """

    anchor: str

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.means(stream, epoch_us(self.anchor))

    def result(self, store: Store) -> DataFrame:
        return with_window_end(store.read(SENSOR_MEANS).drop("speed_sum"), self.width_s)


@dataclass(frozen=True, kw_only=True)
class RouteMeans(_SpeedEventWindowJob):
    """Maintain the mean route speed per window from a stream of individual speed events."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.means(stream)

    def process(self, batch: DataFrame, store: Store) -> None:
        super().process(batch, store)
        refresh_route_means(store)

    def result(self, store: Store) -> DataFrame:
        return with_window_end(store.read(ROUTE_MEANS), self.width_s)


@dataclass(frozen=True, kw_only=True)
class NamedRouteMeans(_StatefulWindowJob, ReadingsJob):
    """Maintain the mean speed of each route in the ``sites`` registry, reloaded every batch."""

    sites: str

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            self.in_windows(explode_valid_readings(stream))
            .groupBy(*SENSOR_WINDOW_KEY)
            .agg(*mean_aggs())
        )

    def process(self, batch: DataFrame, store: Store) -> None:
        super().process(batch, store)
        sites = read_parquet(store.spark, self.sites, "sensor_sites")
        route_means = compute_named_route_means(
            store.touched(SENSOR_MEANS, "window_start"), sites
        )
        updated_windows = store.written(SENSOR_MEANS).select("window_start")
        store.replace(NAMED_ROUTE_MEANS, route_means, updated_windows)

    def result(self, store: Store) -> DataFrame:
        return store.read(NAMED_ROUTE_MEANS)


@dataclass(frozen=True, kw_only=True)
class ActiveSensors(_StatefulWindowJob, ReadingsJob):
    """Estimate how many distinct sensors deliver valid readings in each window."""

    width_s: int = 300

    def transform(self, stream: DataFrame) -> DataFrame:
        windows = self.in_windows(filter_valid_readings(stream)).groupBy("window_start")
        return windows.agg(expr("count(*) AS n_readings"), approx_count_sensors())

    def process(self, batch: DataFrame, store: Store) -> None:
        store.upsert(COVERAGE, batch)

    def result(self, store: Store) -> DataFrame:
        return store.read(COVERAGE)
