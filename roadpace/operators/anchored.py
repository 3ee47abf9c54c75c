"""Windows that start at the earliest reading instead of being aligned to the clock."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros

from roadpace.functions.times import US_PER_S, WINDOW_S, window_start
from roadpace.operators.means import SENSOR_WINDOW_KEY, mean_aggs, route_means

_WINDOWS_PER_TASK = 100_000


@dataclass(frozen=True)
class AnchoredWindows:
    """Consecutive windows from the anchor ``first_us`` that cover the time up to ``last_us``.

    A window includes its start and excludes its end. With ``open_start`` it excludes both, so a
    reading exactly on a boundary, the first one too, counts nowhere. If ``last_us`` is before the
    anchor there are no windows.
    """

    first_us: int
    last_us: int
    width_s: int = WINDOW_S
    open_start: bool = False

    @classmethod
    def covering(
        cls, rows: DataFrame, width_s: int = WINDOW_S, open_start: bool = False
    ) -> "AnchoredWindows":
        """The windows from the earliest to the latest ``ts`` of the rows."""
        first, last = rows.selectExpr(
            "unix_micros(min(ts))", "unix_micros(max(ts))"
        ).first()
        if first is None:
            first, last = 0, -1
        return cls(first, last, width_s, open_start)

    @property
    def count(self) -> int:
        """The number of windows, empty ones included."""
        if self.last_us < self.first_us:
            return 0
        whole, rest = divmod(self.last_us - self.first_us, self.width_s * US_PER_S)
        return max(1, whole) if self.open_start and rest == 0 else whole + 1

    def joined_with(self, other: "AnchoredWindows") -> "AnchoredWindows":
        """The windows that cover the time of both."""
        if not (self.count and other.count):
            return self if self.count else other
        first_us = min(self.first_us, other.first_us)
        last_us = max(self.last_us, other.last_us)
        return replace(self, first_us=first_us, last_us=last_us)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``window_start`` by ``ts``, leaving out rows that lie in no window."""
        placed = rows.withColumn(
            "window_start", window_start("ts", self.width_s, self.first_us)
        )
        return placed.filter("ts > window_start") if self.open_start else placed

    def starts(self, spark: SparkSession, skip: int = 0) -> DataFrame:
        """The ``window_start`` of every window after the first ``skip``."""
        offset_us = col("id") * (self.width_s * US_PER_S)
        start = timestamp_micros(offset_us + self.first_us).alias("window_start")
        tasks = 1 + (self.count - skip) // _WINDOWS_PER_TASK
        return spark.range(skip, self.count, numPartitions=tasks).select(start)


def compute_time_bounds(readings: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """One row: the number of readings, their time range, and how many windows that range spans."""
    width = f"{width_s * US_PER_S}L"
    span = "(unix_micros(max(ts)) - unix_micros(min(ts)))"
    return readings.selectExpr(
        "count(*) AS n_readings",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        f"coalesce({span} >= {width}, false) AS spans_window",
        f"if(count(*) = 0, 0, greatest(1, ({span} + {width} - 1) div {width})) AS n_windows",
    )


def compute_anchored_sensor_means(
    speeds: DataFrame, windows: AnchoredWindows
) -> DataFrame:
    """The mean of single speeds per window and sensor."""
    return windows.assign(speeds).groupBy(*SENSOR_WINDOW_KEY).agg(*mean_aggs())


def build_route_series(means: DataFrame, starts: DataFrame) -> DataFrame:
    """The route speed in each of the windows ``starts``.

    An empty window reads 0.0; its ``n_sensors`` of 0 tells it from a standstill.
    """
    routes = route_means(means, expr("sum(n_speeds) AS n_speeds"))
    return starts.join(routes, "window_start", "left").fillna(0)
