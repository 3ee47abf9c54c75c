"""Track each sensor's current status: its moving mean and periods of inactivity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, first, lead

from roadpace.functions.times import (
    MS_PER_S,
    US_PER_S,
    WINDOW_S,
    floor_div,
    micros_between,
)
from roadpace.operators.health import compute_active_spans, find_activity_gaps
from roadpace.operators.means import merged_mean_aggs
from roadpace.operators.readings import get_out_of_range_events, filter_usable_events
from roadpace.session import cached, run_concurrently
from roadpace.sources.outputs import QUARANTINE, Table
from roadpace.sources.store import Store
from roadpace.streaming.job import ReadingsJob, SpeedEventsJob

BOARD = Table("board", key=("sensor_id",))
SENSORS = Table("sensors", key=("sensor_id",))
SILENCES = Table("silences", key=("sensor_id", "resumed_ts"), time="resumed_ts")


@dataclass(frozen=True, kw_only=True)
class SensorBoard(SpeedEventsJob):
    """Maintain each sensor's mean speed over the window frame ending at its latest event.

    Each row stores the frame's per-millisecond totals, which is all the state the next batch needs.
    Row size is therefore bounded by the frame width, regardless of event volume. Events whose time
    is outside the supported timestamp range go to ``quarantine``.
    """

    width_s: int = WINDOW_S

    def process(self, batch: DataFrame, store: Store) -> None:
        store.append(QUARANTINE, get_out_of_range_events(batch))
        partials = filter_usable_events(batch).selectExpr(
            "sensor_id",
            "ts_ms",
            "1L AS n_speeds",
            "speed_kmh AS speed_sum",
            "1L AS n_total",
        )
        if store.has(BOARD):
            existing = store.lookup(BOARD, partials.select("sensor_id"))
            frames = existing.selectExpr(
                "sensor_id", "last_ms", "n_total", "inline(frame)"
            )
            prior_partials = frames.withColumn(
                "n_total", expr("if(ts_ms = last_ms, n_total, 0)")
            )
            partials = partials.unionByName(prior_partials.drop("last_ms"))
        store.upsert(BOARD, self._board(partials))

    def result(self, store: Store) -> DataFrame:
        board = store.read(BOARD)
        return board.select("sensor_id", "last_ms", "n_speeds", "avg_speed", "n_total")

    def _board(self, partials: DataFrame) -> DataFrame:
        width_ms = self.width_s * MS_PER_S
        last_block = floor_div("last_ms", width_ms)
        frame_agg = expr("collect_list(struct(ts_ms, n_speeds, speed_sum)) AS frame")
        # Join on the two blocks the frame overlaps to reduce skew from a hot sensor's older events.
        latest_blocks = (
            partials.groupBy("sensor_id")
            .agg(expr("max(ts_ms) AS last_ms"), expr("sum(n_total) AS n_total"))
            .withColumn("block", explode(array(last_block - 1, last_block)))
        )
        return (
            partials.drop("n_total")
            .withColumn("block", floor_div("ts_ms", width_ms))
            .join(latest_blocks, ["sensor_id", "block"])
            .filter(f"ts_ms > last_ms - {width_ms}")
            .groupBy("sensor_id", "last_ms", "n_total", "ts_ms")
            .agg(*merged_mean_aggs())
            .groupBy("sensor_id", "last_ms", "n_total")
            .agg(*merged_mean_aggs(), frame_agg)
        )


@dataclass(frozen=True, kw_only=True)
class SilentSensors(ReadingsJob):
    """Track gaps longer than ``silence_s`` between a sensor's readings, including invalid ones.

    ``silences`` stores closed gaps and ``sensors`` stores each sensor's first and last timestamp.
    A late reading can only shorten or split a gap, so these tables are all the state the job needs.
    """

    silence_s: int = 180

    def process(self, batch: DataFrame, store: Store) -> None:
        spans = compute_active_spans(batch, self.silence_s)
        if not store.has(SENSORS):
            self._write(store, spans, None)
            return
        with cached(spans):
            (earliest_s,) = spans.selectExpr("unix_seconds(min(first_ts))").first()
            if earliest_s is not None:
                sensors = store.lookup(SENSORS, spans.select("sensor_id"))
                recent_gaps = store.read_between(SILENCES, earliest_s * US_PER_S, None)
                stale_gaps = recent_gaps.join(sensors, "sensor_id", "left_semi")
                self._write(
                    store,
                    spans.unionByName(_split_spans_at_silences(stale_gaps, sensors)),
                    stale_gaps,
                )

    def result(self, store: Store) -> DataFrame:
        """Return closed gaps and those still open as of the latest timestamp across all sensors."""
        sensors = store.read(SENSORS)
        latest_ts = sensors.select(F.max("last_ts")).scalar()
        open_gaps = sensors.select(
            "sensor_id",
            col("last_ts").alias("silent_from"),
            micros_between("last_ts", latest_ts).alias("silent_us"),
        ).filter(f"silent_us > {self.silence_s * US_PER_S}")
        return store.read(SILENCES).unionByName(open_gaps, allowMissingColumns=True)

    def _write(
        self, store: Store, spans: DataFrame, stale_gaps: DataFrame | None
    ) -> None:
        gaps = find_activity_gaps(spans, self.silence_s)
        time_ranges = spans.groupBy("sensor_id").agg(
            expr("min(first_ts) AS first_ts"), expr("max(last_ts) AS last_ts")
        )
        run_concurrently(
            store.spark,
            lambda: store.upsert(SILENCES, gaps, instead_of=stale_gaps),
            lambda: store.upsert(SENSORS, time_ranges),
        )


def _split_spans_at_silences(gaps: DataFrame, sensors: DataFrame) -> DataFrame:
    """Split each sensor's time range into active spans separated by the given gaps."""
    gap_ends = gaps.selectExpr("sensor_id", "resumed_ts AS first_ts", "silent_from")
    span_starts = gap_ends.unionByName(sensors, allowMissingColumns=True)
    window = Window.partitionBy("sensor_id").orderBy("first_ts")
    span_end = coalesce(lead("silent_from").over(window), first("last_ts").over(window))
    return span_starts.select("sensor_id", "first_ts", span_end.alias("last_ts"))
