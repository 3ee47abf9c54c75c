"""Streaming sessionization of jam alerts into episodes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis

from roadpace.functions.times import MS_PER_S, US_PER_S
from roadpace.operators.alerts import JAM_THRESHOLD_KMH, jam_alerts
from roadpace.operators.episodes import aggregate_alert_blocks, merge_into_episodes
from roadpace.operators.readings import filter_valid_readings
from roadpace.sources.outputs import Table
from roadpace.sources.store import Store
from roadpace.streaming.frames import (
    BLOCK_KEY,
    READINGS,
    recompute_batch,
    append_readings,
)
from roadpace.streaming.job import ReadingsJob
from roadpace.streaming.revising import RevisingJob

ALERT_BLOCKS = Table("alert_blocks", key=BLOCK_KEY, time="block_start", clustered=True)
# Partition by end time so that the episodes a batch may change are in recent hourly partitions.
EPISODES = Table("episodes", key=("sensor_id", "end_ms"), time="end_ts")


@dataclass(frozen=True, kw_only=True)
class JamEpisodes(RevisingJob, ReadingsJob):
    """Sessionize repeated jam alerts into one episode per sensor and incident.

    Alerts less than one frame width apart belong to the same episode. A late reading can extend,
    merge, split or remove episodes that were already written.
    """

    threshold_kmh: float = JAM_THRESHOLD_KMH

    def process(self, batch: DataFrame, store: Store) -> None:
        self.take(filter_valid_readings(batch), store)

    def apply(self, readings: DataFrame, store: Store) -> None:
        def compute_alerts(context_readings: DataFrame) -> DataFrame:
            return jam_alerts(context_readings, self.width_s, self.threshold_kmh)

        append_readings(store, readings, self.width_s)
        alerts, affected_blocks = recompute_batch(
            store, compute_alerts, self.width_s, reach=2
        )
        blocks = aggregate_alert_blocks(alerts, self.width_s)
        store.replace(ALERT_BLOCKS, blocks, affected_blocks)
        if store.has(EPISODES):
            self._refold(store, store.written(READINGS))
        else:
            store.append(EPISODES, self._fold(store.written(ALERT_BLOCKS)))

    def result(self, store: Store) -> DataFrame:
        return store.read(EPISODES).drop("end_ts")

    def _fold(self, blocks: DataFrame) -> DataFrame:
        episodes = merge_into_episodes(blocks, self.width_s)
        return episodes.withColumn("end_ts", timestamp_millis("end_ms"))

    def _refold(self, store: Store, new_readings: DataFrame) -> None:
        """Rebuild episodes for the sensors in the batch.

        Only episodes ending no earlier than one frame width before the batch's earliest reading
        are replaced.
        """
        (earliest_s,) = new_readings.selectExpr("unix_seconds(min(ts))").first()
        if earliest_s is None:
            return
        cutoff_s = earliest_s - self.width_s
        sensors = new_readings.select("sensor_id").distinct()

        def read_since(table: Table, from_s: int) -> DataFrame:
            recent = store.read_between(table, (from_s - self.width_s) * US_PER_S, None)
            recent = recent.filter(f"end_ms >= {from_s * MS_PER_S}")
            return recent.join(sensors, "sensor_id", "left_semi")

        stale = read_since(EPISODES, cutoff_s)
        (start_ms,) = stale.selectExpr(
            f"least(min(start_ms), {cutoff_s * MS_PER_S})"
        ).first()
        episodes = self._fold(read_since(ALERT_BLOCKS, start_ms // MS_PER_S))
        episodes = episodes.filter(f"end_ms >= {cutoff_s * MS_PER_S}")
        store.upsert(EPISODES, episodes, instead_of=stale)
