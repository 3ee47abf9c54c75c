"""Ingest typed readings into landing tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadpace.functions.times import utc_date
from roadpace.operators.readings import (
    is_valid,
    filter_valid_readings,
    rejection_reason,
)
from roadpace.session import run_concurrently
from roadpace.sources.outputs import QUARANTINE, Table
from roadpace.sources.store import Store
from roadpace.streaming.job import ReadingsJob

DATED_READINGS = Table("readings", partition_by=("event_date",))
DISTINCT_READINGS = Table("readings", key=("sensor_id", "ts", "speeds"), time="ts")


@dataclass(frozen=True, kw_only=True)
class LandReadings(ReadingsJob):
    """Write valid readings as is, partitioned by UTC date; quarantine the rest with a reason."""

    def process(self, batch: DataFrame, store: Store) -> None:
        valid = filter_valid_readings(batch).withColumn("event_date", utc_date("ts"))
        rejected = batch.filter(~is_valid()).withColumn("reason", rejection_reason())
        run_concurrently(
            store.spark,
            lambda: store.append(DATED_READINGS, valid),
            lambda: store.append(QUARANTINE, rejected),
        )

    def result(self, store: Store) -> DataFrame:
        """Summarize the stored readings by date and sensor."""
        return (
            store.read(DATED_READINGS)
            .groupBy("event_date", "sensor_id")
            .agg(
                expr("count(*) AS n_readings"),
                expr("sum(size(speeds)) AS n_speeds"),
                expr("min(ts) AS first_ts"),
                expr("max(ts) AS last_ts"),
            )
        )


@dataclass(frozen=True, kw_only=True)
class DeduplicateReadings(ReadingsJob):
    """Deduplicate valid readings by sensor, timestamp and speeds.

    The reading with the lowest ``seq`` is kept, regardless of when or in what order duplicates
    arrive. Spark's state store tracks every key, so a batch never reads the target table.
    """

    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        dedup_aggs = [
            expr("min(seq) AS seq"),
            expr("min_by(arrival_ts, seq) AS arrival_ts"),
        ]
        return (
            filter_valid_readings(stream)
            .groupBy(*DISTINCT_READINGS.key)
            .agg(*dedup_aggs)
        )

    def process(self, batch: DataFrame, store: Store) -> None:
        store.upsert(DISTINCT_READINGS, batch)

    def result(self, store: Store) -> DataFrame:
        return store.read(DISTINCT_READINGS).select(
            "seq", *DISTINCT_READINGS.key, "arrival_ts"
        )
