"""Exactly-once ingestion of Kafka records, deduplicating any that the broker redelivers."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadpace.functions.times import utc_date
from roadpace.operators.offsets import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    compute_offset_coverage,
)
from roadpace.sources.outputs import Table
from roadpace.sources.store import Store
from roadpace.sources.topic import PARTITIONS, decode_records, stream_records
from roadpace.streaming.job import StreamJob, TopicJob

ARCHIVE = Table("records", time="record_ts", partition_by=("topic", "record_date"))
DELIVERED = Table("records", time="record_ts")
POSITIONS = Table("positions", key=PARTITION_COLUMNS)


def deliver(records: DataFrame, store: Store) -> None:
    """Append new records, decoded, to ``records`` and advance the offsets in ``positions``."""
    store.append(DELIVERED, decode_records(_get_new_records(store, DELIVERED, records)))
    offsets = store.written(DELIVERED).selectExpr(
        *PARTITION_COLUMNS, "record_offset + 1 AS next_offset"
    )
    if store.has(POSITIONS):
        offsets = offsets.unionByName(store.read(POSITIONS))
    positions = offsets.groupBy(*PARTITION_COLUMNS).agg(
        expr("max(next_offset) AS next_offset")
    )
    store.upsert(POSITIONS, positions)


def _get_new_records(store: Store, table: Table, records: DataFrame) -> DataFrame:
    """Deduplicate records and drop those already in the table.

    A duplicate has the same ``record_ts`` as the original, so only that time range is read.
    """
    deduplicated = records.distinct()
    if not store.has(table):
        return deduplicated
    existing = _fill_null_topic(store.read_around(table, records))
    return deduplicated.join(existing, list(POSITION_COLUMNS), "left_anti")


def _fill_null_topic(records: DataFrame) -> DataFrame:
    # Spark reads an empty partition value back as null. Topics are never null, so restore it.
    return records.fillna("", ["topic"])


@dataclass(frozen=True, kw_only=True)
class ArchiveRecords(StreamJob):
    """Archive raw records from all topics, deduplicated by topic, partition and offset."""

    def read(
        self, spark: SparkSession, source: str, batch_limit: int | None
    ) -> DataFrame:
        return stream_records(spark, source, None, batch_limit)

    def process(self, batch: DataFrame, store: Store) -> None:
        new_records = _get_new_records(store, ARCHIVE, batch)
        store.append(
            ARCHIVE, new_records.withColumn("record_date", utc_date("record_ts"))
        )

    def result(self, store: Store) -> DataFrame:
        """Summarize archived and missing offsets for each partition."""
        return compute_offset_coverage(_fill_null_topic(store.read(ARCHIVE)))


@dataclass(frozen=True, kw_only=True)
class ReplayTopic(TopicJob):
    """Write a topic's decoded records exactly once, committing the offsets along with them.

    ``start`` maps partitions to the offsets to resume from; all other partitions are replayed
    from the earliest offset. For Kafka, ``partitions`` must be the topic's partition count.
    """

    start: dict[int, int] = field(default_factory=dict)
    partitions: int = PARTITIONS

    def read(
        self, spark: SparkSession, source: str, batch_limit: int | None
    ) -> DataFrame:
        return stream_records(
            spark, source, self.topic, batch_limit, self.start, self.partitions
        )

    def process(self, batch: DataFrame, store: Store) -> None:
        deliver(batch, store)

    def result(self, store: Store) -> DataFrame:
        return store.read(DELIVERED).select(
            "partition_no", "record_offset", "record_ts", "record_key", "record_value"
        )
