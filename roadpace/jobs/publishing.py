"""Publish typed readings as records to the sensor topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64

from roadpace.functions.wire import format_line
from roadpace.operators.offsets import PARTITION_COLUMNS, POSITION_COLUMNS
from roadpace.operators.running import Measure, compute_exclusive_scan
from roadpace.session import ensure_min_parallelism, run_concurrently
from roadpace.sources import topic as broker
from roadpace.sources.files import Location
from roadpace.sources.outputs import Table
from roadpace.sources.store import Store
from roadpace.streaming.job import ReadingsJob
from roadpace.streaming.merging import merge_into

PUBLISH_QUARANTINE = Table("quarantine", key=("seq",))
RECEIPTS = Table("receipts")
PUBLISH_STATS = Table("outcomes", key=PARTITION_COLUMNS)

_PUBLISH_STATS_AGGS = {"n_sent": "sum", "first_offset": "min", "last_offset": "max"}
_REJECTION_REASON_SQL = """CASE
    WHEN ts IS NULL THEN 'no_time'
    WHEN sensor_id IS NULL THEN 'no_sensor'
    WHEN speeds IS NULL THEN 'no_speeds'
    WHEN exists(speeds, speed -> speed IS NULL) THEN 'null_speed'
END"""


def encode_readings(readings: DataFrame) -> DataFrame:
    """Add the encoded ``line`` column, dropping readings with a null timestamp, sensor or speed."""
    valid_readings = readings.filter(f"{_REJECTION_REASON_SQL} IS NULL")
    return valid_readings.withColumn("line", format_line("ts", "sensor_id", "speeds"))


def to_records(
    readings: DataFrame,
    topic: str = broker.SENSOR_TOPIC,
    partitions: int = broker.PARTITIONS,
) -> DataFrame:
    """Encode readings as keyed records.

    Records are hash-partitioned by ``seq``. Like random partitioning, this avoids skew from busy
    sensors, but it is deterministic across task retries.
    """
    return encode_readings(readings).select(
        "seq",
        lit(topic).alias("topic"),
        pmod(xxhash64("seq"), partitions).cast("int").alias("partition_no"),
        col("arrival_ts").alias("record_ts"),
        lit(broker.RECORD_KEY).cast("binary").alias("record_key"),
        col("line").cast("binary").alias("record_value"),
    )


def publish_readings(
    readings: DataFrame,
    destination: str,
    output: str,
    topic: str = broker.SENSOR_TOPIC,
    partitions: int = broker.PARTITIONS,
) -> DataFrame:
    """Publish readings to a broker or folder and return the records at that destination.

    For a folder, ``seq`` is used as the offset and a rerun appends only missing records. Send
    errors are propagated. On success, the ``outcomes`` table under ``output`` holds the sent count
    and offset range per partition, and ``quarantine`` holds readings that could not be encoded.
    """
    spark = readings.sparkSession
    store = Store(spark, output)

    def send_and_write_stats() -> None:
        records = _filter_unsent(
            to_records(readings, topic, partitions), destination, topic
        )
        broker.send_records(
            records.withColumn("record_offset", col("seq")), destination
        )
        store.append(
            PUBLISH_STATS,
            _compute_publish_stats(broker.read_sent_records(spark, destination, topic)),
        )

    def publish() -> None:
        store.start_over(PUBLISH_STATS)
        run_concurrently(
            spark,
            send_and_write_stats,
            lambda: store.upsert(PUBLISH_QUARANTINE, _get_rejected_readings(readings)),
        )

    store.commit(publish)
    published = broker.decode_records(
        broker.read_sent_records(spark, destination, topic)
    )
    return published.select(
        "seq", "topic", "partition_no", "record_key", "record_value"
    )


@dataclass(frozen=True, kw_only=True)
class PublishStream(ReadingsJob):
    """Publish a stream of readings to ``destination``, a broker or a folder that topic jobs read.

    Delivery to a folder is exactly-once per ``seq``, with offsets starting at 0 in each partition;
    delivery to a broker is at-least-once. The ``receipts`` table holds each record's partition and
    offset, ``outcomes`` aggregates them per partition, and ``quarantine`` holds the readings that
    could not be encoded.
    """

    destination: str
    topic: str = broker.SENSOR_TOPIC
    partitions: int = broker.PARTITIONS

    def process(self, batch: DataFrame, store: Store) -> None:
        committed_offsets = (
            _get_next_offsets(store.read(PUBLISH_STATS))
            if store.has(PUBLISH_STATS)
            else {}
        )
        records = to_records(ensure_min_parallelism(batch), self.topic, self.partitions)
        records = _filter_unsent(records, self.destination, self.topic)
        if not broker.is_broker(self.destination):
            uncommitted_stats = _compute_publish_stats(
                self._sent(store, committed_offsets)
            )
            records = _with_offsets(
                records, committed_offsets | _get_next_offsets(uncommitted_stats)
            )
        broker.send_records(records, self.destination)
        store.append(PUBLISH_QUARANTINE, _get_rejected_readings(batch))
        store.append(
            RECEIPTS,
            self._sent(store, committed_offsets).select("seq", *POSITION_COLUMNS),
        )
        batch_stats = _compute_publish_stats(store.written(RECEIPTS))
        merge_aggs = [
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in _PUBLISH_STATS_AGGS.items()
        ]
        merge_into(store, PUBLISH_STATS, batch_stats, merge_aggs)

    def result(self, store: Store) -> DataFrame:
        published = broker.decode_records(self._sent(store, {}))
        return published.select("seq", *POSITION_COLUMNS, "record_key", "record_value")

    def _sent(self, store: Store, start_offsets: dict[int, int]) -> DataFrame:
        read_args = self.destination, self.topic, start_offsets, self.partitions
        return broker.read_sent_records(store.spark, *read_args)


def _get_rejected_readings(readings: DataFrame) -> DataFrame:
    return readings.selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason").filter(
        "reason IS NOT NULL"
    )


def _filter_unsent(records: DataFrame, destination: str, topic: str) -> DataFrame:
    """Drop records whose ``seq`` already exists in a folder destination.

    Only files that overlap the input's ``seq`` range are read.
    """
    spark = records.sparkSession
    if broker.is_broker(destination) or not Location(spark, destination).exists():
        return records
    broker.complete_sends(spark, destination)
    min_seq, max_seq = records.select(F.min("seq"), F.max("seq")).first()
    sent_records = broker.read_sent_records(spark, destination, topic)
    return records.join(
        sent_records.filter(col("seq").between(min_seq, max_seq)), "seq", "left_anti"
    )


def _with_offsets(records: DataFrame, start_offsets: dict[int, int]) -> DataFrame:
    """Assign contiguous offsets per partition in ``seq`` order without a single-task bottleneck."""
    numbered = compute_exclusive_scan(
        records.withColumn("one", lit(1)),
        ["partition_no"],
        ["seq"],
        [Measure("sum", "one", "n_before")],
        piece_bits=(16, 22),
    )
    offset = coalesce("n_before", lit(0))
    for partition, start_offset in start_offsets.items():
        offset += when(col("partition_no") == partition, start_offset).otherwise(0)
    return numbered.select(*records.columns, offset.alias("record_offset"))


def _compute_publish_stats(sent_records: DataFrame) -> DataFrame:
    return sent_records.groupBy(*PARTITION_COLUMNS).agg(
        expr("count(*) AS n_sent"),
        expr("min(record_offset) AS first_offset"),
        expr("max(record_offset) AS last_offset"),
    )


def _get_next_offsets(publish_stats: DataFrame) -> dict[int, int]:
    return dict(publish_stats.selectExpr("partition_no", "last_offset + 1").collect())
