"""Read and write topic records in Kafka or in Parquet files with the same record schema.

A ``kafka://host:port[,host:port]`` location refers to a broker and requires Spark's Kafka connector
on the classpath. Any other location is a Parquet file or directory with the ``topic_records``
schema.
"""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from roadpace.functions.wire import decode_utf8
from roadpace.session import get_shuffle_partitions
from roadpace.sources.files import Location
from roadpace.sources.store import create_empty_df
from roadpace.sources.tables import SCHEMAS, read_parquet, stream_parquet

# Topic name, constant record key and partition count of the road sensor feed.
SENSOR_TOPIC = "Sensoren"
RECORD_KEY = "SpeedSensor"
PARTITIONS = 2

BROKER_SCHEME = "kafka://"
SEQ_HEADER_EXPR = (
    "try_cast(string(get(filter(headers, h -> h.key = 'seq'), 0).value) AS bigint)"
)
_EARLIEST_OFFSET = -2
_BATCH_OFFSETS_PER_PARTITION = 2_000_000
_SENT_RECORDS_SCHEMA = f"{SCHEMAS['topic_records']}, seq bigint"
# Staging subdirectory, ignored by readers of the records directory.
_OUTBOX_DIR = "_outbox"


def is_broker(location: str) -> bool:
    """Return whether a location refers to a Kafka broker rather than a file path."""
    return location.startswith(BROKER_SCHEME)


def reader_options(
    broker: str,
    topic: str | None,
    start: Mapping[int, int] | None = None,
    partitions: int = PARTITIONS,
) -> dict[str, str]:
    """Build Kafka options to read one or all topics from ``start`` or the earliest offsets."""
    offsets = "earliest"
    if start:
        offsets = json.dumps(
            {topic: dict.fromkeys(range(partitions), _EARLIEST_OFFSET) | start}
        )
    return {
        "kafka.bootstrap.servers": broker.removeprefix(BROKER_SCHEME),
        "startingOffsets": offsets,
        **({"subscribe": topic} if topic else {"subscribePattern": ".*"}),
    }


def from_connector(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the ``topic_records`` schema."""
    return kafka_df.drop("timestampType").withColumnsRenamed(
        {
            "offset": "record_offset",
            "partition": "partition_no",
            "timestamp": "record_ts",
            "key": "record_key",
            "value": "record_value",
        }
    )


def to_connector(records: DataFrame) -> DataFrame:
    """Map records to the Kafka sink schema. Kafka assigns offsets, so ``seq`` goes in a header."""
    return records.selectExpr(
        "topic",
        "partition_no AS partition",
        "record_key AS key",
        "record_value AS value",
        "array(named_struct('key', 'seq', 'value', binary(string(seq)))) AS headers",
    )


def stream_records(
    spark: SparkSession,
    source: str,
    topic: str | None = SENSOR_TOPIC,
    batch_limit: int | None = None,
    start: Mapping[int, int] | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Stream records from ``topic``, or from all topics if it is ``None``.

    ``start`` maps partitions to starting offsets; other partitions start at the earliest offset.
    ``batch_limit`` caps the micro-batch size, in offsets for Kafka and in files otherwise.
    The default limit scales with the session's number of shuffle partitions.
    """
    if is_broker(source):
        options = reader_options(
            source, topic, start, partitions
        ) | _parallelism_options(spark)
        max_offsets = (
            batch_limit or _BATCH_OFFSETS_PER_PARTITION * get_shuffle_partitions(spark)
        )
        options["maxOffsetsPerTrigger"] = str(max_offsets)
        return from_connector(
            spark.readStream.format("kafka").options(**options).load()
        )
    records = _filter_by_topic(
        stream_parquet(spark, source, "topic_records", batch_limit), topic
    )
    return records.filter(is_at_or_after_offset(start)) if start else records


def is_at_or_after_offset(offsets: Mapping[int, int]) -> Column:
    """Match records at or after their partition's offset, or in a partition not in ``offsets``."""
    conditions = [
        f"(partition_no != {p} OR record_offset >= {o})" for p, o in offsets.items()
    ]
    return expr(" AND ".join(conditions) or "true")


def read_records(
    spark: SparkSession, source: str, topic: str | None = SENSOR_TOPIC
) -> DataFrame:
    """Batch-read one or all topics. Records read from Kafka also include ``headers``."""
    if is_broker(source):
        return _read_kafka(spark, reader_options(source, topic))
    return _filter_by_topic(read_parquet(spark, source, "topic_records"), topic)


def send_records(records: DataFrame, destination: str, acks: str = "1") -> None:
    """Publish records, which must include ``seq`` and, for a directory, ``record_offset``.

    Kafka delivery is at-least-once. An interrupted write to a directory may expose only some of
    the records, or none, until ``complete_sends`` runs. A failed send fails its task and
    eventually the job.
    """
    if is_broker(destination):
        servers = destination.removeprefix(BROKER_SCHEME)
        options = {"kafka.bootstrap.servers": servers, "kafka.acks": acks}
        to_connector(records).write.format("kafka").options(**options).save()
    else:
        staging_dir = f"{_OUTBOX_DIR}/{uuid.uuid4().hex}"
        records.write.parquet(f"{destination}/{staging_dir}")
        Location(records.sparkSession, destination).create_text(
            f"{staging_dir}/_written", ""
        )
        complete_sends(records.sparkSession, destination)


def complete_sends(spark: SparkSession, destination: str) -> None:
    """Move the files of each fully written send out of staging, making them visible to readers."""
    destination_dir = Location(spark, destination)
    for path in destination_dir.glob(f"{_OUTBOX_DIR}/*/part-*"):
        send_id, filename = path.split("/")[-2:]
        if destination_dir.glob(f"{_OUTBOX_DIR}/{send_id}/_written"):
            destination_dir.move(f"{_OUTBOX_DIR}/{send_id}/{filename}", filename)


def read_sent_records(
    spark: SparkSession,
    destination: str,
    topic: str,
    start: Mapping[int, int] | None = None,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Read records published by ``send_records``, including ``seq``, from the ``start`` offsets."""
    if is_broker(destination):
        kafka_records = _read_kafka(
            spark, reader_options(destination, topic, start, partitions)
        )
        return kafka_records.selectExpr("*", f"{SEQ_HEADER_EXPR} AS seq")
    if not Location(spark, destination).exists():
        return create_empty_df(spark, _SENT_RECORDS_SCHEMA)
    records = spark.read.schema(_SENT_RECORDS_SCHEMA).parquet(destination)
    return _filter_by_topic(records, topic).filter(is_at_or_after_offset(start or {}))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record's key and value as UTF-8."""
    return records.withColumns(
        {name: decode_utf8(name) for name in ("record_key", "record_value")}
    )


def _read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    options = options | _parallelism_options(spark) | {"includeHeaders": "true"}
    return from_connector(spark.read.format("kafka").options(**options).load())


def _parallelism_options(spark: SparkSession) -> dict[str, str]:
    """Return options that split the topic's few partitions into offset ranges to use all cores."""
    return {"minPartitions": str(spark.sparkContext.defaultParallelism)}


def _filter_by_topic(records: DataFrame, topic: str | None) -> DataFrame:
    return records if topic is None else records.filter(col("topic") == topic)
