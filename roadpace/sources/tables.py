"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from roadpace.session import get_shuffle_partitions
from roadpace.sources.files import Location, escape_glob

SCHEMAS = {
    "sensor_readings": (
        "seq bigint, ts timestamp, sensor_id bigint, speeds array<double>, arrival_ts timestamp"
    ),
    "speed_events": "sensor_id bigint, ts_ms bigint, speed_kmh double",
    "topic_records": (
        "record_offset bigint, topic string, partition_no int, record_ts timestamp, "
        "record_key binary, record_value binary"
    ),
    "sensor_lines": "line_id bigint, file_name string, line_text string",
    "offset_commits": (
        "commit_id bigint, group_name string, topic string, partition_no int, "
        "next_offset bigint, commit_ts timestamp"
    ),
    "sensor_sites": (
        "sensor_id bigint, route_id bigint, next_sensor_id bigint, segment_m int, limit_kmh int"
    ),
    "jam_reports": "report_id bigint, sensor_id bigint, start_ts timestamp, end_ts timestamp",
}
BATCH_BYTES_PER_PARTITION = 128 << 20


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``; it may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the files at ``path`` with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), table)


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Create a stream reader limited to ``max_files`` files per micro-batch.

    Without a file limit, batches are capped in bytes based on the number of shuffle partitions.
    A backfill of any size then runs in batches that fit the cluster, checkpointing after each.
    """
    if max_files:
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    max_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def stream_parquet(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream existing and new files at ``path`` with the declared schema of ``table``."""
    location = Location(spark, path)
    if location.is_file():
        # The file source needs a directory or a glob, so use a glob that matches only this file.
        parent_dir, _, file_name = escape_glob(location.path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return file_stream_reader(spark, max_files).schema(SCHEMAS[table]).parquet(path)
