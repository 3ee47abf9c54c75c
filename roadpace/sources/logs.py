"""Readers that load plain-text sensor logs as rows of ``file_name`` and ``line_text``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from roadpace.sources.tables import file_stream_reader

# Size of the ID range that ``monotonically_increasing_id`` reserves for each partition.
_IDS_PER_PARTITION = 2**33


def read_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the lines of all log files in a directory."""
    return _select_line_columns(spark.read.text(log_dir))


def stream_logs(
    spark: SparkSession, log_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the lines of existing and new log files in a directory."""
    return _select_line_columns(file_stream_reader(spark, max_files).text(log_dir))


def with_line_ids(lines_df: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Add a ``line_id`` that starts at ``first_id`` and increases within each file, with gaps.

    Text logs have no sequence numbers of their own. Also returns the next available ID.
    """
    numbered_df = lines_df.withColumn(
        "line_id", monotonically_increasing_id() + first_id
    )
    return numbered_df, first_id + lines_df.rdd.getNumPartitions() * _IDS_PER_PARTITION


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_name", "make_valid_utf8(value) AS line_text"
    )
