"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators.readings import (
    filter_valid_readings,
    explode_readings,
    filter_usable_events,
)
from roadpace.session import new_work_folder
from roadpace.sources.tables import read_table, table_path
from roadpace.streaming.job import StreamJob


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``sensor_readings``."""
    return filter_valid_readings(read_table(spark, data_dir, "sensor_readings"))


def read_valid_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``sensor_readings`` and explode them into one row per speed."""
    return explode_readings(read_valid_readings(spark, data_dir))


def read_usable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable rows of ``speed_events``."""
    return filter_usable_events(read_table(spark, data_dir, "speed_events"))


def run_streaming_job(
    job: StreamJob, spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Run a streaming job over an entire table and return its final result."""
    work_dir = new_work_folder(spark, type(job).__name__)
    source_path = table_path(data_dir, table_name)
    return job.run(
        spark,
        source_path,
        f"{work_dir}/output",
        f"{work_dir}/progress",
        end_of_input=True,
    )
