"""Text reports whose directories contain only current lines, so any tool can read them directly."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from roadpace.sources.files import Location, escape_glob

# Subdirectory of the output directory that holds previous report versions.
VERSIONS_DIR = "_editions"


def replace_report(
    lines_df: DataFrame,
    output_dir: str,
    name: str,
    partition_col: str,
    partitions: Collection[int] | None = None,
) -> None:
    """Overwrite the report ``name`` with the ``line`` column, partitioned by ``partition_col``.

    If ``partitions`` is given, only those partitions are replaced. The new files are staged first
    and then swapped with the old ones, which are archived. Safe to retry after a crash.
    """
    location = Location(lines_df.sparkSession, output_dir)
    version_dir = f"{VERSIONS_DIR}/{name}-{uuid.uuid4().hex}"
    rebalanced_df = lines_df.select("line", partition_col).hint(
        "rebalance", partition_col
    )
    rebalanced_df.write.partitionBy(partition_col).text(
        f"{location.path}/{version_dir}/new"
    )
    for subpath in (
        [""]
        if partitions is None
        else [f"/{partition_col}={value}" for value in partitions]
    ):
        location.move(f"{name}{subpath}", f"{version_dir}/old{subpath}")
        location.move(f"{version_dir}/new{subpath}", f"{name}{subpath}")


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a report as a DataFrame with a ``line`` column."""
    return spark.read.text(escape_glob(f"{output_dir}/{name}")).selectExpr(
        "value AS line"
    )
