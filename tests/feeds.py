"""Test harness that runs a streaming job with one input file per micro-batch."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadpace.sources.store import Store
from roadpace.streaming.job import StreamJob
from tests.tables import write_table


class JobHarness:
    """Runs a streaming job against its own source, output and checkpoint directories."""

    def __init__(self, spark: SparkSession, base_dir: Path, job: StreamJob, table: str):
        self.spark = spark
        self.job = job
        self.table = table
        self.source, self.output, self.progress = (
            str(base_dir / name) for name in ("source", "output", "progress")
        )
        os.mkdir(self.source)

    def deliver(self, rows: Sequence[tuple]) -> None:
        """Atomically add a source file with a later modification time than the previous files."""
        file_index = len(os.listdir(self.source))
        staging_path = Path(self.source, ".incoming")
        write_table(staging_path, self.table, rows)
        os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
        staging_path.rename(staging_path.with_name(f"{file_index:04}.parquet"))

    def run(self, *batches: Sequence[tuple], end_of_input: bool = False) -> DataFrame:
        """Write each batch as a file, then (re)start the job and process all available input."""
        for rows in batches:
            self.deliver(rows)
        locations = self.source, self.output, self.progress
        return self.job.run(
            self.spark, *locations, batch_limit=1, end_of_input=end_of_input
        )

    def read(self, table: str) -> DataFrame:
        """Read one of the job's output tables."""
        return Store(self.spark, self.output).read(table)

    def lines(self, report: str) -> list[str]:
        """Return the sorted lines of one of the job's output reports."""
        if report in Store(self.spark, self.output).tables:
            return sorted(row.line for row in self.read(report).collect())
        return read_text_lines(Path(self.output, report))


def read_text_lines(directory: Path) -> list[str]:
    """Read and sort the lines of all part files under a directory, as an external tool would."""
    return sorted(
        line
        for file in directory.rglob("part-*")
        for line in file.read_text().splitlines()
    )
