"""The output table specification, and the table definitions shared by several jobs."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table in a job's output directory.

    A table with a ``key`` supports last-write-wins upserts. ``time`` is a timestamp column or SQL
    expression used for hourly partitioning, after the ``partition_by`` columns; in a keyed table,
    the key must determine it. A ``clustered`` table has its files sorted by time and sensor, so
    that lookups can skip Parquet pages.
    """

    name: str
    key: Sequence[str] = ()
    time: str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    clustered: bool = False


def text_report(name: str) -> Table:
    """Define a plain-text changelog table with a single ``line`` column."""
    return Table(name, file_format="text")


# Rejected input records, stored unchanged with a ``reason``.
QUARANTINE = Table("quarantine")
SENSOR_MEANS = Table(
    "sensor_means",
    key=("window_start", "sensor_id"),
    time="window_start",
    clustered=True,
)
ROUTE_MEANS = Table("route_means", key=("window_start",), time="window_start")
SENSOR_REPORT = text_report("sensor_report")
ROUTE_REPORT = text_report("route_report")
