"""Running aggregates over ordered groups of any size.

A window function sends a whole group to one task. To avoid that, the sort key is split into range
buckets: each is scanned independently, with the totals of earlier buckets joined in as its initial
value.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from roadpace.session import materialize

_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Measure:
    """An aggregate function ``kind`` with input column ``source`` and output column ``name``."""

    kind: Literal["sum", "min", "max"]
    source: str
    name: str

    def combine(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates; either may be null, meaning no rows."""
        return _COMBINE_SQL[self.kind].format(left, right)

    def partial(self) -> "Measure":
        """Return a copy of this measure, renamed to hold its initial value."""
        return replace(self, name=f"{self.name}_start")


def aggregate_measures(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate the measures' source columns per group, keeping their names."""
    return df.groupBy(*group_cols).agg(
        *(expr(f"{m.kind}({m.source}) AS {m.source}") for m in measures)
    )


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Add each measure over the group's preceding rows. Each group must fit in one task."""
    partition_sql = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    window_sql = f"{partition_sql} ORDER BY {', '.join(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return df.selectExpr(
        "*",
        *(f"{m.kind}({m.source}) OVER ({window_sql}) AS {m.name}" for m in measures),
    )


def resume_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Apply ``add_running_aggregates`` with initial values from the ``Measure.partial`` columns."""
    combined_cols = {
        m.name: expr(m.combine(m.partial().name, m.name)) for m in measures
    }
    scanned = add_running_aggregates(df, group_cols, order_cols, measures).withColumns(
        combined_cols
    )
    return scanned.drop(*(m.partial().name for m in measures))


def compute_exclusive_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[Measure],
    piece_bits: Sequence[int] = (20, 22),
) -> DataFrame:
    """Add each measure over all preceding rows of the group; it is null for the group's first row.

    The first of ``order_cols`` must be a bigint with few ties per group; neither it nor the group
    columns may be null. A bucket spans ``2 ** piece_bits[0]`` of its values, and the bucket totals
    are bucketed recursively using the remaining entries. The default bounds the task size for any
    64-bit sort key, and one entry is enough for timestamps.
    """
    if not piece_bits:
        return add_running_aggregates(df, group_cols, order_cols, measures)
    bucket_col = f"{order_cols[0]}_piece"
    bucket_key = [*group_cols, bucket_col]
    bucketed = df.withColumn(bucket_col, shiftright(order_cols[0], piece_bits[0]))
    partials = [measure.partial() for measure in measures]
    totals = aggregate_measures(bucketed, bucket_key, measures)
    if piece_bits[1:]:
        # Materialize because the next recursion level reads the totals twice.
        totals = materialize(totals, "piece-totals")
    initial_values = compute_exclusive_scan(
        totals, group_cols, [bucket_col], partials, piece_bits[1:]
    )
    seeded = bucketed.join(
        initial_values.select(*bucket_key, *(m.name for m in partials)), bucket_key
    )
    return resume_running_aggregates(seeded, bucket_key, order_cols, measures).drop(
        bucket_col
    )
