"""Skew detection: find hot keys too large for one task, so that only those need to be split."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, grouping_id

from roadpace.session import estimate_input_bytes, materialize

HOT_KEY_ROWS = 2_000_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
# Sampling is skipped if the input is too small to contain a hot key at this row size.
_MIN_ROW_BYTES = 8
# Maximum number of hot keys to broadcast; beyond this they are joined as a regular table.
_BROADCAST_CROWDS = 100_000


class SkewEstimate(NamedTuple):
    """A table's estimated row count (0 for small tables) and hot keys; see ``find_hot_keys``."""

    n_rows: float
    crowds: DataFrame | None


def estimate_skew(
    df: DataFrame, group_cols: Sequence[str], crowded_rows: int
) -> SkewEstimate:
    """Estimate the total row count and the row count of each hot key from a single sample."""
    if estimate_input_bytes(df) < crowded_rows * _MIN_ROW_BYTES:
        return SkewEstimate(0, None)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / crowded_rows)
    large_groups = (
        df.sample(fraction, seed=0)
        .groupingSets([group_cols, []], *group_cols)
        .agg(
            (count("*") / fraction).alias("n_rows"),
            (grouping_id() > 0).alias("is_total"),
        )
        .filter(col("n_rows") > crowded_rows)
    )
    # Sort the grand total first. No group exceeds it, so it passes the filter if any group does.
    collected = (
        large_groups.orderBy(desc("is_total")).limit(_BROADCAST_CROWDS + 2).toArrow()
    )
    if not collected.num_rows:
        return SkewEstimate(0, None)
    n_rows = collected["n_rows"][0].as_py()
    key_counts = collected.slice(1).drop_columns("is_total")
    if key_counts.num_rows > _BROADCAST_CROWDS:
        return SkewEstimate(
            n_rows,
            materialize(large_groups.filter("NOT is_total").drop("is_total"), "crowds"),
        )
    hot_keys = (
        broadcast(df.sparkSession.createDataFrame(key_counts))
        if key_counts.num_rows
        else None
    )
    return SkewEstimate(n_rows, hot_keys)


def find_hot_keys(
    df: DataFrame, group_cols: Sequence[str], crowded_rows: int
) -> DataFrame | None:
    """Return the hot keys with ``n_rows`` estimated by sampling, or ``None`` if there are none."""
    return estimate_skew(df, group_cols, crowded_rows).crowds


def repartition_by_group(
    df: DataFrame, group_cols: Sequence[str], n_rows: float, rows_per_task: int
) -> DataFrame:
    """Repartition an estimated ``n_rows`` rows by group, targeting ``rows_per_task`` per partition.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions,
    which is far too coarse for steps that hold multiple copies of every row in memory.
    """
    if n_rows <= rows_per_task:
        return df.repartition(*group_cols)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(n_rows / rows_per_task / cores), *group_cols
    )
