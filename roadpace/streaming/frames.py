"""Incremental computation of trailing window frames over out-of-order readings.

Readings are stored in a time-partitioned table and grouped into blocks of one frame width. A new
reading can only affect its sensor's results in its own block and the next one or two, so only those
blocks are recomputed, using the batch operators. A sensor's frames never have to fit in the state
of a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis

from roadpace.functions.times import plus_seconds, window_start
from roadpace.sources.outputs import Table
from roadpace.sources.store import Store

BLOCK_KEY = ("sensor_id", "block_start")
SPEED_KEY = (*BLOCK_KEY, "seq", "pos")
READINGS = Table("readings", time="block_start", clustered=True)

_READING_COLUMNS = ("seq", "ts", "sensor_id", "speeds")


def with_block(results: DataFrame, width_s: int) -> DataFrame:
    """Add a ``block_start`` column derived from ``ts_ms``."""
    return results.withColumn(
        "block_start", window_start(timestamp_millis("ts_ms"), width_s)
    )


def append_readings(store: Store, readings: DataFrame, width_s: int) -> None:
    """Append valid readings to the ``readings`` table."""
    block_start = window_start("ts", width_s).alias("block_start")
    store.append(READINGS, readings.select(*_READING_COLUMNS, block_start))


def recompute_batch(
    store: Store, compute: Callable[[DataFrame], DataFrame], width_s: int, reach: int
) -> tuple[DataFrame, DataFrame]:
    """Run ``compute`` over the blocks that readings in the current commit can affect.

    ``compute`` must return ``sensor_id`` and ``ts_ms``; ``reach`` is its lookback in frame widths.
    Returns the results, with ``block_start``, and the blocks whose previous results they replace.
    """
    new_readings = store.written(READINGS)
    if store.is_new(READINGS):
        return with_block(compute(new_readings), width_s), new_readings.select(
            *BLOCK_KEY
        )
    affected = _get_neighbouring_blocks(new_readings, width_s, 0, reach)
    context = store.lookup(
        READINGS, _get_neighbouring_blocks(new_readings, width_s, -reach, reach)
    )
    results = with_block(compute(context), width_s)
    return (
        results.join(affected, list(BLOCK_KEY), "left_semi").select(*results.columns),
        affected,
    )


def _get_neighbouring_blocks(
    readings: DataFrame, width_s: int, first: int, last: int
) -> DataFrame:
    steps_expr = f"explode(sequence({first}, {last})) AS step"
    block_start = plus_seconds("block_start", col("step") * width_s).alias(
        "block_start"
    )
    blocks = readings.select(*BLOCK_KEY).distinct()
    return blocks.selectExpr("*", steps_expr).select("sensor_id", block_start)
