"""Moving means and their range over a trailing time frame, for every value of a keyed series.

Per key, values are ordered by time, by the series' tie-breakers and by their index in the row. A
value's *frame* is the value itself and the preceding values that are less than one width older.

A sliding ``RANGE`` window would re-aggregate the whole frame for every value, in one task per key.
Instead, time is split into *blocks* of one width. A frame is then a suffix of the previous block
plus a prefix of the current one, and both are running aggregates. This costs one sort per direction
regardless of frame size. Nothing is ever subtracted, so an infinite or huge value cannot affect
frames that do not contain it.

Rows are shuffled once, by key and *chunk* of blocks, with the lookback blocks replicated into each
chunk::

    chunk:  | copied | copied || block 0 | block 1 | ... | block 15 |
    frame:                           (----+---]
                    previous block suffix, current block prefix

Long arrays are split into *parts* before the shuffle, and the number of tasks scales with the
number of parts. Memory per task therefore grows with neither row count nor array length.

A skewed chunk that is too large for one task is split into balanced range partitions (``lane``)
instead, which can split even a single row or a set of duplicate rows. A partition covers the same
offset range of every *cycle*, which is a block or, with several widths, their greatest common
divisor::

    cycles: | lane 0 | lane 1 | lane 2 || lane 0 | lane 1 | lane 2 |
    frame:                (---+--------++--------+---]

Both ends of a frame thus lie in the value's own partition, and everything between them comes from a
small table of totals per cycle and partition. Both strategies are exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
)

from roadpace.operators.crowds import SkewEstimate, repartition_by_group, estimate_skew
from roadpace.operators.running import (
    Measure,
    resume_running_aggregates,
    add_running_aggregates,
    aggregate_measures,
)
from roadpace.session import materialize

_BLOCKS_PER_CHUNK = 16
# A task's sorts together use about a kilobyte of memory per row.
_CROWDED_CHUNK_ROWS = 100_000
# Above this row count, the partition totals use a shuffle join instead of a broadcast join.
_BROADCAST_TOTALS = 200_000
# Arrays are split into parts of this many values, one column per value. Column arithmetic uses
# codegen, whereas array functions are interpreted, and there are fewer parts than values.
_PART_VALUES = 6
_VALUES = [f"value_{index}" for index in range(_PART_VALUES)]
_MEANS = [f"mean_{index}" for index in range(_PART_VALUES)]

_TOTALS = (
    Measure("sum", "part_size", "n_before"),
    Measure("sum", "part_sum", "sum_before"),
)
_EXTREMES = (
    Measure("min", "part_min", "min_before"),
    Measure("max", "part_max", "max_before"),
)

_FrameScan = Callable[
    [DataFrame, "Series", Sequence[str], Sequence[Measure]], DataFrame
]


@dataclass(frozen=True)
class Series:
    """Column mapping and frame width for a keyed time series.

    ``time_ms`` holds epoch milliseconds and ``values`` a non-empty array of doubles, each of which
    is multiplied by ``factor``. ``order`` breaks ties in time. None of the columns may be null.
    ``width_ms`` is a number, or the name of a key column that holds one. ``crowded_rows`` is the
    skew threshold in rows per chunk, counting long rows once per part. It only affects performance
    and memory use.
    """

    width_ms: int | str = 30_000
    key: tuple[str, ...] = ("sensor_id",)
    time_ms: str = "ts_ms"
    order: tuple[str, ...] = ("seq",)
    values: str = "speeds_kmh"
    factor: float = 1.0
    crowded_rows: int = _CROWDED_CHUNK_ROWS

    @property
    def task_rows(self) -> int:
        """The target number of rows per task; no unsplit chunk exceeds it."""
        return 2 * self.crowded_rows

    @property
    def row_columns(self) -> tuple[str, ...]:
        """The columns that identify a row and are preserved in the output."""
        return (*self.key, self.time_ms, *self.order)


def moving_means(rows: DataFrame, series: Series = Series()) -> DataFrame:
    """Return one row per value with its row key, ``pos``, ``frame_size`` and ``moving_mean``."""
    return _explode_parts(
        _apply_per_chunk(rows, series, 1, _with_moving_means, series.width_ms)
    ).selectExpr(
        *series.row_columns,
        "first_pos + index AS pos",
        "n_before + index + 1 AS frame_size",
        "moving_mean",
    )


def compute_moving_ranges(
    rows: DataFrame, series: Series = Series(), widths_ms: Sequence[int] = ()
) -> DataFrame:
    """Return each value's row key, ``pos``, ``moving_mean``, ``lowest_mean`` and ``highest_mean``.

    The last two are taken over the moving means of all values in the frame, so a result depends
    on two widths of history. If ``widths_ms`` is given, there is one row per value and
    ``width_ms``, and all widths share one shuffle. None may exceed ``series.width_ms``.
    """
    per_width_series = replace(
        series, width_ms="width_ms", key=(*series.key, "width_ms")
    )

    def compute_per_width(
        chunks: DataFrame, _series: Series, scan: _FrameScan
    ) -> DataFrame:
        exploded = chunks.withColumn("width_ms", explode(lit(list(widths_ms))))
        return _with_min_max_means(exploded, per_width_series, scan)

    if widths_ms:
        # Lower the skew threshold because a task holds each of its rows once per width.
        scaled_series = replace(
            series, crowded_rows=math.ceil(series.crowded_rows / len(widths_ms))
        )
        parts = _apply_per_chunk(
            rows, scaled_series, 2, compute_per_width, math.gcd(*widths_ms)
        )
    else:
        parts = _apply_per_chunk(rows, series, 2, _with_min_max_means, series.width_ms)
    return _explode_parts(parts).selectExpr(
        *(per_width_series if widths_ms else series).row_columns,
        "first_pos + index AS pos",
        "moving_mean",
        "least(min_before, array_min(slice(means, 1, index + 1))) AS lowest_mean",
        "greatest(max_before, array_max(slice(means, 1, index + 1))) AS highest_mean",
    )


def estimate_chunk_skew(rows: DataFrame, series: Series) -> SkewEstimate:
    """Estimate the shuffled row count and the skewed chunks for ``compute_trailing_totals``."""
    chunks = _replicate_to_chunks(rows, series, 1)
    return estimate_skew(chunks, [*series.key, "chunk"], series.crowded_rows)


def compute_trailing_totals(
    ticks: DataFrame,
    series: Series,
    measures: Sequence[Measure],
    skew_estimate: SkewEstimate | None = None,
) -> DataFrame:
    """Add each measure over the preceding rows in the frame, given one row per key and millisecond.

    For such input the width bounds the rows per block, so a skewed chunk is partitioned by block
    and needs no range partitioning. The series' ``order`` and ``values`` are not used. To avoid
    recomputing ``ticks`` for a sample, pass the ``estimate_chunk_skew`` result for their source
    rows as ``skew_estimate``.
    """
    n_rows, hot_keys = skew_estimate or estimate_chunk_skew(ticks, series)
    chunks = _replicate_to_chunks(ticks, series, 1)
    if hot_keys is not None:
        chunks = _replicate_to_blocks(chunks, hot_keys, series)
        series = replace(series, key=(*series.key, "for_block"))
    chunks = repartition_by_group(
        chunks, [*series.key, "chunk"], n_rows, series.task_rows
    )
    totals = _scan_blocks(chunks, series, (), measures)
    return totals.filter("at_home").drop("chunk", "for_block", "at_home")


def _explode_parts(parts: DataFrame) -> DataFrame:
    """Explode to one row per value, with ``index``, ``moving_mean`` and the part's ``means``."""
    means_sql = f"slice(array({', '.join(_MEANS)}), 1, part_size) AS means"
    # Parts are never empty. The outer variant only stops Spark building the array twice to check.
    explode_sql = "posexplode_outer(means) AS (index, moving_mean)"
    return parts.selectExpr("*", means_sql).selectExpr("*", explode_sql)


def _split_into_parts(rows: DataFrame, series: Series) -> DataFrame:
    """Split each row's values into zero-padded parts that begin at ``first_pos``."""
    n_values = size(series.values)
    first_pos = explode(sequence(lit(0), n_values - 1, lit(_PART_VALUES)))
    value_cols = {
        name: expr(f"coalesce(get({series.values}, first_pos + {index}), 0D)")
        * series.factor
        for index, name in enumerate(_VALUES)
    }
    part_size = least(n_values - col("first_pos"), lit(_PART_VALUES))
    return (
        rows.withColumn("first_pos", first_pos)
        .withColumns({**value_cols, "part_size": part_size})
        .drop(series.values)
    )


def _with_moving_means(parts: DataFrame, series: Series, scan: _FrameScan) -> DataFrame:
    """Add the moving mean of each value in a part."""
    mean_cols = {}
    for n, name in enumerate(_MEANS, 1):
        frame_sum = " + ".join(["sum_before", *_VALUES[:n]])
        mean_cols[name] = expr(
            f"if(part_size >= {n}, ({frame_sum}) / (n_before + {n}), NULL)"
        )
    summed = parts.withColumn("part_sum", expr(" + ".join(_VALUES)))
    scanned = scan(summed, series, [*series.order, "first_pos"], _TOTALS)
    return (
        scanned.fillna(0, ["n_before", "sum_before"])
        .withColumns(mean_cols)
        .drop(*_VALUES)
    )


def _with_min_max_means(
    parts: DataFrame, series: Series, scan: _FrameScan
) -> DataFrame:
    """Add the moving means, and their minimum and maximum over the frame's preceding parts."""
    min_max_cols = {"part_min": least(*_MEANS), "part_max": greatest(*_MEANS)}
    parts = _with_moving_means(parts, series, scan).withColumns(min_max_cols)
    # Duplicate rows must keep the order in which their means were computed.
    return scan(parts, series, [*series.order, "n_before"], _EXTREMES)


def _apply_per_chunk(
    rows: DataFrame,
    series: Series,
    lookback_blocks: int,
    compute: Callable[[DataFrame, Series, _FrameScan], DataFrame],
    cycle_ms: int | str,
) -> DataFrame:
    """Apply ``compute`` to every chunk's parts, choosing the scan strategy by chunk size."""
    chunk_key = [*series.key, "chunk"]
    parts = _split_into_parts(rows.select(*series.row_columns, series.values), series)
    chunks = _replicate_to_chunks(parts, series, lookback_blocks)
    n_rows, hot_keys = estimate_skew(chunks, chunk_key, series.crowded_rows)
    non_skewed = (
        chunks if hot_keys is None else chunks.join(hot_keys, chunk_key, "left_anti")
    )
    results = compute(
        repartition_by_group(non_skewed, chunk_key, n_rows, series.task_rows),
        series,
        _scan_blocks,
    )
    if hot_keys is not None:
        partitioned = _range_partition_skewed_chunks(chunks, hot_keys, series, cycle_ms)
        skewed_results = compute(
            partitioned, series, partial(_scan_range_partitions, cycle_ms=cycle_ms)
        )
        results = results.unionByName(skewed_results.drop("lane"))
    return results.filter("at_home")


def _replicate_to_chunks(
    rows: DataFrame, series: Series, lookback_blocks: int
) -> DataFrame:
    """Assign each row to its chunk, and replicate it to the next if it is in the lookback range."""
    time_col = series.time_ms
    width = f"bigint({series.width_ms})"
    span = f"({width} * {_BLOCKS_PER_CHUNK})"
    in_lookback = f"pmod({time_col}, {span}) >= {span} - {width} * {lookback_blocks}"
    return rows.selectExpr(
        "*", f"explode(if({in_lookback}, array(true, false), array(true))) AS at_home"
    ).selectExpr(
        "*", f"{time_col} - pmod({time_col}, {span}) + if(at_home, 0, {span}) AS chunk"
    )


def _replicate_to_blocks(
    chunks: DataFrame, hot_keys: DataFrame, series: Series
) -> DataFrame:
    """Assign rows of skewed chunks to their block (``for_block``) and replicate to the next."""
    time_col = series.time_ms
    width = f"bigint({series.width_ms})"
    block_start = f"{time_col} - pmod({time_col}, {width}) + if(own_block, 0, {width})"
    return (
        chunks.join(hot_keys, [*series.key, "chunk"], "left")
        .selectExpr(
            "*", "explode(if(n_rows > 0, array(true, false), array(true))) AS own_block"
        )
        .selectExpr("*", f"if(n_rows > 0, {block_start}, NULL) AS for_block")
        .withColumn("at_home", expr("at_home AND own_block"))
        .drop("n_rows", "own_block")
    )


def _range_partition_skewed_chunks(
    chunks: DataFrame, hot_keys: DataFrame, series: Series, cycle_ms: int | str
) -> DataFrame:
    """Range-partition the skewed chunks; the partition ID ``lane`` increases within each cycle.

    Spark samples range boundaries randomly, so the result is materialized to keep the IDs stable.
    """
    chunk_key = [*series.key, "chunk"]
    (n_rows,) = hot_keys.agg(F.sum("n_rows")).first()
    n_partitions = math.ceil(n_rows / series.crowded_rows)
    order_cols = [*chunk_key, "phase", series.time_ms, *series.order, "first_pos"]
    # ``copy`` distinguishes duplicate rows and must be stable across shuffle retries. Materializing
    # ensures that without a sort, which would make a task buffer all the skewed rows it reads.
    with_row_ids = chunks.join(hot_keys, chunk_key, "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    partitioned = (
        materialize(with_row_ids, "crowded-rows")
        .withColumn("phase", expr(f"pmod({series.time_ms}, bigint({cycle_ms}))"))
        .repartitionByRange(n_partitions, *order_cols, "copy")
        .withColumn("lane", spark_partition_id())
    )
    return materialize(partitioned.drop("phase", "copy"), "lanes").repartitionById(
        n_partitions, "lane"
    )


def _scan_blocks(
    rows: DataFrame,
    series: Series,
    ties: Sequence[str],
    measures: Sequence[Measure],
    block_ms: int | str | None = None,
    finer_time: Sequence[str] = (),
) -> DataFrame:
    """Add each measure over the preceding rows of the frame, one block at a time.

    With a ``block_ms`` that divides the width, only the frame's first and last blocks are included.
    The ``finer_time`` columns subdivide a millisecond at both frame boundaries.
    """
    time_col = series.time_ms
    width = f"bigint({series.width_ms})"
    block_key = [*series.key, "chunk", "block"]
    # Replicate each row (``visiting``) to the block containing its expiry time, one width later.
    # In a reverse scan, each row sees exactly the replicas that expire after its own timestamp.
    replicated = (
        rows.selectExpr("*", "explode(array(false, true)) AS visiting")
        .selectExpr("*", f"{time_col} + if(visiting, {width}, 0) AS moment")
        .selectExpr(
            "*",
            f"moment - pmod(moment, bigint({block_ms or series.width_ms})) AS block",
            *(
                f"if(visiting, {m.source}, NULL) AS visiting_{m.source}"
                for m in measures
            ),
        )
    )
    partials = [replace(m.partial(), source=f"visiting_{m.source}") for m in measures]
    reverse_order = [*(f"{name} DESC" for name in ("moment", *finer_time)), "visiting"]
    seeded = add_running_aggregates(
        replicated, block_key, reverse_order, partials
    ).filter("NOT visiting")
    scanned = resume_running_aggregates(
        seeded, block_key, [time_col, *finer_time, *ties], measures
    )
    return scanned.drop("visiting", "moment", "block", *(m.source for m in partials))


def _scan_range_partitions(
    rows: DataFrame,
    series: Series,
    ties: Sequence[str],
    measures: Sequence[Measure],
    cycle_ms: int | str,
) -> DataFrame:
    """Like ``_scan_blocks``, but each task processes one range partition, not a whole chunk."""
    time_col = series.time_ms
    totals_key = [*series.key, "chunk", "cycle", "lane"]
    cycle_start = expr(f"{time_col} - pmod({time_col}, bigint({cycle_ms}))")
    partials = [measure.partial() for measure in measures]
    totals = aggregate_measures(
        rows.withColumn("cycle", cycle_start), totals_key, measures
    )
    cycle_series = replace(series, time_ms="cycle")
    interior_totals = _scan_blocks(
        totals, cycle_series, (), partials, finer_time=["lane"]
    )
    interior_totals = materialize(
        interior_totals.select(*totals_key, *(m.name for m in partials)), "lane-totals"
    )
    if interior_totals.count() <= _BROADCAST_TOTALS:
        interior_totals = broadcast(interior_totals)
    boundary_totals = _scan_blocks(
        rows, replace(series, key=(*series.key, "lane")), ties, measures, cycle_ms
    )
    return (
        boundary_totals.withColumn("cycle", cycle_start)
        .join(interior_totals, totals_key)
        .withColumns(
            {m.name: expr(m.combine(m.partial().name, m.name)) for m in measures}
        )
        .drop("cycle", *(m.name for m in partials))
    )
