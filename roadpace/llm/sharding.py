"""Split a corpus into shards of near-equal byte size using minimax contiguous partitioning.

Identical texts form a group that is never split. Groups are sorted by text hash, which also gives a
reproducible pseudorandom order. Binary search finds the smallest capacity at which a greedy pass
fits the sorted groups into the shards. Each pass needs one cumulative byte offset lookup per shard,
so the offsets stay in a table and only the pages near the cuts are read. No Python runs in tasks.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from roadpace.llm.frames import unique_column_name
from roadpace.session import materialize

# Salt buckets per group for row numbering, so a large group does not end up in a single task.
_SALTS = 1024
_MAX_PAGE_BITS = 20
_PAGES_PER_READ, _PAGES_HELD = 32, 256


def assign_shards(docs: DataFrame, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus 1), ``shard`` and ``slot`` (consecutive from 0).

    The assignment minimises the largest shard over all contiguous splits of the sorted groups, with
    ties going to the most balanced split. Shards are empty only if there are too few groups, and a
    group larger than the average shard size produces a correspondingly large shard.

    Null texts have size 1 and form one group, as do empty texts. Duplicate rows and null ids each
    get a slot, and empty input gives empty output. Existing columns with the three output names are
    replaced; all others are preserved. The result does not depend on the input partitioning.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    row_col = unique_column_name(docs, "row")
    salted_df = docs.select(
        struct("*").alias(row_col),
        xxhash64(lit(seed), "text").alias("group"),
        pmod(xxhash64("doc_id"), _SALTS).alias("salt"),
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size"),
    )
    buckets = _with_running_totals(salted_df)
    cuts = find_minimax_cuts(_GroupEndOffsets(buckets), n_shards)
    buckets = buckets.withColumn(
        "shard", expr(_build_shard_sql("group_end", cuts, 0, len(cuts)))
    )
    # Small enough to broadcast: one row per shard.
    starts = broadcast(
        buckets.groupBy("shard").agg(F.min("rows_before").alias("shard_start"))
    )
    buckets = buckets.join(starts, "shard").selectExpr(
        "`group`", "salt", "shard", "rows_before - shard_start AS first_slot"
    )
    bucket_window = Window.partitionBy("group", "salt").orderBy(f"{row_col}.doc_id")
    slot = col("first_slot") + row_number().over(bucket_window) - 1
    assigned_df = salted_df.join(buckets, ["group", "salt"]).withColumn("slot", slot)
    record = col(row_col)
    for name in ("size", "shard", "slot"):
        record = record.withField(name, col(name))
    return assigned_df.select(record.alias(row_col)).select(f"{row_col}.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names that sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class _GroupEndOffsets:
    """Index of the byte offsets at which groups end, loaded and cached a few pages at a time."""

    def __init__(self, buckets: DataFrame):
        self._cells = buckets
        index = (
            buckets.groupBy("page")
            .agg(F.max("group_end"), F.max("group_size"))
            .collect()
        )
        index.sort()
        self._pages = [page for page, _, _ in index]
        self._page_ends = [0] + [end for _, end, _ in index]
        self._held: dict[int, list[int]] = {}
        self.total = self._page_ends[-1]
        self.largest = max((size for _, _, size in index), default=0)

    def around(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the nearest group ends <= and >= ``offset``; prefetch in steps of ``stride``."""
        if not 0 < offset < self.total:
            return (min(max(offset, 0), self.total),) * 2
        page_idx = self._page_at(offset)
        if page_idx not in self._held:
            prefetch_offsets = (
                offset + stride * step for step in range(_PAGES_PER_READ)
            )
            self._read(
                {self._page_at(pos) for pos in prefetch_offsets if 0 < pos < self.total}
            )
        ends = self._held[page_idx]
        return ends[bisect_right(ends, offset) - 1], ends[bisect_left(ends, offset)]

    def _page_at(self, offset: int) -> int:
        return bisect_right(self._page_ends, offset) - 1

    def _read(self, page_indices: set[int]) -> None:
        if len(self._held) > _PAGES_HELD:
            self._held.clear()
        missing_pages = {
            self._pages[idx]: idx for idx in page_indices - self._held.keys()
        }
        ends = {idx: {self._page_ends[idx]} for idx in missing_pages.values()}
        ends_df = self._cells.filter(col("page").isin(*missing_pages)).select(
            "page", "group_end"
        )
        for page, end in ends_df.collect():
            ends[missing_pages[page]].add(end)
        self._held.update({idx: sorted(offsets) for idx, offsets in ends.items()})


def find_minimax_cuts(ends: _GroupEndOffsets, n_shards: int) -> list[int]:
    """Return the end byte offset of every shard except the last."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = ends.around(offset + capacity, capacity)[0]
        return offset == ends.total

    avg_size = -(-ends.total // n_shards)
    capacities = range(max(avg_size, ends.largest), avg_size + ends.largest + 1)
    capacity = capacities[bisect_left(capacities, True, key=is_feasible)]
    # A backward greedy pass gives a lower bound for each cut.
    lower_bounds = [ends.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(ends.around(lower_bounds[-1] - capacity, -capacity)[1])
    cuts = [0]
    for remaining_shards in range(n_shards - 1, 0, -1):
        start = cuts[-1]
        target = start + max(1, (ends.total - start) // (remaining_shards + 1))
        candidates = ends.around(max(target, lower_bounds[remaining_shards]), avg_size)
        feasible = [end for end in candidates if end <= start + capacity]
        cuts.append(min(feasible, key=lambda end: (end == start, abs(end - target))))
    return cuts[1:]


def _with_running_totals(salted_df: DataFrame) -> DataFrame:
    """Materialize ``rows_before``, ``group_end`` and ``group_size`` per (group, salt) bucket.

    The last two are in bytes. Running totals are computed within each page (a hash range) and then
    across pages. Page count and page size both grow with the square root of the bucket count.
    """
    aggs = [count("*").alias("n_rows"), F.sum("size").alias("n_bytes")]
    buckets = materialize(salted_df.groupBy("group", "salt").agg(*aggs), "cells")
    page_bits = min(buckets.count().bit_length() // 2 + 2, _MAX_PAGE_BITS)
    buckets = buckets.withColumn("page", shiftright("group", 64 - page_bits))
    page_totals = (
        buckets.groupBy("page").sum("n_rows", "n_bytes").toDF("page", "rows", "bytes")
    )
    page_starts = page_totals.selectExpr(
        "page",
        "sum(rows) OVER (ORDER BY page) - rows AS page_row",
        "sum(bytes) OVER (ORDER BY page) - bytes AS page_byte",
    )
    page_window = Window.partitionBy("page")
    by_salt = page_window.orderBy("group", "salt")
    by_group = page_window.orderBy("group")
    paged_df = buckets.repartitionByRange("page").join(broadcast(page_starts), "page")
    running_totals = paged_df.select(
        "page",
        "group",
        "salt",
        (col("page_row") + F.sum("n_rows").over(by_salt) - col("n_rows")).alias(
            "rows_before"
        ),
        (col("page_byte") + F.sum("n_bytes").over(by_group)).alias("group_end"),
        F.sum("n_bytes").over(by_group.rangeBetween(0, 0)).alias("group_size"),
    )
    return materialize(running_totals, "cells")


def _build_shard_sql(end_col: str, cuts: Sequence[int], low: int, high: int) -> str:
    """Build a SQL binary search that maps a group's end offset to a shard in ``[low, high]``."""
    if low == high:
        return str(low)
    mid = (low + high) // 2
    left = _build_shard_sql(end_col, cuts, low, mid)
    right = _build_shard_sql(end_col, cuts, mid + 1, high)
    return f"IF({end_col} <= {cuts[mid]}, {left}, {right})"
