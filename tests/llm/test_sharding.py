"""Test shard assignment against the dynamic programming optimum over all contiguous partitions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadpace.llm.queries import balanced_shards
from roadpace.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)


def min_shard_capacity(sizes, n_shards):
    prefix_sums = np.cumsum([0, *sizes])
    dp = prefix_sums
    for _ in range(n_shards - 1):
        dp = [
            np.maximum(dp[: n + 1], total - prefix_sums[: n + 1]).min()
            for n, total in enumerate(prefix_sums)
        ]
    return dp[-1]


def check_shard_sizes(rows, n_shards):
    """Assert contiguous slots, co-located duplicates and optimal balance; return bytes per shard."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    group_sizes = Counter()
    shard_sizes = Counter()
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["size"] == len((row["text"] or "").encode()) + 1
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[row["text"]].add(row["shard"])
        group_sizes[row["text"]] += row["size"]
        shard_sizes[row["shard"]] += row["size"]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert set(shard_sizes) <= set(range(n_shards))
    assert max(shard_sizes.values()) == min_shard_capacity(
        group_sizes.values(), n_shards
    )
    return shard_sizes


@pytest.mark.parametrize(("n_copies", "n_shards"), [(0, 16), (300, 5), (3, 1)])
def test_minimizes_largest_shard_size(spark, many_partitions, n_copies, n_shards):
    rng = random.Random(n_copies)
    texts = [f"{n}é" * rng.randint(1, 40) for n in range(600)] + [
        "a copy " * 14
    ] * n_copies
    shard_sizes = check_shard_sizes(
        collect_sorted_by_id(assign_shards(make_documents_df(spark, texts), n_shards)),
        n_shards,
    )
    assert len(shard_sizes) == n_shards


def test_handles_edge_case_rows_and_fewer_groups_than_shards(spark):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, None, "one"], [*range(len(EDGE_CASE_TEXTS)), None, 4]
    )
    rows = collect_sorted_by_id(
        assign_shards(
            with_conflicting_columns(docs, "Shard", "size", "group", "row"), 32
        )
    )
    check_shard_sizes(rows, 32)
    assert [(row["group"], row["row"]) for row in rows] == [
        ("clash", "clash")
    ] * docs.count()


def test_shards_are_independent_of_partitioning_and_written_in_slot_order(
    spark, tmp_path
):
    docs = make_documents_df(spark, [f"text {n % 50:02}" for n in range(200)])
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    rows = collect_sorted_by_id(assign_shards(docs.coalesce(1), 2))
    written_ids = pq.read_table(tmp_path / "shards")["doc_id"].to_pylist()
    assert written_ids == [
        row["doc_id"] for row in sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, [])).count() == 0


def test_query_balances_shards_without_python_udfs(spark, larger_dir):
    shards = balanced_shards(spark, larger_dir)
    plan = shards._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
    shard_sizes = [row[1] for row in shards.groupBy("shard").sum("size").collect()]
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.2 * min(shard_sizes)
