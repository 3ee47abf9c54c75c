"""Tests for the output store: atomic commits, last-write-wins upserts, and no file deletion."""

import re
import shutil
from functools import partial
from pathlib import Path

import pytest

from roadpace.sources.outputs import Table
from roadpace.sources.pruning import build_pruning_filter
from roadpace.sources.store import Store
from tests.compare import assert_rows_equal

TIME_EXPR = "timestamp_seconds(hour * 3600)"
PLAIN_TABLE = Table("t")
TIMESTAMPED_TABLE = Table("t", time=TIME_EXPR)
KEYED_TABLE = Table("t", key=("hour",), time=TIME_EXPR)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "out [1] {a,b}"


@pytest.fixture
def store(spark, folder):
    return Store(spark, str(folder))


@pytest.fixture
def rows(spark):
    def build_df(*pairs):
        return spark.sql(
            f"FROM VALUES {', '.join(map(str, pairs))} AS t(hour, word) SELECT *"
        )

    return build_df


def test_upsert_keeps_latest_row_per_key_after_reopening(spark, folder, store, rows):
    store.commit(lambda: store.upsert(KEYED_TABLE, rows((-1, "old"), (2, "kept"))))
    store.commit(lambda: store.upsert(KEYED_TABLE, rows((-1, "new"), (3, "added"))))
    assert_rows_equal(
        Store(spark, str(folder)).read("t"), [(-1, "new"), (2, "kept"), (3, "added")]
    )


def test_time_filtered_reads_prune_hourly_partitions(store, rows):
    store.commit(
        lambda: store.append(TIMESTAMPED_TABLE, rows((-1, "a"), (1, "b"), (10, "c")))
    )
    result_df = store.lookup(TIMESTAMPED_TABLE, rows((1, ""), (7, "")).select("hour"))
    assert_rows_equal(result_df, [(1, "b")])
    assert all("epoch_hour=1/" in file for file in result_df.inputFiles())
    assert_rows_equal(
        store.read_between(TIMESTAMPED_TABLE, 3_600 * 10**6, None),
        [(1, "b"), (10, "c")],
    )
    assert_rows_equal(
        store.read_between(TIMESTAMPED_TABLE, None, 3_600 * 10**6), [(-1, "a")]
    )
    assert_rows_equal(store.read("t", []), [])


def test_lookup_pushes_down_time_range_filter(spark, store, capsys):
    events_df = spark.range(100).selectExpr("timestamp_seconds(id) AS ts", "id")
    table = Table("t", time="ts")
    store.commit(lambda: store.append(table, events_df))
    result_df = store.lookup(table, events_df.filter("id IN (40, 42)").select("ts"))
    assert_rows_equal(result_df.select("id"), [(40,), (42,)])
    result_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts", capsys.readouterr().out
    )


@pytest.mark.parametrize("n_late", [3, 300], ids=["few ranges", "merged ranges"])
def test_pruning_filter_is_selective_without_false_negatives(spark, n_late):
    events_df = spark.range(100_000).selectExpr(
        "id", "timestamp_seconds(id div 100 * 60) AS ts", "id % 100 AS sensor_id"
    )
    lookup_keys_df = events_df.filter(
        f"id >= 99000 OR id % 307 = 0 AND id < {307 * n_late}"
    )
    _, predicate = build_pruning_filter(lookup_keys_df, "ts")
    assert lookup_keys_df.filter(f"NOT ({predicate})").isEmpty()
    assert predicate.count("BETWEEN") <= 64
    assert n_late > 64 or events_df.filter(predicate).count() == 1_000 + n_late


def test_read_avoids_shuffle_until_first_upsert(store, rows, capsys):
    for hour in (1, 2):
        store.commit(partial(store.append, KEYED_TABLE, rows((hour, "first"))))
    store.read("t").explain()
    assert "Exchange" not in capsys.readouterr().out
    store.commit(lambda: store.upsert(KEYED_TABLE, rows((1, "revised"))))
    assert_rows_equal(store.read("t"), [(1, "revised"), (2, "first")])


def test_replace_removes_stale_rows_from_group(store, rows):
    table = Table("t", key=("hour", "word"), time=TIME_EXPR)
    group_keys_df = rows((1, "")).select("hour")
    store.commit(lambda: store.upsert(table, rows((1, "a"), (1, "b"), (2, "c"))))
    store.commit(lambda: store.replace(table, rows((1, "b"), (1, "d")), group_keys_df))
    assert_rows_equal(store.read("t"), [(1, "b"), (1, "d"), (2, "c")])


def test_failed_commit_exposes_no_partial_writes(spark, folder, store, rows):
    store.commit(lambda: store.append(PLAIN_TABLE, rows((1, "a"))))

    def write_then_fail():
        store.append(PLAIN_TABLE, rows((2, "lost")))
        store.append(Table("other"), rows((2, "lost")))
        store.state["clock"] = 5
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        store.commit(write_then_fail)
    store.commit(lambda: store.append(PLAIN_TABLE, rows((2, "b"))))
    for reader in (store, Store(spark, str(folder))):
        assert (reader.tables, reader.state) == (["t"], {})
        assert_rows_equal(reader.read("t"), [(1, "a"), (2, "b")])
    assert len(store.obsolete_folders()) == 1


def test_start_over_hides_old_rows_without_deleting_files(folder, store, rows):
    store.commit(lambda: store.append(PLAIN_TABLE, rows((1, "old"))))
    files_before = set(folder.rglob("*"))
    store.commit(
        lambda: (
            store.start_over(PLAIN_TABLE),
            store.append(PLAIN_TABLE, rows((1, "new"))),
        )
    )
    assert_rows_equal(store.read("t"), [(1, "new")])
    assert files_before < set(folder.rglob("*"))
    assert len(store.obsolete_folders()) == 1


def test_unpartitioned_keyed_table_does_not_accumulate_versions(store, rows):
    table = Table("t", key=("hour",))
    store.commit(lambda: store.upsert(table, rows((0, "kept"))))
    for version in range(17):
        store.commit(lambda n=version: store.upsert(table, rows((1, str(n)))))
    assert_rows_equal(store.read("t"), [(0, "kept"), (1, "16")])
    assert len(store.read("t").inputFiles()) <= 3


def test_compacted_store_works_without_obsolete_paths(spark, tmp_path, rows):
    store = Store(spark, str(tmp_path / "full"))
    for word in ("old", "new"):
        store.commit(partial(store.upsert, KEYED_TABLE, rows((1, word))))
    store.commit(partial(store.compact, "t"))
    obsolete_names = [
        Path(path).name for path in store.obsolete_folders() + store.obsolete_markers()
    ]
    shutil.copytree(
        tmp_path / "full",
        tmp_path / "lean",
        ignore=shutil.ignore_patterns(*obsolete_names),
    )
    vacuumed_store = Store(spark, str(tmp_path / "lean"))
    vacuumed_store.commit(
        partial(vacuumed_store.upsert, KEYED_TABLE, rows((2, "more")))
    )
    assert len(obsolete_names) == 4
    assert_rows_equal(
        Store(spark, str(tmp_path / "lean")).read("t"), [(1, "new"), (2, "more")]
    )


def test_rejects_write_outside_commit(store, rows):
    with pytest.raises(RuntimeError, match="only inside"):
        store.append(PLAIN_TABLE, rows((1, "a")))


def test_rejects_conflicting_commit_from_stale_writer(spark, folder, store, rows):
    stale_store = Store(spark, str(folder))
    store.commit(lambda: store.append(PLAIN_TABLE, rows((1, "first"))))
    with pytest.raises(RuntimeError, match="another process"):
        stale_store.commit(lambda: stale_store.append(PLAIN_TABLE, rows((1, "second"))))
    assert_rows_equal(Store(spark, str(folder)).read("t"), [(1, "first")])
