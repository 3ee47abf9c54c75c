"""Transactional storage for the Parquet tables and text reports in a job's output directory.

This is the sink for ``foreachBatch`` and the load jobs. Spark may replay a batch or fail partway
through it, and plain Parquet has no ``MERGE``. Each change is therefore a versioned commit that
Spark appends as a separate partition, followed by a single commit marker::

    output/sensor_means/epoch_hour=483815/commit=7_3f2a9c1d/part-*.parquet
    output/_commits/7_3f2a9c1d.json

Readers see only partitions that have a marker and, in a keyed table, the latest row per key.
A failed commit is never visible and can safely be retried. Files are never overwritten or deleted.
Write cost is proportional to the rows changed, and a lookup reads only the pages that may contain
its timestamps and sensors. Only one process may write to a directory at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from roadpace.functions.times import HOUR_S, US_PER_S, window_index
from roadpace.sources.files import Location, escape_glob
from roadpace.sources.outputs import Table
from roadpace.sources.pruning import PAGE_ROWS, SENSOR_COLUMN, build_pruning_filter

_HOUR_COLUMN = "epoch_hour"
_COMMIT_COLUMN = "commit"
_VERSION_COLUMN = "row_version"
_TOMBSTONE_COLUMN = "row_removed"

# A keyed table without time partitioning needs full scans, so compact it after this many upserts.
_UPSERTS_BETWEEN_COMPACTIONS = 16


@dataclass
class _TableMetadata:
    """Table metadata stored in a commit marker.

    Commits before version ``since`` are obsolete. ``revisions`` counts the later commits that may
    have updated an existing key; if it is 0, reads skip deduplication and its shuffle.
    """

    table: Table
    schema: dict
    since: int
    revisions: int = 0


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).filter("false")


class Store:
    """The tables in an output directory, as of the latest commit when the store was opened.

    ``state`` is a small dictionary saved with each commit, for values such as a clock or an anchor.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.state: dict = {}
        self._folder = Location(spark, path)
        self.path = self._folder.path
        self._entries: dict[str, _TableMetadata] = {}
        self._open: str | None = None
        markers = self._folder.glob("_commits/*.json")
        commit_ids = sorted(
            marker.rpartition("/")[2].removesuffix(".json") for marker in markers
        )
        self._commits = {
            _parse_commit_version(commit_id): commit_id for commit_id in commit_ids
        }
        if self._commits:
            latest_commit = self._commits[max(self._commits)]
            metadata = json.loads(
                self._folder.read_text(f"_commits/{latest_commit}.json")
            )
            self.state = metadata["state"]
            for entry in metadata["tables"]:
                table = Table(**entry.pop("table"))
                self._entries[table.name] = _TableMetadata(table, **entry)

    @property
    def tables(self) -> list[str]:
        """The names of the tables and reports."""
        return sorted(self._entries)

    @property
    def version(self) -> int:
        """The version number of the in-progress commit."""
        if self._open is None:
            raise RuntimeError("tables can be changed only inside Store.commit")
        return _parse_commit_version(self._open)

    # Writing

    def commit(self, write_fn: Callable[[], object]) -> None:
        """Run ``write_fn`` and commit its writes atomically; nothing is committed if it fails.

        ``write_fn`` may write to each table at most once and can read its own writes.
        """
        version = max(self._commits, default=-1) + 1
        snapshot = copy.deepcopy((self.state, self._entries))
        self._open = commit_id = f"{version}_{uuid.uuid4().hex[:8]}"
        try:
            write_fn()
            if self._folder.glob(f"_commits/{version}_*.json"):
                raise RuntimeError(f"another process has written to {self.path}")
            tables = [asdict(entry) for entry in self._entries.values()]
            marker = json.dumps({"state": self.state, "tables": tables})
            self._folder.create_text(f"_commits/{commit_id}.json", marker)
        except BaseException:
            self.state, self._entries = snapshot
            raise
        finally:
            self._open = None
        self._commits[version] = commit_id

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. In a keyed table, their keys must not already exist."""
        version = self.version
        self._write(
            table, _with_version(df, version, removed=False) if table.key else df
        )

    def upsert(
        self, table: Table, df: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert rows by key with last-write-wins semantics.

        Existing rows passed as ``instead_of`` are deleted unless their keys also appear in ``df``.
        """
        version = self.version
        changes_df = _with_version(df, version, removed=False)
        if instead_of is not None:
            tombstones_df = _with_version(
                instead_of.select(*df.columns), version, removed=True
            )
            changes_df = _get_latest_versions(
                changes_df.unionByName(tombstones_df), table.key
            )
        if entry := self._entries.get(table.name):
            entry.revisions += 1
            if table.time is None and entry.revisions >= _UPSERTS_BETWEEN_COMPACTIONS:
                changes_df = _get_latest_versions(
                    changes_df.unionByName(self._scan(table)), table.key
                )
                self.start_over(table)
        self._write(table, changes_df, gather=True)

    def replace(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        """Upsert ``df``, replacing all rows that ``lookup`` returns for ``keys_df``."""
        self.upsert(table, df, self.lookup(table, keys_df) if self.has(table) else None)

    def start_over(self, *tables: Table) -> None:
        """Reset each table so that the next write replaces its contents."""
        if self._open is None:
            raise RuntimeError("tables can be changed only inside Store.commit")
        for table in tables:
            self._entries.pop(table.name, None)

    # Reading

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._entries

    def is_new(self, table: Table) -> bool:
        """Return whether the in-progress commit created or fully rewrote the table."""
        return self._entries[table.name].since == self.version

    def read(
        self, table: Table | str, hours: Collection[int] | None = None
    ) -> DataFrame:
        """Read current rows by table or table name, optionally limited to the given epoch hours."""
        if isinstance(table, str):
            table = self._entries[table].table
        return self._current(table, self._scan(table, hours))

    def read_between(
        self, table: Table, start_us: int | None, end_us: int | None
    ) -> DataFrame:
        """Read the current rows in ``[start_us, end_us)``; ``None`` means unbounded."""
        paths = self._folder.glob(
            f"{table.name}/{'*/' * len(table.partition_by)}{_HOUR_COLUMN}=*"
        )
        hours, predicates = {int(_parse_partition_value(path)) for path in paths}, [
            "true"
        ]
        if start_us is not None:
            hours = {
                hour for hour in hours if (hour + 1) * HOUR_S * US_PER_S > start_us
            }
            predicates.append(f"{table.time} >= timestamp_micros({start_us})")
        if end_us is not None:
            hours = {hour for hour in hours if hour * HOUR_S * US_PER_S < end_us}
            predicates.append(f"{table.time} < timestamp_micros({end_us})")
        return self._current(
            table, self._scan(table, hours).filter(" AND ".join(predicates))
        )

    def hours_changed(self, table: Table, after_version: int | None) -> set[int] | None:
        """Return epoch hours written after that version, or ``None`` if the whole table is newer."""
        if after_version is None or self._entries[table.name].since > after_version:
            return None
        partitions = (path.split("/")[-2:] for path in self._folders(table, None, "*"))
        changed_hours = (
            hour
            for hour, commit in partitions
            if _parse_commit_version(_parse_partition_value(commit)) > after_version
        )
        return {int(_parse_partition_value(hour)) for hour in changed_hours}

    def read_around(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the current rows at the timestamps in ``keys_df``; may include nearby rows."""
        return self._current(table, self._scan_around(table, keys_df))

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, using all its columns as join keys.

        The join keys must include the columns used by ``table.time`` and must be immutable for a
        given table key.
        """
        df = self._scan_around(table, keys_df)
        return self._current(
            table, df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def written(self, table: Table) -> DataFrame:
        """Return the rows that the in-progress commit wrote to a table."""
        df = self._scan(table, commit=self._open)
        return _drop_tombstones(df) if table.key else df

    def touched(self, table: Table, *group_cols: str) -> DataFrame:
        """Return all current rows of the groups that the in-progress commit wrote to."""
        written_df = self.written(table)
        return (
            written_df
            if self.is_new(table)
            else self.lookup(table, written_df.select(*group_cols))
        )

    # Maintenance

    def compact(self, name: str) -> None:
        """Rewrite a table in one commit, merging small files and dropping superseded rows."""
        table = self._entries[name].table
        hour_cols = [_epoch_hour(table)] if table.time else []
        partition_hash = xxhash64(lit(name), *table.partition_by, *hour_cols)
        df = (
            self.read(table)
            .withColumn("folder", partition_hash)
            .hint("rebalance", "folder")
        )
        self.start_over(table)
        self.append(table, df.drop("folder"))

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete while no job is running."""
        return [
            path
            for entry in self._entries.values()
            for path in self._folders(entry.table, None, "*")
            if not self._counts(entry.table, _parse_partition_value(path))
        ]

    def obsolete_markers(self) -> list[str]:
        """List the commit markers that predate the last full rewrite of every table."""
        min_version = min((entry.since for entry in self._entries.values()), default=0)
        commit_ids = (
            commit_id
            for version, commit_id in self._commits.items()
            if version < min_version
        )
        return [f"{self.path}/_commits/{commit_id}.json" for commit_id in commit_ids]

    def _write(self, table: Table, df: DataFrame, gather: bool = False) -> None:
        """Write ``df`` to the partitions of the in-progress commit.

        ``gather`` rebalances shuffled rows by hour to avoid one small file per task and hour.
        """
        partition_exprs = {_HOUR_COLUMN: _epoch_hour(table)} if table.time else {}
        partition_exprs[_COMMIT_COLUMN] = lit(self._open)
        output_df = df.withColumns(partition_exprs)
        partition_cols = [*table.partition_by, *partition_exprs]
        options = {}
        if gather and table.time:
            output_df = output_df.hint("rebalance", _HOUR_COLUMN)
        if table.clustered:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, table.time, SENSOR_COLUMN
            )
            options["parquet.page.row.count.limit"] = PAGE_ROWS
        path = f"{self.path}/{table.name}"
        output_df.write.save(
            path, table.file_format, "append", partition_cols, **options
        )
        initial_entry = _TableMetadata(table, df.schema.jsonValue(), self.version)
        self._entries.setdefault(table.name, initial_entry)

    def _folders(
        self, table: Table, hours: Collection[int] | None, commit: str
    ) -> list[str]:
        partition_globs = [f"{column}=*" for column in table.partition_by]
        if table.time:
            hour_glob = "*" if hours is None else "{" + ",".join(map(str, hours)) + "}"
            partition_globs.append(f"{_HOUR_COLUMN}={hour_glob}")
        return self._folder.glob(
            "/".join([table.name, *partition_globs, f"{_COMMIT_COLUMN}={commit}"])
        )

    def _counts(self, table: Table, commit: str) -> bool:
        version = _parse_commit_version(commit)
        is_visible = commit in (self._open, self._commits.get(version))
        return is_visible and version >= self._entries[table.name].since

    def _scan(
        self, table: Table, hours: Collection[int] | None = None, commit: str = "*"
    ) -> DataFrame:
        schema = StructType.fromJson(self._entries[table.name].schema)
        paths = [
            escape_glob(path)
            for path in self._folders(table, hours, commit)
            if self._counts(table, _parse_partition_value(path))
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).format(table.file_format)
        base_path = f"{self.path}/{table.name}"
        return reader.option("basePath", base_path).load(paths).select(*schema.names)

    def _scan_around(self, table: Table, keys_df: DataFrame) -> DataFrame:
        if table.time is None:
            return self._scan(table)
        hours, predicate = build_pruning_filter(keys_df, table.time)
        return self._scan(table, hours).filter(predicate)

    def _current(self, table: Table, df: DataFrame) -> DataFrame:
        if not table.key:
            return df
        needs_dedup = self._entries[table.name].revisions > 0
        return _drop_tombstones(
            _get_latest_versions(df, table.key) if needs_dedup else df
        )


def _epoch_hour(table: Table) -> Column:
    return window_index(expr(table.time), HOUR_S)


def _parse_commit_version(commit: str) -> int:
    return int(commit.partition("_")[0])


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2]


def _with_version(df: DataFrame, version: int, removed: bool) -> DataFrame:
    return df.selectExpr(
        "*", f"{version}L AS {_VERSION_COLUMN}", f"{removed} AS {_TOMBSTONE_COLUMN}"
    )


def _get_latest_versions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the latest version of each key; a key has one version per commit that wrote it."""
    window_spec = Window.partitionBy(*key_cols).orderBy(
        desc(_VERSION_COLUMN), _TOMBSTONE_COLUMN
    )
    ranked_df = df.withColumn("row_age", row_number().over(window_spec))
    return ranked_df.filter("row_age = 1").drop("row_age")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {_TOMBSTONE_COLUMN}").drop(
        _VERSION_COLUMN, _TOMBSTONE_COLUMN
    )
