"""Read a topic as a consumer group, with a commit log as the only record of progress."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, expr, lit

from roadpace.operators.offsets import POSITION_COLUMNS, get_start_offsets
from roadpace.session import new_work_folder
from roadpace.sources.files import Location
from roadpace.sources.store import Store, create_empty_df
from roadpace.sources.tables import SCHEMAS, read_parquet
from roadpace.sources.topic import (
    PARTITIONS,
    SENSOR_TOPIC,
    is_at_or_after_offset,
    is_broker,
    stream_records,
)
from roadpace.streaming.job import start_query
from roadpace.streaming.records import DELIVERED, POSITIONS, deliver


@dataclass(frozen=True, kw_only=True)
class ConsumerGroupReader:
    """Write a topic's records to the ``records`` table exactly once and commit the offsets.

    A run resumes from the group's latest committed offsets, even after a rewind; partitions with
    no commit are read from the beginning. After each batch is written, its offsets are appended to
    the commit log, a folder with the ``offset_commits`` schema that lag reports can read. A log
    supports only one writer at a time.
    """

    group: str
    topic: str = SENSOR_TOPIC
    partitions: int = PARTITIONS

    def run(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        commit_log: str,
        *,
        every_s: float | None = None,
        batch_limit: int | None = None,
        until: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Consume pending records, optionally up to the exclusive end offsets in ``until``.

        Returns one row per partition with the ``start_offset`` of the output's first run,
        ``n_delivered``, and the latest committed ``next_offset`` and ``commit_id``.
        """
        store = Store(spark, output)
        if store.state.get("reader", [self.group, self.topic]) != [
            self.group,
            self.topic,
        ]:
            raise ValueError(
                f"the output belongs to the reader {store.state['reader']}"
            )
        start_offsets = get_start_offsets(
            _read_commit_log(spark, commit_log), self.group, self.topic
        )
        stream = stream_records(
            spark, source, self.topic, batch_limit, start_offsets, self.partitions
        )
        if until:
            stream = stream.filter(~is_at_or_after_offset(until))

        def write_batch(batch: DataFrame) -> None:
            deliver(batch, store)
            store.state.setdefault("reader", [self.group, self.topic])
            store.state.setdefault("start", list(start_offsets.items()))

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            store.commit(lambda: write_batch(batch))
            self._commit(store, source, commit_log)

        query = start_query(
            stream, process_batch, new_work_folder(spark, "reader"), every_s
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not store.state:
            store.commit(lambda: write_batch(create_empty_df(spark, stream.schema)))
        return self._progress(store, commit_log)

    def _commit(self, store: Store, source: str, commit_log: str) -> None:
        """Advance each partition's committed offset to the first record not yet stored."""
        spark = store.spark
        existing_commits = _read_commit_log(spark, commit_log)
        committed_offsets = get_start_offsets(existing_commits, self.group, self.topic)
        next_offsets = dict(
            store.read(POSITIONS).select("partition_no", "next_offset").collect()
        )
        if not is_broker(source):
            # Unlike a broker, a file source can deliver a partition's records out of order.
            in_commit_range = (
                is_at_or_after_offset(committed_offsets)
                & ~is_at_or_after_offset(next_offsets)
                & (col("topic") == self.topic)
            )
            source_records = read_parquet(spark, source, "topic_records").filter(
                in_commit_range
            )
            undelivered = source_records.join(
                store.read(DELIVERED).filter(in_commit_range),
                list(POSITION_COLUMNS),
                "left_anti",
            )
            next_offsets.update(
                undelivered.groupBy("partition_no").min("record_offset").collect()
            )
        offsets_to_commit = [
            (p, offset)
            for p, offset in sorted(next_offsets.items())
            if offset > committed_offsets.get(p, offset - 1)
        ]
        if offsets_to_commit:
            (last_commit_id,) = existing_commits.selectExpr(
                "coalesce(max(commit_id), 0)"
            ).first()
            values_sql = ", ".join(
                f"({last_commit_id + i}L, {p}, {offset}L)"
                for i, (p, offset) in enumerate(offsets_to_commit, 1)
            )
            new_commits = spark.sql(
                f"""SELECT commit_id, :group AS group_name, :topic AS topic, partition_no,
                    next_offset, now() AS commit_ts
                FROM VALUES {values_sql} AS moved(commit_id, partition_no, next_offset)""",
                {"group": self.group, "topic": self.topic},
            )
            new_commits.coalesce(1).write.mode("append").parquet(commit_log)

    def _progress(self, store: Store, commit_log: str) -> DataFrame:
        matches_consumer = (col("group_name") == self.group) & (
            col("topic") == self.topic
        )
        commits = _read_commit_log(store.spark, commit_log).filter(matches_consumer)
        latest_commits = commits.groupBy("group_name", "partition_no").agg(
            expr("max_by(next_offset, commit_id) AS next_offset"),
            expr("max(commit_id) AS commit_id"),
        )
        delivered_counts = store.read(DELIVERED).groupBy("partition_no").count()
        start_offsets = create_map(
            *(lit(value) for pair in store.state["start"] for value in pair)
        )
        return latest_commits.join(delivered_counts, "partition_no", "left").select(
            "group_name",
            "partition_no",
            start_offsets.cast("map<int, bigint>")[col("partition_no")].alias(
                "start_offset"
            ),
            coalesce("count", lit(0)).alias("n_delivered"),
            "next_offset",
            "commit_id",
        )


def _read_commit_log(spark: SparkSession, commit_log: str) -> DataFrame:
    if Location(spark, commit_log).exists():
        return read_parquet(spark, commit_log, "offset_commits")
    return create_empty_df(spark, SCHEMAS["offset_commits"])
