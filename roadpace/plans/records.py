"""Queries on Kafka topic records and consumer group offsets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.exports import save_table
from roadpace.jobs.publishing import to_records
from roadpace.jobs.reader_groups import ConsumerGroupReader
from roadpace.operators.offsets import (
    build_audit_trail,
    merge_feeds,
    compute_consumer_lag,
    get_start_offsets,
)
from roadpace.plans.inputs import run_streaming_job
from roadpace.plans.shared_sql import ACCEPTED_SQL, TOPIC_LINES_SQL, parsed_sql
from roadpace.session import new_work_folder
from roadpace.sources.tables import read_table, table_path
from roadpace.sources.topic import (
    SENSOR_TOPIC,
    is_at_or_after_offset,
    read_records,
    to_connector,
)
from roadpace.streaming.records import ArchiveRecords, ReplayTopic

REPLAY_GROUP = "night_replay"
LIVE_GROUPS = ("test", "route_monitor")


def record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record in the sensor topic and flag whether it passes validation.

    Use this to trace why a record was included in or excluded from the means. Returns one row per
    fetched record, including refetched duplicates, with its partition and offset, its full key and
    value as text, and ``accepted``.
    """
    return build_audit_trail(read_records(spark, table_path(data_dir, "topic_records")))


RECORD_AUDIT_SQL = f"""
WITH {parsed_sql(TOPIC_LINES_SQL)}
SELECT topic, partition_no, record_offset, record_key, line_text AS record_value,
       {ACCEPTED_SQL} AS accepted
FROM parsed"""


def broker_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize readings into the exact rows the publisher passes to the Kafka connector.

    This allows the output to be verified without a broker. Returns one row per reading without
    nulls, with topic, partition, key, value, and its ``seq`` as a header.
    """
    return to_connector(to_records(read_table(spark, data_dir, "sensor_readings")))


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor topic from the earliest offsets, deduplicated and decoded as text.

    This is how a new consumer starts. Returns one row per ``partition_no`` and ``record_offset``;
    lines are not parsed or validated.
    """
    return run_streaming_job(ReplayTopic(), spark, data_dir, "topic_records")


REPLAY_TOPIC_SQL = f"""
SELECT DISTINCT partition_no, record_offset, record_ts, record_key, line_text AS record_value
FROM {TOPIC_LINES_SQL}"""


def resume_topic(
    spark: SparkSession, data_dir: str, group_name: str = REPLAY_GROUP
) -> DataFrame:
    """Stream deduplicated sensor topic records from a consumer group's committed offsets.

    Each partition starts at the group's latest commit, even if it rewound the offset, or at the
    earliest offset if there is no commit. The output schema matches ``replay_topic``.
    """
    start_offsets = get_start_offsets(
        read_table(spark, data_dir, "offset_commits"), group_name, SENSOR_TOPIC
    )
    return run_streaming_job(
        ReplayTopic(start=start_offsets), spark, data_dir, "topic_records"
    )


RESUME_TOPIC_SQL = f"""
WITH positions AS (
    SELECT topic, partition_no, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits WHERE group_name = '{REPLAY_GROUP}' GROUP BY ALL)
SELECT DISTINCT partition_no, record_offset, record_ts, record_key, line_text AS record_value
FROM {TOPIC_LINES_SQL} LEFT JOIN positions USING (topic, partition_no)
WHERE next_offset IS NULL OR record_offset >= next_offset"""


def group_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consumer groups to the end of the sensor topic, committing offsets as they go.

    The commits make their progress visible to lag reports and restarts. Each group stops halfway
    through every partition, then resumes from its own commits in a log seeded from
    ``offset_commits``. Returns one row per group and partition, with ``start_offset``,
    ``n_delivered`` and the latest committed offset.
    """
    work_dir = new_work_folder(spark, "reader-groups")
    source_path = table_path(data_dir, "topic_records")
    commits_df = read_table(spark, data_dir, "offset_commits")
    commits_df.write.parquet(f"{work_dir}/commits")
    progress_dfs = []
    for group in LIVE_GROUPS:
        is_unread = is_at_or_after_offset(
            get_start_offsets(commits_df, group, SENSOR_TOPIC)
        )
        unread_by_partition = (
            read_records(spark, source_path).filter(is_unread).groupBy("partition_no")
        )
        midpoint_offsets = {
            p: int(mean)
            for p, mean in unread_by_partition.avg("record_offset").collect()
        }
        paths = source_path, f"{work_dir}/{group}", f"{work_dir}/commits"
        ConsumerGroupReader(group=group).run(spark, *paths, until=midpoint_offsets)
        progress_dfs.append(ConsumerGroupReader(group=group).run(spark, *paths))
    return reduce(DataFrame.union, progress_dfs)


def archive_topic_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all records exactly once, and report the missing offsets per partition.

    Broker retention is limited, so later replays depend on the archive. Returns one row per topic
    and partition, with the record count, offset range, ``value_bytes``, the number of missing
    offsets in that range (``n_missing``) and the number of contiguous gaps (``n_gaps``).
    """
    return run_streaming_job(ArchiveRecords(), spark, data_dir, "topic_records")


ARCHIVE_TOPIC_ONCE_SQL = """
WITH steps AS (
    SELECT *, record_offset - 1
        - lag(record_offset) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS gap
    FROM (SELECT DISTINCT * FROM topic_records))
SELECT topic, partition_no, count(*) AS n_records, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, coalesce(sum(gap), 0)::BIGINT AS n_missing,
       count(*) FILTER (gap > 0) AS n_gaps,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM steps GROUP BY ALL"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag: the backlog it would process after a restart.

    Returns one row per group and partition with a commit. ``next_offset`` comes from the latest
    commit, ``n_pending`` counts the distinct records at or after it, and ``oldest_pending_ts`` is
    their earliest timestamp, or null if the group is caught up.
    """
    commits_df = read_table(spark, data_dir, "offset_commits")
    return compute_consumer_lag(
        commits_df, read_table(spark, data_dir, "topic_records")
    )


CONSUMER_LAG_SQL = """
WITH p AS (
    SELECT group_name, topic, partition_no, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits GROUP BY ALL)
SELECT p.*, count(DISTINCT record_offset) AS n_pending,
       make_timestamp(epoch_us(min(record_ts))) AS oldest_pending_ts
FROM p LEFT JOIN topic_records r
    ON r.topic = p.topic AND r.partition_no = p.partition_no AND record_offset >= next_offset
GROUP BY ALL"""


def merge_topic_and_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic and log file readings into one deduplicated table with counts per feed.

    Either feed can drop or duplicate lines, so both are needed for a complete dataset. Returns one
    row per distinct timestamp, sensor ID string and speed array among the valid lines. A 0 in
    ``n_topic`` or ``n_files`` means the reading is missing from that feed.
    """
    records_df = read_records(spark, table_path(data_dir, "topic_records"))
    merged_df = merge_feeds(records_df, read_table(spark, data_dir, "sensor_lines"))
    return save_table(merged_df, new_work_folder(spark, "merged-feeds"), "readings")


_BOTH_FEEDS_SQL = f"""(
    SELECT line_text, 'topic' AS feed FROM (SELECT DISTINCT * FROM {TOPIC_LINES_SQL})
    UNION ALL SELECT line_text, 'files' FROM sensor_lines)"""

MERGE_TOPIC_AND_FILES_SQL = f"""
WITH {parsed_sql(_BOTH_FEEDS_SQL)}
SELECT ts, sensor_id, speeds, count(*) FILTER (feed = 'topic') AS n_topic,
       count(*) FILTER (feed = 'files') AS n_files
FROM parsed WHERE {ACCEPTED_SQL} GROUP BY ALL"""
