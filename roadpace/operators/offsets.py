"""Offset tracking for broker records: commits, consumer lag, offset gaps and the audit trail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bitwise_not, col, expr, lit, shiftright

from roadpace.operators.lines import is_accepted, parse_lines
from roadpace.operators.running import Measure, compute_exclusive_scan
from roadpace.session import materialize
from roadpace.sources.topic import decode_records

PARTITION_COLUMNS = ("topic", "partition_no")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "record_offset")
AUDIT_COLUMNS = (*POSITION_COLUMNS, "record_key", "record_value")


def parse_records(records: DataFrame, integer_ids: bool = False) -> DataFrame:
    """Decode records and parse each value as a sensor line."""
    return parse_lines(decode_records(records), "record_value", integer_ids=integer_ids)


def build_audit_trail(records: DataFrame) -> DataFrame:
    """Return each record's position, decoded key and value, and whether it passes validation."""
    return parse_records(records).select(
        *AUDIT_COLUMNS, is_accepted().alias("accepted")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even after a rewind."""
    latest_offset = expr("max_by(next_offset, commit_id) AS next_offset")
    return commits.groupBy("group_name", *PARTITION_COLUMNS).agg(latest_offset)


def get_start_offsets(
    commits: DataFrame, group_name: str, topic: str
) -> dict[int, int]:
    """Return a consumer group's starting offset for each topic partition that has a commit."""
    group_commits = commits.filter(
        (col("group_name") == group_name) & (col("topic") == topic)
    )
    return dict(
        get_committed_offsets(group_commits)
        .select("partition_no", "next_offset")
        .collect()
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the pending record count and oldest pending timestamp per group and partition.

    Records are pre-aggregated into 64-offset bitmap words before the shuffle, and stay individual
    rows only in words containing a committed offset. The committed offsets are then unioned with
    those counts, which are summed cumulatively in descending offset order. The cost therefore does
    not grow with the number of consumer groups.
    """
    committed = materialize(get_committed_offsets(commits), "positions")
    commit_words = committed.select(
        *PARTITION_COLUMNS,
        _bitmap_word_index("next_offset"),
        lit(True).alias("has_stop"),
    )
    counts = (
        records.select("*", _bitmap_word_index("record_offset"))
        .join(commit_words.distinct(), [*PARTITION_COLUMNS, "word"], "left")
        .groupBy(
            *PARTITION_COLUMNS,
            expr("if(has_stop, record_offset, word * 64) AS from_offset"),
        )
        .agg(
            bit_count(_offset_bitmap_agg()).alias("n_records"),
            F.min("record_ts").alias("record_ts"),
        )
    )
    timeline = counts.unionByName(
        committed.withColumn("from_offset", col("next_offset")),
        allowMissingColumns=True,
    ).withColumn("newest_first", bitwise_not("from_offset"))
    order_by = ["newest_first", "group_name NULLS FIRST"]
    measures = Measure("sum", "n_records", "n_ahead"), Measure(
        "min", "record_ts", "oldest_pending_ts"
    )
    return (
        compute_exclusive_scan(
            timeline, PARTITION_COLUMNS, order_by, measures, piece_bits=(20,)
        )
        .filter("group_name IS NOT NULL")
        .selectExpr(
            "group_name",
            *PARTITION_COLUMNS,
            "next_offset",
            "coalesce(n_ahead, 0) AS n_pending",
            "oldest_pending_ts",
        )
    )


def compute_offset_coverage(records: DataFrame) -> DataFrame:
    """Compute the offset range, size and missing offsets per partition of deduplicated records.

    The gap count is the number of contiguous offset runs minus one. Runs are counted in 64-offset
    bitmaps built before the shuffle, so no partition needs to be sorted.
    """
    bitmaps = records.groupBy(
        *PARTITION_COLUMNS, _bitmap_word_index("record_offset")
    ).agg(
        _offset_bitmap_agg().alias("bits"),
        expr("min(record_offset) AS first_offset"),
        expr("max(record_offset) AS last_offset"),
        expr("sum(coalesce(length(record_value), 0)) AS value_bytes"),
    )
    # A run that crosses a word boundary is counted in both words. To correct for this, each word
    # emits a row for each of its two boundaries, flagging whether the adjacent bit is set.
    boundaries = (
        bitmaps.selectExpr(
            "*", "stack(2, word, bits & 1 = 1, word + 1, bits < 0) AS (seam, touches)"
        )
        .groupBy(*PARTITION_COLUMNS, "seam")
        .agg(
            expr("sum(if(seam = word, bit_count(bits), 0)) AS n_records"),
            expr(
                "sum(if(seam = word, bit_count(bits & ~shiftleft(bits, 1)), 0)) AS n_runs"
            ),
            expr("count_if(touches) div 2 AS n_crossings"),
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) AS last_offset"),
            expr("sum(if(seam = word, value_bytes, 0)) AS value_bytes"),
        )
    )
    return boundaries.groupBy(*PARTITION_COLUMNS).agg(
        expr("sum(n_records) AS n_records"),
        expr("min(first_offset) AS first_offset"),
        expr("max(last_offset) AS last_offset"),
        expr("max(last_offset) - min(first_offset) - sum(n_records) + 1 AS n_missing"),
        expr("sum(n_runs - n_crossings) - 1 AS n_gaps"),
        expr("sum(value_bytes) AS value_bytes"),
    )


def _bitmap_word_index(offset_col: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains an offset."""
    return shiftright(offset_col, 6).alias("word")


def _offset_bitmap_agg() -> Column:
    """Return an aggregate that sets one bit per distinct offset in a bitmap word."""
    return expr("bit_or(shiftleft(1L, int(record_offset & 63)))")


def merge_feeds(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Union and deduplicate accepted readings from a topic and log lines, with counts per feed.

    Readings are compared by parsed value, not by raw text. A record fetched twice counts once.
    """
    deduplicated = decode_records(records.select(*AUDIT_COLUMNS).distinct())
    all_lines = deduplicated.selectExpr(
        "record_value AS line_text", "true AS from_topic"
    ).unionByName(lines.selectExpr("line_text", "false AS from_topic"))
    return (
        parse_lines(all_lines)
        .filter(is_accepted())
        .groupBy("ts", "sensor_id", "speeds")
        .agg(
            expr("count_if(from_topic) AS n_topic"),
            expr("count_if(NOT from_topic) AS n_files"),
        )
    )
