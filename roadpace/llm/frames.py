"""DataFrame helpers shared by the corpus operators."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, length, lit

from roadpace.session import materialize


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    Expects a materialized DataFrame with fixed-width rows.
    """
    return broadcast(df) if df.count() <= max_rows else df


def keep_most_frequent(
    counts: DataFrame, max_rows: int, group: Column | None = None
) -> DataFrame:
    """Keep up to ``max_rows`` rows with the highest ``count``, with an equal quota per group.

    The cutoff is a power of two, chosen from a histogram of up to 64 buckets per group, so the
    number of groups should be small. This avoids a sort, and tied rows are kept or dropped together.
    """
    counts = materialize(counts, "counts")
    group = lit("") if group is None else group
    bucket = length(F.bin("count"))
    histogram = (
        counts.groupBy(group.alias("group"), bucket.alias("level")).count().collect()
    )
    quota = max_rows // max(1, len({row.group for row in histogram}))
    running_totals, min_buckets = Counter(), {}
    for row in sorted(histogram, key=lambda row: -row.level):
        running_totals[row.group] += row["count"]
        if running_totals[row.group] <= quota:
            min_buckets[row.group] = row.level
    if not min_buckets:
        return counts.limit(0)
    cutoffs = create_map(*(lit(x) for entry in min_buckets.items() for x in entry))
    return counts.filter(bucket >= cutoffs[group])
