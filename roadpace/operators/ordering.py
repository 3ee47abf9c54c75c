"""Scalable global sorting and row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from roadpace.operators.running import Measure, add_running_aggregates
from roadpace.session import materialize


def export_sorted(
    df: DataFrame, sort_cols: Sequence[str], path: str, row_number_col: str
) -> DataFrame:
    """Write globally sorted Parquet files to a new directory and return the rows numbered from 1.

    ``sort_cols`` must uniquely identify a row. A row's number is its index within its file plus the
    row counts of all preceding files, so the cumulative sum needs only one row per file.
    """
    df.orderBy(*sort_cols).write.parquet(path)
    exported = (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    first_row_key = when(col("row_index") == 0, struct(*sort_cols))
    file_stats = exported.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        *(F.max(first_row_key[name]).alias(name) for name in sort_cols),
    )
    file_stats = add_running_aggregates(
        file_stats, (), sort_cols, [Measure("sum", "n_rows", "rows_before")]
    )
    offsets = file_stats.select("file_name", "rows_before")
    # Materialize the offsets so Spark knows their size and can decide whether to broadcast them.
    offsets = materialize(offsets, "file-offsets")
    row_number_expr = f"coalesce(rows_before, 0) + row_index + 1 AS {row_number_col}"
    return exported.join(offsets, "file_name").selectExpr(row_number_expr, *df.columns)
