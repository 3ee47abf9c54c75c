"""Sigma-clipped means: iteratively remove outlier speeds until convergence.

Speeds are first aggregated into frequency tables, which reduces even a busy sensor to a few
thousand rows per window. Tables of that size are clipped in memory within a task. Larger ones are
never collected into a single task; they are clipped in repeated distributed passes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadpace.operators.kernels import sigma_clip_groups
from roadpace.operators.means import count_speed_frequencies
from roadpace.session import materialize

_GROUP_KEY = ["sensor_id", "window_start"]
_RESULT_COLUMNS = (*_GROUP_KEY, "n_speeds", "n_kept", "avg_speed", "n_rounds")
_RESULT_SCHEMA = (
    "sensor_id bigint, window_start timestamp, n_speeds bigint, n_kept bigint, avg_speed double, "
    "n_rounds int"
)
# Prevents floating-point error from removing a speed that lies exactly on a clipping bound.
_TOLERANCE = 1e-9


def compute_sigma_clipped_means(
    speeds: DataFrame,
    width_s: int = 900,
    n_sigma: float = 3.0,
    values_per_row: int = 50_000,
) -> DataFrame:
    """Compute the sigma-clipped mean speed per sensor and window.

    Each iteration removes all speeds more than ``n_sigma`` (at least 1) population standard
    deviations from the mean; ``n_rounds`` counts iterations that removed any. ``values_per_row``
    caps the size of a frequency table collected into one row, and affects only performance.
    """
    counts = materialize(count_speed_frequencies(speeds, width_s), "tallies")
    large_keys = (
        counts.groupBy(*_GROUP_KEY)
        .count()
        .filter(f"count > {values_per_row}")
        .select(*_GROUP_KEY)
    )
    if large_keys.isEmpty():
        return _clip_in_memory(counts, n_sigma)
    return _clip_in_memory(
        counts.join(large_keys, _GROUP_KEY, "left_anti"), n_sigma
    ).unionByName(
        _clip_distributed(counts.join(large_keys, _GROUP_KEY, "left_semi"), n_sigma)
    )


def _clip_in_memory(counts: DataFrame, n_sigma: float) -> DataFrame:
    """Clip each group to convergence in memory; the caller must ensure the groups are small."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            speeds, weights = (
                field.to_numpy() for field in batch["tally"].flatten().flatten()
            )
            lengths = batch["tally"].value_lengths().to_numpy()
            results = sigma_clip_groups(speeds, weights, lengths, n_sigma, _TOLERANCE)
            yield pa.record_batch(
                [*batch.drop_columns("tally").columns, *results], list(_RESULT_COLUMNS)
            )

    grouped_df = counts.groupBy(*_GROUP_KEY).agg(
        expr("sum(n_speeds) AS n_speeds"),
        expr("collect_list(struct(speed_kmh, n_speeds)) AS tally"),
    )
    return grouped_df.mapInArrow(clip_batches, _RESULT_SCHEMA)


def _clip_distributed(counts: DataFrame, n_sigma: float) -> DataFrame:
    """Tighten each group's clipping bounds in distributed passes until no outliers remain."""
    counts = materialize(counts.withColumnRenamed("n_speeds", "n"), "large-tallies")
    bounds = counts.groupBy(*_GROUP_KEY).agg(
        expr("sum(n) AS n_speeds"),
        expr("0 AS n_rounds"),
        expr("min(speed_kmh) AS lowest"),
        expr("max(speed_kmh) AS highest"),
    )
    # Normalise weights and divide deviations by the mean before squaring, so spikes cannot overflow.
    mean = "sum(n / n_speeds * speed_kmh) / sum(n / n_speeds) AS avg_speed"
    relative_stddev = (
        "sqrt(sum(n * pow((speed_kmh - avg_speed) / avg_speed, 2)) / sum(n))"
    )
    max_deviation = f"{n_sigma}D * {relative_stddev} * avg_speed + {_TOLERANCE}D"
    has_outliers = "(slowest < avg_speed - reach OR fastest > avg_speed + reach)"
    while True:
        inliers = counts.join(bounds, _GROUP_KEY).filter(
            "speed_kmh BETWEEN lowest AND highest"
        )
        means = inliers.groupBy(*_GROUP_KEY).agg(expr(mean))
        stats = (
            inliers.join(means, _GROUP_KEY)
            .groupBy(*_GROUP_KEY, "n_speeds", "n_rounds", "avg_speed")
            .agg(
                expr("sum(n) AS n_kept"),
                expr("min(speed_kmh) AS slowest"),
                expr("max(speed_kmh) AS fastest"),
                expr(f"{max_deviation} AS reach"),
            )
        )
        stats = materialize(stats, "clipping")
        if stats.filter(has_outliers).isEmpty():
            return stats.select(*_RESULT_COLUMNS)
        bounds = stats.selectExpr(
            *_GROUP_KEY,
            "n_speeds",
            f"n_rounds + int({has_outliers}) AS n_rounds",
            "greatest(slowest, avg_speed - reach) AS lowest",
            "least(fastest, avg_speed + reach) AS highest",
        )
