"""Change point detection for level shifts in a sensor's mean speed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadpace.operators.kernels import find_optimal_segments

_RESULT_SCHEMA = "sensor_id bigint, n_windows bigint, total_cost double, stretch_starts array<timestamp>"


def detect_change_points(means: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Find the minimum-cost piecewise constant segmentation of each sensor's window means.

    A segment costs ``penalty`` plus the sum of squared deviations from its mean. The optimal
    segmentation needs the whole series, which has one value per window regardless of traffic
    volume: a year of one-minute windows is 8 MB.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, speeds = batch["series"].flatten().flatten()
            lengths = batch["series"].value_lengths().to_numpy().astype(np.int64)
            costs, is_start = find_optimal_segments(speeds.to_numpy(), lengths, penalty)
            offsets = np.append(0, np.cumsum(is_start)[np.cumsum(lengths) - 1]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "sensor_id": batch["sensor_id"],
                    "n_windows": lengths,
                    "total_cost": costs,
                    "stretch_starts": pa.ListArray.from_arrays(
                        offsets, starts.filter(is_start)
                    ),
                }
            )

    series = expr("sort_array(collect_list(struct(window_start, avg_speed))) AS series")
    return (
        means.groupBy("sensor_id")
        .agg(series)
        .mapInArrow(segment_batches, _RESULT_SCHEMA)
    )
