"""Vectorized NumPy kernels that process batches inside Spark tasks."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node ID in their connected component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def sigma_clip_groups(
    values: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
    n_sigma: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sigma-clip concatenated groups of count-weighted positive values until no outliers remain.

    Returns each group's remaining count, its mean, and the number of iterations that removed values.
    """
    n_groups = len(lengths)
    group_ids = np.repeat(np.arange(n_groups), lengths)
    n_iterations = np.zeros(n_groups, dtype=np.int32)
    while True:
        n_remaining = np.bincount(group_ids, counts, n_groups)
        weights = counts / n_remaining[group_ids]
        mean = np.bincount(group_ids, weights * values, n_groups)
        deviation = np.abs(values - mean[group_ids])
        # Normalize deviations by the mean before squaring so that extreme values cannot overflow.
        relative_std = np.sqrt(
            np.bincount(
                group_ids, weights * (deviation / mean[group_ids]) ** 2, n_groups
            )
        )
        is_outlier = deviation > (n_sigma * relative_std * mean)[group_ids] + tolerance
        if not is_outlier.any():
            return n_remaining.astype(np.int64), mean, n_iterations
        n_iterations[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        values = values[~is_outlier]
        counts = counts[~is_outlier]


def find_optimal_segments(
    values: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-cost segmentation of each series concatenated in ``values``.

    A segment costs ``penalty`` plus the sum of squared deviations from its mean. Returns each
    series' cost and a mask of segment starts. This is the PELT changepoint algorithm of Killick,
    Fearnhead and Eckley (2012), vectorized across all series.
    """
    ends = np.cumsum(lengths)
    offsets = ends - lengths
    best_cost = np.zeros(len(lengths))
    segment_start = np.zeros(len(values), dtype=np.int64)
    # Each candidate is a possible final segment of a series, with the total cost if it is chosen.
    series_ids, start = np.empty((2, 0), dtype=np.int64)
    cost, mean = np.empty((2, 0))
    for step in range(lengths.max(initial=0)):
        active_ids = np.flatnonzero(lengths > step)
        is_viable = (lengths[series_ids] > step) & (
            cost < best_cost[series_ids] + penalty
        )
        series_ids = np.concatenate([series_ids[is_viable], active_ids])
        start = np.concatenate([start[is_viable], offsets[active_ids] + step])
        cost = np.concatenate([cost[is_viable], best_cost[active_ids] + penalty])
        mean = np.concatenate([mean[is_viable], values[offsets[active_ids] + step]])
        current_idx = offsets[series_ids] + step
        deviation = values[current_idx] - mean
        mean += deviation / (current_idx - start + 1)
        cost += deviation * (values[current_idx] - mean)
        best_cost[active_ids] = np.inf
        np.minimum.at(best_cost, series_ids, cost)
        is_optimal = cost == best_cost[series_ids]
        segment_start[current_idx[is_optimal]] = start[is_optimal]
    is_segment_start = np.zeros(len(values), dtype=bool)
    while (unfinished := ends > offsets).any():
        ends = segment_start[ends[unfinished] - 1]
        offsets = offsets[unfinished]
        is_segment_start[ends] = True
    return best_cost, is_segment_start
