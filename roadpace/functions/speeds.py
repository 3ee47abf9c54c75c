"""Column expressions for scalar speeds and a reading's speed array."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    isnan,
    lit,
    size,
    transform,
)

from roadpace.functions.columns import ColumnOrName, as_column

# Sensors measure in m/s, and results are in km/h.
KMH_PER_MPS = 3.6


def to_kmh(speed: ColumnOrName) -> Column:
    """Convert one speed from m/s to km/h."""
    return as_column(speed) * KMH_PER_MPS


def speeds_to_kmh(speeds: ColumnOrName) -> Column:
    """Convert an array of speeds from m/s to km/h, preserving order."""
    return transform(speeds, to_kmh)


def has_speeds(speeds: ColumnOrName) -> Column:
    """Return whether the array is non-empty; false for a null array."""
    return coalesce(size(speeds) > 0, lit(False))


def has_valid_speeds(speeds: ColumnOrName) -> Column:
    """Return whether the array is non-empty and all speeds are positive; never null.

    Null and NaN speeds fail and Infinity passes. ``array_contains`` is false only if the array has
    neither NaN nor null, and unlike ``forall`` it keeps the filter in whole-stage codegen.
    """
    is_valid = (array_min(speeds) > 0) & ~array_contains(speeds, math.nan)
    return coalesce(is_valid, lit(False))


def is_finite_positive(value: ColumnOrName) -> Column:
    """Return whether a value is finite and positive; NaN fails as Spark sorts it above infinity."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def exceeds_threshold(difference: ColumnOrName, threshold: float | Column) -> Column:
    """Return whether a difference, rounded to six decimals, exceeds the threshold; false for NaN.

    Rounding prevents floating-point error from breaking a tie. It is slow, so it is applied only
    to values near the threshold.
    """
    difference = as_column(difference)
    exceeds_with_margin = difference > threshold + 1e-6
    exceeds_when_rounded = (difference > threshold - 1e-6) & (
        F.round(difference, 6) > threshold
    )
    return (exceeds_with_margin | exceeds_when_rounded) & ~isnan(difference)
