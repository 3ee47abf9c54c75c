"""Pushdown filters that let lookups skip most of a table using Parquet page statistics."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number, unix_micros

from roadpace.functions.times import HOUR_S, US_PER_S, window_index

SENSOR_COLUMN = "sensor_id"
# Maximum rows per Parquet page, the smallest unit that a lookup can read.
PAGE_ROWS = 2048

_MINUTE_S = 60
_MINUTE_US = _MINUTE_S * US_PER_S
_MOST_RANGES, _MOST_SENSORS = 64, 50


class _Range(NamedTuple):
    """An inclusive time range for the listed sensors, or for all if ``sensors`` is ``None``."""

    first_us: int
    last_us: int
    sensors: list[int] | None

    def joined_with(self, later: "_Range") -> "_Range":
        sensors = (
            self.sensors and later.sensors and sorted({*self.sensors, *later.sensors})
        )
        return _Range(self.first_us, later.last_us, sensors)

    def sql(self, time_expr: str) -> str:
        bounds = (
            f"timestamp_micros({self.first_us}) AND timestamp_micros({self.last_us})"
        )
        sensor_filter = (
            f" AND {SENSOR_COLUMN} IN ({', '.join(map(str, self.sensors))})"
            if self.sensors
            else ""
        )
        return f"({time_expr} BETWEEN {bounds}{sensor_filter})"


def build_pruning_filter(keys_df: DataFrame, time_expr: str) -> tuple[set[int], str]:
    """Return the epoch hours in ``keys_df`` and a compact SQL predicate matching all its rows.

    The predicate lists ranges of ``time_expr``, each restricted to its sensors if there are few.
    The most recent rows of a batch therefore share one range, and a late reading gets its own
    narrow range. Collects one row per minute to the driver.
    """
    minute_ranges = sorted(
        _Range(*row[1:]) for row in _get_bounds_per_minute(keys_df, time_expr).collect()
    )
    # Merge nearby ranges with the same sensors, and others if the predicate would grow too long.
    gaps = {
        i: later.first_us - earlier.last_us
        for i, (earlier, later) in enumerate(zip(minute_ranges, minute_ranges[1:]), 1)
        if earlier.sensors != later.sensors
        or later.first_us - earlier.last_us > _MINUTE_US
    }
    split_indices = {0, *sorted(gaps, key=gaps.get, reverse=True)[: _MOST_RANGES - 1]}
    ranges: list[_Range] = []
    for i, minute_range in enumerate(minute_ranges):
        ranges.append(
            minute_range
            if i in split_indices
            else ranges.pop().joined_with(minute_range)
        )
    hours = {
        minute_range.first_us // (HOUR_S * US_PER_S) for minute_range in minute_ranges
    }
    return (
        hours,
        " OR ".join(time_range.sql(time_expr) for time_range in ranges) or "false",
    )


def _get_bounds_per_minute(keys_df: DataFrame, time_expr: str) -> DataFrame:
    micros = unix_micros(expr(time_expr))
    bounds = F.min(micros).alias("first_us"), F.max(micros).alias("last_us")
    minute = window_index(expr(time_expr), _MINUTE_S).alias("minute")
    if dict(keys_df.dtypes).get(SENSOR_COLUMN) not in ("int", "bigint"):
        return keys_df.groupBy(minute).agg(*bounds, lit(None))
    sensor_rank = row_number().over(Window.partitionBy("minute").orderBy(SENSOR_COLUMN))
    bounds_df = keys_df.groupBy(minute, SENSOR_COLUMN).agg(*bounds)
    # The limit is also applied before the shuffle, so a high-volume minute does not cause skew.
    limited_df = bounds_df.withColumn("place", sensor_rank).filter(
        f"place <= {_MOST_SENSORS + 1}"
    )
    within_limit = f"count(*) <= {_MOST_SENSORS}"
    return limited_df.groupBy("minute").agg(
        expr(f"if({within_limit}, min(first_us), minute * {_MINUTE_US})"),
        expr(f"if({within_limit}, max(last_us), (minute + 1) * {_MINUTE_US} - 1)"),
        expr(f"if({within_limit}, sort_array(collect_list({SENSOR_COLUMN})), NULL)"),
    )
