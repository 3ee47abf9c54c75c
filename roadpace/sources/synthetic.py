"""Bulk generation of synthetic readings for load tests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadpace.functions.times import epoch_us
from roadpace.functions.wire import format_line

_ROWS_PER_TASK = 2_000_000
_RANDOM_RESOLUTION = 2**40


@dataclass(frozen=True, kw_only=True)
class SyntheticFeed:
    """A generator of pseudorandom sensor readings.

    Sensor IDs are uniform over 0 to ``sensors - 1``. A reading is empty with probability
    ``empty_chance``. Otherwise its speeds have two decimals and a uniformly distributed magnitude,
    and each is negative with probability ``negative_chance``. Consecutive readings are
    ``min_gap_ms`` to ``max_gap_ms`` apart.

    Every value is derived from a hash of the seed and the row number, so the output is
    deterministic across clusters and retries.
    """

    start: str = "2025-03-11T23:00:00Z"
    sensors: int = 10
    speeds_per_reading: int = 3
    min_speed: float = 0.0
    max_speed: float = 100.0
    min_gap_ms: int = 1_000
    max_gap_ms: int = 1_999
    empty_chance: float = 0.08
    negative_chance: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.sensors < 1 or self.speeds_per_reading < 1:
            raise ValueError(
                "a feed needs at least one sensor and one speed per reading"
            )
        if not (
            0 <= self.min_speed <= self.max_speed
            and 0 <= self.min_gap_ms <= self.max_gap_ms
        ):
            raise ValueError(
                "the ranges of speeds and gaps must be ascending and not negative"
            )
        if not (0 <= self.empty_chance <= 1 and 0 <= self.negative_chance <= 1):
            raise ValueError("chances must lie between 0 and 1")

    def generate(self, spark: SparkSession, num_rows: int) -> DataFrame:
        """Generate readings with ``line_no``, ``ts``, ``sensor_id``, ``speeds`` and ``line``."""
        num_partitions = max(
            spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
        )
        speeds = ", ".join(
            self._speed(index) for index in range(self.speeds_per_reading)
        )
        readings_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "id AS line_no",
            f"timestamp_micros({epoch_us(self.start)}L + 1000 * ({self._elapsed_ms()})) AS ts",
            f"int({self._draw('sensor', self.sensors)}) AS sensor_id",
            f"if({self._happens('empty', self.empty_chance)}, array(), array({speeds})) AS speeds",
        )
        return readings_df.withColumn("line", format_line("ts", "sensor_id", "speeds"))

    def _draw(self, salt: str, num_values: int, id_expr: str = "id") -> str:
        return f"pmod(xxhash64({self.seed}L, '{salt}', {id_expr}), {num_values}L)"

    def _happens(self, salt: str, probability: float) -> str:
        return f"{self._draw(salt, _RANDOM_RESOLUTION)} < {round(probability * _RANDOM_RESOLUTION)}L"

    def _speed(self, index: int) -> str:
        scaled_min = round(self.min_speed * 100)
        scaled_max = round(self.max_speed * 100)
        scaled_speed = f"{scaled_min} + {self._draw(f'speed {index}', scaled_max - scaled_min + 1)}"
        sign = f"if({self._happens(f'sign {index}', self.negative_chance)}, -1, 1)"
        return f"{sign} * ({scaled_speed}) / 100D"

    def _elapsed_ms(self) -> str:
        """Build the SQL expression for a row's offset from ``start`` in milliseconds.

        Each uniform gap is paired with its complement. Every pair has the same total, so no
        cumulative sum is needed.
        """
        jitter = self._draw("gap", self.max_gap_ms - self.min_gap_ms + 1, "id div 2")
        pair_ms = self.min_gap_ms + self.max_gap_ms
        return f"(id div 2) * {pair_ms} + (id % 2) * ({self.min_gap_ms} + {jitter})"
