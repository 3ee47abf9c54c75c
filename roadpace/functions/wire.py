"""The sensor wire format: ``time;sensor;speed;speed;...`` with speeds in m/s.

Spark's casts are more lenient than the format (``2025`` as a timestamp, ``inf`` as a speed), so
each field is validated against a regex before it is cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    reflect,
    rpad,
    rtrim,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from roadpace.functions.columns import ColumnOrName, as_column
from roadpace.functions.times import format_iso_instant

SEPARATOR = ";"

# Field patterns: an ISO-8601 timestamp with a time zone, an integer id and a decimal speed.
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
)
INTEGER_PATTERN = r"[+-]?\d+"
SPEED_PATTERN = r"[\x00-\x20]*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity)[\x00-\x20]*"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_line(line: ColumnOrName) -> Column:
    """Split into at most ``[time, sensor, all speed fields]``, ignoring trailing empty fields."""
    return split(rtrim(line, lit(SEPARATOR)), SEPARATOR, 3)


def parse_timestamp(field: ColumnOrName) -> Column:
    """Parse a timestamp field, truncated to microseconds; return null if it is invalid."""
    field = as_column(field)
    return when(_matches_pattern(field, TIMESTAMP_PATTERN), field.try_cast("timestamp"))


def parse_integer_id(field: ColumnOrName) -> Column:
    """Parse a sensor id as a 32-bit integer so ``7``, ``07`` and ``+7`` match; null if invalid."""
    field = as_column(field)
    return when(_matches_pattern(field, INTEGER_PATTERN), field.try_cast("int"))


def parse_speeds(fields: ColumnOrName) -> Column:
    """Parse speed fields into an array: empty if there are none, null if any is malformed."""
    fields = as_column(fields)
    # The possessive quantifier avoids a stack overflow on lines with many speeds.
    is_well_formed = _matches_pattern(
        fields, f"{SPEED_PATTERN}(?:{SEPARATOR}{SPEED_PATTERN})*+"
    )
    speed_strings = when(fields.isNull(), array()).when(
        is_well_formed, split(fields, SEPARATOR)
    )
    return speed_strings.cast("array<double>")


def format_shortest_decimal(value: ColumnOrName) -> Column:
    """Format a double with the fewest digits that round-trip to the same value.

    Before Java 19 a cast can produce extra digits in scientific notation, such as
    ``1.9999999999999998E23`` for ``2.0E23``. Those rare values use the number writer from Jackson,
    which ships with Spark.
    """
    value = as_column(value)
    writer_class = lit("com.fasterxml.jackson.core.io.NumberOutput")
    scientific = reflect(writer_class, lit("toString"), value, lit(True))
    return when(~F.abs(value).between(1e-3, 1e7), scientific).otherwise(
        value.cast("string")
    )


def two_decimals(value: ColumnOrName) -> Column:
    """Format a double with two decimals, rounding its shortest representation half away from zero.

    A negative value keeps its sign even if it rounds to zero.
    """
    value = as_column(value)
    magnitude = F.abs(value)
    shortest = format_shortest_decimal(magnitude)
    digits = translate(substring_index(shortest, "E", 1), ".", "")
    exponent = substring_index(shortest, "E", -1).cast("int")
    unsigned = (
        when(magnitude < 1e7, magnitude.cast("decimal(10, 2)").cast("string"))
        .when(magnitude < 1e17, shortest.cast("decimal(20, 2)").cast("string"))
        .when(magnitude < math.inf, concat(rpad(digits, exponent + 1, "0"), lit(".00")))
        .otherwise(shortest)
    )
    is_negative = (value <= 0) & value.cast("string").startswith("-")
    return concat(when(is_negative, "-").otherwise(""), unsigned)


def format_line(
    ts: ColumnOrName, sensor_id: ColumnOrName, speeds: ColumnOrName
) -> Column:
    """Serialize a reading as a line, with a trailing separator if it has no speeds."""
    speed_fields = array_join(transform(speeds, two_decimals), SEPARATOR)
    sensor_field = as_column(sensor_id).cast("string")
    return concat_ws(SEPARATOR, format_iso_instant(ts), sensor_field, speed_fields)


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(as_column(payload).cast("string"))
