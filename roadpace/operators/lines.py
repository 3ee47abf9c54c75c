"""Parse raw sensor lines into typed readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    raise_error,
    struct,
    substring_index,
    transform,
    when,
)

from roadpace.functions import wire
from roadpace.functions.speeds import to_kmh, has_valid_speeds

READING_COLUMNS = ("ts", "sensor_id", "speeds")


def parse_fields(lines: DataFrame, line_col: str = "line_text") -> DataFrame:
    """Add ``ts``, ``sensor_id`` and ``speeds``, each null if it is missing or unparseable."""
    raw_ts, raw_sensor_id, raw_speeds = (get("fields", index) for index in range(3))
    reading = struct(
        wire.parse_timestamp(raw_ts).alias("ts"),
        raw_sensor_id.alias("sensor_id"),
        wire.parse_speeds(raw_speeds).alias("speeds"),
    )
    # The generator blocks predicate pushdown, so each line is parsed only once no matter how many
    # downstream filters reference its fields.
    tokenized = lines.withColumn("fields", wire.split_line(line_col))
    return tokenized.select("*", inline(array(reading))).drop("fields")


def parse_lines(
    lines: DataFrame,
    line_col: str = "line_text",
    *,
    integer_ids: bool = False,
    strict: bool = False
) -> DataFrame:
    """Add the typed reading (``ts``, ``sensor_id``, ``speeds``) and ``error`` to each line.

    ``error`` is null for a well-formed line. Otherwise the reading is null and ``error`` is the
    first that applies of ``too_short``, ``bad_time``, ``bad_speed`` and, with ``integer_ids``,
    ``bad_sensor``. Speeds stay in m/s and are not validated. With ``strict``, a malformed line
    fails the query.
    """
    sensor_id = wire.parse_integer_id("sensor_id") if integer_ids else col("sensor_id")
    error = (
        when(isnull("sensor_id"), "too_short")
        .when(isnull("ts"), "bad_time")
        .when(isnull("speeds"), "bad_speed")
        .when(sensor_id.isNull(), "bad_sensor")
    )
    parsed = parse_fields(lines, line_col).withColumns(
        {"sensor_id": sensor_id, "error": error}
    )
    well_formed = isnull("error")
    if strict:
        failure = raise_error(
            format_string("malformed line (%s): %s", "error", line_col)
        )
        return parsed.filter(when(well_formed, True).otherwise(failure))
    return parsed.withColumns(
        {name: when(well_formed, col(name)) for name in READING_COLUMNS}
    )


def is_accepted() -> Column:
    """Return whether a parsed line passes validation; malformed lines have null speeds and fail."""
    return has_valid_speeds("speeds")


def rewrite_in_kmh(lines: DataFrame, line_col: str = "line_text") -> DataFrame:
    """Keep accepted lines and add ``line_kmh``: the raw timestamp and sensor ID, speeds in km/h."""
    speeds = transform(
        "speeds", lambda speed: wire.format_shortest_decimal(to_kmh(speed))
    )
    rewritten = concat_ws(
        wire.SEPARATOR, substring_index(line_col, wire.SEPARATOR, 2), speeds
    )
    accepted = parse_lines(lines, line_col).filter(is_accepted())
    return accepted.select(*lines.columns, rewritten.alias("line_kmh"))


def count_sensor_id_variants(parsed: DataFrame) -> DataFrame:
    """Count well-formed lines per raw sensor ID and report which IDs parse to the same integer."""
    variant_counts = (
        parsed.filter("error IS NULL")
        .groupBy(col("sensor_id").alias("sensor_text"))
        .agg(count("*").alias("n_lines"))
        .select(
            "sensor_text",
            wire.parse_integer_id("sensor_text").alias("sensor_int"),
            "n_lines",
        )
    )
    # Partition non-integer IDs by their raw text; a null key would send them all to one task.
    sensor_window = Window.partitionBy(
        expr("coalesce(string(sensor_int), sensor_text)")
    )
    is_integer = isnotnull("sensor_int")
    return variant_counts.withColumns(
        {
            "n_spellings": when(is_integer, count("*").over(sensor_window)),
            "n_lines_merged": when(is_integer, F.sum("n_lines").over(sensor_window)),
        }
    )
