"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    left,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from roadpace.functions.columns import ColumnOrName, as_column

# Default duration of time windows and trailing window frames.
WINDOW_S = 30

HOUR_S = 3_600
DAY_S = 86_400
MS_PER_S = 1_000
US_PER_MS = 1_000
US_PER_S = 1_000_000

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_us(instant: str) -> int:
    """Convert an ISO-8601 instant such as ``2025-03-11T23:00:17Z`` to epoch microseconds."""
    parsed = datetime.fromisoformat(instant)
    if parsed.tzinfo is None:
        raise ValueError(f"{instant!r} needs a zone, such as Z or +01:00")
    return (parsed - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def floor_div(value: ColumnOrName, divisor: int | Column) -> Column:
    """Compute exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def window_index(ts: ColumnOrName, width_s: int) -> Column:
    """Return the index of the epoch-aligned window containing ``ts``."""
    return floor_div(unix_seconds(ts), width_s)


def window_start(ts: ColumnOrName, width_s: int, anchor_us: int = 0) -> Column:
    """Return the start of the tumbling window containing ``ts``, aligned to ``anchor_us``."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros - anchor_us, width_s * US_PER_S))


def plus_seconds(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("long") * US_PER_S)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(ts, DAY_S).cast("int"))


def assume_utc(ts_ntz: ColumnOrName) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    micros = timestamp_diff("MICROSECOND", expr(_EPOCH_NTZ), ts_ntz)
    return timestamp_micros(micros)


def format_iso_instant(ts: ColumnOrName) -> Column:
    """Format ``ts`` as ISO-8601 UTC with the fewest fractional digits (0, 3 or 6) that are exact."""
    ts_ntz = timestamp_add("SECOND", unix_seconds(ts), expr(_EPOCH_NTZ))
    micros = pmod(unix_micros(ts), US_PER_S)
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    fraction_length = when(micros == 0, 0).when(micros % 1000 == 0, 4).otherwise(7)
    date_time = replace(ts_ntz.cast("string"), lit(" "), lit("T"))
    return concat(date_time, left(fraction, fraction_length), lit("Z"))
