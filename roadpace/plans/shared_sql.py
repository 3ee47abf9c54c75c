"""DuckDB table expressions from which the SQL beside the queries is put together."""


def window_sql(
    ts: str = "ts", width_s: int | str = 30, anchor_us: int | str = 0
) -> str:
    """SQL for the start of the window that holds ``ts``."""
    width_us = f"({width_s} * 1000000::BIGINT)"
    past_start = (
        f"((epoch_us({ts}) - {anchor_us}) % {width_us} + {width_us}) % {width_us}"
    )
    return f"make_timestamp(epoch_us({ts}) - {past_start})"


ACCEPTED_SQL = """coalesce(
    len(speeds) > 0 AND len([s FOR s IN speeds IF s > 0 AND NOT isnan(s)]) = len(speeds), false)"""

# Turns the table ``valid`` into ``single``, with one row per speed.
SINGLE_SPEEDS_SQL = f"""
single AS (
    SELECT *, {window_sql()} AS window_start, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
           unnest(speeds) AS mps, unnest(speeds) * 3.6::DOUBLE AS kmh,
           (generate_subscripts(speeds, 1) - 1)::INT AS pos
    FROM valid)"""

READINGS_SQL = f"""
readings AS (
    SELECT seq, make_timestamp(epoch_us(ts)) AS ts, sensor_id, speeds,
           make_timestamp(epoch_us(arrival_ts)) AS arrival_ts
    FROM sensor_readings),
valid AS (FROM readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND {ACCEPTED_SQL}),
{SINGLE_SPEEDS_SQL}"""

EVENTS_SQL = """
usable AS (
    SELECT sensor_id, ts_ms, make_timestamp(ts_ms * 1000) AS ts, speed_kmh AS kmh
    FROM speed_events
    WHERE sensor_id IS NOT NULL AND ts_ms BETWEEN -(1::BIGINT << 52) AND 1::BIGINT << 52
        AND isfinite(speed_kmh) AND speed_kmh > 0)"""

TOPIC_LINES_SQL = """(
    SELECT topic, partition_no, record_offset, make_timestamp(epoch_us(record_ts)) AS record_ts,
           decode(record_key, 'replace') AS record_key, decode(record_value, 'replace') AS line_text
    FROM topic_records WHERE topic = 'Sensoren')"""


def event_means_sql(width_s: int) -> str:
    """SQL for the table ``means``: the mean of ``speed_events`` per window and sensor."""
    return f"""{EVENTS_SQL},
    means AS (
        SELECT {window_sql(width_s=width_s)} AS window_start, sensor_id, avg(kmh) AS avg_speed
        FROM usable GROUP BY ALL)"""


def parsed_sql(lines: str) -> str:
    """SQL for the table ``parsed``: the rows of ``lines`` with their reading or ``error``."""
    return rf"""
    fields AS (SELECT *, string_split(rtrim(line_text, ';'), ';') AS f FROM {lines}),
    times AS (
        SELECT *, regexp_extract(
            f[1],
            '^(\d\d\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{{1,9}}))?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))$',
            ['wall', 'fraction', 'sign', 'hours', 'minutes']) AS t,
            ('0' || t['hours'])::BIGINT * 60 + ('0' || t['minutes'])::BIGINT AS zone_minutes,
            [regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR s IN f[3:]] AS texts
        FROM fields),
    typed AS (
        SELECT *,
            make_timestamp(
                epoch_us(try_cast(t.wall AS TIMESTAMP)) + rpad(t.fraction, 6, '0')::BIGINT
                - if(t.sign = '-', -1, 1) * zone_minutes * 60000000) AS instant,
            CASE
                WHEN coalesce(len(f), 0) < 2 THEN 'too_short'
                WHEN instant IS NULL OR zone_minutes > 1080 THEN 'bad_time'
                WHEN len([s FOR s IN texts IF NOT regexp_full_match(
                    s, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)')]) > 0
                THEN 'bad_speed'
            END AS error
        FROM times),
    parsed AS (
        SELECT * EXCLUDE (t, zone_minutes, texts, instant),
            if(error IS NULL, instant, NULL) AS ts,
            if(error IS NULL, f[2], NULL) AS sensor_id,
            if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS INT), NULL) AS sensor_int,
            if(error IS NULL, [try_cast(s AS DOUBLE) FOR s IN texts], NULL) AS speeds
        FROM typed)"""


def frames_sql(speeds: str = "single", width_ms: int = 30_000) -> str:
    """SQL for the tables ``frames`` and ``alerts``: the moving means of ``speeds`` and their range.

    ``place`` leaves a billion positions for the speeds of each millisecond, and as many between.
    """
    frame = f"""(PARTITION BY sensor_id ORDER BY place
        RANGE BETWEEN {(2 * width_ms - 1) * 10**9} PRECEDING AND CURRENT ROW)"""
    return f"""
    placed AS (
        SELECT *, ts_ms::HUGEINT * {2 * 10**9}
            + row_number() OVER (PARTITION BY sensor_id, ts_ms ORDER BY seq, pos) AS place
        FROM {speeds}),
    moving AS (
        SELECT *, count(*) OVER w AS n_speeds, avg(kmh) OVER w AS avg_speed
        FROM placed WINDOW w AS {frame}),
    frames AS (
        SELECT *, min(avg_speed) OVER w AS min_speed, max(avg_speed) OVER w AS max_speed,
               max_speed - min_speed AS speed_difference
        FROM moving WINDOW w AS {frame}),
    alerts AS (FROM frames WHERE round(speed_difference, 6) > 20 AND NOT isnan(speed_difference))"""
