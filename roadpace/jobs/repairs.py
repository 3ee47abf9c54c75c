"""Recover quarantined log lines that have only formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    isnotnull,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from roadpace.functions.wire import SEPARATOR
from roadpace.jobs.log_files import append_readings
from roadpace.operators.lines import READING_COLUMNS, is_accepted, parse_lines
from roadpace.session import cached
from roadpace.sources.outputs import QUARANTINE, Table
from roadpace.sources.store import Store

REPAIRS = Table("repairs")


def repair_line(line_col: str) -> Column:
    """Fix known formatting errors introduced by text editors and spreadsheets.

    Strips leading spaces and zero-width characters, and restores the separator in lines delimited
    only by commas. In the speed fields, drops empty values, strips the `` m/s`` suffix and converts
    decimal commas. No other repairs are attempted.
    """
    text = regexp_replace(line_col, "^[ \u200b\ufeff]+", "")
    text = when(text.contains(SEPARATOR), text).otherwise(
        translate(text, ",", SEPARATOR)
    )
    fields = split(text, SEPARATOR)
    speeds = transform(
        F.filter(fields, lambda field, index: (index >= 2) & (field != "")),
        lambda field: translate(regexp_replace(field, r" m/s\z", ""), ",", "."),
    )
    return array_join(concat(F.slice(fields, 1, 2), speeds), SEPARATOR)


def repair_quarantine(
    spark: SparkSession, quarantine_output: str, readings_output: str
) -> DataFrame:
    """Repair a load's quarantined lines and append the recovered ones to the stored readings.

    The two output folders are usually the same. Lines that are still malformed stay in quarantine
    unchanged. Returns the ``repairs`` table: each line's ``outcome`` (``recovered``, ``dropped``
    by cleaning, or ``malformed``) and its repaired reading. The repair is idempotent per load, so
    a rerun adds no duplicates, even after a crash.
    """
    source = Store(spark, quarantine_output)
    load_id = source.state.get("load_id")
    if load_id is None:
        raise ValueError(f"{quarantine_output} holds no load of log lines")
    if source.state.get("repaired") == load_id:
        return source.read(REPAIRS)
    lines = source.read(QUARANTINE)
    lineage_columns = [
        name for name in lines.columns if name not in ("line_text", "reason")
    ]
    outcome = when(isnotnull("error"), "malformed").when(is_accepted(), "recovered")
    reparsed = parse_lines(
        lines.withColumn("mended", repair_line("line_text")), "mended"
    )

    def append_recovered_readings(store: Store) -> None:
        append_readings(
            store,
            repair_results.filter("outcome = 'recovered'").select(*READING_COLUMNS),
        )
        store.state.setdefault("recovered", {})[quarantine_output] = load_id

    def rewrite_quarantine_and_repairs(store: Store) -> None:
        store.start_over(QUARANTINE, REPAIRS)
        store.append(
            QUARANTINE,
            repair_results.filter("outcome = 'malformed'").select(*lines.columns),
        )
        store.append(
            REPAIRS,
            repair_results.select(*lineage_columns, "outcome", *READING_COLUMNS),
        )
        store.state["repaired"] = load_id

    with cached(
        reparsed.withColumn("outcome", outcome.otherwise("dropped"))
    ) as repair_results:
        target = Store(spark, readings_output)
        if load_id not in target.state.get("recovered", {}).values():
            target.commit(lambda: append_recovered_readings(target))
        source = Store(spark, quarantine_output)
        source.commit(lambda: rewrite_quarantine_and_repairs(source))
    return source.read(REPAIRS)
