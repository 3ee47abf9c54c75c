"""Load gateway logs into a typed readings table partitioned by UTC date."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, when

from roadpace.functions.times import utc_date
from roadpace.jobs.screening import quarantine_and_process
from roadpace.operators.lines import is_accepted, parse_lines
from roadpace.session import materialize
from roadpace.sources.logs import read_logs
from roadpace.sources.outputs import QUARANTINE, Table
from roadpace.sources.store import Store

READINGS = Table("readings", partition_by=("event_date",))
FILES = Table("files", key=("file_name",))


def load_logs(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load well-formed lines from the text files in a folder and quarantine malformed lines.

    No other cleaning is applied. A rerun overwrites the tables. Returns the stored readings.
    """
    return load_lines(read_logs(spark, folder), output)


def load_lines(lines: DataFrame, output: str) -> DataFrame:
    """Load a DataFrame with a ``line_text`` column in the same way as ``load_logs``."""
    store = Store(lines.sparkSession, output)

    def write_tables() -> None:
        store.start_over(READINGS, QUARANTINE)
        quarantine_and_process(
            parse_lines(lines), store, partial(append_readings, store), bounded=False
        )
        store.state["load_id"] = uuid.uuid4().hex

    store.commit(write_tables)
    return store.read(READINGS)


def load_whole_files(lines: DataFrame, output: str) -> DataFrame:
    """Load each file's accepted lines, rejecting the whole file if any line is malformed.

    Previously loaded files are skipped, while rejected files are revalidated. Returns the
    ``files`` table, with each file's load status and the first malformed line of rejected files.
    """
    store = Store(lines.sparkSession, output)
    if store.has(FILES):
        lines = lines.join(store.read(FILES).filter("loaded"), "file_name", "left_anti")

    def write_tables() -> None:
        # Materialize so that validation and loading see exactly the same lines.
        parsed = materialize(parse_lines(lines).drop("line_text"), "parsed")
        store.upsert(FILES, _summarize_files(parsed))
        valid_files = store.written(FILES).filter("loaded")
        accepted = parsed.filter(is_accepted()).drop("error")
        append_readings(store, accepted.join(valid_files, "file_name", "left_semi"))

    store.commit(write_tables)
    return store.read(FILES)


def _summarize_files(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count(error) AS n_malformed"),
        expr("min(line_id) FILTER (WHERE error IS NOT NULL) AS first_bad_line_id"),
        expr("count(error) = 0 AS loaded"),
        when(count("error") == 0, count_if(is_accepted()))
        .otherwise(0)
        .alias("n_loaded"),
    )


def append_readings(store: Store, readings: DataFrame) -> None:
    """Append to the ``readings`` table, partitioned by UTC date."""
    store.append(READINGS, readings.select(utc_date("ts").alias("event_date"), "*"))
