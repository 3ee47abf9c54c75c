"""Full-refresh exports; a rerun overwrites them atomically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roadpace.functions.reports import route_line, sensor_line
from roadpace.operators.means import route_means
from roadpace.sources.outputs import Table
from roadpace.sources.reports import replace_report
from roadpace.sources.store import Store

REPORT_ROWS = Table("report_rows")


def save_table(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table under ``output`` with ``df`` and return the stored table."""
    store = Store(df.sparkSession, output)
    table = Table(name, partition_by=partition_by)

    def overwrite_table() -> None:
        store.start_over(table)
        store.append(table, df)

    store.commit(overwrite_table)
    return store.read(table)


def write_report(means: DataFrame, output: str) -> DataFrame:
    """Write sensor means and their route means as text to ``report``, partitioned by ``kind``.

    Returns the ``report_rows`` table, which stores each line with its source values.
    """
    sensor_rows = means.select(
        lit("sensor").alias("kind"),
        "window_start",
        "sensor_id",
        "avg_speed",
        sensor_line(),
    )
    route_rows = route_means(means).select(
        lit("route").alias("kind"),
        "window_start",
        expr("route_avg AS avg_speed"),
        route_line(),
    )
    store = Store(means.sparkSession, output)

    def overwrite_report() -> None:
        store.start_over(REPORT_ROWS)
        store.append(
            REPORT_ROWS, sensor_rows.unionByName(route_rows, allowMissingColumns=True)
        )
        replace_report(store.written(REPORT_ROWS), output, "report", "kind")

    store.commit(overwrite_report)
    return store.read(REPORT_ROWS)
