"""Incremental aggregates maintained in a stored table rather than in streaming state.

A streaming aggregation has a single sink, and a batch load has no streaming state. Jobs that also
write quarantine or audit output from the same read therefore keep their aggregates in the output
table and look up the keys affected by each batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from roadpace.operators.means import merged_mean_aggs, route_means
from roadpace.session import cached
from roadpace.sources.outputs import ROUTE_MEANS, SENSOR_MEANS, Table
from roadpace.sources.store import Store


def merge_into(
    store: Store, table: Table, partials: DataFrame, merge_aggs: Sequence[Column]
) -> None:
    """Merge a batch's partial aggregates with the stored ones and upsert the result.

    ``merge_aggs`` must reduce the rows for each key to a single row with the same columns.
    """
    if not store.has(table):
        store.append(table, partials)
        return
    with cached(partials):
        existing = store.lookup(table, partials.select(*table.key))
        store.upsert(
            table, existing.unionByName(partials).groupBy(*table.key).agg(*merge_aggs)
        )


def merge_sensor_means(store: Store, means: DataFrame, *extra_aggs: Column) -> None:
    """Merge a batch's window means, and any ``extra_aggs``, into the ``sensor_means`` table."""
    merge_into(store, SENSOR_MEANS, means, [*extra_aggs, *merged_mean_aggs()])


def refresh_route_means(store: Store) -> None:
    """Recompute ``route_means`` for windows whose sensor means changed in the current commit."""
    store.upsert(ROUTE_MEANS, route_means(store.touched(SENSOR_MEANS, "window_start")))
