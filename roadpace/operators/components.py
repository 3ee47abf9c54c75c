"""Distributed connected components using iterative graph contraction.

Each task computes the components of its own partition of edges. Nodes that appear in multiple
partitions link their local roots, and those links form the smaller graph for the next level. Each
level is materialized to shared storage.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpace.operators.kernels import label_components
from roadpace.session import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with a representative node of its ``component``."""
    return _contract_graph(edges, edges_per_task, level=0)


def _contract_graph(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    edges = materialize(edges, "edges")
    n_tasks = math.ceil(edges.count() / edges_per_task)
    local_roots = materialize(
        _merge_within_partitions(edges, n_tasks, level), "components"
    )
    if n_tasks <= 1:
        return local_roots.withColumnRenamed("root", "component")
    labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    root_edges = local_roots.join(labels, "node").filter("root != component")
    root_edges = root_edges.selectExpr("root AS a", "component AS b").distinct()
    root_labels = _contract_graph(root_edges, edges_per_task, level + 1).toDF(
        "component", "merged"
    )
    return labels.join(root_labels, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _merge_within_partitions(edges: DataFrame, n_tasks: int, level: int) -> DataFrame:
    """Map each node to the ``root`` of its local component within each partition of edges.

    Roots are chosen by a hash salted with the level, so each level eliminates a constant fraction
    of nodes regardless of graph topology. Range partitioning colocates a node's edges while
    spreading high-degree nodes across multiple partitions.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[col] for col in ("low", "high") for batch in batches]
            )
            nodes = endpoints.sort().field("node").unique()
            node_indices = pc.index_in(endpoints.field("node"), nodes).to_numpy()
            roots = label_components(*np.split(node_indices, 2), len(nodes))
            yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})

    a, b = (
        f"named_struct('rank', xxhash64({col}, {level}), 'node', {col})" for col in "ab"
    )
    ranked = edges.selectExpr(f"least({a}, {b}) AS low", f"greatest({a}, {b}) AS high")
    if n_tasks > 1:
        ranked = ranked.repartitionByRange(n_tasks, "high.rank", "low.rank")
    else:
        ranked = ranked.coalesce(1)
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(label_partition, f"node {node_type}, root {node_type}")
