"""Road network graph algorithms, tested on graphs that take many iterations to converge."""

import random
from collections import defaultdict
from itertools import pairwise

from roadpace.operators.components import connected_components
from roadpace.operators.roads import compute_paths_to_exit
from tests.compare import assert_rows_equal
from tests.tables import make_df


def test_connected_components_spanning_partitions(spark, many_partitions):
    node_ids = [f"n{n}" for n in random.Random(6).sample(range(10_000), 600)]
    expected = [
        node_ids[start:end] for start, end in pairwise([0, 400, 500, 597, 599, 600])
    ]
    chain, cycle, star, pair, self_loop = expected
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(reversed(pair)),
        (self_loop[0], self_loop[0]),
    ]
    actual = defaultdict(list)
    graph = spark.createDataFrame(edges, ["a", "b"])
    for node, component in connected_components(
        graph, edges_per_task=len(edges) // 6
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_paths_to_exit_with_long_chain_and_cycle(spark):
    chain = [(n, 0, n - 1 if n else None, 100, 50) for n in range(70)]
    cycle = [(100, 1, 101, 100, 50), (101, 1, 102, 100, 50), (102, 1, 100, 100, 50)]
    sites = make_df(spark, "sensor_sites", [*chain, *cycle, (103, 1, 100, 100, 50)])
    means = spark.range(1, 200).selectExpr("id AS sensor_id", "36D AS avg_speed")
    expected = [(n, 0, n + 1, 100 * (n + 1), 10.0 * n, 1) for n in range(70)]
    assert_rows_equal(
        compute_paths_to_exit(means, sites),
        expected + [(n, *[None] * 5) for n in range(100, 104)],
    )
