"""Test connected components on graphs far larger than the per-task edge limit."""

import random

import pytest

from colophon.operators.components import connected_components
from tests import brute_force
from tests.helpers import measure_job_cost, make_df

RNG = random.Random(5)
GRAPHS = {
    "sorted chain": [(n, n + 1) for n in range(3000)],
    "hub": [(0, n) for n in range(2000)] + [(n, n + 5000) for n in range(0, 2000, 2)],
    "sparse": [(RNG.randrange(4000), RNG.randrange(4000)) for _ in range(3000)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "nothing": [],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_union_find(spark, many_tasks, shape):
    edges = [(f"{src:05d}", f"{dst:05d}") for src, dst in GRAPHS[shape]]
    edges_df = make_df(spark, edges, "src string, dst string")

    rows = connected_components(edges_df, task_edges=200).collect()

    nodes_by_component = {}
    for node, component in rows:
        nodes_by_component.setdefault(component, set()).add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )
    assert len(rows) == sum(map(len, nodes_by_component.values()))
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_small_graph_uses_few_tasks_despite_many_shuffle_partitions(
    spark, many_tasks, configure
):
    configure({"spark.sql.shuffle.partitions": "50"})
    edges_df = make_df(spark, GRAPHS["sorted chain"], "src bigint, dst bigint")

    result_df, _, num_tasks = measure_job_cost(
        spark, lambda: connected_components(edges_df, num_edges=3000)
    )

    components = dict(result_df.collect())
    assert len(components) == 3001 and len(set(components.values())) == 1
    assert num_tasks <= spark.sparkContext.defaultParallelism
