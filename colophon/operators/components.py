"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk 2018).

Each task merges the nodes connected within its partition of the edges. A node that appears in
several partitions creates edges between their local components, and these edges form the next, much
smaller graph. Chains of any length take a logarithmic number of iterations, and the edges of a
high-degree node are distributed across tasks like any others.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.batches import rebatch
from colophon.lineage import materialize
from colophon.operators.skew import skew_join

EDGES_PER_TASK = 1_000_000


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _merge_locally(
    batches: Iterable[pa.RecordBatch], seed: int, task_edges: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, task_edges):
        endpoints = pa.concat_arrays([batch["src"], batch["dst"]]).dictionary_encode()
        hashes = pd.util.hash_array(np.asarray(endpoints.dictionary), categorize=False)
        # Choose roots at random; in name order a sorted chain would lose one node per iteration.
        order = np.argsort(pd.util.hash_array(hashes + np.uint64(seed)))
        nodes = endpoints.dictionary.take(order)
        src, dst = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(label_local_components(src, dst, len(nodes))),
                "at_home": np.bincount(src, minlength=len(nodes)) > 0,
            }
        )


def _limit_partitions(df: DataFrame, num_tasks: int | None) -> DataFrame:
    """Coalesce to the larger of ``num_tasks`` and the default parallelism, if ``num_tasks`` is set."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(num_tasks, parallelism)) if num_tasks else df


def _contract_graph(
    edges: DataFrame, num_tasks: int | None, seed: int, task_edges: int
) -> DataFrame:
    """Run one contraction, returning each ``node`` with its ``component`` and local ``roots``.

    Even a high-degree node has at most one root per batch of edges.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    )
    partition_args = [num_tasks] if num_tasks else []
    partitioned_edges = symmetric_edges.repartitionByRange(
        *partition_args, "src", "dst"
    )
    merge = partial(_merge_locally, seed=seed, task_edges=task_edges)
    contracted = (
        partitioned_edges.sortWithinPartitions(
            "src", "dst"
        )  # Keep batches deterministic on retry.
        .mapInArrow(merge, f"node {node_type}, root {node_type}, at_home boolean")
        .groupBy("node")
        .agg(
            F.min(F.when(F.col("at_home"), F.col("root"))).alias("component"),
            F.collect_set("root").alias("roots"),
        )
    )
    return materialize(_limit_partitions(contracted, num_tasks))


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Propagate component labels from a later iteration to the nodes of the previous one."""
    merged = skew_join(
        earlier, later.toDF("component", "merged"), ["component"], "left"
    )
    return merged.select("node", F.coalesce("merged", "component").alias("component"))


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK, num_edges: int | None = None
) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the undirected ``(src, dst)`` edges.

    ``component`` is an arbitrary representative node. If ``num_edges`` is given, the first
    iteration derives its partition count from the edge count, as later iterations do, instead of
    using the session's shuffle partitions.
    """
    iteration_labels: list[DataFrame] = []
    num_tasks = None
    if num_edges is not None:
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(math.ceil(2 * num_edges / task_edges), parallelism)
    while num_tasks != 0:
        contracted = _contract_graph(
            edges, num_tasks, len(iteration_labels), task_edges
        )
        iteration_labels.append(contracted.select("node", "component"))
        component_edges = contracted.select(
            "component", F.explode("roots").alias("root")
        )
        component_edges = component_edges.where(F.col("component") != F.col("root"))
        num_tasks = math.ceil(2 * component_edges.count() / task_edges)
        endpoints = F.least(*component_edges.columns).alias("src"), F.greatest(
            *component_edges.columns
        ).alias("dst")
        edges = _limit_partitions(
            component_edges.select(*endpoints).distinct(), num_tasks
        )
    return reduce(_propagate_labels, reversed(iteration_labels))
