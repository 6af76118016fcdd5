"""Find the bridges (cut edges) of a graph and the node weight that each would disconnect.

Only spanning forest edges can be bridges. An Euler tour of each tree traverses every edge twice and
visits exactly one side of the edge in between, so differences of cumulative sums along the tour
give each side's weight (Tarjan and Vishkin 1985). Each non-tree edge XORs the same 64-bit hash into
both endpoints; if the hashes on one side cancel out, no other edge crosses that cut (Pritchard and
Thurimella 2011). No component is ever collected, and the number of iterations is logarithmic in
the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.lineage import materialize, materialize_and_count
from colophon.operators.components import connected_components
from colophon.operators.skew import skew_join, add_row_numbers, union_by_name


def build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return an acyclic subset of the ``(src, dst)`` edges with the same connected components.

    Uses Boruvka's algorithm: in each iteration every tree selects its smallest outgoing edge, which
    at least halves the number of trees.
    """
    forest_parts = [edges.limit(0)]
    active_edges, num_edges = materialize_and_count(
        edges.select(F.struct("src", "dst").alias("link"), "src", "dst")
    )
    while num_edges:
        min_edges = materialize(
            active_edges.withColumn("tree", F.explode(F.array("src", "dst")))
            .groupBy("tree")
            .agg(F.min(F.struct("link", "src", "dst")).alias("edge"))
            .select("edge.*")
            .distinct()
        )
        forest_parts.append(min_edges.select("link.*"))
        trees = connected_components(min_edges.drop("link"))
        for endpoint in ("src", "dst"):
            labelled_edges = skew_join(
                active_edges, trees.toDF(endpoint, "tree"), [endpoint]
            )
            active_edges = labelled_edges.withColumn(endpoint, F.col("tree")).drop(
                "tree"
            )
        active_edges, num_edges = materialize_and_count(
            active_edges.filter(F.col("src") != F.col("dst"))
        )
    return union_by_name(forest_parts)


def _build_euler_tour(forest: DataFrame, node_totals: DataFrame) -> DataFrame:
    """Build each tree's Euler tour: one step ``id`` per edge and direction, with its ``next`` step.

    A tour ends on its last return to the tree's root. Exactly one step into each node holds that
    node's ``weight`` and ``mark`` (the XOR of its non-tree edge hashes).
    """
    both_directions = F.stack(F.lit(2), "src", "dst", "dst", "src").alias(
        "node", "origin"
    )
    steps = forest.select(F.struct("src", "dst").alias("link"), both_directions)
    steps = add_row_numbers(
        steps.withColumn("place", F.struct("node", "origin")), "place"
    )
    roots = connected_components(forest).filter(F.col("node") == F.col("component"))
    nodes = (
        steps.groupBy("node")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .join(roots, "node", "left")
        .join(node_totals, "node", "left")
    )
    # After entering a node by one edge, the tour leaves by the next edge in its adjacency list.
    is_last = F.col("id") == F.col("last")
    next_adjacent_id = F.when(~is_last, F.col("id") + 1).when(
        F.isnull("component"), F.col("first")
    )
    value_columns = [
        F.zeroifnull(F.when(is_last, F.col(key))).alias(key)
        for key in ("weight", "mark")
    ]
    incoming_steps = skew_join(steps, nodes, ["node"]).select(
        "id", "link", next_adjacent_id.alias("by"), *value_columns
    )
    step_pairs = steps.groupBy("link").agg(
        F.min("id").alias("one"), F.max("id").alias("other")
    )
    reverse_steps = step_pairs.select(
        F.stack(F.lit(2), "one", "other", "other", "one").alias("by", "next")
    )
    return union_by_name(
        [
            incoming_steps.join(reverse_steps, "by"),
            incoming_steps.filter(F.isnull("by")),
        ]
    ).drop("by")


def _compute_suffix_aggregates(steps: DataFrame) -> DataFrame:
    """Compute each step's suffix sum of ``weight`` and XOR of ``mark`` by pointer doubling."""
    steps, _ = materialize_and_count(steps.select("id", "next", "weight", "mark"))
    while not steps.dropna(subset="next").isEmpty():
        advanced_steps = steps.join(
            steps.toDF("next", "after", "more_weight", "more_mark"), "next"
        ).select(
            "id",
            F.col("after").alias("next"),
            (F.col("weight") + F.col("more_weight")).alias("weight"),
            F.col("mark").bitwiseXOR(F.col("more_mark")).alias("mark"),
        )
        steps, _ = materialize_and_count(
            advanced_steps.union(steps.filter(F.isnull("next")).hint("rebalance"))
        )
    return steps


def find_bridges(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(src, dst, side)`` for each edge whose removal splits its component.

    ``side`` is the total weight of one of the two parts. ``edges`` must be undirected, distinct and
    free of self-loops. ``weights`` holds non-negative integers as ``(node, weight)``; missing nodes
    have weight 0. There are no false negatives, and each non-bridge edge has a false positive
    probability of one in 2**64.
    """
    forest, _ = materialize_and_count(build_spanning_forest(edges))
    non_tree_hashes = edges.join(forest, ["src", "dst"], "anti").select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.xxhash64("src", "dst").alias("mark"),
    )
    aggregates = F.sum("weight").alias("weight"), F.bit_xor("mark").alias("mark")
    steps = materialize(
        _build_euler_tour(
            forest,
            union_by_name([weights, non_tree_hashes]).groupBy("node").agg(*aggregates),
        )
    )
    return (
        steps.select("id", "link")
        .join(_compute_suffix_aggregates(steps), "id")
        .groupBy("link")
        .agg(
            (F.max("weight") - F.min("weight")).alias("side"),
            F.bit_xor("mark").alias("mark"),
        )
        .filter(F.col("mark") == 0)
        .select("link.*", "side")
    )
