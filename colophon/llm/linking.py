"""Cluster shingle sets from candidate buckets without enumerating every pair in a bucket.

Two items are linked if they share a bucket and the Jaccard similarity of their full sets meets the
threshold. Clusters are the connected components of this graph, computed in two steps:

1. Compare each bucket's most typical member (the pivot) with the others. This is linear in the
   bucket size and resolves near-duplicate clusters of any size.
2. Run an exact comparison on buckets that still span multiple components. Members that share too
   few shingles with other components cannot match and are pruned, which removes collisions caused
   by boilerplate. The rest are compared in bounded-size tiles that emit only component merges.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.batches import Runs, map_groups, split_groups, to_list_array
from colophon.llm.hashing import ShingleSets, rebatch_by_text_size
from colophon.llm.staging import Stage
from colophon.operators.components import connected_components, label_local_components
from colophon.operators.skew import skew_join

BLOCK_ITEMS = 512
"""Target items per block (half a tile). An item larger than ``ITEM_SHINGLES`` counts as several."""
ITEM_SHINGLES = 1024

_MATRIX_COLUMNS = 4096


def meets_jaccard_threshold(overlap, size_sum, threshold: float):
    """Check Jaccard similarity from two sets' overlap and summed size; takes columns or arrays."""
    return overlap >= threshold * (size_sum - overlap) - 1e-9


def deduplicate_by_digest(occurrences: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per ``digest`` and assign it a unique ``item`` ID.

    Stage the result before reusing it, because the IDs are generated as rows are written.
    """
    other_cols = [
        name for name in occurrences.columns if name not in ("digest", "doc_id")
    ]
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("anonymous"), "doc_id", *other_cols)
    )
    return (
        occurrences.groupBy("digest")
        .agg(first_row.alias("first"))
        .select(F.monotonically_increasing_id().alias("item"), "digest", "first.*")
        .drop("anonymous")
    )


def find_bucket_collisions(items: DataFrame, buckets_col: str) -> DataFrame:
    """Return ``(item, bucket, crowd)`` for multi-item buckets; ``crowd`` is the bucket size."""
    postings = items.select("item", F.explode(buckets_col).alias("bucket"))
    bucket_sizes = (
        postings.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return skew_join(postings, bucket_sizes, ["bucket"])


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(item, size, shingles)`` for each ``(item, text)`` row."""

    def shingle_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            sets = ShingleSets.of_texts(chunk["text"], width)
            shingles = to_list_array(sets.values, sets.sizes)
            yield pa.record_batch(
                {"item": chunk["item"], "size": sets.sizes, "shingles": shingles}
            )

    return texts.select("item", "text").mapInArrow(
        shingle_partition, "item long, size long, shingles array<long>"
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(src, dst)`` edges for ``(item, pivot)`` pairs that meet the Jaccard threshold."""
    pivots = sets.toDF("pivot", "pivot_size", "pivot_shingles")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles"))
    return (
        skew_join(skew_join(pairs, sets, ["item"]), pivots, ["pivot"])
        .filter(
            meets_jaccard_threshold(
                overlap, F.col("size") + F.col("pivot_size"), threshold
            )
        )
        .select(F.col("item").alias("src"), F.col("pivot").alias("dst"))
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component."""
    shared_keys = (
        df.groupBy(key).agg(_has_multiple_components()).filter("mixed").select(key)
    )
    return skew_join(df, shared_keys, [key], "semi")


def _prune_bucket_members(
    members: DataFrame, sets: DataFrame, threshold: float, stage: Stage
) -> DataFrame:
    """Keep bucket members that could still match a member of another component.

    ``reach`` counts an item's shingles that also occur in other components, which is an upper bound
    on its overlap with any of their members.
    """
    member_sets = skew_join(
        sets, members.select("item", "component").distinct(), ["item"]
    )
    shingles = member_sets.select(
        "item", "size", "component", F.explode("shingles").alias("shingle")
    )
    overlap_bounds = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("item", "size")
        .agg(F.count("*").alias("reach"))
    )
    candidates = overlap_bounds.filter(
        meets_jaccard_threshold(
            F.col("reach"), F.col("size") + F.col("reach"), threshold
        )
    )
    members = stage(skew_join(members, candidates, ["item"]))
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return (
        skew_join(members, min_sizes, ["bucket"])
        .filter(
            meets_jaccard_threshold(
                F.col("reach"), F.col("size") + F.col("smallest"), threshold
            )
        )
        .select("bucket", "item", "component", "size")
    )


def _assign_tiles(members: DataFrame, block_items: int) -> DataFrame:
    """Assign members to tiles so that every cross-component pair in a bucket shares a tile.

    A bucket's largest component gets dedicated blocks, which are not paired with each other.
    Buckets with identical members are deduplicated.
    """
    load = F.sum(F.ceil(F.col("size") / ITEM_SHINGLES)).alias("load")
    component_stats = members.groupBy("bucket", "component").agg(
        load, F.bit_xor(F.xxhash64("item")).alias("roster")
    )
    tile_plans = component_stats.groupBy("bucket").agg(
        F.bit_xor("roster").alias("roster"),
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.ceil(F.max("load") / block_items).alias("inner"),
        F.ceil((F.sum("load") - F.max("load")) / block_items).alias("outer"),
    )
    inner, outer, block, other_block = map(F.col, ("inner", "outer", "block", "other"))
    in_largest = F.col("component") == F.col("main")
    item_hash = F.xxhash64("item", "roster")
    return (
        skew_join(
            members, tile_plans.filter(outer > 0).dropDuplicates(["roster"]), ["bucket"]
        )
        .select(
            "roster",
            "item",
            "component",
            F.when(in_largest, outer + F.pmod(item_hash, inner))
            .otherwise(F.pmod(item_hash, outer))
            .alias("block"),
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
                )
            ).alias("other"),
        )
        .filter(block != other_block)
        .select(
            "roster",
            F.least(block, other_block).alias("row"),
            F.greatest(block, other_block).alias("column"),
            "item",
            "component",
        )
    )


def _intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes for a tile's sets; valid only off the diagonal."""
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[columns] > 1
    rows = Runs.of(sizes).owners[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    num_columns = np.count_nonzero(counts > 1)
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(num_columns - start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _link_components_in_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components, at most one per source component per tile."""
    edges = []
    for tile in split_groups(batch, tiles):
        sizes = tile["size"].to_numpy()
        components, nodes = np.unique(tile["component"].to_numpy(), return_inverse=True)
        overlaps = _intersection_sizes(tile["shingles"].flatten().to_numpy(), sizes)
        left, right = np.nonzero(
            meets_jaccard_threshold(overlaps, sizes[:, None] + sizes, threshold)
        )
        roots = components[
            label_local_components(nodes[left], nodes[right], len(components))
        ]
        edges.append(np.stack([components, roots])[:, components != roots])
    yield pa.record_batch(dict(zip(("src", "dst"), np.concatenate(edges, axis=1))))


def cluster_similar_items(
    postings: DataFrame,
    sets: DataFrame,
    threshold: float,
    stage: Stage,
    prefilter: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``(item, component)`` for each item in ``sets`` (see :func:`build_shingle_sets`).

    ``postings`` has ``bucket``, ``item`` and the item's ``typicality``, which only affects pivot
    selection. ``prefilter`` may drop ``(item, pivot)`` pairs that cannot match before their shingle
    sets are shuffled.
    """
    pivots = postings.groupBy("bucket").agg(
        F.max(F.struct("typicality", "item"))["item"].alias("pivot")
    )
    non_pivots = stage(
        skew_join(postings.select("bucket", "item"), pivots, ["bucket"]).filter(
            "item != pivot"
        )
    )

    def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
        edges = stage(edges)
        roots = connected_components(edges, num_edges=edges.count()).toDF(
            "component", "root"
        )
        labels = skew_join(labels, roots, ["component"], "left")
        return stage(
            labels.select("item", F.coalesce("root", "component").alias("component"))
        )

    pairs = prefilter(non_pivots.select("item", "pivot").distinct())
    initial_labels = sets.select("item", F.col("item").alias("component"))
    labels = merge_components(initial_labels, _verify_pairs(pairs, sets, threshold))

    members = stage(
        _filter_cross_component_keys(
            skew_join(non_pivots.drop("pivot"), labels, ["item"]), "bucket"
        )
    )
    if members.isEmpty():
        return labels
    tiles = stage(
        _assign_tiles(
            stage(_prune_bucket_members(members, sets, threshold, stage)), block_items
        )
    )
    if tiles.isEmpty():
        return labels
    tile_edges = map_groups(
        skew_join(tiles, sets, ["item"]),
        ["roster", "row", "column"],
        [],
        partial(_link_components_in_tiles, threshold=threshold),
        "src long, dst long",
    )
    return merge_components(labels, tile_edges.distinct())


def get_first_doc_ids(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(digest, first_doc)``, mapping each item to its cluster's smallest ``doc_id``."""
    labelled = items.join(labels, "item", "left").select(
        "digest", "doc_id", F.coalesce("component", "item").alias("component")
    )
    first_doc_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("first_doc")
    )
    return skew_join(labelled, first_doc_ids, ["component"]).select(
        "digest", "first_doc"
    )
