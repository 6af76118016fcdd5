"""Test the spanning tree, cluster hierarchy and layout against reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from colophon.queries import dump, vectors
from colophon.sources.tables import read_table, table_path
from tests import brute_force
from tests.helpers import (
    to_multiset,
    collect_sorted_by_name,
    read_stored_vectors,
    make_vector_df,
)

EDGE_SCHEMA = "src bigint, dst bigint, weight double"


def generate_blobs():
    """Generate clusters of varying size and density, with outliers and duplicate points."""
    rng = np.random.default_rng(1)
    blob_specs = [(200, 0.3), (60, 0.05), (40, 0.1), (20, 0.0), (8, 0.02), (25, 8.0)]
    return np.vstack(
        [rng.normal(rng.uniform(-9, 9, 5), std, (n, 5)) for n, std in blob_specs]
    )


def test_tree_cut_matches_mutual_reachability_components(spark, sample_dir):
    names, matrix = read_stored_vectors(sample_dir)
    adjacency = (
        brute_force.mutual_reachability(brute_force.pairwise_distances(matrix))
        <= vectors.CUT_WEIGHT
    )
    groups = brute_force.components(
        (names[a], names[b]) for a, b in np.argwhere(adjacency)
    )

    assert to_multiset(vectors.density_tree_cut(spark, sample_dir)) == Counter(
        (name, min(group), len(group))
        for group in groups
        if len(group) >= 5
        for name in group
    )


def test_eom_and_leaf_selection_match_exact_hdbscan(spark, tmp_path, monkeypatch):
    # Three well-separated rows of points, each with a gap just wide enough to split it in two.
    xs = (
        np.append(np.arange(30), np.arange(30) + 35)
        + np.random.default_rng(4).random(60) / 9
    )
    points = np.array([(x, y) for y in (0, 500, 1200) for x in xs])
    make_vector_df(spark, points).write.parquet(table_path(tmp_path, "name_vectors"))
    tree = brute_force.spanning_tree(
        brute_force.mutual_reachability(brute_force.pairwise_distances(points))
    )
    eom_labels, leaf_labels = (
        brute_force.hdbscan(tree, 5, selection) for selection in ("eom", "leaf")
    )
    monkeypatch.setattr(vectors, "workspace", lambda *_: str(tmp_path))

    assert brute_force.adjusted_rand_index(eom_labels, leaf_labels) < 0.9
    for query, expected in (vectors.density_clusters, eom_labels), (
        vectors.density_clusters_leaf,
        leaf_labels,
    ):
        labels = collect_sorted_by_name(query(spark, str(tmp_path)), "label")
        saved_labels = collect_sorted_by_name(
            spark.read.parquet(str(tmp_path / "clusters")), "label"
        )
        assert brute_force.adjusted_rand_index(labels, expected) >= 0.98
        np.testing.assert_array_equal(saved_labels, labels)


def test_dump_names_share_cluster_with_nearest_neighbour(spark, sample_dir):
    names, matrix = read_stored_vectors(sample_dir)

    labelled_df = vectors.cluster_names(spark, sample_dir)

    assert to_multiset(labelled_df.drop("label")) == to_multiset(
        dump.distinct_names(spark, sample_dir)
    )
    label_by_name = dict(labelled_df.select("literal", "label").collect())
    assert {label_by_name[name] for name in label_by_name.keys() - set(names)} == {-1}
    labels = np.array([label_by_name[name] for name in names if name in label_by_name])
    nearest = brute_force.pairwise_distances(
        matrix[[name in label_by_name for name in names]]
    ).argmin(axis=1)
    assert np.mean(labels < 0) <= 0.3
    assert max(Counter(labels[labels >= 0]).values()) <= len(labels) / 4
    assert np.mean((labels[nearest] == labels)[labels >= 0]) >= 0.95
