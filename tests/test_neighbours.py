"""Test vector search and projection against brute force."""

import numpy as np
import pytest
from colophon.queries import vectors
from colophon.sources.tables import read_table
from tests import brute_force
from tests.helpers import read_stored_rows, read_stored_vectors

SMALL_CELLS = {"cell_points": 25, "fan_out": 8, "chunk_points": 200}


@pytest.fixture
def grid(many_tasks):
    """Return grid points with many tied distances. A third of the points are identical."""
    points = np.random.default_rng(0).integers(0, 12, (900, 4)) / 8 + 100
    points[::3] = points[0]
    return points


def check_neighbour_lists(rows, names, distances, k=15):
    """Validate the distances, ranks and lengths of neighbour lists and return recall@k."""
    index_by_name = {name: i for i, name in enumerate(names)}
    neighbours_by_name = {name: [] for name in names}
    for literal, rank, neighbour, distance in sorted(rows):
        assert (
            abs(distance - distances[index_by_name[literal], index_by_name[neighbour]])
            < 1e-9
        )
        neighbours_by_name[literal].append((distance, neighbour))
        assert rank == len(neighbours_by_name[literal])
    assert all(
        len(knn) == k and knn == sorted(set(knn)) for knn in neighbours_by_name.values()
    )
    kth_distances = np.sort(distances, axis=1)[:, k - 1] + 1e-9
    return np.mean(
        [row.distance <= kth_distances[index_by_name[row.literal]] for row in rows]
    )


def test_default_search_has_high_recall(spark, sample_dir):
    names, matrix = read_stored_vectors(sample_dir)

    rows = vectors.approx_nearest_names(spark, sample_dir).collect()

    assert (
        check_neighbour_lists(rows, names, brute_force.pairwise_distances(matrix))
        >= 0.97
    )


def test_new_names_get_label_of_nearest_clustered_name(spark, sample_dir):
    names, matrix = read_stored_vectors(sample_dir)
    saved_labels = {
        row["literal"]: row["label"]
        for row in read_stored_rows(sample_dir, "clustered_names")
    }
    labels = np.array([saved_labels.get(name, -1) for name in names])
    distances = np.where(labels >= 0, brute_force.pairwise_distances(matrix), np.inf)

    assigned_labels = dict(
        vectors.assign_names_to_clusters(spark, sample_dir).collect()
    )

    assert assigned_labels.keys() == set(names) - saved_labels.keys()
    for name, row in zip(names, distances):
        if name in assigned_labels:
            assert assigned_labels[name] in (
                labels[row == row.min()] if row.min() <= 0.5 else [-1]
            )
