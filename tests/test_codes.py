"""Test the accuracy and shuffle size of high-dimensional vector search using compact codes."""

import numpy as np
import pytest

from colophon.operators import dense
from tests.helpers import measure_job_cost, make_vector_df

NAMES = [f"{i:05d}" for i in range(600)]


@pytest.fixture(scope="module")
def matrix():
    """Return 30 clusters of 20 full-precision 768-dimensional vectors in a rank-24 subspace."""
    rng = np.random.default_rng(0)
    latent = (
        rng.normal(size=(30, 24)).repeat(20, axis=0) + rng.normal(size=(600, 24)) / 10
    )
    embeddings = dense.l2_normalize(latent @ rng.normal(size=(24, 768)))
    return embeddings.astype(np.float32).astype(float)


def measure_shuffle_amplification(spark, matrix, job):
    """Run ``job`` on the vectors and return its rows and the ratio of shuffle to input bytes."""
    rows, shuffle_bytes, _ = measure_job_cost(
        spark, lambda: job(make_vector_df(spark, matrix)).collect()
    )
    return rows, shuffle_bytes / (4 * matrix.size)


def test_vector_packing_is_lossless_and_compact():
    rows = [
        [0.1, 1, 2],
        [0.5, -0.25, 0],
        [1000, 1, -3],
        [0, 0, 0],
        [3e38, 1e-44, np.inf],
    ]
    matrix = np.array(rows, np.float32)

    packed = dense.to_bytes(matrix)

    assert [len(row) for row in packed.to_pylist()] == [14, 5, 8, 5, 14]
    np.testing.assert_array_equal(dense.to_matrix(packed), matrix)
    np.testing.assert_array_equal(dense.to_matrix(packed[1:4]), matrix[1:4])
