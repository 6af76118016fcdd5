"""Convert dense vectors between Arrow and NumPy, and compute distances, inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colophon.batches import to_list_array

_VALUES_PER_STEP = 2**16
_DTYPES_BY_ITEMSIZE = {1: np.int8, 2: np.int16, 4: np.float32}


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of float lists or :func:`to_bytes` values to a float32 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_list(vectors.type):
        return _unpack(vectors.cast(pa.binary()))
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float32, copy=False)
        .reshape(len(vectors), -1)
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an ``array<float>`` column."""
    return to_list_array(matrix.astype(np.float32).ravel(), np.full(*matrix.shape))


def _powers_of_two(exponents: np.ndarray) -> np.ndarray:
    return np.ldexp(np.float32(1), exponents)


def _quantize(matrix: np.ndarray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Quantize each row to ``dtype`` with a power-of-two scale; return the values and exponents."""
    limits = np.iinfo(dtype)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    exponents = np.maximum(np.frexp(max_abs)[1] - limits.bits + 1, -126).astype(np.int8)
    with np.errstate(invalid="ignore", over="ignore"):
        quantized = np.rint(matrix / _powers_of_two(exponents)).clip(
            -limits.max, limits.max
        )
        return quantized.astype(dtype), exponents


def round_to_dtype(matrix: np.ndarray, dtype: type) -> np.ndarray:
    """Round rows to the nearest values that :func:`to_bytes` can store as ``dtype`` integers."""
    quantized, exponents = _quantize(matrix, dtype)
    return quantized * _powers_of_two(exponents)


def _pack(values: np.ndarray, exponents: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as its item size in bytes, its exponent and its values."""
    itemsizes = np.full((len(values), 1), values.itemsize, np.int8)
    data = np.hstack([itemsizes, exponents, values.view(np.int8)])
    rows = pa.Array.from_buffers(
        pa.binary(data.shape[1]), len(data), [None, pa.py_buffer(data)]
    )
    return rows.cast(pa.binary())


def _unpack(rows: pa.BinaryArray) -> np.ndarray:
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset)
    data = np.frombuffer(data, np.int8)
    same_dtype = data[offsets[:-1]] == data[offsets[0]]
    if same_dtype.all():
        packed = data[offsets[0] : offsets[-1]].reshape(len(rows), -1)
        return packed[:, 2:].view(_DTYPES_BY_ITEMSIZE[packed[0, 0]]) * _powers_of_two(
            packed[:, 1:2]
        )
    unpacked = np.concatenate(
        [_unpack(rows.filter(same_dtype)), _unpack(rows.filter(~same_dtype))]
    )
    return unpacked[np.argsort(~same_dtype, kind="stable").argsort()]


def to_bytes(
    matrix: np.ndarray, dtypes: tuple[type, ...] = (np.int8, np.int16)
) -> pa.BinaryArray:
    """Serialize the rows of a matrix to a binary column, which Spark shuffles as opaque bytes.

    Each row uses the first of ``dtypes`` that stores it losslessly, falling back to float32.
    """
    matrix = np.ascontiguousarray(matrix, np.float32)
    if not dtypes:
        return _pack(matrix, np.zeros((len(matrix), 1), np.int8))
    quantized, exponents = _quantize(matrix, dtypes[0])
    is_lossless = (quantized * _powers_of_two(exponents) == matrix).all(axis=1)
    packed = _pack(quantized, exponents)
    return (
        packed
        if is_lossless.all()
        else pc.if_else(is_lossless, packed, to_bytes(matrix, dtypes[1:]))
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows. Fast, but imprecise near zero."""
    distances = left @ right.T
    distances *= -2
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)


def manhattan_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise L1 distances between rows, one dimension at a time to bound memory use."""
    distances = np.zeros((len(left), len(right)), left.dtype)
    diffs = np.empty_like(distances)
    for left_col, right_col in zip(left.T.copy(), right.T.copy()):
        distances += np.abs(
            np.subtract(left_col[:, None], right_col, out=diffs), out=diffs
        )
    return distances


def exact_distances(
    matrix: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    manhattan: bool = False,
) -> np.ndarray:
    """Compute the distance of each indexed row pair, with bit-identical results in any task."""
    sums = np.empty(len(left_indices))
    term_fn = np.abs if manhattan else np.square
    batch_size = max(_VALUES_PER_STEP // matrix.shape[1], 1)
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        diffs = matrix.take(left_indices[batch], axis=0).astype(np.float64)
        diffs -= matrix.take(right_indices[batch], axis=0)
        sums[batch] = term_fn(diffs, out=diffs).sum(axis=1)
    return sums if manhattan else np.sqrt(sums)
