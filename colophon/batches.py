"""Utilities for processing group-aligned Arrow batches and their list columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Runs:
    """Layout of consecutive runs in a flat array; ``owners`` holds each element's run index."""

    lengths: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray | pa.Array) -> "Runs":
        """Build runs from their lengths."""
        lengths = np.asarray(lengths, np.int64)
        return cls(
            lengths,
            np.cumsum(lengths) - lengths,
            np.arange(len(lengths)).repeat(lengths),
        )

    @classmethod
    def over(cls, values: np.ndarray | pa.Array) -> "Runs":
        """Build runs by run-length encoding ``values``."""
        return cls.of(np.diff(pc.run_end_encode(values).run_ends, prepend=0))

    def slices(self) -> Iterator[slice]:
        """Return a slice into the flat array for each run."""
        return map(slice, self.starts.tolist(), (self.starts + self.lengths).tolist())

    def counting_from(self, offsets: np.ndarray | int) -> np.ndarray:
        """Number each run's elements consecutively, starting at its entry in ``offsets``."""
        return np.arange(len(self.owners)) + (offsets - self.starts).repeat(
            self.lengths
        )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def sort_batch(batch: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    """Sort the batch by ``columns`` in ascending order."""
    return batch.sort_by([(column, "ascending") for column in columns])


def _group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows whose keys differ from the previous row's."""
    mask = np.zeros(len(batch), dtype=bool)
    for key in keys:
        mask[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return mask


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        prev_row = pending[-1][-1:] if pending else batch[:1]
        keys_with_prev = pa.concat_batches([prev_row.select(keys), batch.select(keys)])
        group_starts = np.flatnonzero(_group_start_mask(keys_with_prev, keys)[1:])
        if len(group_starts):
            yield pa.concat_batches([*pending, batch[: group_starts[-1]]])
            pending = [batch[group_starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    num_partitions: int | None = None,
    partition_by_id: bool = False,
) -> DataFrame:
    """Like ``applyInArrow``, but pass ``func`` many groups at once, with each row's group index.

    This avoids per-group call overhead when most groups are tiny. The caller must ensure that
    group sizes are bounded and keys are non-null. By default Spark sizes partitions by bytes.
    With ``partition_by_id`` the first key must be an integer, and consecutive values are assigned
    to consecutive partitions.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, keys):
            yield from func(
                batch, np.cumsum(_group_start_mask(batch, keys), dtype=np.int32)
            )

    if partition_by_id:
        partitioned_df = df.repartitionById(num_partitions, df[keys[0]])
    else:
        partitioned_df = (
            df.repartition(num_partitions, *keys)
            if num_partitions
            else df.repartition(*keys)
        )
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def split_groups(
    batch: pa.RecordBatch, group_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch from :func:`map_groups` into one batch per group."""
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(group_ids)) + 1, len(batch)]
    ):
        yield batch[start:end]


def rebatch(
    batches: Iterable[pa.RecordBatch], num_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``num_rows`` rows. Never yields an empty batch."""
    pending, num_pending_rows = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        num_pending_rows += len(batch)
        if num_pending_rows >= num_rows:
            yield pa.concat_batches(pending)
            pending, num_pending_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)
