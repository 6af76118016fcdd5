"""Group rows by bucket into tiles of bounded size for pairwise comparison in NumPy.

Within a bucket, a row is a *probe* (query side), a *member* (candidate side), or both. A skewed
bucket is split into chunks on each side, and every combination of probe chunk and member chunk
forms its own tile. This covers every pair without sending a whole hot bucket to one task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.batches import map_groups, rebatch
from colophon.lineage import materialize, materialize_and_count

_RESULT_ROWS = 4096


@dataclass(frozen=True)
class Tile:
    """Rows to compare, sorted by key within each bucket. Several small buckets may share a tile."""

    rows: pa.RecordBatch
    buckets: np.ndarray
    probes: np.ndarray
    members: np.ndarray

    def values(self, column: str) -> np.ndarray:
        """Return a scalar column as a NumPy array."""
        return self.rows[column].to_numpy(zero_copy_only=False)

    def meetings(self, ordered: bool = False) -> np.ndarray:
        """Return a mask of valid probe-member pairs; ``ordered`` requires a greater member key."""
        probes = self.probes[:, None]
        mask = probes < self.members if ordered else probes != self.members
        if self.buckets[0] != self.buckets[-1]:
            mask &= self.buckets[probes] == self.buckets[self.members]
        return mask


def _iter_tiles(
    batch: pa.RecordBatch, group_ids: np.ndarray, max_packed_rows: int
) -> Iterator[Tile]:
    """Yield tiles from a batch of complete groups, skipping groups with no pairs to compare."""
    is_probe, is_member = (
        np.asarray(batch[role]) for role in ("is_probe", "is_member")
    )
    sizes = np.bincount(group_ids)
    sizes *= (sizes > 1) & (
        np.bincount(group_ids, is_probe) * np.bincount(group_ids, is_member) > 0
    )
    has_pairs = sizes[group_ids] > 0
    if not has_pairs.all():
        batch = batch.filter(has_pairs)
        group_ids, is_probe, is_member = (
            group_ids[has_pairs],
            is_probe[has_pairs],
            is_member[has_pairs],
        )
    group_ends = np.cumsum(sizes[sizes > 0])
    start = 0
    while start < len(batch):
        first, last = np.searchsorted(
            group_ends, [start, start + max_packed_rows], side="right"
        )
        tile_slice = slice(start, group_ends[max(first, last - 1)])
        role_indices = (
            np.flatnonzero(mask[tile_slice]).astype(np.int32)
            for mask in (is_probe, is_member)
        )
        yield Tile(batch[tile_slice], group_ids[tile_slice], *role_indices)
        start = tile_slice.stop


def _split_skewed_buckets(
    df: DataFrame, bucket_cols: Sequence[str], key: str, tile_rows: int
) -> DataFrame:
    """Add ``_tile``, replicating the rows of skewed buckets to each tile they belong to."""
    skewed_buckets = materialize(
        df.groupBy(*bucket_cols)
        .agg(
            F.ceil(F.count_if("is_probe") / tile_rows).alias("_down"),
            F.ceil(F.count_if("is_member") / tile_rows).alias("_across"),
        )
        .filter((F.col("_down") > 1) | (F.col("_across") > 1))
    )
    if skewed_buckets.isEmpty():
        return df.withColumn("_tile", F.lit(0))
    skewed_buckets, _ = materialize_and_count(skewed_buckets)

    grid_height = F.col("_down")
    grid_width = F.col("_across")
    tile_id = F.col("_tile")
    grid_row = F.pmod(F.xxhash64(key), grid_height)
    grid_col = F.pmod(F.xxhash64(key), grid_width)

    def get_tiles_for_role(role: str, tile_ids: Column) -> Column:
        return F.when(F.col(role), tile_ids).otherwise(F.array())

    assigned_tiles = F.array_union(
        get_tiles_for_role(
            "is_probe",
            F.sequence(grid_row * grid_width, (grid_row + 1) * grid_width - 1),
        ),
        get_tiles_for_role(
            "is_member", F.sequence(grid_col, grid_height * grid_width - 1, grid_width)
        ),
    )
    role_flags = {
        "is_probe": F.col("is_probe") & (F.floor(tile_id / grid_width) == grid_row),
        "is_member": F.col("is_member") & (F.pmod(tile_id, grid_width) == grid_col),
    }
    return (
        df.join(skewed_buckets, list(bucket_cols), "left")
        .fillna(1, ["_down", "_across"])
        .withColumn(
            "_tile", F.explode(F.when(grid_height * grid_width > 0, assigned_tiles))
        )
        .withColumns(role_flags)
        .drop("_down", "_across")
    )


def compare_in_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    key: str,
    compare: Callable[[Tile], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    tile_rows: int | None,
    max_packed_rows: int = 128,
    num_tasks: int | None = None,
) -> DataFrame:
    """Call ``compare`` on tiles that cover each probe-member pair in a bucket exactly once.

    ``df`` needs the flags ``is_probe`` and ``is_member``, non-null ``bucket_cols`` and a ``key``
    that is unique per bucket. It is read twice, so it should be cheap to compute. A tile has up to
    about ``tile_rows`` rows per side; buckets that fit in ``max_packed_rows`` share a tile. If no
    bucket can be too large, pass ``None`` for ``tile_rows`` to skip the skew detection pass.
    """

    def compare_batch(
        batch: pa.RecordBatch, group_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        results = map(compare, _iter_tiles(batch, group_ids, max_packed_rows))
        return rebatch(chain.from_iterable(results), _RESULT_ROWS)

    if tile_rows is None:
        return map_groups(df, bucket_cols, [key], compare_batch, schema, num_tasks)
    tiled = _split_skewed_buckets(df, bucket_cols, key, tile_rows)
    return map_groups(
        tiled, [*bucket_cols, "_tile"], [key], compare_batch, schema, num_tasks
    )
