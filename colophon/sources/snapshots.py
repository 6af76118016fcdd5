"""Versioned Parquet tables that never overwrite the current version in place.

Readers see only committed versions, so an interrupted write is safe. Callers assign version numbers
and already committed versions are skipped, so writes are idempotent. Each new version reuses the
folder of the oldest superseded one, so storage does not grow with the number of runs.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.skew import skew_join
from colophon.sources import folders
from colophon.sources.tables import write_parquet

MAX_CHANGE_FOLDERS = 64
NUM_BUCKETS = 4096
_WHOLE = "whole"
_CHANGES = "changes"
_UNFINISHED = "unfinished"


class VersionSlot(NamedTuple):
    """A table subfolder and the version stored in it."""

    version: int
    kind: str
    path: str


class SnapshotTable:
    """A table that stores each version as a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    @property
    def version(self) -> int:
        """The current version number, or -1 if nothing has been committed."""
        return max((slot.version for slot in self.slots()), default=-1)

    def read(self) -> DataFrame:
        """Read the current version. The result is empty if nothing has been committed."""
        return self._scan(self._live_folders())

    def advance(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as a new snapshot. It may be derived from :meth:`read`."""
        if self.version < version:
            self._write(version, _WHOLE, df)

    def slots(self) -> list[VersionSlot]:
        """List the table's version slots, oldest first."""
        slots = []
        for name in folders.list_children(self._spark, self._path):
            if re.fullmatch(r"slot-\d+", name):
                path = folders.join(self._path, name)
                marker = folders.read_marker(
                    self._spark, folders.join(path, "_version")
                )
                version, _, kind = marker.partition(" ")
                is_committed = kind in (_WHOLE, _CHANGES)
                slots.append(
                    VersionSlot(
                        *((int(version), kind) if is_committed else (-1, _UNFINISHED)),
                        path,
                    )
                )
        return sorted(slots)

    def _live_folders(self) -> list[str]:
        """Return the paths of the latest full snapshot and any later deltas."""
        slots = self.slots()
        base_version = max(
            (slot.version for slot in slots if slot.kind == _WHOLE), default=0
        )
        return [slot.path for slot in slots if slot.version >= base_version]

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        slots = self.slots()
        live_paths = self._live_folders()
        new_slot_path = folders.join(self._path, f"slot-{len(slots)}")
        path = next(
            (slot.path for slot in slots if slot.path not in live_paths), new_slot_path
        )
        write_parquet(df, path)
        folders.write_marker(
            self._spark, folders.join(path, "_version"), f"{version} {kind}"
        )


class KeyedTable(SnapshotTable):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``combine`` reduces rows to one per key and must be associative and commutative. Batches are
    stored as deltas and merged on read. Once the deltas reach the size of the latest snapshot, the
    table is compacted into a new one. Files are sorted by a hash bucket of ``lookup_cols``, so
    Parquet can skip the pages of buckets that a lookup does not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        lookup_cols: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, f"{schema}, _bucket int")
        self._lookup = list(lookup_cols)
        self._combine = combine

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``keys`` on the lookup columns."""
        live_paths = self._live_folders()
        df = self._scan(live_paths)
        if keys is not None:
            bucket_ids = [
                row[0] for row in keys.select(self._bucket()).distinct().collect()
            ]
            df = df.filter(f"_bucket IN ({', '.join(map(str, bucket_ids or [-1]))})")
            df = skew_join(
                df, keys.select(self._lookup).distinct(), self._lookup, "semi"
            )
        return (
            self._combine(df.drop("_bucket"))
            if len(live_paths) > 1
            else df.drop("_bucket")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._lookup), NUM_BUCKETS).cast("int")

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        bucketed = df.withColumn("_bucket", self._bucket()).sortWithinPartitions(
            "_bucket"
        )
        super()._write(version, kind, bucketed)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df`` into the table, compacting the deltas when needed."""
        if self.version >= version:
            return
        paths = self._live_folders()
        base_size, *delta_sizes = [
            folders.size_in_bytes(self._spark, path) for path in paths
        ] or [0]
        if sum(delta_sizes) < base_size and len(delta_sizes) < MAX_CHANGE_FOLDERS:
            self._write(version, _CHANGES, self._combine(df))
        else:
            existing = self._scan(paths).drop("_bucket")
            self._write(version, _WHOLE, self._combine(existing.unionByName(df)))
