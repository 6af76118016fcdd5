"""List, read and write whole files, and distribute them across Spark tasks."""

import hashlib
import io
import math
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from colophon.sources import folders

TASK_BYTES = 64 * 2**20


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> BinaryIO:
    """Open a file as a seekable input stream. Safe to call on executors."""
    filesystem, path = _resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 2**18)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically, committing it on successful exit. Safe to call on executors."""
    filesystem, path = _resolve_uri(uri)
    parent = posixpath.dirname(path)
    temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**18
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def list_visible_files(uri: str) -> list[str]:
    """List the non-hidden files directly in a folder, sorted by name. Safe to call on executors."""
    filesystem, root = _resolve_uri(uri)
    names = [
        info.base_name
        for info in filesystem.get_file_info(fs.FileSelector(root))
        if info.is_file
    ]
    return [posixpath.join(uri, name) for name in sorted(names) if name[0] not in "._"]


def list_files_distributed(folder_uris: DataFrame) -> DataFrame:
    """List the given folders on the executors and return the ``path`` of each non-hidden file."""

    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [
                path for uri in batch[0].to_pylist() for path in list_visible_files(uri)
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return folder_uris.toDF("folder").mapInArrow(list_partition, "path string")


@dataclass(frozen=True)
class Listing:
    """The non-hidden files at or below a path, as a table of ``path``, ``length`` and ``modified``.

    Spark's built-in file sources skip zero-byte files, which also need to be reported.
    """

    spark: SparkSession
    files: pa.Table

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Listing":
        """List a single file, or a folder recursively."""
        uri = folders.qualify_path(spark, path)
        filesystem, root = _resolve_uri(uri)
        file_infos = [filesystem.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        rows = [
            {
                "path": uri + relative_path,
                "length": info.size,
                "modified": info.mtime_ns,
            }
            for info in file_infos
            if info.is_file
            and not re.search("/[._]", relative_path := info.path[len(root) :])
        ]
        schema = pa.schema(
            {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
        )
        return cls(spark, pa.Table.from_pylist(rows, schema).sort_by("path"))

    @property
    def num_tasks(self) -> int:
        """The number of read tasks, based on total size and at least the default parallelism."""
        tasks_by_size = math.ceil(self.files["length"].to_numpy().sum() / TASK_BYTES)
        return max(tasks_by_size, self.spark.sparkContext.defaultParallelism)

    @property
    def fingerprint(self) -> str:
        """A digest that changes when a file is added, removed or rewritten."""
        digest = hashlib.sha256()
        for file_digest in self.stamps():
            digest.update(file_digest.encode())
        return digest.hexdigest()

    def stamps(self) -> Iterator[str]:
        """Yield a digest of each file's path, size and modification time."""
        for metadata in zip(*self.files.columns):
            yield hashlib.sha256(" ".join(map(str, metadata)).encode()).hexdigest()[:32]

    def take(self, indices: Iterable[int]) -> "Listing":
        """Return a listing of the files at the given indices."""
        return Listing(self.spark, self.files.take(pa.array(indices, pa.int64())))

    def spread(self) -> DataFrame:
        """Return one ``path`` row per file, repartitioned evenly across tasks."""
        files = self.spark.createDataFrame(self.files).select("path")
        return files.repartition(max(min(self.num_tasks, len(self.files)), 1))


def land_files(
    deliveries: DataFrame, folder: str, extension: str, subfolder: Column | None = None
) -> str:
    """Write each ``(id, content)`` row to ``<folder>/<id>.<extension>`` and return the folder.

    Files are named by id because senders reuse file names. Each file is written atomically.
    """
    spark = deliveries.sparkSession
    target_dir = folders.qualify_path(spark, folders.ensure_folder(spark, folder))

    def write_partition(rows: Iterator[Row]) -> None:
        for file_id, payload, subdir in rows:
            with create_file(
                posixpath.join(target_dir, subdir, f"{file_id}.{extension}")
            ) as stream:
                stream.write(payload)

    id_col, content_col = deliveries.columns
    subdir_col = F.lit("") if subfolder is None else subfolder
    deliveries.select(
        id_col, F.col(content_col).cast("binary"), subdir_col
    ).foreachPartition(write_partition)
    return folder


def with_delivery_id(df: DataFrame, id_col: str) -> DataFrame:
    """Replace ``path`` with the id that :func:`land_files` used as the file name."""
    stem = F.substring_index(F.substring_index("path", "/", -1), ".", 1)
    return df.select(stem.cast("bigint").alias(id_col), "*").drop("path")
