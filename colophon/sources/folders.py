"""Manage folders and small marker files through Spark's Hadoop FileSystem API."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession

from colophon.lineage import get_checkpoint_dir

TABLE_FILE_PATTERN = r"part-\d+-.+|\w+=.+|[._].+"


def join(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return posixpath.join(str(folder), *names)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, including its file system scheme."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether Spark finished writing the table, based on its ``_SUCCESS`` marker."""
    return exists(spark, join(table_path, "_SUCCESS"))


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a folder containing one."""
    filesystem, pattern = _resolve_path(spark, join(path, "*.csv"))
    return str(path).endswith(".csv") or len(filesystem.globStatus(pattern) or ()) > 0


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def require_replaceable(
    spark: SparkSession, path: str, output_pattern: str = TABLE_FILE_PATTERN
) -> str:
    """Return ``path`` if it is missing, empty or contains only previous output; otherwise raise.

    Spark's overwrite mode would delete everything at the path, including a job's own input.
    """
    if unexpected := [
        name
        for name in list_children(spark, path)
        if not re.fullmatch(output_pattern, name)
    ]:
        raise FileExistsError(
            f"Refusing to replace {path}: no job wrote {unexpected[0]!r} there"
        )
    return str(path)


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist, and return it."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    filesystem, hadoop_path = _resolve_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        hadoop_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or below ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text of a small marker file, or an empty string if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small marker file, overwriting any existing file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ScratchFolder:
    """A uniquely named temporary folder. It is the only thing that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)


def workspace(spark: SparkSession, prefix: str) -> str:
    """Create a folder on shared storage for the outputs of one run and return its path."""
    return ScratchFolder(spark, get_checkpoint_dir(spark), prefix).path
