"""Helpers for reading and writing Parquet tables and resolving job inputs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon import schemas
from colophon.functions.identifiers import entry_id
from colophon.lineage import get_checkpoint_dir
from colophon.sources import folders
from colophon.sources.csv_tables import read_by_header

Source = DataFrame | str
"""A DataFrame or the path to a table."""


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(str(path))


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as zstd-compressed Parquet and read the table back."""
    target = folders.require_replaceable(rows.sparkSession, path)
    rows.write.parquet(target, mode="overwrite", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


@contextmanager
def stage_as_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as a temporary Parquet table in the shared checkpoint directory.

    For large rows this is cheaper than a checkpoint: it is compressed and reads can be pruned.
    """
    spark = rows.sparkSession
    with folders.ScratchFolder(
        spark, get_checkpoint_dir(spark), "staged"
    ) as staging_dir:
        yield write_parquet(rows, staging_dir)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the catalogue directory ``data_dir``."""
    return folders.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in :data:`colophon.schemas.CATALOGUE`."""
    return read_parquet(spark, table_path(data_dir, name), schemas.CATALOGUE[name])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """``(entry_id, publisher)`` from a raw table, or from dump records that still have ``id``."""
    df = read_parquet(spark, path, f"id string, {schemas.RAW}")
    return df.select(
        F.coalesce("entry_id", entry_id("id")).alias("entry_id"), "publisher"
    )


def resolve_table(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Return ``source`` if it is a DataFrame, otherwise read the Parquet or CSV table at that path.

    CSV is parsed once and staged as Parquet in the shared folder. Spark cannot estimate the size of
    CSV data read inside tasks and would broadcast it regardless of size.
    """
    if isinstance(source, DataFrame):
        return source
    if folders.contains_csv(spark, source):
        return write_parquet(
            read_by_header(spark, source, schema), folders.workspace(spark, "csv")
        )
    return read_parquet(spark, source, schema)


def get_declared_types(spark: SparkSession, source: Source) -> dict[str, str]:
    """Map column names to data types. The result is empty for CSV, which declares no types."""
    if isinstance(source, DataFrame):
        return dict(source.dtypes)
    return (
        {}
        if folders.contains_csv(spark, source)
        else dict(spark.read.parquet(source).dtypes)
    )
