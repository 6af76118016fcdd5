"""Truncate query lineage with reliable checkpoints that survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every machine can reach.

    Only a local session may go without the setting; it gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="colophon-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count.

    A checkpoint inherits the size estimate of its plan. Caching first replaces the estimate with
    the measured size, so Spark broadcasts the result only if it is actually small and estimation
    errors do not compound across iterations.
    """
    cached_df = df.select("*").persist()
    try:
        num_rows = cached_df.count()
        return materialize(cached_df.select("*")) if num_rows else df.limit(0), num_rows
    finally:
        cached_df.unpersist()
