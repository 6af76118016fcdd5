"""Backfill a streaming job by replaying historical data in arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from colophon.sources import folders
from colophon.sources.files import land_files
from colophon.streaming.job import StreamJob

NUM_BATCHES = 3


def _assign_batch(df: DataFrame, order: str, num_batches: int) -> Column:
    """Assign batch IDs by approximate quantile of ``order``. Tied rows share a batch."""
    sort_key = F.col(order)
    if isinstance(df.schema[order].dataType, TimestampNTZType):
        sort_key = F.timestamp_diff(
            "SECOND", F.to_timestamp_ntz(F.lit("1970-01-01")), sort_key
        )
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = df.agg(F.percentile_approx(sort_key, quantiles)).first()[0] or []
    return F.format_string(
        "%06d", sum(((sort_key > end).cast("int") for end in bounds), F.lit(0))
    )


def _replay_batches(
    job: StreamJob, stage_batches: Callable[[str], object]
) -> DataFrame:
    """Stage the batches, then move them into the inbox one at a time. Resumable if interrupted."""
    spark = job.spark
    staging_dir = job.path("backfill")
    if not folders.is_complete(spark, staging_dir):
        stage_batches(folders.require_replaceable(spark, staging_dir))
        folders.write_marker(spark, folders.join(staging_dir, "_SUCCESS"), "")
    with job.running() as wait:
        wait()
        for name in folders.list_children(spark, staging_dir):
            if name.startswith("batch="):
                target_path = folders.join(
                    job.inbox, name.replace("batch=", "backfill-")
                )
                folders.move(spark, folders.join(staging_dir, name), target_path)
                wait()
    return job.result()


def backfill_rows(
    job: StreamJob, df: DataFrame, order: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Run ``job`` over ``df``, batched by the non-null ``order`` column, and return its result."""

    def stage_batches(staging_dir: str) -> None:
        input_cols = StructType.fromDDL(job.input_schema).names
        batched = df.select(
            *input_cols, _assign_batch(df, order, num_batches).alias("batch")
        )
        batched.write.partitionBy("batch").parquet(staging_dir, mode="overwrite")

    return _replay_batches(job, stage_batches)


def backfill_files(
    job: StreamJob, files: DataFrame, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Run ``job`` over CSV files given as rows of ``(id, content)``, and return its result."""

    def stage_batches(staging_dir: str) -> None:
        batch_id = _assign_batch(files, files.columns[0], num_batches)
        land_files(files, staging_dir, "csv", F.concat(F.lit("batch="), batch_id))

    return _replay_batches(job, stage_batches)
