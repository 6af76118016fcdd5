"""Stage intermediate tables for jobs with several large steps."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from colophon.session import override_conf
from colophon.sources.tables import stage_as_table

Stage = Callable[[DataFrame], DataFrame]

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


@contextmanager
def low_footprint_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files as each job finishes."""
    with ExitStack() as stack:
        for key, value in _LOW_FOOTPRINT_CONF.items():
            stack.enter_context(override_conf(spark, key, value))
        yield


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to shared storage and returns a scan of it.

    Staged tables survive executor loss, give Spark accurate size statistics, and are deleted on
    exit. A step's shuffle files are released once its table is written, so only one step's shuffle
    data is on disk at a time.
    """
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            with low_footprint_execution(spark):
                return stack.enter_context(stage_as_table(df))

        yield stage
