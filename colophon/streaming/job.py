"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from colophon.session import override_conf
from colophon.sources import folders
from colophon.sources.tables import read_parquet, write_parquet

_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A job that monitors the ``inbox`` directory and updates tables in ``output_dir``.

    Checkpoints are stored in ``<output_dir>/_progress`` and all writes are idempotent, so the job
    can be stopped and restarted at any point without losing or duplicating rows.
    """

    input_schema: str

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        self.spark = spark
        self.inbox = str(inbox)
        self.output_dir = str(output_dir)
        self._partitions: int | None = None

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def read_stream(self) -> DataFrame:
        """Stream Parquet files from the inbox and its subdirectories."""
        reader = self.spark.readStream.schema(self.input_schema)
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def with_partitions(self, count: int | None) -> Self:
        """Set the shuffle and state partition count, which defaults to the session's setting.

        Each state partition writes one file per batch. Existing state keeps its original count.
        """
        self._partitions = count
        return self

    def num_partitions(self) -> int:
        """Return the number of shuffle and state partitions."""
        return self._partitions or int(self.spark.conf.get(_PARTITIONS))

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        folders.ensure_folder(self.spark, self.inbox)
        writers = self.writers(self.read_stream())
        with override_conf(self.spark, _PARTITIONS, self.num_partitions()):
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=self.path("_progress", name)
                )
                for name, writer in writers.items()
            ]

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        """Run the job in a ``with`` block, yielding a function that blocks until it catches up."""
        queries = self.start()

        def wait() -> None:
            for query in queries:
                query.processAllAvailable()

        try:
            yield wait
        finally:
            for query in queries:
                query.stop()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        with self.running() as wait:
            wait()
        return self.result()

    def watch(self) -> DataFrame:
        """Run until the job is stopped externally or fails, and return the result."""
        with self.running():
            self.spark.streams.awaitAnyTermination()
        return self.result()

    def path(self, *parts: str) -> str:
        """Build a path under the output directory."""
        return folders.join(self.output_dir, *parts)

    def file_sink(self, stream: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends ``stream`` to a Parquet table."""
        return stream.writeStream.format("parquet").option("path", self.path(table))

    def append_batch(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write a micro-batch to its own partition of ``table``, overwriting it on replay."""
        return write_parquet(df, self.path(table, f"batch={batch_id}"))

    def read_batches(self, table: str, schema: str) -> DataFrame:
        """Read all batches written to ``table`` by :meth:`append_batch`."""
        path = folders.ensure_folder(self.spark, self.path(table))
        return read_parquet(self.spark, path, schema).drop("batch")
