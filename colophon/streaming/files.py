"""Streaming ingestion of CSV files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from colophon import schemas
from colophon.operators.cleaning import extract_entry_ids
from colophon.session import override_conf
from colophon.sources import csv_files
from colophon.sources.files import Listing
from colophon.sources.tables import stage_as_table
from colophon.streaming.job import StreamJob

_EMPTY_FILES_BATCH = -1
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class IngestFiles(StreamJob):
    """Append records from incoming CSV files to ``raw`` and list invalid files in ``quarantine``.

    Zero-byte files contain no records and are quarantined when the job stops.
    """

    input_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(self.input_schema)
        return reader.load(self.inbox, recursiveFileLookup=True)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Stream only the paths and open the files in tasks, so no file has to fit in a single row.
        return {"raw": stream.select("path").writeStream.foreachBatch(self._load)}

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        # Cap listing parallelism: by default, Spark launches one task per file in the batch.
        parallelism = self.spark.sparkContext.defaultParallelism
        with override_conf(
            self.spark, _LISTING_TASKS, parallelism
        ), super().running() as wait:
            yield wait
        self._quarantine_empty_files()

    def result(self) -> DataFrame:
        return self.read_batches("raw", f"path string, record_no int, {schemas.RAW}")

    def _load(self, files: DataFrame, batch_id: int) -> None:
        with stage_as_table(csv_files.scan_files(files, csv_files.RAW_LAYOUT)) as scan:
            raw = extract_entry_ids(
                csv_files.select_accepted_records(scan), "path", "record_no"
            )
            self.append_batch(raw.hint("rebalance"), "raw", batch_id)
            self.append_batch(
                csv_files.select_rejected_files(scan), "quarantine", batch_id
            )

    def _quarantine_empty_files(self) -> None:
        """List and quarantine zero-byte files separately, since Spark's file source skips them."""
        empty_files = Listing.of(self.spark, self.inbox).files.filter(
            pc.field("length") == 0
        )
        if len(empty_files):
            files = Listing(self.spark, empty_files).spread()
            statuses = csv_files.select_file_statuses(
                csv_files.scan_files(files, csv_files.RAW_LAYOUT)
            )
            self.append_batch(statuses, "quarantine", _EMPTY_FILES_BATCH)
