"""Scan external CSV files, accepting or rejecting each file as a whole.

A *scan* is a table with one row per record and one status row per file. By default, records are
emitted as they are parsed, so those of a file that is later rejected are filtered out downstream.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from colophon.batches import rebatch
from colophon.lineage import materialize_and_count
from colophon.sources.csv_parsing import CsvLayout, FileRejectedError, read_records
from colophon.sources.files import Listing, create_file, open_file
from colophon.sources.folders import join

OK = "ok"
BUFFER_BYTES = 256 * 2**20
RAW_LAYOUT = CsvLayout(("id", "publisher"), required=("id", "publisher"))
RECORD_LAYOUT = CsvLayout(
    ("id", "title", "author", "venue", "pub_date", "type", "publisher"),
    RAW_LAYOUT.required,
)

_BATCH_ROWS = 2048
_FILE_STATUS_FIELDS = {
    "path": pa.string(),
    "member_no": pa.int32(),
    "member_name": pa.string(),
    "status": pa.string(),
    "reason": pa.string(),
    "num_records": pa.int64(),
}
FILE_STATUS_SCHEMA = from_arrow_schema(pa.schema(_FILE_STATUS_FIELDS))


def _get_scan_fields(layout: CsvLayout) -> dict[str, pa.DataType]:
    return (
        _FILE_STATUS_FIELDS
        | {"record_no": pa.int32()}
        | dict.fromkeys(layout.headers, pa.string())
    )


def _build_scan_batch(
    layout: CsvLayout, num_rows: int, values: Mapping
) -> pa.RecordBatch:
    """Build a batch of scan rows from arrays and scalars, filling missing fields with null."""

    def to_array(value: object, data_type: pa.DataType) -> pa.Array:
        if value is None:
            return pa.nulls(num_rows, data_type)
        return (
            value
            if isinstance(value, pa.Array)
            else pa.repeat(pa.scalar(value, data_type), num_rows)
        )

    fields = _get_scan_fields(layout)
    return pa.record_batch(
        {name: to_array(values.get(name), fields[name]) for name in fields}
    )


def verdict(
    layout: CsvLayout,
    file_info: Mapping,
    status: str,
    reason: str | None = None,
    num_records: int = 0,
) -> pa.RecordBatch:
    """Build a status row; ``file_info`` holds the path and any archive member number and name."""
    values = dict(file_info, status=status, reason=reason, num_records=num_records)
    return _build_scan_batch(layout, 1, values)


def _buffer_until_complete(
    read_batches: Callable[[], Iterator[pa.RecordBatch]], buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches only after a full read succeeds, re-reading if they exceed ``buffer_bytes``."""
    buffered, total_bytes = [], 0
    for batch in read_batches():
        total_bytes += batch.nbytes
        if total_bytes <= buffer_bytes:
            buffered.append(batch)
    yield from buffered if total_bytes <= buffer_bytes else read_batches()


def scan_stream(
    stream: BinaryIO,
    layout: CsvLayout,
    file_info: Mapping,
    buffer_bytes: int = BUFFER_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield the scan rows of one seekable file, ending with its status row.

    In ``if_sound`` release mode, records are buffered in memory up to ``buffer_bytes``.
    """
    read_batches = partial(read_records, stream, layout)
    num_read = 0
    try:
        for records in (
            _buffer_until_complete(read_batches, buffer_bytes)
            if layout.release == "if_sound"
            else read_batches()
        ):
            if layout.release != "never":
                record_numbers = pa.array(
                    np.arange(num_read + 1, num_read + len(records) + 1, dtype=np.int32)
                )
                values = dict(
                    zip(records.column_names, records.columns), record_no=record_numbers
                )
                yield _build_scan_batch(
                    layout, len(records), {**file_info, "member_name": None, **values}
                )
            num_read += len(records)
    except FileRejectedError as error:
        yield verdict(layout, file_info, *error.args)
    else:
        yield verdict(layout, file_info, OK, num_records=num_read)


def _quarantine_rejections(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Pass batches through, writing rejections to a per-partition file that a retry overwrites."""
    rejections = []
    for batch in batches:
        rejections.append(
            batch.select(FILE_STATUS_SCHEMA.names).filter(
                pc.not_equal(batch["status"], OK)
            )
        )
        yield batch
    if any(map(len, rejections)):
        file_name = f"part-{TaskContext.get().partitionId():05d}-rejected.parquet"
        with create_file(join(folder, file_name)) as stream:
            pq.write_table(pa.Table.from_batches(rejections), stream)


def map_scan(
    inputs: DataFrame,
    layout: CsvLayout,
    scan_fn: Callable[[dict], Iterable[pa.RecordBatch]],
    rejections_uri: str | None = None,
) -> DataFrame:
    """Build a scan by applying ``scan_fn`` to each row of ``inputs``.

    If ``rejections_uri`` is given, rejections are also written to that folder as the scan runs.
    This avoids materializing the whole scan just to write two tables from it.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        scan_batches = rebatch(
            (batch for row in rows for batch in scan_fn(row)), _BATCH_ROWS
        )
        return (
            _quarantine_rejections(scan_batches, rejections_uri)
            if rejections_uri
            else scan_batches
        )

    return inputs.mapInArrow(
        scan_partition, from_arrow_schema(pa.schema(_get_scan_fields(layout)))
    )


def scan_files(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Scan the plain or gzipped CSV files listed in the ``path`` column."""

    def scan_file(file_info: dict) -> Iterator[pa.RecordBatch]:
        with open_file(file_info["path"]) as stream:
            yield from scan_stream(stream, layout, file_info)

    return map_scan(files.select("path"), layout, scan_file)


def scan_folder(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Scan every file at or below ``path``."""
    return scan_files(Listing.of(spark, path).spread(), layout)


def select_records(scan: DataFrame) -> DataFrame:
    """Return all emitted records: ``path``, ``member_no``, ``record_no`` and the layout columns."""
    return scan.where(F.isnull("status")).drop(
        "member_name", "status", "reason", "num_records"
    )


def select_accepted_records(scan: DataFrame) -> DataFrame:
    """Return the records of accepted files. Materialize the scan first, as it is read twice.

    Only malformed files can emit records before being rejected. Their keys are materialized and
    counted so that the anti join avoids a shuffle unless there are too many to broadcast.
    """
    file_key = F.struct("path", F.zeroifnull("member_no").alias("member_no"))
    malformed_files, _ = materialize_and_count(
        scan.where(F.col("status") == "malformed").select(file_key.alias("file"))
    )
    return select_records(scan).join(malformed_files, file_key == F.col("file"), "anti")


def select_records_or_fail(scan: DataFrame) -> DataFrame:
    """Return a scan's records in one pass. A malformed file or a missing column fails the job."""
    error_expr = F.raise_error(F.concat_ws(": ", "path", "reason"))
    is_invalid = F.col("status").isin("malformed", "missing_column")
    records = scan.where(F.when(is_invalid, error_expr).otherwise(F.isnull("status")))
    return records.select(select_records(scan).columns)


def select_file_statuses(scan: DataFrame) -> DataFrame:
    """Return one row per scanned file with its load status and any rejection reason."""
    return scan.where(F.isnotnull("status")).select(FILE_STATUS_SCHEMA.names)


def select_rejected_files(scan: DataFrame) -> DataFrame:
    """Return the status rows of rejected files, rebalanced to avoid small partitions."""
    return select_file_statuses(scan).where(F.col("status") != OK).hint("rebalance")
