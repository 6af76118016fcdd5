"""Parse one external CSV file using its own header, or reject it with a reason.

Spark's CSV source maps columns by position across a folder's files and silently repairs invalid
bytes and unclosed quotes. Tasks therefore parse these files directly, block by block with Arrow,
regardless of size. From the first irregular block onward, parsing falls back to the standard
library, which reads record by record and is several times slower.
"""

import csv
import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import batched, chain
from typing import BinaryIO, Literal

import pyarrow as pa
import pyarrow.csv as arrow_csv

BROKEN_GZIP = (gzip.BadGzipFile, zlib.error, EOFError)
BLOCK_BYTES = 2**20
CHUNK_RECORDS = 10_000

_LONE_RETURN = "\r(?!\n)"
# Placeholder for a bare carriage return. Decoded UTF-8 never contains a lone surrogate.
_RETURN_MASK = "\ud800"


@dataclass(frozen=True)
class CsvLayout:
    """The columns to read from a type of CSV file, and which of them are required.

    ``release`` controls when a file's records are emitted: ``at_once`` as they are parsed,
    ``if_sound`` after the whole file passes validation, or ``never``.
    """

    headers: tuple[str, ...]
    required: tuple[str, ...]
    allow_surplus_fields: bool = False
    release: Literal["at_once", "if_sound", "never"] = "at_once"


class FileRejectedError(Exception):
    """Raised with a status and a reason when a file cannot be loaded."""


def decompress_if_gzipped(stream: BinaryIO) -> BinaryIO:
    """Rewind and return the stream, decompressing it if it starts with the gzip magic bytes."""
    stream.seek(0)
    magic = stream.read(2)
    stream.seek(0)
    return gzip.GzipFile(fileobj=stream, mode="rb") if magic == b"\x1f\x8b" else stream


def _split_fields(
    raw_lines: Iterable[bytes], at_start: bool
) -> Iterator[list[str | None]]:
    """Yield the fields of each non-blank record; unquoted empty fields become None."""
    at_eof = masked = False
    bare_cr_pattern = re.compile(_LONE_RETURN)

    def decode_lines() -> Iterator[str]:
        nonlocal at_eof, masked
        encoding = "utf-8-sig" if at_start else "utf-8"
        for raw_line in raw_lines:
            line, encoding = raw_line.decode(encoding), "utf-8"
            if "\r" in line and bare_cr_pattern.search(line):
                line, masked = bare_cr_pattern.sub(_RETURN_MASK, line), True
            yield line
        at_eof = True

    csv.field_size_limit(2**31 - 1)
    for fields in csv.reader(decode_lines(), quoting=csv.QUOTE_NOTNULL):
        if at_eof:
            raise FileRejectedError("malformed", "a quoted field is never closed")
        if masked:
            fields, masked = [
                field and field.replace(_RETURN_MASK, "\r") for field in fields
            ], False
        if fields:
            yield fields


def _read_stepwise(
    lines: Iterable[bytes],
    num_columns: int,
    column_indices: dict[str, int],
    layout: CsvLayout,
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(dict.fromkeys(layout.headers, pa.string()))
    for chunk in batched(_split_fields(lines, at_start=False), CHUNK_RECORDS):
        if max(map(len, chunk)) > num_columns and not layout.allow_surplus_fields:
            raise FileRejectedError(
                "malformed", "a record has more fields than the header"
            )
        chunk = [fields + [None] * (num_columns - len(fields)) for fields in chunk]
        columns = dict.fromkeys(layout.headers, [None] * len(chunk))
        columns |= {
            name: [fields[idx] for fields in chunk]
            for name, idx in column_indices.items()
        }
        yield pa.record_batch(columns, schema)


def _read_next_block(stream: BinaryIO) -> bytes:
    """Read a block of whole lines, extending it up to a limit while its quotes are unbalanced."""
    lines = [stream.read(BLOCK_BYTES) + stream.readline()]
    num_quotes = lines[0].count(b'"')
    remaining_bytes = 16 * BLOCK_BYTES
    while num_quotes % 2 and remaining_bytes > 0 and (line := stream.readline()):
        lines.append(line)
        num_quotes = num_quotes + line.count(b'"')
        remaining_bytes = remaining_bytes - len(line)
    return b"".join(lines)


def _parse_uniform_block(
    block: bytes, num_columns: int, column_indices: dict[str, int]
) -> pa.Table | None:
    """Parse a well-formed block whose records match the header's field count, or return None."""
    block.decode("utf-8")
    has_bare_cr = b"\r" in block and re.search(_LONE_RETURN.encode(), block)
    if has_bare_cr or b"\0" in block or num_columns < 2 or not column_indices:
        return None

    selected_columns = [str(idx) for idx in column_indices.values()]
    last_column = str(num_columns - 1)
    # Arrow closes an open quote at EOF. Append an all-null sentinel record to detect that case.
    padded_block = b"\n" + block + b"\n" + b"," * (num_columns - 1) + b"\n"
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(padded_block),
            arrow_csv.ReadOptions(
                use_threads=False,
                block_size=len(padded_block),
                column_names=[str(idx) for idx in range(num_columns)],
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                include_columns=list({*selected_columns, last_column}),
                column_types=dict.fromkeys(
                    [*selected_columns, last_column], pa.string()
                ),
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            ),
        )
    except pa.ArrowInvalid:
        return None
    if table[last_column][-1].is_valid:
        return None
    return table[:-1].select(selected_columns).rename_columns(list(column_indices))


def read_records(stream: BinaryIO, layout: CsvLayout) -> Iterator[pa.RecordBatch]:
    """Yield record batches from a seekable file, with at least the layout columns it contains.

    Raises :class:`FileRejectedError` for an invalid file, possibly after yielding some records.
    """
    try:
        decompressed, is_empty = decompress_if_gzipped(stream), True
        header = next(_split_fields(decompressed, at_start=True), [])
        column_indices = {
            name: header.index(name) for name in layout.headers if name in header
        }
        missing_columns = [name for name in layout.required if name not in header]
        while block := _read_next_block(decompressed):
            if (
                table := _parse_uniform_block(block, len(header), column_indices)
            ) is not None:
                batches = table.to_batches(CHUNK_RECORDS)
            else:
                batches = _read_stepwise(
                    chain(BytesIO(block), decompressed),
                    len(header),
                    column_indices,
                    layout,
                )
            for batch in filter(len, batches):
                is_empty = False
                if not missing_columns:
                    yield batch
        if is_empty:
            raise FileRejectedError("empty", "the file holds no record")
        if missing_columns:
            raise FileRejectedError(
                "missing_column", f"the header lacks {', '.join(missing_columns)}"
            )
    except UnicodeDecodeError as error:
        raise FileRejectedError("malformed", "the text is not UTF-8") from error
    except BROKEN_GZIP as error:
        raise FileRejectedError("malformed", "the gzip stream is broken") from error
