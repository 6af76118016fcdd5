"""Write web archives (WARC 1.1), make them seekable, and read them through an index.

An archive compressed as a single gzip stream is not splittable, so one task must read it
sequentially. Normalising decompresses it once and rewrites each record as a separate gzip member,
with a sidecar index of member offsets. This gives every task random access to any record.
"""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.lineage import materialize
from colophon.llm.staging import staging
from colophon.operators.skew import skew_join
from colophon.sources import files, folders

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"

# Maps each record column to its WARC header field.
HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
}

_INDEXED_FIELDS = ("record_id", "record_type", "url")
_LINE, _BLANK_LINE = "\r\n", "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**26
_BATCH_BYTES = 2**22


def _format_header_field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _build_record_id(page_id_col: str) -> Column:
    hex_digest = F.md5(F.concat_ws(":", page_id_col, "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(date: str) -> Column:
    is_revisit = F.isnotnull("original") & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_header = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"),
        _format_header_field("Content-Length", F.octet_length("html")),
        F.lit(_BLANK_LINE),
    )
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    warc_header = F.concat_ws(
        _LINE,
        F.lit("WARC/1.1"),
        _format_header_field(
            "WARC-Type", F.when(is_revisit, "revisit").otherwise("response")
        ),
        _format_header_field("WARC-Record-ID", _build_record_id("page_id")),
        _format_header_field("WARC-Date", F.lit(date)),
        _format_header_field("WARC-Target-URI", url),
        _format_header_field("WARC-Page-ID", F.col("page_id")),
        _format_header_field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _format_header_field("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        _format_header_field(
            "WARC-Refers-To", F.when(is_revisit, _build_record_id("original"))
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        _format_header_field(
            "Content-Length", F.octet_length(http_header) + F.octet_length(payload)
        ),
    )
    return F.concat(warc_header, F.lit(_BLANK_LINE), http_header, payload)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    max_records_per_file: int = 50_000,
) -> None:
    """Write ``(page_id, url, html)`` rows to a new folder as single-stream gzipped WARC files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record, and the others as revisit records that refer to it and have no
    payload. ``date`` is the crawl date.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in a URL
    is percent-encoded. Duplicate rows each produce a record. A null id counts as the smallest.
    Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    hashed_pages = pages.select(
        "page_id", "url", html.alias("html"), F.sha1(html).alias("digest")
    )
    with staging(pages.sparkSession) as stage:
        originals = stage(
            hashed_pages.filter(F.octet_length("html") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .filter("copies > 1")
            .drop("copies")
        )
        records = skew_join(hashed_pages, originals, ["digest"], "left").select(
            _serialize_record(date)
        )
        options = {
            "maxRecordsPerFile": max_records_per_file,
            "zlib.compress.level": "BEST_SPEED",
        }
        records.write.options(**options).text(
            folder, compression="gzip", lineSep=_BLANK_LINE
        )


def _parse_header(header: bytes) -> dict[str, str]:
    matches = _HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
    return {name.lower(): value.rstrip(" \t") for name, value in matches}


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its closing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with WARC/")
    header = bytearray(line)
    while line.strip():
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise EOFError("a header does not end")
        header += line
    return bytes(header)


def split_into_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and a gzip member for each record in an uncompressed stream."""
    while header := _read_header(stream):
        fields = _parse_header(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        compressor = zlib.compressobj(compression_level, wbits=31)
        remaining_bytes = int(fields["content-length"])
        compressed_chunks = [compressor.compress(header)]
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise EOFError("a record is cut off")
            compressed_chunks.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [
                *compressed_chunks,
                compressor.compress(_BLANK_LINE.encode()),
                compressor.flush(),
            ]
        )


def _normalise_file(
    source: str, folder: str, name: str, compression_level: int
) -> dict:
    report = {
        "source": source,
        "archive": name,
        "n_records": 0,
        "n_bytes": 0,
        "error": None,
    }
    target = folders.join(folder, name)
    with (
        files.open_file(source) as source_file,
        files.create_file(target + INDEX_SUFFIX) as index,
        files.create_file(target) as archive,
    ):
        stream = (
            gzip.open(source_file)
            if source_file.peek(2).startswith(b"\x1f\x8b")
            else source_file
        )
        try:
            for fields, member in split_into_members(stream, compression_level):
                entry = {
                    "archive": name,
                    "offset": report["n_bytes"],
                    "length": len(member),
                }
                entry |= {
                    key: fields.get(HEADER_FIELDS[key]) for key in _INDEXED_FIELDS
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                report["n_records"] += 1
                report["n_bytes"] += len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    return report


def normalise_archives(
    spark: SparkSession, source: str, folder: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each archive at or under ``source`` into ``folder``, one gzip member per record.

    Inputs may be uncompressed or use any gzip layout. Each archive keeps its relative path and gets
    a sidecar index of :data:`INDEX_SCHEMA` rows, which is committed last. A task holds one
    compressed record in memory at a time, and task retries are idempotent.

    Returns ``(source, archive, n_records, n_bytes, error)`` per file. For a corrupt archive, the
    complete records before the corruption are kept and ``error`` describes the failure. An empty
    archive produces no records.
    """
    root, folder = folders.qualify_path(spark, source), folders.qualify_path(
        spark, folder
    )
    if f"{folder}/".startswith(f"{root}/") or f"{root}/".startswith(f"{folder}/"):
        raise ValueError(
            "The normalised archives need a folder apart from the originals"
        )
    folders.ensure_folder(spark, folder)
    string_type, long_type = pa.string(), pa.int64()
    arrow_schema = pa.schema(
        {
            "source": string_type,
            "archive": string_type,
            "n_records": long_type,
            "n_bytes": long_type,
            "error": string_type,
        }
    )

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            name = path.removeprefix(root).lstrip("/") or path.rpartition("/")[2]
            name = name if name.endswith(".gz") else f"{name}.packed.gz"
            yield pa.RecordBatch.from_pylist(
                [_normalise_file(path, folder, name, compression_level)], arrow_schema
            )

    report_schema = (
        "source string, archive string, n_records long, n_bytes long, error string"
    )
    return materialize(
        files.Listing.of(spark, root)
        .spread()
        .mapInArrow(normalise_partition, report_schema)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives. Filter the result to select records."""
    entries = spark.read.schema(INDEX_SCHEMA).json(
        folder,
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    path = F.concat(F.lit(f"{folders.qualify_path(spark, folder)}/"), "archive")
    return entries.withColumn("archive", path)


def _parse_gzip_member(member: bytes) -> dict:
    header, body = _HEADER_END_PATTERN.split(
        zlib.decompress(member, wbits=31), maxsplit=1
    )
    fields = _parse_header(header)
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = b"".join(_HEADER_END_PATTERN.split(payload, maxsplit=1)[1:])
    return {"payload": payload} | {
        column: fields.get(name) for column, name in HEADER_FIELDS.items()
    }


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {**dict.fromkeys(HEADER_FIELDS, pa.string()), "payload": pa.binary()}
    )
    to_batch = partial(pa.RecordBatch.from_pylist, schema=schema)
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    records, num_bytes = [], 0
    for path, members in groupby(entries, itemgetter(0)):
        with files.open_file(path) as archive:
            for _, offset, length in members:
                archive.seek(offset)
                records.append(_parse_gzip_member(archive.read(length)))
                num_bytes += len(records[-1]["payload"]) + length
                if num_bytes >= _BATCH_BYTES:
                    yield to_batch(records)
                    records, num_bytes = [], 0
    yield to_batch(records)


def read_records(index: DataFrame) -> DataFrame:
    """Read the :data:`HEADER_FIELDS` and ``payload`` of each record in ``index``.

    The payload of an HTTP message is its raw, undecoded body. Missing fields are null.
    """
    schema = ", ".join(
        [*(f"{name} string" for name in HEADER_FIELDS), "payload binary"]
    )
    return index.select("archive", "offset", "length").mapInArrow(
        _fetch_records, schema
    )
