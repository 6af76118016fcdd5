"""Read and write CSV tables with headers in a format that round-trips losslessly.

Quotes are doubled, whitespace is preserved, null is an empty field and an empty string is ``""``.
"""

import shutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon import schemas
from colophon.sources import files, folders
from colophon.sources.csv_files import select_records_or_fail, scan_folder
from colophon.sources.csv_parsing import CsvLayout

# Headers of a pair file, in the order of schemas.PAIR_COLUMNS.
PAIR_HEADERS = ("From", "Similarity", "To", "entry_id_from", "entry_id_to")

# Columns that may be missing from files written by other tools.
_OPTIONAL = frozenset(
    "entry_id entry_id_from entry_id_to is_duplicated judged_at num_crs num_entries pub_cr "
    "pub_omid review_id size_rank split".split()
)

_FORMAT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is overridden. The sentinel uses Unicode noncharacters.
_NULL_SENTINEL = f"{chr(0xFDD0)}null{chr(0xFDD1)}"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the CSV table at ``path``. Part file names sort in partition order."""
    target = folders.require_replaceable(df.sparkSession, path)
    df.write.partitionBy(*partition_by).options(**_FORMAT).csv(target, mode="overwrite")


def merge_part_files(folder_pairs: DataFrame) -> None:
    """For each ``(source, target)`` row, stream the source's part files into one target file."""

    def concatenate_parts(row: Row) -> None:
        source_dir, target_dir = row
        with files.create_file(
            folders.join(target_dir, "part-00000-joined.csv")
        ) as merged_file:
            for idx, path in enumerate(files.list_visible_files(source_dir)):
                with files.open_file(path) as part_file:
                    if idx:
                        part_file.readline()
                    shutil.copyfileobj(part_file, merged_file)

    folder_pairs.foreach(concatenate_parts)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`write_csv`, mapping columns by position."""
    reader = spark.read.schema(schema).options(**_FORMAT)
    return reader.csv(
        str(path), multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write scored pairs with the headers that reviewers expect."""
    write_csv(pairs.select(*schemas.PAIR_COLUMNS).toDF(*PAIR_HEADERS), path)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the pairs written by :func:`write_pairs`."""
    fields = zip(PAIR_HEADERS, StructType.fromDDL(schemas.PAIRS))
    schema = ", ".join(
        f"`{header}` {field.dataType.simpleString()}" for header, field in fields
    )
    return read_csv(spark, path, schema).toDF(*schemas.PAIR_COLUMNS)


def read_by_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files that other tools may have written or edited, failing on malformed files.

    Columns are matched by header, so column order and any index column are ignored. A missing name,
    score or block column is also an error; other missing columns are null. If the schema declares
    ``record_no``, it holds each record's position in its file.
    """
    fields = StructType.fromDDL(schema)
    column_to_header = dict(zip(schemas.PAIR_COLUMNS, PAIR_HEADERS))
    headers = [column_to_header.get(name, name) for name in fields.names]
    file_headers = tuple(header for header in headers if header != "record_no")
    layout = CsvLayout(
        file_headers,
        tuple(header for header in file_headers if header not in _OPTIONAL),
    )
    columns = [
        F.col(header).cast(field.dataType) for header, field in zip(headers, fields)
    ]
    return (
        select_records_or_fail(scan_folder(spark, path, layout))
        .select(columns)
        .toDF(*fields.names)
    )
