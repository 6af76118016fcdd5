"""Test that CSV exports round-trip losslessly. Edge-case names are synthetic."""

import csv
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from colophon import schemas
from colophon.sources.csv_tables import PAIR_HEADERS, read_pairs, write_pairs
from colophon.sources.tables import resolve_table
from tests.helpers import to_multiset, make_df

SYMBOLS = [
    "",
    "a",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "#",
    "\0",
    chr(0xFEFF),
    chr(0xFFFD),
]
TEXTS = sorted({*map("".join, product(SYMBOLS, repeat=3)), "null", "\\N", "x" * 10**5})


def read_csv_without_spark(directory):
    """Return the rows of each CSV file in a directory, header included, using the csv module."""
    csv.field_size_limit(10**6)
    records_per_file = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records_per_file.append(list(csv.reader(csv_file, strict=True)))
    return records_per_file


def test_pairs_round_trip(spark, tmp_path):
    rows = [(text, 0.901, text[::-1], None, text) for text in TEXTS]
    rows += [("a", 1.0, "b", "", None)] * 2

    write_pairs(make_df(spark, rows, schemas.PAIRS), str(tmp_path / "pairs"))

    assert to_multiset(read_pairs(spark, str(tmp_path / "pairs"))) == Counter(rows)
    records_per_file = read_csv_without_spark(tmp_path / "pairs")
    assert {tuple(records[0]) for records in records_per_file} == {PAIR_HEADERS}
    written_names = [
        record[0] for records in records_per_file for record in records[1:]
    ]
    assert Counter(written_names) == Counter(row[0] for row in rows)


def test_external_pairs_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "pairs.csv"
    path.write_bytes(b',Similarity,From,To,entry_id_to\r\n7,0.9,"a, b",c,br/1\r\n')

    assert to_multiset(resolve_table(spark, str(path), schemas.PAIRS)) == {
        ("a, b", 0.9, "c", None, "br/1"): 1
    }
    path.write_bytes(b'From,To\na,"cut off')
    with pytest.raises(PySparkException, match="never closed"):
        resolve_table(spark, str(path), schemas.PAIRS).filter(
            "similarity > 0.5"
        ).collect()
    path.write_bytes(b"name_from,similarity,name_to\na,0.95,b\n")
    with pytest.raises(PySparkException, match="lacks From, Similarity, To"):
        resolve_table(spark, str(path), schemas.PAIRS).collect()
