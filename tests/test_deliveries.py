"""Test ingestion of archives, standalone CSVs and review sheets. Corrupt files are synthetic."""

import bz2
import gzip
import io
import lzma
import tarfile
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.plans import review
from colophon.queries import streams, verdicts
from colophon.sources import csv_files, csv_parsing
from colophon.sources.files import Listing
from colophon.sources.tables import stage_as_table
from tests import brute_force
from tests.helpers import to_multiset, read_stored_rows, tar_bytes

VALID_CSV = b"id,publisher\nomid:br/1,Acme\n"
MULTI_BLOCK_CSV = VALID_CSV + (b"1," + b"x" * 997 + b"\n") * 3000
MEMBERS = [
    ("good.csv", VALID_CSV, "ok"),
    ("good.csv", gzip.compress(VALID_CSV), "ok"),
    (
        "deep/" * 40 + "é",
        b'\xef\xbb\xbfpublisher,x,id\r\n\r\n"A\r\n""B""",,omid:br/2\r\n',
        "ok",
    ),
    ("nulls.csv", b'id,publisher\nomid:br/3,\nomid:br/4,""\nomid:br/5\n,a\rb', "ok"),
    ("nothing.csv", b"", "empty"),
    ("header.csv", b"title\n\n", "empty"),
    ("case.csv", b"id,Publisher\n1,2\n", "missing_column"),
    ("long.csv", VALID_CSV + b"1,2,3\n", "malformed"),
    ("long_first.csv", b"id\n1,2\n", "malformed"),
    ("latin.csv", VALID_CSV + b"1,\xe9\n", "malformed"),
    ("open.csv", VALID_CSV + b'1,"cut\n', "malformed"),
    ("cut.csv.gz", gzip.compress(VALID_CSV)[:-5], "malformed"),
]
EXPECTED_RAW_ROWS = [
    ("br/1", "Acme"),
    ("br/1", "Acme"),
    ("br/2", 'A\r\n"B"'),
    ("br/3", None),
    ("br/4", ""),
    ("br/5", None),
    (None, "a\rb"),
]
ARCHIVE = tar_bytes([("deep", None), *[member[:2] for member in MEMBERS]])


def scan_bytes(content, **options):
    layout = replace(csv_files.RAW_LAYOUT, release="if_sound")
    batches = csv_files.scan_stream(
        io.BytesIO(content), layout, {"path": "x"}, **options
    )
    *records, status_row = (row for batch in batches for row in batch.to_pylist())
    assert [row["record_no"] for row in records] == list(
        range(1, status_row["num_records"] + 1)
    )
    return status_row["status"], [(row["id"], row["publisher"]) for row in records]


HEADERS = st.sampled_from(
    ["", "id,publisher\n", '\n"publisher",id\r\n', ",id,id,publisher\n"]
)
FIELDS = st.sampled_from(
    ["", "a", '""', '"a""b"', '"a,\r\nb"', '"a"b', 'a"b', "NA", "\\", '"']
)
RECORDS = st.lists(st.builds("{},{}".format, FIELDS, FIELDS), max_size=4).map("\n".join)


@settings(max_examples=1000, deadline=None, database=None)
@given(HEADERS, RECORDS | st.text('aé ,"\r\n\0'), st.sampled_from([1, 2**20]))
def test_scan_matches_reference_parser_on_arbitrary_text(header, body, block_bytes):
    content = (header + body).encode()
    status, records = brute_force.validate_csv(content)

    with patch.object(csv_parsing, "BLOCK_BYTES", block_bytes):
        assert scan_bytes(content) == (
            status,
            [(row.get("id"), row.get("publisher")) for row in records],
        )


def test_well_formed_multi_block_file_avoids_per_record_fallback(monkeypatch):
    monkeypatch.setattr(csv_parsing, "BLOCK_BYTES", 100)
    monkeypatch.delattr(csv_parsing, "_read_stepwise")
    content = b"id,publisher\n" + '\ufeff1,"two\n""lines"""\n'.encode() * 999

    assert scan_bytes(content) == ("ok", [("\ufeff1", 'two\n"lines"')] * 999)


def test_scan_is_atomic_when_file_exceeds_buffer(monkeypatch):
    content = VALID_CSV + b"1,2\n" * 25_000 + b"3," + b"x" * 1_000_000
    status, records = scan_bytes(content)
    monkeypatch.setattr(csv_parsing, "BLOCK_BYTES", 2**12)

    assert len(records) == 25_002
    assert scan_bytes(gzip.compress(content), buffer_bytes=100) == (status, records)
    assert scan_bytes(content + b",4", buffer_bytes=100) == ("malformed", [])


def test_scan_yields_batches_before_end_of_file():
    stream = io.BytesIO(MULTI_BLOCK_CSV)

    batches = csv_files.scan_stream(stream, csv_files.RAW_LAYOUT, {"path": "x"})
    offsets = [stream.tell() for _ in batches]

    assert offsets == sorted(offsets) and offsets[0] < offsets[-1] == len(
        MULTI_BLOCK_CSV
    )


def test_records_from_malformed_files_are_dropped_without_shuffle(spark, tmp_path):
    (tmp_path / "late.csv").write_bytes(MULTI_BLOCK_CSV + b'1,"cut')

    with stage_as_table(
        csv_files.scan_folder(spark, str(tmp_path), csv_files.RAW_LAYOUT)
    ) as staged_df:
        accepted_df = csv_files.select_accepted_records(staged_df)

        assert (
            csv_files.select_records(staged_df).count() > 0 and accepted_df.count() == 0
        )
        assert (
            "hashpartitioning"
            not in accepted_df._jdf.queryExecution().executedPlan().toString()
        )


def test_load_sheets_casts_types_and_quarantines_invalid_input(spark, tmp_path):
    sheets = {
        "usual.csv": ",From,Similarity,To,entry_id_from,entry_id_to,is_duplicated\r\n"
        '0," a, ""b""\n", .9 ,c,br/1,"", 1\r\n\r\n'
        '1,a,"0,9",b,,,1\r\n2,a,NaN,b,,,1\r\n3,a,1.01,b,,,1\r\n4,a,9e-1,b,,,1\r\n'
        '5,a,0.9,b,,,yes\r\n6,a,0.9,b\r\n7,"",0.9,b,,,1\r\n8,a,1.,b,,,0,a remark\r\n',
        "reordered.csv": "is_duplicated,To,From,Similarity\n0,b,a,0.85\n",
        "unlabelled.csv": "From,Similarity,To\na,0.9,b\n",
        "open.csv": 'From,Similarity,To,is_duplicated\na,0.9,b,1\n"a',
    }
    (tmp_path / "in").mkdir()
    for name, text in sheets.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    reviews_df = review.load_sheets(spark, str(tmp_path / "in"), str(tmp_path))

    assert set(to_multiset(reviews_df.drop("path"))) == {
        (1, ' a, "b"\n', 0.9, "c", "br/1", None, 1),
        (9, "a", 1.0, "b", None, None, 0),
        (1, "a", 0.85, "b", None, None, 0),
    }
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert Counter(
        row.reason if row.record_no else row.status for row in quarantined_rows
    ) == {
        "bad_similarity": 4,
        "bad_verdict": 2,
        "missing_name": 1,
        "missing_column": 1,
        "malformed": 1,
    }


def test_sample_sheets_are_read_and_scored(spark, large_sample_dir):
    expected_reviews, expected_scores = [], {}
    for sheet in read_stored_rows(large_sample_dir, "review_sheets"):
        header, *records = brute_force.split_csv(sheet["csv_text"]) or [[]]
        valid_rows = []
        for record_no, fields in enumerate(records, 1):
            row = {name: value for name, value in zip(header, fields) if value}
            score = row.get("Similarity", "").strip(" ")
            label = row.get("is_duplicated", "").strip(" ")
            is_valid_score = score.replace(".", "", 1).isdigit() and float(score) <= 1
            if {"From", "To"} <= row.keys() and is_valid_score and label in ("0", "1"):
                ids = row.get("entry_id_from"), row.get("entry_id_to")
                valid_rows.append(
                    (record_no, row["From"], float(score), row["To"], *ids, int(label))
                )
        expected_reviews += [(sheet["sheet_id"], *row) for row in valid_rows]
        for low, high in ((0.75, 0.85), (0.85, 0.9), (0.9, 1.01)):
            labels = [row[-1] for row in valid_rows if low <= row[2] < high]
            precision = sum(labels) / len(labels) if labels else None
            metrics = (
                len(labels),
                precision,
                2 * precision / (1 + precision) if labels else None,
            )
            expected_scores[sheet["sheet_id"], f"[{low}, {high})"] = pytest.approx(
                metrics
            )

    assert to_multiset(verdicts.read_review_sheets(spark, large_sample_dir)) == Counter(
        expected_reviews
    )
    scores = verdicts.score_review_sheets(spark, large_sample_dir).collect()
    assert {row[:2]: row[2:] for row in scores} == expected_scores
