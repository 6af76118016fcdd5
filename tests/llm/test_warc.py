"""WARC round-trip tests. Pages, records and corrupt archives are synthetic."""

import gzip
import hashlib
import json
from collections import Counter

import pytest

from colophon.llm import queries, warc
from tests.helpers import to_multiset, make_df, read_stored_rows
from tests.llm.corpora import run_duckdb_query


def make_warc_record(record_id, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_archived_pages_match_sql(spark, sample_dir):
    expected = run_duckdb_query(queries.ARCHIVED_PAGES_SQL, sample_dir, "pages")

    assert to_multiset(queries.archived_pages(spark, sample_dir)) == expected


def test_pages_round_trip_with_revisit_records(spark, sample_dir, tmp_path):
    rows = [tuple(row.values()) for row in read_stored_rows(sample_dir, "pages")]
    payloads = (
        ["é" * 500] * 40
        + ["x" * 999] * 2
        + [None, "", "\r\n\r\nWARC/1.1\r\n\r\n", "y" * 3**14]
    )
    rows += [
        (1000 + n, f"http://a.example/{n}\r\nWARC-Type: x", html)
        for n, html in enumerate(payloads)
    ]
    rows += [rows[-7], rows[-8], (2000, None, "z"), (None, None, "é" * 500)]
    pages_df = make_df(
        spark,
        [(*row, 0) for row in rows],
        "page_id long, url string, html string, digest int",
    )
    pages_df.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_id = max(
            n for n, _, other_html in rows if other_html == html and n is not None
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref
        ] += 1

    assert to_multiset(queries.archived_pages(spark, str(tmp_path))) == expected


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = [b"first", b"", bytes(range(256)) * 9000, b"\r\n\r\nWARC/1.0\r\n"]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    warc_bytes = b"".join(records)
    archives = {
        "whole.warc.gz": (gzip.compress(warc_bytes), 4),
        "deeper/members.warc.gz": (b"".join(map(gzip.compress, records)), 4),
        "plain.warc": (warc_bytes, 4),
        "empty.warc.gz": (b"", 0),
        "bad cut.warc.gz": (gzip.compress(warc_bytes)[:4000], 2),
        "bad block.warc.gz": (gzip.compress(warc_bytes[:-9]), 3),
        "bad start.warc.gz": (b"no archive", 0),
    }
    source, target = tmp_path / "in", tmp_path / "out"
    (source / "deeper").mkdir(parents=True)
    for name, (content, _) in archives.items():
        (source / name).write_bytes(content)

    warc.normalise_archives(spark, str(source), str(target))
    report = warc.normalise_archives(spark, str(source), str(target)).collect()

    assert len(report) == len(archives)
    for row in report:
        name, compressed = (
            row.source.partition("/in/")[2],
            (target / row.archive).read_bytes(),
        )
        entries = map(
            json.loads,
            (target / (row.archive + warc.INDEX_SUFFIX)).read_text().splitlines(),
        )
        members = [
            compressed[entry["offset"] :][: entry["length"]] for entry in entries
        ]
        assert list(map(gzip.decompress, members)) == records[: archives[name][1]]
        assert (row.n_records, row.n_bytes) == (len(members), len(compressed))
        assert bool(row.error) == name.startswith("bad")
    index_df = warc.read_index(spark, str(target)).filter("record_id = '<urn:test:3>'")
    assert [row.payload for row in warc.read_records(index_df).collect()] == [
        blocks[3]
    ] * 3


def test_normalise_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path))
