"""Streaming jobs produce the same tables regardless of batching or crash recovery."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from colophon.sources.snapshots import KeyedTable, SnapshotTable
from colophon.sources.tables import read_table
from colophon.streaming import records
from colophon.streaming.backfill import backfill_rows
from colophon.streaming.files import IngestFiles
from colophon.streaming.job import StreamJob
from colophon.streaming.reviews import ReviewPrecision
from tests.helpers import to_multiset, fail_once

APPEND = StreamJob, "append_batch"
ADVANCE = SnapshotTable, "advance"
UPSERT = KeyedTable, "upsert"


@pytest.mark.parametrize(
    ("kind", "write", "side_table", "side_rows"),
    [
        (records.DistinctPublishers, APPEND, None, None),
        (records.NameConflicts, UPSERT, None, None),
        (ReviewPrecision, UPSERT, None, None),
        (records.ResolvePublishers, APPEND, "to_review", "matched_by = 'none'"),
        (
            records.LatestRecords,
            UPSERT,
            "quarantine",
            "id IS NULL OR id NOT LIKE '%omid:b%'",
        ),
        (
            records.DailyCoverage,
            ADVANCE,
            "set_aside",
            "updated_at IS NULL OR timestampdiff(HOUR, updated_at, delivered_at) > 48",
        ),
    ],
)
def test_restart_after_crash_between_write_and_commit_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, kind, write, side_table, side_rows
):
    table_name, order_col = ("dump_records", "delivered_at")
    if kind is ReviewPrecision:
        table_name, order_col = ("judged_pairs", "review_id")
    source_df = read_table(spark, odd_dir, table_name)
    is_resolver = kind is records.ResolvePublishers
    job_args = [read_table(spark, odd_dir, "stored_publishers")] if is_resolver else []

    def run_backfill(run_name, num_batches):
        job = kind(spark, tmp_path / run_name / "inbox", tmp_path / run_name, *job_args)
        return backfill_rows(job, source_df, order_col, num_batches)

    single_batch_df = run_backfill("at_once", 1)
    fail_once(monkeypatch, *write, after=True, skip=2)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_backfill("crashed", 4)

    assert to_multiset(run_backfill("crashed", 4)) == to_multiset(single_batch_df)
    if side_table:
        expected_df = (single_batch_df if is_resolver else source_df).filter(side_rows)
        actual_df = spark.read.parquet(str(tmp_path / "crashed" / side_table))
        assert (
            to_multiset(actual_df.select(expected_df.columns))
            == to_multiset(expected_df)
            != {}
        )


def test_ingests_each_file_exactly_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    # Synthetic CSV files, two of them intentionally invalid (truncated and empty).
    valid_csv = b"id,publisher\nomid:br/1,A\n"
    truncated_csv = b'id,publisher\n1,"'
    for index, content in enumerate([valid_csv, truncated_csv, b"", valid_csv]):
        (tmp_path / f"inbox/{index}.csv").write_bytes(content)
        raw_df = IngestFiles(spark, tmp_path / "inbox", tmp_path).catch_up()

    assert to_multiset(raw_df.drop("path")) == {(1, "br/1", "A"): 2}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert to_multiset(quarantine_df.select("status")) == {
        ("malformed",): 1,
        ("empty",): 1,
    }


def test_snapshot_table_retains_two_versions_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").touch()
    SnapshotTable(spark, str(tmp_path), "id bigint").advance(0, spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 2, 2, 3, 4):
        table.advance(version, table.read().union(spark.range(1)))

    assert table.read().count() == 5
    assert [slot.version for slot in table.slots()] == [3, 4]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "slot-0",
        "slot-1",
    ]


def test_small_upserts_avoid_full_table_rewrite_and_scan(spark, tmp_path, capsys):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"], sum_by_id)
    for version, num_rows in enumerate([50_000, 2, 1, 90_000, 1]):
        table.upsert(version, spark.range(num_rows).selectExpr("id", "1 AS n"))
        assert to_multiset(table.read(spark.range(1))) == {(0, version + 1): 1}

    slot_kinds = [slot.kind for slot in table.slots()]
    assert slot_kinds == ["whole", "changes", "changes", "changes", "whole"]
    assert to_multiset(table.read().select("n")) == {
        (5,): 1,
        (3,): 1,
        (2,): 49_998,
        (1,): 40_000,
    }
    table.read(spark.range(3)).explain("formatted")
    assert re.search(
        r"PushedFilters: .*In\(_bucket, \[\d+,\d+,\d+\]\)", capsys.readouterr().out
    )
