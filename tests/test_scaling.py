"""Test skew handling in core operators, and column pruning and predicate pushdown in scans."""

from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from colophon.lineage import get_checkpoint_dir
from colophon.operators import profiling
from colophon.operators.skew import skew_join, add_row_numbers, add_running_sums
from colophon.operators.tiles import compare_in_tiles
from colophon.queries import dump, pairs
from colophon.streaming.records import find_name_conflicts
from tests.helpers import to_multiset


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )

    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])

    assert joined_df.toArrow()["count"].to_numpy().max() == 30_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_each_probe_member_pair_is_compared_once_in_bounded_tiles(
    spark, many_tasks, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    df = spark.range(600).selectExpr(
        "id",
        "if(id < 300, 0, id div 4) AS bucket",
        "id % 2 = 0 AS is_probe",
        "id % 3 > 0 AS is_member",
    )

    def emit_candidate_pairs(tile):
        assert max(len(tile.probes), len(tile.members)) <= 60
        probe_idx, member_idx = np.nonzero(tile.meetings())
        ids = tile.values("id")
        yield pa.record_batch(
            {"a": ids[tile.probes[probe_idx]], "b": ids[tile.members[member_idx]]}
        )

    pairs_df = compare_in_tiles(
        df, ["bucket"], "id", emit_candidate_pairs, "a bigint, b bigint", 30, 20
    )

    rows = df.collect()
    assert to_multiset(pairs_df) == {
        (a.id, b.id): 1
        for a in rows
        for b in rows
        if a.is_probe and b.is_member and a.bucket == b.bucket and a.id != b.id
    }


def test_running_sums_accumulate_across_partitions(spark, many_tasks):
    df = spark.range(1000).selectExpr("id", "id % 10 = 0 AS rare").repartition(3)

    result_df = add_running_sums(df, "rare", "id", {"total": F.col("id")})

    groups = [
        [n for n in range(1000) if (n % 10 == 0) == is_rare]
        for is_rare in (True, False)
    ]
    expected = {pair: 1 for group in groups for pair in zip(group, accumulate(group))}
    assert to_multiset(result_df.select("id", "total")) == expected


def test_row_numbers_are_consecutive(spark, many_tasks):
    df = spark.range(1000).select((F.col("id") * -3).alias("key")).repartition(5)

    assert to_multiset(add_row_numbers(df, "key")) == {
        (3 * (n - 999), n): 1 for n in range(1000)
    }


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    faulty_names_plan = get_query_plan(
        dump.faulty_publisher_names(spark, sample_dir), capsys
    )
    differences_plan = get_query_plan(
        pairs.pair_difference_kinds(spark, sample_dir), capsys
    )

    assert (
        "ReadSchema: struct<publisher:string>" in faulty_names_plan
        and "IsNotNull(publisher)" in faulty_names_plan
    )
    assert "GreaterThanOrEqual(similarity,0.9)" in differences_plan
    assert "Python" not in faulty_names_plan + differences_plan


def test_hot_key_entry_ids_are_complete_and_ordered(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(profiling, "LARGE_GROUP", 100)
    df = spark.range(9000, numPartitions=5).selectExpr(
        "string(id) entry_id",
        "md5(string(id)) literal",
        "string(if(id % 3 = 0, -1, id div 2)) pub_omid",
        "string(null) pub_cr",
    )
    expected = {}
    for row in sorted(df.collect(), key=lambda row: row.literal):
        expected.setdefault(row.pub_omid, []).append(row.entry_id)

    groups = dict(
        profiling.find_omid_groups(df).select("pub_omid", "entry_ids").collect()
    )

    assert groups == {key: ids for key, ids in expected.items() if len(ids) > 1}


def test_name_conflicts_use_partial_window_group_limit(spark, capsys):
    occurrences_df = spark.range(9).selectExpr(
        "id % 2 literal", "id first_day", "1 num_records"
    )

    assert "row_number(), 2, Partial" in get_query_plan(
        find_name_conflicts(occurrences_df), capsys
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
