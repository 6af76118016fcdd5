"""Skew-tolerant joins, running sums, ranking and row numbering."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.lineage import materialize


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on null-safe ``keys``, so that skewed partitions can be split.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup that was just aggregated by the join key does not, so a plain join would leave
    the hot key in one task. Null-safe keys force a separate shuffle of the lookup, which also lets
    Spark measure its actual size and broadcast it when it is small.
    """
    renamed = lookup.withColumnsRenamed({key: f"_lookup_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_lookup_{key}")) for key in keys]
    return df.join(renamed, join_conditions, how).drop(
        *[f"_lookup_{key}" for key in keys]
    )


def add_running_sums(
    df: DataFrame, group: str, order: str, terms: Mapping[str, Column]
) -> DataFrame:
    """Add the inclusive running sum of each term per ``group``, in which ``order`` must be unique.

    Each group is range-partitioned and summed per partition; only the partition totals are
    combined in a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(group, order).withColumn("_piece", F.spark_partition_id())
    )
    offset_window = (
        Window.partitionBy(group)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(group, "_piece")
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
        .select(
            group,
            "_piece",
            *[F.sum(name).over(offset_window).alias(name) for name in terms],
        )
    )
    running_window = Window.partitionBy(group, "_piece").orderBy(order)
    sums = {
        name: F.zeroifnull(name) + F.sum(term).over(running_window)
        for name, term in terms.items()
    }
    return partitioned.join(offsets, [group, "_piece"]).withColumns(sums).drop("_piece")


def rank_descending(
    df: DataFrame, value_col: str, rank_col: str, *group_cols: str
) -> DataFrame:
    """Add ``rank_col``, the SQL ``RANK`` by descending ``value_col`` within ``group_cols``.

    Ranks are computed from a histogram of the values, so ties add no cost. ``df`` is read twice.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_ties"))
    keyed = histogram.withColumns(
        {"_scope": F.struct(F.lit(0), *group_cols), "_order": -F.col(value_col)}
    )
    cumulative = add_running_sums(keyed, "_scope", "_order", {rank_col: F.col("_ties")})
    ranks = cumulative.select(
        *group_cols, value_col, (F.col(rank_col) - F.col("_ties") + 1).alias(rank_col)
    )
    return skew_join(df, ranks, [*group_cols, value_col])


def add_row_numbers(df: DataFrame, order: str, id_col: str = "id") -> DataFrame:
    """Materialize ``df`` and add zero-based row numbers, sorted by the unique column ``order``."""
    ordered = materialize(
        df.repartitionByRange(order)
        .sortWithinPartitions(order)
        .withColumns(
            {"_piece": F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
        )
    )
    # Collect one row per partition to compute the offsets that make the ids consecutive.
    partition_stats = sorted(
        ordered.groupBy("_piece").agg(F.min(id_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, min_id, size), end in zip(
        partition_stats, accumulate(size for _, _, size in partition_stats)
    ):
        offsets[partition_id] = end - size - min_id
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_piece")]
    return ordered.withColumn(id_col, F.col(id_col) + offset).drop("_piece")


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(totals)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])
