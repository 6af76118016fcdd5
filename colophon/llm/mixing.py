"""Mix sources by target weight, matching each word budget as closely as whole documents allow.

Each source first contributes as many full passes as fit its target. Filling the remaining budget is
a subset-sum problem, solved on a histogram of exact document lengths rather than on individual
documents. Seeded sampling then selects the required number of documents of each length.
"""

import random
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.batches import map_groups, split_groups
from colophon.lineage import materialize
from colophon.llm.columns import extract_words
from colophon.llm.documents import (
    DOC_KEY,
    deduplicate_by_key,
    apply_document_updates,
    join_findings,
)
from colophon.llm.staging import staging
from colophon.operators.skew import skew_join, add_row_numbers

RESERVE_DOCUMENTS = 8
"""Approximate budget reserved for the knapsack solver, in multiples of the longest document."""


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Return ``(source, weight)``, cycling ``pattern`` over sources by code point, nulls last."""
    sort_key = F.struct(F.isnull("source").alias("missing"), "source").alias("order")
    ranked = add_row_numbers(
        docs.select("source").distinct().select("source", sort_key), "order"
    )
    weight = F.array(*map(F.lit, pattern))[F.col("id") % len(pattern)]
    return ranked.select("source", weight.cast("double").alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_passes: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's ``max_passes``."""
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = (max_passes * size).cast("double")
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * rate >= capacity
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(size)),
            F.zeroifnull(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * rate, capacity)).drop(
                "weight"
            )
        rate = max(rate, (budget_share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def solve_bounded_knapsack(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Return how many items of each length to select so that the total is closest to ``budget``.

    Counts are split into powers of two, and reachable sums are tracked in an integer bitset. Ties
    are broken in favour of earlier lengths and totals below the budget.
    """
    limit = 2 * budget
    reachable, mask, bundles = 1, (2 << limit) - 1, []
    backpointers = np.zeros(limit + 1, np.int32)
    for index, (length, count) in enumerate(zip(lengths, counts)):
        remaining, copies = min(count, limit // length), 1
        while remaining and not reachable >> budget & 1:
            copies = min(copies, remaining)
            new_sums = (reachable << copies * length) & mask & ~reachable
            bits = np.frombuffer(new_sums.to_bytes(limit // 8 + 1, "little"), np.uint8)
            backpointers[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(
                bundles
            )
            bundles.append((index, copies))
            reachable = reachable | new_sums
            remaining = remaining - copies
            copies = 2 * copies

    lower_sum = (reachable & (2 << budget) - 1).bit_length() - 1
    upper_sums = reachable >> budget
    excess = (upper_sums & -upper_sums).bit_length() - 1
    total = budget + excess if upper_sums and excess < budget - lower_sum else lower_sum
    selected_counts = [0] * len(lengths)
    while total:
        index, copies = bundles[backpointers[total]]
        selected_counts[index] += copies
        total -= copies * lengths[index]
    return selected_counts


def allocate_length_quotas(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Return the document quota per length to meet ``budget``; ``lengths`` must be ascending.

    Every length is sampled at the same rate with systematic rounding, which avoids length bias.
    Only a reserved part of the budget goes to the knapsack solver, so its table size scales with
    the longest document rather than with the budget.
    """
    fraction = max(budget - RESERVE_DOCUMENTS * lengths[-1], 0) / (lengths @ counts)
    quotas = np.diff(
        (np.cumsum(counts) * fraction + rng.random()).astype(np.int64), prepend=0
    )
    available = counts - quotas
    order = np.argsort(
        [rng.expovariate() / max(count, 1) for count in available.tolist()]
    )
    remainder = int(budget - lengths @ quotas)
    quotas[order] += solve_bounded_knapsack(
        lengths[order].tolist(), available[order].tolist(), remainder
    )
    return quotas


def _add_source_quotas(
    batch: pa.RecordBatch, sources: np.ndarray, seed: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``quota`` for each length. A source of n words has at most sqrt(2n) distinct lengths."""
    quotas = []
    for source in split_groups(batch, sources):
        lengths = source["size"].to_numpy()
        counts = source["count"].to_numpy()
        rng = random.Random(f"{seed}:{source['label'][0].as_py()}")
        quotas.append(
            allocate_length_quotas(lengths, counts, source["rest"][0].as_py(), rng)
        )
    yield batch.select(["source", "size", "count"]).append_column(
        "quota", pa.array(np.concatenate(quotas))
    )


def _flag_sampled_rows(doc_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add a ``drawn`` flag that is true for exactly ``quota`` rows per source and length.

    Each group of n rows is ranked across sqrt(n) shards to avoid skew from common lengths.
    """
    group_cols = ["source", "size"]
    sample_hash = F.xxhash64(*DOC_KEY, F.lit(seed))
    shard = F.coalesce(F.pmod(sample_hash, F.ceil(F.sqrt("count"))), sample_hash)
    sharded = skew_join(doc_sizes, quotas, group_cols, "left").withColumns(
        {"draw": sample_hash, "shard": shard}
    )
    cumulative_window = Window.partitionBy(group_cols).orderBy("shard")
    shard_offsets = (
        sharded.filter("quota > 0")
        .groupBy(*group_cols, "shard")
        .agg(F.count("*").alias("rows"))
        .select(
            *group_cols,
            "shard",
            (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("before"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols, "shard").orderBy("draw", *DOC_KEY)
    )
    ranked = skew_join(
        sharded.withColumn("rank", rank), shard_offsets, [*group_cols, "shard"], "left"
    )
    is_sampled = F.col("before") + F.col("rank") <= F.col("quota")
    return ranked.withColumn("drawn", F.coalesce(is_sampled, F.lit(False)))


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_passes: int, seed: int
) -> DataFrame:
    """Build the :func:`plan_mix` output with an additional ``version`` column."""
    with staging(docs.sparkSession) as stage:
        size = F.size(extract_words("text")).cast("long").alias("size")
        doc_sizes = stage(
            docs.select("doc_id", F.xxhash64("text").alias("version"), "source", size)
        )
        length_counts = stage(doc_sizes.groupBy("source", "size").count())
        source_sizes = length_counts.groupBy("source").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        sources = stage(
            skew_join(source_sizes, source_weights, ["source"], "left").fillna(
                0, "weight"
            )
        )

        target_words = F.round("target").cast("long")
        remainder = F.zeroifnull(F.try_mod(target_words, "source_size"))
        passes = F.zeroifnull(
            F.try_divide(target_words - remainder, "source_size")
        ).cast("int")
        targets = _allocate_budget(sources, budget_share, max_passes)
        targets = targets.withColumns({"rest": remainder, "passes": passes})

        strata = skew_join(
            length_counts.filter("size > 0"), targets.filter("rest > 0"), ["source"]
        )
        quotas = map_groups(
            strata.withColumn("label", F.to_json(F.array("source"))),
            ["label"],
            ["size"],
            partial(_add_source_quotas, seed=seed),
            f"{length_counts.schema.toNullable().toDDL()}, quota long",
        )
        flagged = skew_join(
            _flag_sampled_rows(doc_sizes, stage(quotas), seed), targets, ["source"]
        )
        copies = F.col("passes") + F.col("drawn").cast("int")
        return materialize(
            flagged.select(
                *DOC_KEY,
                *("size", "source_size", "target"),
                (copies * F.col("size")).alias("taken"),
                "source",
                F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"),
            )
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source, copies)`` for each input row.

    Sizes are in words. The budget is ``budget_share`` times the total word count, allocated across
    sources by ``weights``, a ``(source, weight)`` DataFrame. Each source is capped at
    ``max_passes`` times its size. A document appears ``copies`` times in the mix, contributing
    ``taken`` words. The plan is deterministic for a given input and seed.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null and
    blank texts have size 0 and are never selected. Duplicate rows count as separate documents.
    Columns other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    return _build_mix_plan(docs, weights, budget_share, max_passes, seed).drop(
        "version"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` the number of times specified by :func:`plan_mix`.

    Adds a 1-based ``copy`` index per document, replacing any existing column of that name. Rows
    with the same ID, text and source are interchangeable, so one is used for all their copies.
    """
    plan = _build_mix_plan(docs, weights, budget_share, max_passes, seed)
    key_cols = [*DOC_KEY, "source"]
    copy_counts = plan.groupBy(key_cols).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("equals")
    )
    selected = join_findings(docs, copy_counts.filter("copies > 0"), "inner").filter(
        "doc.source <=> source"
    )
    replicated = deduplicate_by_key(selected, key_cols).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return apply_document_updates(replicated, {"copy": F.col("copy")})
