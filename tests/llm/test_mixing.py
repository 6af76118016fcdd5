"""Tests for source mixing: word budgets, the knapsack solver and seeded document sampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from colophon.llm import mixing, queries
from tests.helpers import to_multiset, make_df, read_stored_rows
from tests.llm.corpora import make_documents_df, split_words


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        rate = (Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if rate * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def get_target_deviations(plan, rows):
    """Validate a plan against its input and return each source's absolute deviation from target."""
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    assert Counter(row[:2] for row in plan) == Counter(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        sampled_words[row.source] += row.taken
    return {
        source: abs(sampled_words[source] - target)
        for source, target in targets.items()
    }


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_the_closest_sum(counts_by_length, budget):
    lengths = list(counts_by_length)
    counts = list(counts_by_length.values())
    sums = {
        np.dot(lengths, selection)
        for selection in product(*(range(count + 1) for count in counts))
    }

    quotas = mixing.solve_bounded_knapsack(lengths, counts, budget)

    assert all(0 <= quota <= count for quota, count in zip(quotas, counts))
    assert np.dot(lengths, quotas) == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_quotas_meet_large_budget_exactly_and_proportionally():
    lengths = np.arange(1, 5001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts * 0.37)

    quotas = mixing.allocate_length_quotas(lengths, counts, budget, random.Random(0))

    assert lengths @ quotas == budget
    assert quotas / counts == pytest.approx(0.37, abs=1e-3)


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_stored_rows(sample_dir, "documents")
    ]

    assert (
        max(
            get_target_deviations(
                queries.source_mix(spark, sample_dir).collect(), rows
            ).values()
        )
        <= 0.5
    )


def test_plan_is_partition_independent_with_skewed_lengths_and_edge_cases(
    spark, many_tasks
):
    rows = [(n, "word " * (7 if n % 4 else n % 11), "b") for n in range(900)]
    rows += [
        (1000 + n, "word " * n, source)
        for n, source in zip(range(90), cycle(["Z", "é", None]))
    ]
    rows += [
        (2000, None, "void"),
        (2001, "", "b"),
        (None, "a b", ""),
        (2002, "word " * 90_000, "c"),
    ]
    rows += [rows[1]] * 30
    docs_df = make_documents_df(spark, rows)
    weights_df = mixing.assign_cyclic_weights(docs_df)

    plan_df = mixing.plan_mix(docs_df, weights_df)
    deviations = get_target_deviations(plan_df.collect(), rows)

    assert deviations.pop("c") <= 45_000 and max(deviations.values()) <= 0.5
    assert to_multiset(plan_df) == to_multiset(
        mixing.plan_mix(make_documents_df(spark, rows[::-1], 5), weights_df)
    )


def test_different_seeds_sample_different_documents(spark, many_tasks):
    rows = [(n % 300, "two words", "hot") for n in range(400)] + [
        (0, "two words", "hot")
    ] * 200
    rows += [(500, "one", "rare"), (501, "left out", "unweighted"), (502, None, "rare")]
    weights_df = make_df(
        spark, [("hot", 1.0), ("rare", 1.0)], "source string, weight double"
    )

    mixes = [
        mixing.mix_sources(
            make_documents_df(spark, rows), weights_df, 0.5, seed=seed
        ).collect()
        for seed in (1, 2)
    ]

    for mix in mixes:
        assert Counter(row.source for row in mix) == {"hot": 300, "rare": 2}
        assert len({(row.doc_id, row.copy) for row in mix}) == 302
    assert {row.doc_id for row in mixes[0]} != {row.doc_id for row in mixes[1]}
