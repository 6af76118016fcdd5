"""Test similarity search against brute force. Names are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from colophon.functions.scores import score_to_similarity
from colophon.operators import matching
from colophon.operators.matching import TaskSizing
from colophon.queries import dump, matches
from tests import brute_force
from tests.catalogues import NAMES
from tests.helpers import to_multiset, measure_job_cost, make_df

SCHEMA = "literal string, label bigint, entry_id string"
SIZINGS = pytest.mark.parametrize(
    "sizing",
    [
        TaskSizing(),
        TaskSizing(small_block=0),
        TaskSizing(
            chunk_names=40, small_block=5, common_gram=6, tile_rows=7, twin_slice=4
        ),
    ],
    ids=["whole blocks", "prefixes", "everything split"],
)


@pytest.fixture(scope="module")
def blocks():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdef", k=rng.randrange(2, 7))) for _ in range(30)]
    random_names = {
        " ".join(rng.choices(words, k=rng.randrange(1, 6))) for _ in range(400)
    }
    punctuation_variants = {"Busy House" + "." * num_dots for num_dots in range(30)}
    names_by_label = {0: [], 1: [], 2: ["Alone Here"]}
    for name in sorted(random_names | punctuation_variants | set(NAMES)):
        names_by_label[rng.choice([0, 0, 0, 1])].append(name)
    return names_by_label


@pytest.fixture
def names(spark, blocks, many_tasks):
    return make_df(
        spark,
        [(name, label, None) for label in blocks for name in blocks[label]],
        SCHEMA,
    )


@SIZINGS
def test_best_matches(names, blocks, sizing):
    expected = Counter()
    for label, block in blocks.items():
        best_matches = brute_force.best_matches(block, block)
        expected.update(
            (label, name, *best_matches.get(name, (None, 0.0))) for name in block
        )

    assert to_multiset(matching.find_best_matches(names, sizing=sizing)) == expected


@SIZINGS
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_and_duplicate_pairs_match_brute_force(
    names, blocks, sizing, threshold
):
    expected = Counter()
    for label, block in blocks.items():
        best_matches = brute_force.best_matches(block, block)
        for name_from, name_to, similarity in brute_force.similar_pairs(
            block, threshold
        ):
            expected[
                label,
                name_from,
                name_to,
                similarity,
                best_matches[name_from][0] == name_to,
            ] += 1

    assert (
        to_multiset(matching.find_similar_pairs(names, "label", threshold, sizing))
        == expected
    )
    duplicates_df = matching.find_duplicate_pairs(names, "label", threshold, sizing)
    assert to_multiset(
        duplicates_df.select("label", "name_from", "name_to", "similarity")
    ) == Counter(pair[:4] for pair in expected if pair[4])


@SIZINGS
def test_new_names_are_scored_with_weights_from_known_names(names, blocks, sizing):
    new_names = blocks[1] + blocks[2]
    best_matches = brute_force.best_matches(new_names, blocks[0])
    best_matches = {
        name: match for name, match in best_matches.items() if match[1] >= 0.8
    }

    result_df = matching.match_new_names(
        names, names.filter("label = 0"), sizing=sizing
    )

    assert to_multiset(result_df) == Counter(
        (name, *best_matches.get(name, (None, None))) for name in new_names
    )


@SIZINGS
def test_unicode_pairs_match_trigram_jaccard(spark, sizing):
    rng = random.Random(4)
    stems = ["".join(rng.choices("абв漢\U00020000", k=12)) for _ in range(12)]
    texts = {
        rng.choice(stems)[rng.randrange(3) : rng.randrange(2, 13)] for _ in range(300)
    }
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    expected = Counter(
        (name_from, name_to, similarity)
        for name_from, a in trigrams.items()
        for name_to, b in trigrams.items()
        if name_from < name_to and a and (similarity := len(a & b) / len(a | b)) >= 0.8
    )

    names_df = make_df(spark, [(text,) for text in texts], "literal string")

    assert to_multiset(matching.find_unicode_pairs(names_df, sizing=sizing)) == expected
    assert any(similarity == 0.8 for _, _, similarity in expected)


def test_approximate_search_has_high_recall_and_no_false_positives(spark, sample_dir):
    literals = [row.literal for row in dump.distinct_names(spark, sample_dir).collect()]
    true_pairs = brute_force.similar_pairs(literals, 0.9)

    actual = to_multiset(matches.approx_similar_names(spark, sample_dir))

    assert actual <= Counter(true_pairs) and len(actual) >= 0.95 * len(true_pairs)
    assert all(similarity < 1 for _, _, similarity in true_pairs - actual.keys())


def test_scores_are_rounded_half_to_even(spark):
    cases = [
        (799_500_000, 0.8),
        (799_499_999, 0.799),
        (812_500_000, 0.812),
        (812_500_001, 0.813),
    ]
    scores_df = make_df(spark, cases, "score bigint, expected double")

    assert to_multiset(
        scores_df.select("score", score_to_similarity("score"))
    ) == Counter(cases)


def test_large_group_of_punctuation_variants_avoids_pairwise_comparison(spark):
    name_col = F.concat(F.lit("Busy House"), F.translate(F.bin("id"), "01", ".,"))
    variants_df = spark.range(100_000).select(
        name_col.alias("literal"), F.lit(0).alias("label")
    )

    match_counts_df = (
        matching.find_best_matches(variants_df).groupBy("name_to", "similarity").count()
    )

    assert set(to_multiset(match_counts_df)) == {
        ("Busy House,", 1.0, 99_999),
        ("Busy House,,", 1.0, 1),
    }


def make_long_names(count):
    rng = random.Random(5)
    return ["".join(rng.choices("abdeiklmnorstu", k=1000)) for _ in range(count)]


def test_long_new_names_are_not_indexed_by_every_ngram_pair(spark):
    known_names = [name[:300] for name in make_long_names(12)]
    new_names = [name[:-10] for name in known_names[:6]]
    input_dfs = [
        make_df(spark, zip(texts), "literal string")
        for texts in (new_names, known_names)
    ]
    sizing = TaskSizing(small_block=0, common_gram=2)

    actual, shuffle_bytes, _ = measure_job_cost(
        spark, lambda: to_multiset(matching.match_new_names(*input_dfs, 0.8, sizing))
    )

    best_matches = brute_force.best_matches(new_names, known_names)
    assert (
        actual == Counter((name, *best_matches[name]) for name in new_names)
        and shuffle_bytes < 150_000
    )
