"""Test sampling, scoring and training on review labels. Names and labels are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from colophon import schemas
from colophon.operators import learning, sampling
from colophon.plans import review
from colophon.queries import stored, verdicts
from colophon.sources.tables import read_table, table_path
from tests import brute_force
from tests.helpers import to_multiset, make_df


def make_reviews(spark, specs):
    """Build a reviews DataFrame from ``(split, similarity, num_pairs, num_positives)`` tuples."""
    rows = [
        (n, f"a{n}", similarity, "b", None, None, int(n < num_positives), split, None)
        for split, similarity, num_pairs, num_positives in specs
        for n in range(num_pairs)
    ]
    return make_df(spark, rows, schemas.JUDGED_PAIRS)


@pytest.mark.parametrize("catalogue", ["sample_dir", "odd_dir"])
def test_evaluation_splits_are_sampled_from_eligible_pairs(spark, request, catalogue):
    data_dir = request.getfixturevalue(catalogue)
    all_pairs = set(to_multiset(read_table(spark, data_dir, "scored_pairs")))

    rows = sorted(
        verdicts.evaluation_splits(spark, data_dir).collect(), key=lambda row: row[:2]
    )

    validation_pairs = {row[2:] for row in rows if row.sample_name != "test"}
    eligible_by_split = {
        f"val_{low}": {pair for pair in all_pairs if low <= pair[1] <= high}
        for low, high in ((0.75, 0.85), (0.85, 0.9), (0.9, 1))
    } | {"test": {pair for pair in all_pairs - validation_pairs if 0.9 <= pair[1] < 1}}
    for name, eligible_pairs in eligible_by_split.items():
        sample = [row for row in rows if row.sample_name == name]
        expected_size = min(len(eligible_pairs), 33 if name == "test" else 16)
        assert [row.draw_no for row in sample] == list(range(1, expected_size + 1))
        assert len({row[2:] for row in sample} & eligible_pairs) == expected_size


def test_saved_validation_samples_are_reused_unless_redrawn(
    spark, sample_dir, tmp_path
):
    def draw_validation_samples(seed, redraw=False):
        pairs_path = table_path(sample_dir, "scored_pairs")
        splits_df = review.draw_evaluation_splits(
            spark, pairs_path, str(tmp_path), seed, redraw
        )
        return to_multiset(splits_df.where("sample_name <> 'test'"))

    initial_samples = draw_validation_samples(1)

    assert draw_validation_samples(2) == initial_samples
    assert draw_validation_samples(2, redraw=True) != initial_samples
    assert len(list(tmp_path.glob("*/*.csv"))) == 4


def test_draw_test_set_excludes_validation_pairs(spark, sample_dir):
    unused_pairs = to_multiset(verdicts.holdout_pairs(spark, sample_dir))
    eligible_pairs = {pair for pair in unused_pairs if 0.9 <= pair[1] < 1}

    rows = verdicts.draw_test_set(spark, sample_dir).collect()

    assert sorted(row.draw_no for row in rows) == list(range(1, 34))
    assert len({row[1:] for row in rows} & eligible_pairs) == 33


@pytest.mark.parametrize("saved", ["samples", "samples/val_0.9"])
def test_draw_test_set_excludes_saved_validation_samples(
    spark, small_sample_dir, tmp_path, saved
):
    pairs_path = table_path(small_sample_dir, "scored_pairs")
    splits_df = review.draw_evaluation_splits(
        spark, pairs_path, str(tmp_path / "samples")
    )
    validation_pairs = {
        row[2:] for row in splits_df.where("sample_name = 'val_0.9'").collect()
    }

    test_rows = review.draw_test_set(
        spark, pairs_path, str(tmp_path / saved), str(tmp_path)
    ).collect()

    assert test_rows and validation_pairs.isdisjoint(row[1:] for row in test_rows)


@pytest.mark.parametrize("catalogue", ["sample_dir", "odd_dir"])
def test_sampled_name_groups_are_complete(spark, request, catalogue):
    data_dir = request.getfixturevalue(catalogue)
    eligible_groups = set(
        to_multiset(stored.reviewable_name_groups(spark, data_dir).drop("size_rank"))
    )

    rows = stored.name_group_sample(spark, data_dir).collect()

    assert sorted(row.draw_no for row in rows) == list(
        range(1, min(len(eligible_groups), 100) + 1)
    )
    assert len({row[1:] for row in rows} & eligible_groups) == len(rows)


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(4000)

    sample = to_multiset(sampling.sample_rows(df, ["id"], 1000, 42, "test"))

    assert sample == to_multiset(
        sampling.sample_rows(df.repartition(7), ["id"], 1000, 42, "test")
    )
    assert all(
        200 < count < 300
        for count in Counter(row[1] // 1000 for row in sample).values()
    )


def test_classifier_outperforms_similarity_on_holdout_set(
    spark, large_sample_dir, tmp_path
):
    reviews_path = table_path(large_sample_dir, "judged_pairs")

    predictions = review.train_pair_classifier(
        spark, reviews_path, str(tmp_path)
    ).toPandas()

    auc_scores = {
        name: brute_force.area_under_roc(predictions[name], predictions.is_duplicated)
        for name in ("probability", "similarity")
    }
    assert auc_scores["probability"] >= max(auc_scores["similarity"] + 0.05, 0.85)
    assert (predictions.predicted == (predictions.probability >= 0.5)).all()
    metrics = spark.read.csv(str(tmp_path / "quality"), header=True).collect()
    assert {
        row.ranked_by: float(row.area_under_roc) for row in metrics
    } == pytest.approx(auc_scores)


def test_classifier_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    reviews_df = make_reviews(spark, [("validation", 0.9, 10, 5)])

    predictions = learning.classify_pairs(
        learning.train_classifier(reviews_df), reviews_df
    ).collect()

    assert len(predictions) == 10 and all(
        0 < row.probability < 1 for row in predictions
    )


def test_predictions_are_independent_of_test_labels_and_name_order(spark, sample_dir):
    def train_and_predict(df):
        predictions_df = learning.classify_pairs(learning.train_classifier(df), df)
        return dict(predictions_df.select("review_id", "probability").collect())

    reviews_df = read_table(spark, sample_dir, "judged_pairs")
    overrides = {
        "name_from": F.col("name_to"),
        "name_to": F.col("name_from"),
        "is_duplicated": F.when(F.col("split") == "test", 1).otherwise(
            F.col("is_duplicated")
        ),
    }

    assert train_and_predict(reviews_df.withColumns(overrides)) == pytest.approx(
        train_and_predict(reviews_df), abs=1e-12
    )


@pytest.mark.parametrize("tally", [(5, 5), (5, 0), (0, 0)])
def test_classifier_handles_single_class_or_empty_training_set(spark, tmp_path, tally):
    reviews_df = make_reviews(spark, [("validation", 0.9, *tally), ("test", 0.9, 3, 1)])

    predictions = review.train_pair_classifier(
        spark, reviews_df, str(tmp_path)
    ).collect()

    assert len(predictions) == 3 and all(
        0 <= row.probability <= 1 for row in predictions
    )
