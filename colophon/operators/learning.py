"""Train and evaluate a duplicate classifier on manually labelled candidate pairs."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.differences import remove_parentheticals, remove_stop_words
from colophon.functions.scores import TUNED_THRESHOLD
from colophon.functions.text import words
from colophon.lineage import materialize
from colophon.operators.evaluation import tuning_reviews, with_verdict
from colophon.operators.skew import add_running_sums
from colophon.schemas import PAIR_KEY

NUM_WORD_FEATURES = 2**12
REG_PARAM = 0.001


def filter_valid_pairs(reviews: DataFrame) -> DataFrame:
    """Return the rows with two non-null names and a similarity between 0 and 1."""
    return reviews.dropna(subset=PAIR_KEY).filter(F.col("similarity").between(0, 1))


def _unmatched_words(left: Column, right: Column) -> Column:
    """Return the words in ``left`` with no exact, substring or typo match in ``right``."""

    def is_fuzzy_match(word: Column, candidate: Column) -> Column:
        min_length = F.least(F.length(word), F.length(candidate))
        is_substring = word.contains(candidate) | candidate.contains(word)
        is_typo = F.levenshtein(word, candidate, threshold=2) >= 0
        return ((min_length >= 3) & is_substring) | ((min_length >= 4) & is_typo)

    return F.filter(
        F.array_except(left, right),
        lambda word: ~F.exists(right, lambda x: is_fuzzy_match(word, x)),
    )


def with_features(pairs: DataFrame) -> DataFrame:
    """Add ``features`` built from the similarity and unmatched words, independent of name order."""
    left = F.col("_one")
    right = F.col("_other")
    unmatched = F.col("_odd")
    token_cols = {
        side: remove_stop_words(words(remove_parentheticals(name)))
        for side, name in zip(("_one", "_other"), PAIR_KEY)
    }
    unmatched_cols = {
        "_odd_one": _unmatched_words(left, right),
        "_odd_other": _unmatched_words(right, left),
    }

    def count_interior_runs(tokens: Column, unmatched_col: str) -> Column:
        """Count interior runs of unmatched words; those at the ends rarely change the meaning."""
        flags = F.transform(
            tokens, lambda word: F.array_contains(unmatched_col, word).cast("int")
        )
        return F.regexp_count(
            F.array_join(flags.cast("array<string>"), ""), F.lit("01+(?=0)")
        )

    def cap_count(count: Column) -> Column:
        return F.least(count, F.lit(2)).cast("double")

    numeric_features = {
        "_score": (F.col("similarity") - TUNED_THRESHOLD) * 10,
        "_inner": cap_count(
            count_interior_runs(left, "_odd_one")
            + count_interior_runs(right, "_odd_other")
        ),
        "_both": cap_count(F.least(F.size("_odd_one"), F.size("_odd_other"))),
        "_long": cap_count(
            F.size(F.filter(unmatched, lambda word: word.rlike("[a-z]{5}")))
        ),
        "_numeric": cap_count(
            F.size(F.filter(unmatched, lambda word: word.rlike("^[0-9]+$")))
        ),
    }
    featurized = (
        pairs.withColumns(token_cols)
        .withColumns(unmatched_cols)
        .withColumn("_odd", F.concat(*unmatched_cols))
        .withColumns(numeric_features)
    )
    hasher = HashingTF(
        inputCol="_odd", outputCol="_words", numFeatures=NUM_WORD_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "_words"], outputCol="features"
    )
    return assembler.transform(hasher.transform(featurized)).select(
        *pairs.columns, "features"
    )


def train_classifier(reviews: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled validation pairs.

    One neutral example per class is added, as in Laplace smoothing, so that training succeeds
    even if the labels are few, all of one class or missing.
    """
    labelled_pairs = filter_valid_pairs(tuning_reviews(reviews)).select(
        *PAIR_KEY, "similarity", F.col("is_duplicated").alias("label")
    )
    neutral_examples = reviews.sparkSession.range(2, numPartitions=1).select(
        F.lit(""), F.lit(""), F.lit(TUNED_THRESHOLD), "id"
    )
    examples = with_features(labelled_pairs.union(neutral_examples).hint("rebalance"))
    examples = materialize(examples.select("features", "label"))
    estimator = LogisticRegression(
        family="binomial",
        regParam=REG_PARAM,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    model = estimator.fit(examples)
    # The training summary references the session, which is not serializable after observing a job.
    model._java_obj.setSummary(reviews.sparkSession._jvm.scala.Option.empty())
    return model


def classify_pairs(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Return the valid pairs with their duplicate ``probability`` and ``predicted`` label."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(with_features(filter_valid_pairs(pairs))).select(
        *pairs.columns,
        probability.alias("probability"),
        (probability >= 0.5).cast("int").alias("predicted")
    )


def compute_roc_auc(reviews: DataFrame, *score_cols: str) -> DataFrame:
    """Compute the exact ROC AUC of each column in ``score_cols`` against the review labels."""
    counts_by_score = (
        with_verdict(reviews)
        .unpivot("is_duplicated", list(score_cols), "ranked_by", "score")
        .groupBy("ranked_by", "score")
        .agg(
            F.sum("is_duplicated").alias("yes"),
            F.sum(1 - F.col("is_duplicated")).alias("no"),
        )
    )
    positives, negatives = F.col("yes"), F.col("no")
    ranked = add_running_sums(
        counts_by_score, "ranked_by", "score", {"no_so_far": negatives}
    )
    u_statistic = F.sum(positives * (F.col("no_so_far") - negatives / 2))
    return ranked.groupBy("ranked_by").agg(
        F.sum(positives + negatives).alias("num_samples"),
        F.try_divide(
            F.try_divide(u_statistic, F.sum(positives)), F.sum(negatives)
        ).alias("area_under_roc"),
    )


def fit_calibration_curve(reviews: DataFrame) -> DataFrame:
    """Estimate the duplicate probability for each validation score using isotonic regression."""
    counts = materialize(
        tuning_reviews(reviews)
        .groupBy("similarity")
        .agg(
            F.count("*").alias("num_samples"), F.sum("is_duplicated").alias("num_true")
        )
    )
    duplicate_rates = counts.withColumn("label", counts.num_true / counts.num_samples)
    estimator = IsotonicRegression(
        featuresCol="similarity", weightCol="num_samples", predictionCol="probability"
    )
    return estimator.fit(duplicate_rates).transform(counts)
