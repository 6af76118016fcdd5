"""Queries that sample pairs for manual labelling and evaluate the matching against the labels."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import evaluation, grouping, sampling
from colophon.plans import review
from colophon.queries import definitions as sql
from colophon.sources.files import land_files, with_delivery_id
from colophon.sources.folders import join, workspace
from colophon.sources.tables import read_table, table_path

_TUNING_REVIEWS = """
tuning AS (
    SELECT * FROM judged_pairs
    WHERE split = 'validation' AND is_duplicated IN (0, 1) AND similarity BETWEEN 0 AND 1
)"""


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "judged_pairs")


def _read_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_pairs")


def _land_sheets(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    sheets = read_table(spark, data_dir, "review_sheets").select("sheet_id", "csv_text")
    return land_files(sheets, join(work_dir, "sheets"), "csv")


def evaluation_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 16 validation pairs per similarity band and a disjoint test set of 33 pairs."""
    pairs_path = table_path(data_dir, "scored_pairs")
    return review.draw_evaluation_splits(spark, pairs_path, workspace(spark, "splits"))


def draw_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 33 pairs above the tuned threshold, excluding the validation pairs."""
    pairs_path = table_path(data_dir, "scored_pairs")
    work_dir = workspace(spark, "test-set")
    return review.draw_test_set(
        spark, pairs_path, _read_reviews(spark, data_dir), work_dir
    )


def holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs that are not in the validation split."""
    validation_pairs = evaluation.in_split(
        _read_reviews(spark, data_dir), evaluation.VALIDATION
    )
    return sampling.exclude_used_pairs(
        _read_scored_pairs(spark, data_dir), validation_pairs
    )


HOLDOUT_PAIRS_SQL = """
SELECT * FROM scored_pairs p WHERE NOT EXISTS (
    SELECT 1 FROM judged_pairs j
    WHERE split = 'validation' AND j.name_from = p.name_from AND j.name_to = p.name_to
      AND j.similarity = p.similarity AND j.entry_id_from IS NOT DISTINCT FROM p.entry_id_from
      AND j.entry_id_to IS NOT DISTINCT FROM p.entry_id_to
)
"""


def read_review_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records of the manually edited review sheets into a typed table."""
    work_dir = workspace(spark, "sheets")
    reviews = review.load_sheets(
        spark, _land_sheets(spark, data_dir, work_dir), work_dir
    )
    return with_delivery_id(reviews, "sheet_id")


def score_review_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and F1 per review sheet and similarity band."""
    work_dir = workspace(spark, "sheet-scores")
    report = review.score_sheets(
        spark, _land_sheets(spark, data_dir, work_dir), work_dir
    )
    return with_delivery_id(report, "sheet_id")


def precision_f1_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and F1 per similarity band for the validation and test splits."""
    return evaluation.split_report(_read_reviews(spark, data_dir))


PRECISION_F1_BY_BAND_SQL = f"""
WITH {sql.BANDS}
SELECT b.split, similarity_range, count(review_id) AS num_samples,
       count(*) FILTER (is_duplicated = 1) AS num_true,
       num_true / nullif(num_samples, 0) AS "precision",
       2 * num_true / nullif(num_samples + num_true, 0) AS f1_score
FROM (SELECT *, unnest(['validation', 'test']) AS split FROM bands) b
LEFT JOIN judged_pairs j ON j.split = b.split AND is_duplicated IN (0, 1) AND {sql.IN_BAND}
GROUP BY b.split, similarity_range
"""


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best validation threshold; report its test precision and accepted pair count."""
    return evaluation.select_threshold(
        _read_reviews(spark, data_dir), _read_scored_pairs(spark, data_dir)
    )


SELECT_THRESHOLD_SQL = f"""
WITH {sql.BANDS},
verdicts AS (SELECT * FROM judged_pairs WHERE is_duplicated IN (0, 1)),
chosen AS (
    SELECT low AS threshold, sum(is_duplicated) / count(*) AS validation_precision
    FROM bands JOIN verdicts ON split = 'validation' AND {sql.IN_BAND}
    GROUP BY low ORDER BY validation_precision DESC, low DESC LIMIT 1
)
SELECT threshold, validation_precision, count(review_id) AS test_samples,
       avg(is_duplicated) AS test_precision,
       (SELECT count(DISTINCT (p.name_from, p.name_to)) FROM scored_pairs p
        WHERE p.similarity >= threshold) AS accepted_pairs
FROM chosen LEFT JOIN verdicts ON split = 'test' AND similarity >= threshold AND similarity < 1.01
GROUP BY threshold, validation_precision
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall trade-off at each threshold from 0.75 to 1."""
    return evaluation.threshold_sweep(_read_reviews(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {_TUNING_REVIEWS},
counted AS (
    SELECT pct::INT AS threshold_pct, count(review_id) AS num_accepted,
           count(*) FILTER (is_duplicated = 1) AS num_true,
           (SELECT count(*) FROM tuning WHERE is_duplicated = 1) AS actual
    FROM range(75, 101) AS steps(pct) LEFT JOIN tuning ON similarity >= pct / 100 GROUP BY pct
)
SELECT * EXCLUDE (actual), num_true / nullif(num_accepted, 0) AS "precision",
       num_true / nullif(actual, 0) AS recall,
       2 * num_true / nullif(num_accepted + actual, 0) AS f1_score
FROM counted
"""


def estimate_true_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of true duplicate pairs per band, with a 95% confidence interval."""
    return evaluation.estimate_true_duplicates(
        _read_scored_pairs(spark, data_dir), _read_reviews(spark, data_dir)
    )


ESTIMATE_TRUE_DUPLICATES_SQL = f"""
WITH {sql.BANDS},
highest AS (SELECT max(similarity) AS top FROM scored_pairs GROUP BY name_from, name_to),
counted AS (
    SELECT similarity_range, count(review_id) AS n, avg(is_duplicated) AS p, 1.96::DOUBLE AS z,
           (SELECT count(*) FROM highest WHERE top >= low AND top < high) AS num_pairs
    FROM bands LEFT JOIN judged_pairs ON is_duplicated IN (0, 1) AND {sql.IN_BAND}
    GROUP BY similarity_range, low, high
),
wilson AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS spread
    FROM counted
)
SELECT similarity_range, num_pairs, n AS num_samples, num_pairs * p AS expected_true,
       CASE WHEN p = 0 THEN 0 ELSE num_pairs * (centre - spread) END AS expected_low,
       num_pairs * (centre + spread) AS expected_high
FROM wilson
"""


def review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that have conflicting labels or leaked into both splits."""
    return evaluation.review_conflicts(_read_reviews(spark, data_dir))


REVIEW_CONFLICTS_SQL = """
SELECT least(name_from, name_to) AS name_a, greatest(name_from, name_to) AS name_b,
       count(*) AS num_reviews, count(*) FILTER (is_duplicated = 1) AS num_true,
       count(*) FILTER (is_duplicated = 0) AS num_false,
       num_true > 0 AND num_false > 0 AS verdicts_differ,
       count(DISTINCT split) FILTER (split IN ('validation', 'test')) = 2 AS in_both_splits
FROM judged_pairs WHERE name_from IS NOT NULL AND name_to IS NOT NULL
GROUP BY name_a, name_b HAVING verdicts_differ OR in_both_splits
"""


def transitive_review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs labelled as non-duplicates but transitively linked by confirmed duplicates."""
    return grouping.find_transitive_conflicts(_read_reviews(spark, data_dir))


_CONFIRMED = """
SELECT DISTINCT least(name_from, name_to) AS name_a, greatest(name_from, name_to) AS name_b
FROM judged_pairs WHERE is_duplicated = 1 AND name_from <> name_to
"""
TRANSITIVE_REVIEW_CONFLICTS_SQL = f"""
WITH RECURSIVE {sql.connected_components_sql(_CONFIRMED)}
SELECT review_id, name_from, name_to, a.group_name, a.group_size
FROM judged_pairs JOIN grouped a ON a.literal = name_from JOIN grouped b ON b.literal = name_to
WHERE is_duplicated = 0 AND name_from <> name_to AND a.group_name = b.group_name
"""


def blocking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the comparisons saved and known duplicates retained by blocking on stored clusters."""
    clustered_names = read_table(spark, data_dir, "clustered_names")
    return evaluation.blocking_report(clustered_names, _read_reviews(spark, data_dir))


BLOCKING_REPORT_SQL = f"""
WITH sizes AS (SELECT count(*) AS n FROM clustered_names WHERE label <> -1 GROUP BY label),
known AS (
    SELECT a.label = b.label AND a.label <> -1 AS kept FROM ({_CONFIRMED})
    JOIN clustered_names a ON a.literal = name_a JOIN clustered_names b ON b.literal = name_b
),
counted AS (
    SELECT count(*) AS num_names, count(*) FILTER (label = -1) AS num_noise,
           (SELECT count(*) FROM sizes) AS num_clusters,
           (SELECT coalesce(max(n), 0) FROM sizes) AS largest_cluster,
           (SELECT coalesce(sum(n * (n - 1) // 2), 0)::BIGINT FROM sizes) AS comparisons,
           (SELECT count(*) FROM known) AS true_pairs,
           (SELECT count(*) FROM known WHERE kept) AS kept_pairs
    FROM clustered_names
)
SELECT * EXCLUDE (true_pairs, kept_pairs),
       1 - comparisons / nullif(num_names * (num_names - 1) // 2, 0) AS saved_share,
       true_pairs, kept_pairs, kept_pairs / nullif(true_pairs, 0) AS kept_share
FROM counted
"""


def pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair's duplicate probability with a model trained on validation labels."""
    work_dir = workspace(spark, "classifier")
    predictions = review.train_pair_classifier(
        spark, _read_reviews(spark, data_dir), work_dir
    )
    return predictions.select("review_id", "probability", "predicted")


def calibrate_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map similarity scores to non-decreasing duplicate probabilities by isotonic regression."""
    work_dir = workspace(spark, "calibration")
    return review.calibrate_similarity(spark, _read_reviews(spark, data_dir), work_dir)


# Isotonic fit: max over starts of the min over ends of the mean of intervals containing the point.
CALIBRATE_SIMILARITY_SQL = f"""
WITH {_TUNING_REVIEWS},
levels AS (
    SELECT *, sum(num_samples) OVER rising AS samples, sum(num_true) OVER rising AS trues
    FROM (SELECT similarity, count(*) AS num_samples, sum(is_duplicated)::BIGINT AS num_true
          FROM tuning GROUP BY similarity)
    WINDOW rising AS (ORDER BY similarity)
),
runs AS (
    SELECT b.similarity, b.num_samples, b.num_true,
           min((b.trues - a.trues + a.num_true) / (b.samples - a.samples + a.num_samples))
               OVER (PARTITION BY a.similarity ORDER BY b.similarity DESC) AS least_mean
    FROM levels a JOIN levels b ON a.similarity <= b.similarity
)
SELECT similarity, num_samples, num_true, max(least_mean) AS probability FROM runs GROUP BY ALL
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unlabelled pairs by the number of dump records their label could affect."""
    pairs_path, records_path = (
        table_path(data_dir, name) for name in ("scored_pairs", "dump_records")
    )
    work_dir = workspace(spark, "queue")
    return review.queue_reviews(
        spark, pairs_path, _read_reviews(spark, data_dir), records_path, work_dir
    )
