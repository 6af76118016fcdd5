"""Manual review jobs: draw samples, load the labelled sheets and train models on the verdicts."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon import schemas
from colophon.functions.scores import CANDIDATE_THRESHOLD, TUNED_THRESHOLD
from colophon.lineage import materialize
from colophon.operators import cleaning, evaluation, learning, sampling, triage
from colophon.operators.skew import union_by_name
from colophon.sources import csv_files, folders, sheets
from colophon.sources.csv_tables import (
    PAIR_HEADERS,
    read_by_header,
    read_csv,
    write_csv,
    write_pairs,
)
from colophon.sources.folders import join
from colophon.sources.tables import (
    Source,
    resolve_table,
    get_declared_types,
    read_raw,
    write_parquet,
)


def _to_single_partition(sample: DataFrame) -> DataFrame:
    return sample.coalesce(1).sortWithinPartitions("draw_no")


def _read_sample(spark: SparkSession, path: str) -> DataFrame:
    sample = read_by_header(spark, path, f"record_no int, {schemas.PAIRS}")
    return sample.withColumnRenamed("record_no", "draw_no")


def sample_name_groups(
    spark: SparkSession,
    groups_path: str,
    output_dir: str,
    seed: int = 42,
    size: int = sampling.NAME_GROUP_SIZE,
) -> DataFrame:
    """Sample the exported name groups and write the CSV file ``name_group_sample``."""
    groups = read_by_header(spark, groups_path, schemas.NAME_GROUPS).drop("size_rank")
    sample = sampling.draw_name_groups(groups, seed, size)
    path = join(output_dir, "name_group_sample")
    write_csv(_to_single_partition(sample), path)
    return read_csv(spark, path, sample.schema.toNullable().toDDL())


def draw_evaluation_splits(
    spark: SparkSession,
    pairs_path: str,
    output_dir: str,
    seed: int = 42,
    redraw: bool = False,
) -> DataFrame:
    """Write a validation sample per band (``val_<bound>``) and a disjoint ``test`` sample as CSV.

    Existing validation samples are kept unless ``redraw`` is set, as labelling may be in progress.
    """
    pairs = resolve_table(spark, pairs_path, schemas.PAIRS)
    samples = {}
    for name, band in sampling.VALIDATION_BANDS.items():
        path = join(output_dir, name)
        if redraw or not folders.is_complete(spark, path):
            write_pairs(
                _to_single_partition(
                    sampling.draw_validation_sample(pairs, band, seed)
                ),
                path,
            )
        samples[name] = _read_sample(spark, path)
    test_sample = sampling.draw_test_sample(
        pairs, union_by_name(list(samples.values())), seed
    )
    write_pairs(_to_single_partition(test_sample), join(output_dir, "test"))
    samples["test"] = _read_sample(spark, join(output_dir, "test"))
    return union_by_name(
        [
            sample.select(F.lit(name).alias("sample_name"), "*")
            for name, sample in samples.items()
        ]
    )


def _validation_pairs(spark: SparkSession, reviews: Source) -> DataFrame:
    if not isinstance(reviews, DataFrame):
        sample_paths = [join(reviews, name) for name in sampling.VALIDATION_BANDS]
        if existing_paths := [
            path for path in sample_paths if folders.exists(spark, path)
        ]:
            return union_by_name(
                [_validation_pairs(spark, path) for path in existing_paths]
            )
    reviewed_pairs = resolve_table(spark, reviews, f"{schemas.PAIRS}, split string")
    if "split" not in reviewed_pairs.columns:
        return reviewed_pairs
    if "split" not in get_declared_types(spark, reviews):
        reviewed_pairs = reviewed_pairs.fillna(evaluation.VALIDATION, "split")
    return evaluation.in_split(reviewed_pairs, evaluation.VALIDATION)


def draw_test_set(
    spark: SparkSession,
    pairs_path: str,
    reviews: Source,
    output_dir: str,
    seed: int = 42,
    threshold: float = TUNED_THRESHOLD,
) -> DataFrame:
    """Sample pairs not used for validation and write the CSV file ``test``.

    ``reviews`` is a table of reviews, a sample sheet, or the directory with all three validation
    samples. If a sheet or table has no ``split`` column, all of its rows count as used.
    """
    used_pairs = _validation_pairs(spark, reviews)
    pairs = resolve_table(spark, pairs_path, schemas.PAIRS)
    sample = sampling.draw_test_sample(pairs, used_pairs, seed, threshold)
    write_pairs(_to_single_partition(sample), join(output_dir, "test"))
    return _read_sample(spark, join(output_dir, "test"))


def queue_reviews(
    spark: SparkSession,
    pairs_path: str,
    reviews: Source,
    records_path: str,
    output_dir: str,
    threshold: float = TUNED_THRESHOLD,
) -> DataFrame:
    """Write all unreviewed pairs to the CSV table ``queue``, by descending ``records_affected``."""
    queue = triage.build_review_queue(
        resolve_table(spark, pairs_path, schemas.PAIRS),
        resolve_table(spark, reviews, schemas.JUDGED_PAIRS),
        cleaning.count_records_by_name(read_raw(spark, records_path)),
        threshold,
    )
    queue = materialize(queue)
    sheet = queue.orderBy("queue_rank", *schemas.PAIR_KEY).select(
        "name_from", "similarity", "name_to", "records_affected", "queue_rank"
    )
    headers = dict(zip(schemas.PAIR_COLUMNS, PAIR_HEADERS))
    write_csv(sheet.withColumnsRenamed(headers), join(output_dir, "queue"))
    return queue


def audit_recall(
    spark: SparkSession,
    stored: Source,
    labelled: Source,
    output_dir: str,
    threshold: float = CANDIDATE_THRESHOLD,
) -> DataFrame:
    """Measure the matcher's recall on names that share an OMID and attribute each miss to a stage.

    Writes each name's outcome to ``recall_audit`` and the distribution to the CSV ``outcomes``.
    """
    publishers = resolve_table(spark, stored, schemas.PUBLISHERS)
    names = resolve_table(spark, labelled, schemas.LABELLED_NAMES)
    audit = triage.audit_matching_recall(publishers, names, threshold)
    audit = write_parquet(audit, join(output_dir, "recall_audit"))
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy()
    )  # Window has at most 8 rows.
    distribution = audit.groupBy("outcome").count().withColumn("share", share)
    write_csv(
        distribution.orderBy(F.desc("count"), "outcome"), join(output_dir, "outcomes")
    )
    return audit


def _scan_sheets(
    spark: SparkSession, sheets_path: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write invalid input to ``quarantine``; return the valid reviews and each sheet's status."""
    scan = materialize(csv_files.scan_folder(spark, sheets_path, sheets.SHEET_LAYOUT))
    reviews, rejected = sheets.split_reviews(scan)
    write_parquet(rejected.hint("rebalance"), join(output_dir, "quarantine"))
    return reviews, csv_files.select_file_statuses(scan)


def load_sheets(
    spark: SparkSession, sheets_path: str, output_dir: str, split: str | None = None
) -> DataFrame:
    """Load labelled sheets into ``reviews``, writing invalid input to ``quarantine``.

    To use the reviews for tuning or training, set ``split`` to validation or test.
    """
    reviews, _ = _scan_sheets(spark, sheets_path, output_dir)
    if split:
        reviews = reviews.withColumn("split", F.lit(split))
    return write_parquet(reviews, join(output_dir, "reviews"))


def score_sheets(spark: SparkSession, sheets_path: str, output_dir: str) -> DataFrame:
    """Write precision and F1 per labelled sheet and similarity band as the CSV table ``report``."""
    reviews, file_statuses = _scan_sheets(spark, sheets_path, output_dir)
    all_sheets = file_statuses.select("path")
    report = evaluation.band_report(reviews, all_sheets).drop("num_true")
    report = materialize(report)
    write_csv(report.orderBy("path", "similarity_range"), join(output_dir, "report"))
    return report


def train_pair_classifier(
    spark: SparkSession, reviews: Source, output_dir: str
) -> DataFrame:
    """Train on the validation verdicts, save the ``model`` and score the test pairs with it.

    The CSV table ``quality`` compares the model's ROC AUC with a similarity-only baseline.
    """
    reviewed_pairs = resolve_table(spark, reviews, schemas.JUDGED_PAIRS)
    model_path = folders.require_replaceable(
        spark, join(output_dir, "model"), "data|metadata"
    )
    learning.train_classifier(reviewed_pairs).write().overwrite().save(model_path)
    test_pairs = evaluation.in_split(reviewed_pairs, evaluation.TEST)
    scored = materialize(
        learning.classify_pairs(LogisticRegressionModel.load(model_path), test_pairs)
    )
    auc_scores = learning.compute_roc_auc(scored, "probability", "similarity")
    write_csv(auc_scores, join(output_dir, "quality"))
    return scored


def calibrate_similarity(
    spark: SparkSession, reviews: Source, output_dir: str
) -> DataFrame:
    """Fit a curve mapping similarity to duplicate probability and save it as ``calibration``."""
    curve = learning.fit_calibration_curve(
        resolve_table(spark, reviews, schemas.JUDGED_PAIRS)
    )
    return write_parquet(curve, join(output_dir, "calibration"))
