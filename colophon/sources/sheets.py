"""Review sheets: CSV files of manually labelled pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.sources.csv_files import select_accepted_records, select_rejected_files
from colophon.sources.csv_parsing import CsvLayout
from colophon.sources.csv_tables import PAIR_HEADERS

SHEET_LAYOUT = CsvLayout(
    (*PAIR_HEADERS, "is_duplicated"),
    required=("From", "Similarity", "To", "is_duplicated"),
    allow_surplus_fields=True,
)
_PLAIN_NUMBER = r"\A([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _validate_records(scan: DataFrame) -> DataFrame:
    score = F.trim("Similarity")
    checks = {
        "missing_name": (F.col("From") != "") & (F.col("To") != ""),
        "bad_similarity": score.rlike(_PLAIN_NUMBER) & (score.try_cast("double") <= 1),
        "bad_verdict": F.trim("is_duplicated").isin("0", "1"),
    }
    failure_reasons = [
        F.when(~F.coalesce(passed, F.lit(False)), name)
        for name, passed in checks.items()
    ]
    return select_accepted_records(scan).withColumn(
        "reason", F.coalesce(*failure_reasons)
    )


def split_reviews(scan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized scan of review sheets into valid reviews and rejections.

    Reviews are typed records that have both names, a score and a label. Rejections are the invalid
    records with their raw values and the rejected sheets, each with a reason.
    """
    records = _validate_records(scan)
    reviews = records.filter(F.isnull("reason")).select(
        "path",
        "record_no",
        F.col("From").alias("name_from"),
        F.col("Similarity").try_cast("double").alias("similarity"),
        F.col("To").alias("name_to"),
        F.nullif("entry_id_from", F.lit("")).alias("entry_id_from"),
        F.nullif("entry_id_to", F.lit("")).alias("entry_id_to"),
        F.col("is_duplicated").try_cast("int").alias("is_duplicated"),
    )
    invalid_records = records.filter(F.isnotnull("reason")).withColumn(
        "status", F.lit("invalid_record")
    )
    rejected_sheets = select_rejected_files(scan).select("path", "status", "reason")
    return reviews, rejected_sheets.unionByName(
        invalid_records.drop("member_no"), allowMissingColumns=True
    )
