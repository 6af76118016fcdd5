"""Profile a dump and run data quality checks before deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions import identifiers
from colophon.functions.scripts import LETTERS
from colophon.lineage import materialize
from colophon.operators import cleaning
from colophon.operators.skew import skew_join
from colophon.schemas import PUBLISHER_KEY

MAX_NAME_LENGTH = 200
# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def _count_records_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("num_records"))))


def audit_crossref_ids(raw: DataFrame) -> DataFrame:
    """Return one row counting the records with and without a Crossref id under strict parsing."""
    id_block = identifiers.extract_id_block(
        identifiers.extract_first_entry("publisher")
    )
    parsed = (
        raw.groupBy("publisher")
        .agg(F.count("*").alias("num_records"))
        .withColumn("block", id_block)
        .withColumn("strict", identifiers.extract_crossref_list("block", strict=True))
    )
    has_publisher = F.isnotnull("publisher")
    has_crossref = F.isnotnull("strict")
    strict_differs = ~F.equal_null("strict", identifiers.extract_crossref_list("block"))
    return parsed.agg(
        _count_records_where(F.lit(True)).alias("num_records"),
        _count_records_where(has_publisher).alias("num_publishers"),
        _count_records_where(has_crossref).alias("with_crossref"),
        _count_records_where(has_publisher & ~has_crossref).alias("without_crossref"),
        _count_records_where(strict_differs).alias("strict_differs"),
    )


def find_malformed_names(raw: DataFrame) -> DataFrame:
    """Return one row per malformed ``literal`` and ``fault``, with the ``num_records`` affected."""
    name = F.col("literal")
    checks = {
        "no_letters": ~name.rlike(f"[{LETTERS}]"),
        "bad_encoding": name.contains("\N{REPLACEMENT CHARACTER}"),
        "control_character": name.rlike(r"[\x00-\x1F]"),
        "leftover_id": name.rlike("omid:|crossref:"),
        "copyright_notice": name.rlike("(?i)^(\N{COPYRIGHT SIGN}|copyright)"),
        "too_long": F.length(name) > MAX_NAME_LENGTH,
    }
    faults = F.array_compact(
        F.array(*[F.when(condition, fault) for fault, condition in checks.items()])
    )
    return cleaning.count_records_by_name(raw).select(
        name, F.explode(faults).alias("fault"), "num_records"
    )


def _explode_entries(publisher_strings: DataFrame) -> DataFrame:
    entries = F.posexplode(F.split("publisher", identifiers.SEPARATOR)).alias(
        "position", "entry"
    )
    return cleaning.parse_entries(
        publisher_strings.select("*", entries), F.col("entry")
    )


def count_all_entries(raw: DataFrame) -> DataFrame:
    """Count the records listing each publisher first (``as_first``) or ``only_later``."""
    return (
        _explode_entries(cleaning.count_publisher_strings(raw))
        .filter(
            (F.col("literal") != "") | F.isnotnull("pub_omid") | F.isnotnull("pub_cr")
        )
        .groupBy("publisher", "num_records", *PUBLISHER_KEY)
        .agg((F.min("position") == 0).alias("is_first"))
        .groupBy(*PUBLISHER_KEY)
        .agg(
            _count_records_where(F.col("is_first")).alias("as_first"),
            _count_records_where(~F.col("is_first")).alias("only_later"),
        )
    )


def find_repeated_entries(raw: DataFrame) -> DataFrame:
    """Find names that are duplicated within a record.

    For each name, report the number of affected records, the maximum occurrences in one record,
    and the number of records in which its OMIDs conflict.
    """
    multi_entry_records = raw.filter(F.col("publisher").contains(identifiers.SEPARATOR))
    omids_differ = F.min("pub_omid") != F.max("pub_omid")
    return (
        _explode_entries(cleaning.count_publisher_strings(multi_entry_records))
        .filter(F.col("literal") != "")
        .groupBy("publisher", "num_records", "literal")
        .agg(F.count("*").alias("repeats"), omids_differ.alias("mixed"))
        .filter(F.col("repeats") > 1)
        .groupBy("literal")
        .agg(
            F.sum("num_records").alias("num_records"),
            F.max("repeats").alias("max_repeats"),
            _count_records_where(F.col("mixed")).alias("mixed_omid_records"),
        )
    )


def find_resource_identifier_conflicts(records: DataFrame) -> DataFrame:
    """Find external ids shared by multiple publications and count their distinct publisher names."""
    identifier = F.explode(identifiers.extract_external_ids("id")).alias(
        "resource_identifier"
    )
    occurrences = cleaning.extract_entry_ids(records, identifier).filter(
        F.isnotnull("entry_id")
    )
    conflicts = (
        occurrences.groupBy("resource_identifier")
        .agg(F.count_distinct("entry_id").alias("num_resources"))
        .filter(F.col("num_resources") > 1)
    )
    publisher_strings = (
        skew_join(occurrences, conflicts, ["resource_identifier"])
        .drop("entry_id")
        .distinct()
    )
    return (
        cleaning.parse_publishers(publisher_strings)
        .groupBy("resource_identifier", "num_resources")
        .agg(F.count_distinct("literal").alias("num_names"))
    )


def approx_distinct_profile(records: DataFrame) -> DataFrame:
    """Estimate distinct publications, names and OMIDs per ``resource_type`` and in total.

    A single scan builds HyperLogLog sketches per type; the totals come from their union.
    """
    metric_columns = {
        "approx_resources": "entry_id",
        "approx_names": "literal",
        "approx_omids": "pub_omid",
    }
    # Hash the values first because sketches ignore empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
        ).alias(name)
        for name, column in metric_columns.items()
    ]
    by_type = (
        cleaning.parse_publishers(cleaning.extract_entry_ids(records, "resource_type"))
        .groupBy("resource_type")
        .agg(F.count("*").alias("num_records"), *sketches)
        .withColumn("is_total", F.explode(F.lit([False, True])))
    )
    empty_total = records.sparkSession.sql("SELECT true AS is_total, 0L AS num_records")
    return (
        by_type.unionByName(empty_total, allowMissingColumns=True)
        .withColumn("resource_type", F.when(~F.col("is_total"), F.col("resource_type")))
        .groupBy("is_total", "resource_type")
        .agg(
            F.sum("num_records").alias("num_records"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ],
        )
    )


def find_frequent_names(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(literal, num_records)`` for names with at least ``min_share`` of the records.

    Pre-aggregating identical strings avoids parsing every record, as a frequent-items sketch would
    require.
    """
    counts = materialize(cleaning.count_records_by_name(raw))
    (total,) = counts.agg(F.zeroifnull(F.sum("num_records"))).first()
    return counts.filter(F.try_divide("num_records", F.lit(total)) >= min_share)
