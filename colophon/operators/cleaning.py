"""Parse dump records and deduplicate their publishers and names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions import identifiers
from colophon.functions.scripts import is_cjk, is_cyrillic
from colophon.functions.text import normalize_nfkd
from colophon.schemas import PUBLISHER_KEY


def extract_entry_ids(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """The raw table ``(entry_id, publisher)`` of dump records, after the columns in ``keep``."""
    return records.select(
        *extra_columns, identifiers.entry_id("id").alias("entry_id"), "publisher"
    )


def drop_missing_publishers(raw: DataFrame) -> DataFrame:
    """Drop rows with a null publisher. Empty strings are kept."""
    return raw.filter(F.isnotnull("publisher"))


def parse_entries(df: DataFrame, entry: Column) -> DataFrame:
    """Add ``literal``, ``pub_omid`` and ``pub_cr`` parsed from ``entry``, or nulls if it is null."""
    with_parts = df.withColumn("_entry", entry).withColumns(
        {
            "_name": identifiers.extract_name("_entry"),
            "_block": identifiers.extract_id_block("_entry"),
        }
    )
    parsed_columns = {
        "literal": normalize_nfkd(F.col("_name")),
        "pub_omid": identifiers.extract_omid("_block"),
        "pub_cr": identifiers.extract_crossref_list("_block"),
    }
    return with_parts.withColumns(parsed_columns).drop("_entry", "_name", "_block")


def parse_publishers(raw: DataFrame) -> DataFrame:
    """Add the name and identifiers of the first publisher listed in each row."""
    return parse_entries(raw, identifiers.extract_first_entry("publisher"))


def count_publisher_strings(raw: DataFrame) -> DataFrame:
    """Return each distinct ``publisher`` with its ``num_records``.

    A few strings make up most of a dump, so it is cheaper to aggregate before parsing.
    """
    return (
        drop_missing_publishers(raw)
        .groupBy("publisher")
        .agg(F.count("*").alias("num_records"))
    )


def count_records_by_name(raw: DataFrame) -> DataFrame:
    """Return each distinct ``literal`` with its ``num_records``."""
    parsed = parse_publishers(count_publisher_strings(raw))
    return parsed.groupBy("literal").agg(F.sum("num_records").alias("num_records"))


def deduplicate_publishers(raw: DataFrame) -> DataFrame:
    """Deduplicate publishers by name and identifiers, keeping the smallest ``entry_id``."""
    min_entry_id = F.min("entry_id").alias("entry_id")
    publisher_strings = (
        drop_missing_publishers(raw).groupBy("publisher").agg(min_entry_id)
    )
    publishers = (
        parse_publishers(publisher_strings).groupBy(*PUBLISHER_KEY).agg(min_entry_id)
    )
    return publishers.select("entry_id", *PUBLISHER_KEY)


def drop_cjk_names(names: DataFrame) -> DataFrame:
    """Drop rows whose ``literal`` contains CJK characters, which the matcher cannot score."""
    return names.filter(~is_cjk("literal"))


def deduplicate_names(publishers: DataFrame) -> DataFrame:
    """Keep one whole publisher row per non-CJK name, preferring a non-null ``entry_id``."""
    sort_key = F.struct(F.isnull("entry_id"), "entry_id", "pub_omid", "pub_cr")
    return (
        drop_cjk_names(publishers)
        .groupBy("literal")
        .agg(F.min(sort_key).alias("row"))
        .select("row.entry_id", "literal", "row.pub_omid", "row.pub_cr")
    )


def distinct_literals(raw: DataFrame) -> DataFrame:
    """Return only the ``literal`` of :func:`deduplicate_names`, to avoid reading identifiers."""
    return drop_cjk_names(count_records_by_name(raw)).select("literal")


def flag_non_latin_names(publishers: DataFrame) -> DataFrame:
    """Flag each distinct ``literal`` with ``is_cjk``, ``is_cyrillic`` and ``is_not_latin``."""
    return (
        publishers.select("literal")
        .distinct()
        .withColumns(
            {"is_cjk": is_cjk("literal"), "is_cyrillic": is_cyrillic("literal")}
        )
        .withColumn("is_not_latin", F.col("is_cjk") | F.col("is_cyrillic"))
    )
