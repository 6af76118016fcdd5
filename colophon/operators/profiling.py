"""Profile exact duplicates in a table of cleaned publishers.

The group reports aggregate each group into one row for readability. For groups too large for a
single row, :func:`duplicate_group_members` returns the same information with one row per member.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.identifiers import SEPARATOR, split_crossref_ids
from colophon.functions.scripts import is_cjk
from colophon.functions.text import normalize_name
from colophon.lineage import materialize
from colophon.operators.skew import skew_join, rank_descending, cross_join_totals

GROUP_KEYS = {"omid": "pub_omid", "crossref": "pub_cr", "name": "literal"}
LARGE_GROUP = 100_000


def _distinct_count(values: Column | str) -> Column:
    return F.size(F.array_compact(F.array_distinct(values))).cast("bigint")


def _collect_sorted_members(
    df: DataFrame, sizes: DataFrame, key: str, member: Column
) -> DataFrame:
    """Collect a sorted ``members`` array for each ``key`` that has a ``count`` in ``sizes``.

    Large groups are range-partitioned and sorted in parallel, then the chunks are concatenated.
    """
    members = df.select(key, member.alias("member"))
    is_large = F.col("count") > LARGE_GROUP
    sorted_members = F.sort_array(F.collect_list("member")).alias("members")
    small_groups = (
        skew_join(members, sizes.filter(~is_large), [key], "semi")
        .groupBy(key)
        .agg(sorted_members)
    )
    large_groups = (
        skew_join(members, sizes.filter(is_large), [key], "semi")
        .repartitionByRange(key, "member")
        .groupBy(key, F.spark_partition_id())
        .agg(sorted_members)
        .groupBy(key)
        .agg(F.flatten(F.sort_array(F.collect_list("members"))).alias("members"))
    )
    return small_groups.union(large_groups)


def _count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.dropna(subset=key).groupBy(key).count().filter(F.col("count") > 1)


def _build_duplicate_groups(publishers: DataFrame, key: str, *order: str) -> DataFrame:
    keyed = publishers.dropna(subset=key)
    groups = _collect_sorted_members(
        keyed, _count_duplicate_keys(keyed, key), key, F.struct(*order, "entry_id")
    )
    return groups.withColumn("num_entries", F.size("members").cast("bigint"))


def _explode_match_keys(publishers: DataFrame) -> DataFrame:
    keys = [
        F.struct(F.lit(key_type).alias("shared"), F.col(column).alias("shared_value"))
        for key_type, column in GROUP_KEYS.items()
    ]
    return publishers.select(F.inline(F.array(*keys)), "*").filter(
        F.isnotnull("shared_value")
    )


def _group_sizes(publishers: DataFrame) -> DataFrame:
    groups = _explode_match_keys(publishers).groupBy("shared", "shared_value")
    return groups.agg(F.count("*").alias("num_entries")).filter(
        F.col("num_entries") > 1
    )


def compute_crossref_coverage(publishers: DataFrame) -> DataFrame:
    """Return one row counting all rows, rows with a Crossref id and rows with multiple ids."""
    return publishers.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("pub_cr") != "").alias("with_crossref"),
        F.count_if(F.col("pub_cr").contains(";")).alias("multi_crossref"),
    )


def duplication_profile(publishers: DataFrame) -> DataFrame:
    """Return Crossref coverage and duplicate group counts per key type as ``(metric, value)``."""
    group_counts = _group_sizes(publishers).agg(
        *[
            F.count_if(F.col("shared") == key_type).alias(f"{key_type}_groups")
            for key_type in GROUP_KEYS
        ]
    )
    return cross_join_totals(
        compute_crossref_coverage(publishers), group_counts
    ).unpivot([], None, "metric", "value")


def duplicate_group_members(publishers: DataFrame) -> DataFrame:
    """Return one row per publisher and duplicated value (OMID, Crossref list or name)."""
    return skew_join(
        _explode_match_keys(publishers),
        _group_sizes(publishers),
        ["shared", "shared_value"],
    )


def _explode_identifiers(publishers: DataFrame) -> DataFrame:
    identifiers = _explode_match_keys(publishers).filter(F.col("shared") != "name")
    return identifiers.withColumnsRenamed(
        {"shared": "id_kind", "shared_value": "identifier"}
    )


def rank_identifier_groups(publishers: DataFrame) -> DataFrame:
    """Return duplicated OMIDs and Crossref lists, with a ``size_rank`` within each ``id_kind``."""
    groups = _explode_identifiers(publishers).groupBy("id_kind", "identifier")
    sizes = groups.agg(F.count("*").alias("num_entries")).filter(
        F.col("num_entries") > 1
    )
    return rank_descending(materialize(sizes), "num_entries", "size_rank", "id_kind")


def ranked_group_members(publishers: DataFrame, ranked_groups: DataFrame) -> DataFrame:
    """Return one row per member of the ``ranked_groups`` from :func:`rank_identifier_groups`."""
    return skew_join(
        _explode_identifiers(publishers), ranked_groups, ["id_kind", "identifier"]
    )


def find_multi_crossref_publishers(publishers: DataFrame) -> DataFrame:
    """Return publishers with a list of Crossref ids, adding the distinct count as ``num_ids``."""
    crossref_ids = F.transform(F.split("pub_cr", ";"), lambda raw_id: F.trim(raw_id))
    multi_id_publishers = publishers.filter(F.col("pub_cr").contains(";"))
    return multi_id_publishers.withColumn(
        "num_ids", _distinct_count(F.array_remove(crossref_ids, ""))
    )


def find_omid_groups(publishers: DataFrame) -> DataFrame:
    """Return each duplicated OMID, with its rows' values collected into parallel arrays."""
    return _build_duplicate_groups(publishers, "pub_omid", "literal", "pub_cr").select(
        "pub_omid",
        F.col("members.entry_id").alias("entry_ids"),
        F.col("members.pub_cr").alias("pub_crs"),
        F.col("members.literal").alias("literals"),
        "num_entries",
        F.col("num_entries").alias("num_omids"),
        _distinct_count("members.literal").alias("num_names"),
    )


def find_crossref_groups(publishers: DataFrame) -> DataFrame:
    """Return each duplicated Crossref list (compared whole), with its rows' values as arrays."""
    return _build_duplicate_groups(publishers, "pub_cr", "literal", "pub_omid").select(
        "pub_cr",
        F.col("members.entry_id").alias("entry_ids"),
        F.col("members.pub_omid").alias("pub_omids"),
        F.col("members.literal").alias("literals"),
        "num_entries",
        F.col("num_entries").alias("num_omids"),
        _distinct_count("members.pub_omid").alias("distinct_omids"),
    )


def name_groups(publishers: DataFrame) -> DataFrame:
    """Return each duplicated name, with its concatenated identifiers and a ``size_rank``."""
    groups = _build_duplicate_groups(
        publishers, "literal", "pub_omid", "pub_cr"
    ).select(
        "literal",
        *[
            F.array_join(f"members.{column}", SEPARATOR).alias(column)
            for column in ("entry_id", "pub_cr", "pub_omid")
        ],
        "num_entries",
        F.col("num_entries").alias("num_crs"),
    )
    # Rank over the histogram of group sizes: n rows have fewer than sqrt(2n) distinct sizes.
    larger_sizes_window = Window.orderBy(F.desc("num_entries")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        publishers.groupBy("literal")
        .agg(F.count("literal").alias("num_entries"))
        .groupBy("num_entries")
        .count()
        .select(
            "num_entries",
            (F.zeroifnull(F.sum("count").over(larger_sizes_window)) + 1).alias(
                "size_rank"
            ),
        )
    )
    return skew_join(groups, F.broadcast(ranks), ["num_entries"])


def filter_reviewable_name_groups(groups: DataFrame) -> DataFrame:
    """Keep the name groups whose name is neither empty nor CJK."""
    return groups.filter((F.col("literal") != "") & ~is_cjk("literal"))


def find_normalized_name_groups(publishers: DataFrame) -> DataFrame:
    """Group names that differ only in case, accents, punctuation or whitespace."""
    normalized = publishers.select(
        normalize_name("literal").alias("folded_name"), "literal", "pub_omid"
    )
    normalized = materialize(normalized).filter(F.col("folded_name") != "")
    names = normalized.drop("pub_omid").distinct()
    variants = _collect_sorted_members(
        names,
        _count_duplicate_keys(names, "folded_name"),
        "folded_name",
        F.col("literal"),
    )
    counts = normalized.groupBy("folded_name").agg(
        F.count("*").alias("num_entries"),
        F.count_distinct("pub_omid").alias("distinct_omids"),
    )
    return variants.select(
        "folded_name",
        F.size("members").cast("bigint").alias("num_names"),
        F.col("members").alias("literals"),
    ).join(counts, "folded_name")


def find_crossref_id_conflicts(publishers: DataFrame) -> DataFrame:
    """Return individual Crossref ids that map to multiple OMIDs, including ids within lists."""
    return (
        publishers.withColumn("crossref_id", F.explode(split_crossref_ids("pub_cr")))
        .groupBy("crossref_id")
        .agg(
            F.count("*").alias("num_entries"),
            F.count_distinct("pub_omid").alias("distinct_omids"),
            F.count_distinct("literal").alias("num_names"),
        )
        .filter(F.col("distinct_omids") > 1)
    )


def extract_name_identifiers(publishers: DataFrame) -> DataFrame:
    """Return distinct ``(literal, scheme, identifier)`` rows; scheme is 'omid' or 'crossref'."""
    ids_by_scheme = F.create_map(
        F.lit("omid"),
        F.array("pub_omid"),
        F.lit("crossref"),
        split_crossref_ids("pub_cr"),
    )
    return (
        publishers.select(
            "literal", F.explode(ids_by_scheme).alias("scheme", "identifiers")
        )
        .select("literal", "scheme", F.explode("identifiers").alias("identifier"))
        .filter(F.isnotnull("identifier"))
        .distinct()
    )


def diff_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the OMIDs that were 'added', 'removed' or 'renamed' between two publisher tables."""
    combined = old.select(
        "pub_omid", "literal", F.lit(True).alias("is_old")
    ).unionByName(new.select("pub_omid", "literal", F.lit(False).alias("is_old")))
    names = materialize(
        combined.dropna(subset="pub_omid")
        .groupBy("pub_omid", "literal")
        .agg(F.bool_or("is_old").alias("was"), F.bool_or(~F.col("is_old")).alias("is"))
    )
    change_flags = names.groupBy("pub_omid").agg(
        F.count("*").alias("count"),
        F.bool_or(F.col("was") != F.col("is")).alias("changed"),
    )
    changed_groups = _collect_sorted_members(
        names,
        change_flags.filter("changed"),
        "pub_omid",
        F.struct("literal", "was", "is"),
    )
    old_names = F.filter("members", lambda member: member["was"])["literal"]
    new_names = F.filter("members", lambda member: member["is"])["literal"]
    change_kind = F.when(F.size(old_names) == 0, "added").when(
        F.size(new_names) == 0, "removed"
    )
    return changed_groups.select(
        "pub_omid",
        change_kind.otherwise("renamed").alias("change_kind"),
        old_names.alias("old_names"),
        new_names.alias("new_names"),
    )
