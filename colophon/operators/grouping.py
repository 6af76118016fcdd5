"""Group names that refer to the same publisher, using matched pairs and shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.scores import TUNED_THRESHOLD
from colophon.lineage import materialize
from colophon.operators import cleaning
from colophon.operators.components import connected_components
from colophon.operators.profiling import extract_name_identifiers
from colophon.operators.skew import skew_join
from colophon.schemas import PAIR_KEY


def _summarize_components(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(
        F.min("literal").alias("group_name"), F.count("*").alias("group_size")
    )


def _find_name_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.toDF("src", "dst")).withColumnRenamed(
        "node", "literal"
    )


def group_linked_names(pairs: DataFrame) -> DataFrame:
    """Return each name in ``pairs`` with the smallest name and size of its connected component."""
    members = _find_name_components(pairs.select(*PAIR_KEY))
    return skew_join(members, _summarize_components(members), ["component"]).drop(
        "component"
    )


def filter_accepted_pairs(
    pairs: DataFrame, threshold: float = TUNED_THRESHOLD
) -> DataFrame:
    """Return the pairs accepted as duplicates: those with similarity at or above ``threshold``."""
    return pairs.filter(F.col("similarity") >= threshold)


def group_by_shared_identifiers(publishers: DataFrame) -> DataFrame:
    """Assign each non-empty name to a group connected by shared OMIDs and Crossref ids."""
    named_publishers = publishers.filter(F.col("literal") != "")
    name_ids = materialize(extract_name_identifiers(named_publishers))
    # Linking each name to the smallest name with the same identifier needs only one edge per row.
    join_key = ["scheme", "identifier"]
    min_names = name_ids.groupBy(*join_key).agg(F.min("literal").alias("first"))
    edges = skew_join(name_ids, min_names, join_key).filter(
        F.col("literal") != F.col("first")
    )
    components = _find_name_components(materialize(edges.select("literal", "first")))
    members = materialize(
        named_publishers.select("literal")
        .distinct()
        .join(components, "literal", "left")
        .withColumn("component", F.coalesce("component", "literal"))
    )
    omid_counts = (
        skew_join(name_ids.filter(F.col("scheme") == "omid"), members, ["literal"])
        .groupBy("component")
        .agg(F.count_distinct("identifier").alias("group_omids"))
    )
    groups = (
        _summarize_components(members)
        .join(omid_counts, "component", "left")
        .fillna(0, ["group_omids"])
    )
    return skew_join(members, groups, ["component"]).drop("component")


def assign_canonical_names(name_counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to each name its group's most frequent spelling and total record count."""
    members = name_counts.join(
        _find_name_components(pairs.select(*PAIR_KEY)), "literal", "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "literal"))
    )
    canonical_names = members.groupBy("component").agg(
        F.min(F.struct(-F.col("num_records"), "literal"))["literal"].alias(
            "canonical_name"
        ),
        F.sum("num_records").alias("group_records"),
    )
    return skew_join(members, canonical_names, ["component"]).drop("component")


def relabel_records(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add each record's ``canonical_name``; null if it has no publisher."""
    changed_names = mapping.filter(F.col("literal") != F.col("canonical_name"))
    joined = skew_join(
        cleaning.parse_publishers(records),
        changed_names.select("literal", "canonical_name"),
        ["literal"],
        "left",
    )
    canonical_name = F.coalesce("canonical_name", "literal").alias("canonical_name")
    return joined.select(*records.columns, canonical_name)


def find_transitive_conflicts(reviews: DataFrame) -> DataFrame:
    """Find non-duplicate reviews whose names are transitively linked by confirmed duplicates."""
    valid_reviews = reviews.filter(F.col("name_from") != F.col("name_to"))
    members = _find_name_components(
        valid_reviews.filter(F.col("is_duplicated") == 1).select(*PAIR_KEY)
    )
    non_duplicates = valid_reviews.filter(F.col("is_duplicated") == 0).select(
        "review_id", *PAIR_KEY
    )
    with_component = skew_join(
        non_duplicates, members.toDF("name_from", "component"), ["name_from"]
    )
    conflicts = skew_join(
        with_component,
        members.toDF("name_to", "component"),
        ["name_to", "component"],
        "semi",
    )
    return skew_join(conflicts, _summarize_components(members), ["component"]).drop(
        "component"
    )
