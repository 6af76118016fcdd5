"""Supporting evidence for the manual review of candidate pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.differences import classify_difference, tokenize_name
from colophon.lineage import materialize
from colophon.operators.matching import join_pair_attribute
from colophon.operators.profiling import extract_name_identifiers
from colophon.operators.skew import skew_join
from colophon.schemas import PAIR_KEY


def max_similarity_per_pair(pairs: DataFrame) -> DataFrame:
    """Deduplicate name pairs, keeping the highest ``similarity`` for each."""
    return pairs.groupBy(*PAIR_KEY).agg(F.max("similarity").alias("similarity"))


def collect_identifier_evidence(pairs: DataFrame, publishers: DataFrame) -> DataFrame:
    """Count the identifiers shared by each distinct pair of names and classify the evidence."""
    name_ids = materialize(extract_name_identifiers(publishers))
    is_crossref = F.col("scheme") == "crossref"
    id_stats = name_ids.groupBy("literal").agg(
        F.struct(
            F.count("*").alias("size"), F.bool_or(is_crossref).alias("crossref")
        ).alias("ids")
    )
    candidates = materialize(
        join_pair_attribute(max_similarity_per_pair(pairs), id_stats, "ids")
    )

    # Expand only the name with fewer identifiers, to avoid a join explosion when a name has both
    # many identifiers and many candidate matches.
    names_by_id_count = F.sort_array(
        F.array(
            F.struct("ids_from.size", F.col("name_from").alias("name")),
            F.struct("ids_to.size", F.col("name_to").alias("name")),
        )
    )["name"]
    pairs_with_ids = candidates.dropna(subset=["ids_from", "ids_to"]).select(
        *PAIR_KEY,
        names_by_id_count[0].alias("literal"),
        names_by_id_count[1].alias("other"),
    )
    other_ids = name_ids.withColumnRenamed("literal", "other")
    shared_counts = (
        skew_join(
            skew_join(pairs_with_ids, name_ids, ["literal"]),
            other_ids,
            other_ids.columns,
            "semi",
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.count_if(~is_crossref).alias("omids"),
            F.count_if(is_crossref).alias("crossrefs"),
        )
    )
    evidence = (
        F.when(F.isnotnull("omids"), "shared_id")
        .when(
            F.col("ids_from.crossref") & F.col("ids_to.crossref"), "different_crossref"
        )
        .otherwise("none")
    )
    return candidates.join(shared_counts, list(PAIR_KEY), "left").select(
        *PAIR_KEY,
        "similarity",
        F.zeroifnull("omids").alias("shared_omids"),
        F.zeroifnull("crossrefs").alias("shared_crossrefs"),
        evidence.alias("evidence"),
    )


def classify_pair_differences(pairs: DataFrame) -> DataFrame:
    """Return each distinct pair with the ``kind`` of difference between its names."""
    token_cols = {"one": tokenize_name("name_from"), "other": tokenize_name("name_to")}
    tokenized = pairs.select(*PAIR_KEY).distinct().withColumns(token_cols)
    return tokenized.select(
        *PAIR_KEY, classify_difference(tokenized.one, tokenized.other).alias("kind")
    )
