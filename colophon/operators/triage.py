"""Prioritize candidate pairs for manual review and find the stages where matching loses recall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.scores import CANDIDATE_THRESHOLD, TUNED_THRESHOLD
from colophon.functions.scripts import is_cjk
from colophon.lineage import materialize
from colophon.operators.bridges import find_bridges
from colophon.operators.components import connected_components
from colophon.operators.evaluation import with_sorted_names, with_verdict
from colophon.operators.evidence import max_similarity_per_pair
from colophon.operators.matching import (
    join_pair_attribute,
    find_best_matches,
    drop_noise,
)
from colophon.operators.skew import skew_join, rank_descending
from colophon.schemas import NOISE, PAIR_KEY


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    ordered = with_sorted_names(pairs).filter(F.col("name_a") != F.col("name_b"))
    return ordered.withColumns(
        {"name_from": F.col("name_a"), "name_to": F.col("name_b")}
    )


def _with_latest_verdicts(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each distinct pair with its highest ``similarity`` and latest definite ``verdict``."""
    latest_verdict = F.max_by(
        "is_duplicated", F.struct("judged_at", "review_id")
    ).alias("verdict")
    verdicts = (
        _normalize_pair_order(with_verdict(reviews))
        .groupBy(*PAIR_KEY)
        .agg(latest_verdict)
    )
    return max_similarity_per_pair(_normalize_pair_order(pairs)).join(
        verdicts, list(PAIR_KEY), "left"
    )


def _build_weighted_components(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Map each ``literal`` in either input to a ``group``: its component and total record count."""
    members = weights.join(connected_components(edges), "node", "full")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    totals = members.groupBy("component").agg(F.sum("weight").alias("records"))
    group = F.struct("component", "records").alias("group")
    return skew_join(members, totals, ["component"]).select(
        F.col("node").alias("literal"), group
    )


def build_review_queue(
    pairs: DataFrame,
    reviews: DataFrame,
    name_counts: DataFrame,
    threshold: float = TUNED_THRESHOLD,
) -> DataFrame:
    """Rank unreviewed pairs by how many records their verdict could reassign to another publisher.

    Confirmed pairs and unreviewed pairs at or above ``threshold`` are the edges of a name graph.
    If a pair's names are connected without its own edge, no records are affected; otherwise the
    records of the smaller component are. ``name_counts`` must have one row per ``literal``, with
    its ``num_records``.
    """
    candidates = materialize(_with_latest_verdicts(pairs, reviews))
    weights = materialize(
        name_counts.select("literal", "num_records").toDF("node", "weight")
    )
    is_edge = F.coalesce(F.col("verdict") == 1, F.col("similarity") >= threshold)
    edges = candidates.filter(is_edge).select(*PAIR_KEY).toDF("src", "dst")

    bridges = find_bridges(edges, weights).toDF(*PAIR_KEY, "side")
    unreviewed = candidates.filter(F.isnull("verdict")).join(
        bridges, list(PAIR_KEY), "left"
    )
    records_from = F.zeroifnull("group_from.records")
    records_to = F.zeroifnull("group_to.records")
    records_affected = (
        F.when(F.isnotnull("side"), F.least("side", records_from - F.col("side")))
        .when(F.col("group_from.component") == F.col("group_to.component"), 0)
        .otherwise(F.least(records_from, records_to))
    )
    with_components = join_pair_attribute(
        unreviewed, _build_weighted_components(edges, weights), "group"
    )
    queue = materialize(
        with_components.select(
            *PAIR_KEY, "similarity", records_affected.alias("records_affected")
        )
    )
    return rank_descending(queue, "records_affected", "queue_rank")


def audit_matching_recall(
    publishers: DataFrame, labelled: DataFrame, threshold: float = CANDIDATE_THRESHOLD
) -> DataFrame:
    """Report whether each name that shares an OMID with other names is matched to one of them.

    The ``outcome`` is 'found', or the first stage that misses the match: 'cjk' or 'unlabelled'
    (never clustered), 'noise', 'separated' (no true match in its cluster), 'low_score',
    'other_pick' (its best match does not share the OMID) or 'name_order' (its best match shares
    the OMID but sorts before it).
    """
    key = ["pub_omid", "literal"]
    omid_names = publishers.dropna(subset="pub_omid").select(*key).distinct()
    shared_omids = omid_names.groupBy("pub_omid").count().filter(F.col("count") > 1)
    known_duplicates = skew_join(omid_names, shared_omids, ["pub_omid"], "semi")
    known_duplicates = skew_join(
        known_duplicates, labelled.select("literal", "label"), ["literal"], "left"
    )
    best_matches = find_best_matches(drop_noise(labelled)).select(
        "name_from", "name_to", "similarity"
    )
    known_duplicates = skew_join(
        known_duplicates,
        best_matches.toDF("literal", "pick", "similarity"),
        ["literal"],
        "left",
    )
    known_duplicates = materialize(known_duplicates)

    ground_truth = known_duplicates.select(
        "pub_omid", F.col("literal").alias("pick"), F.lit(True).alias("is_kin")
    )
    checked_matches = skew_join(
        known_duplicates, ground_truth, ["pub_omid", "pick"], "left"
    )
    true_positives = checked_matches.filter(
        F.col("is_kin")
        & (F.col("similarity") >= threshold)
        & (F.col("literal") < F.col("pick"))
    )
    pair_names = F.explode(F.array("literal", "pick")).alias("literal")
    matched_names = true_positives.select(
        "pub_omid", pair_names, F.lit(True).alias("is_found")
    ).distinct()
    cluster_counts = known_duplicates.groupBy("pub_omid", "label").agg(
        F.count("*").alias("together")
    )
    outcome = (
        F.when(F.col("is_found"), "found")
        .when(
            F.isnull("label"), F.when(is_cjk("literal"), "cjk").otherwise("unlabelled")
        )
        .when(F.col("label") == NOISE, "noise")
        .when(F.col("together") == 1, "separated")
        .when(F.col("similarity") < threshold, "low_score")
        .when(F.isnull("is_kin"), "other_pick")
        .otherwise("name_order")
    )
    audit = skew_join(
        checked_matches.join(matched_names, key, "left"),
        cluster_counts,
        ["pub_omid", "label"],
    )
    return audit.select(*key, "label", outcome.alias("outcome"))
