"""Merge the catalogue ids of duplicate publishers, and write the canonical ids into records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.identifiers import (
    SEPARATOR,
    extract_id_block,
    extract_omid,
    replace_omid,
)
from colophon.functions.scripts import LETTERS
from colophon.lineage import materialize
from colophon.operators.cleaning import drop_missing_publishers
from colophon.operators.components import connected_components
from colophon.operators.skew import skew_join
from colophon.schemas import PAIR_KEY

# Placeholder names that identify no specific publisher, lowercased with non-letters removed.
PLACEHOLDERS = ("sn", "na", "unknown", "theauthor", "universitypress")

_ID_TAG, _NAME_TAG = "i", "n"


def _extract_letters(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), f"[^{LETTERS}]+", "")


def _add_prefix(prefix: str, column: str) -> Column:
    return F.concat(F.lit(prefix), column)


def build_omid_merge_map(
    publishers: DataFrame, pairs: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Map each ``pub_omid`` to the smallest id in its group (``merged_into``) and the group size.

    Ids are grouped transitively by identical names and by the accepted ``pairs``. Names that have
    no letters, or whose letters match one of the ``placeholders``, do not link ids.
    """

    def is_valid_name(column: str) -> Column:
        return ~_extract_letters(F.col(column)).isin(
            [_extract_letters(F.lit(name)) for name in ("", *placeholders)]
        )

    with_omid = publishers.dropna(subset="pub_omid")
    omid_node = _add_prefix(_ID_TAG, "pub_omid")
    # A self-loop keeps an id in the result even if it has no valid name.
    dst_node = F.when(
        is_valid_name("literal"), _add_prefix(_NAME_TAG, "literal")
    ).otherwise(omid_node)
    valid_pairs = pairs.filter(is_valid_name("name_from") & is_valid_name("name_to"))
    edges = with_omid.select(omid_node, dst_node).union(
        valid_pairs.select([_add_prefix(_NAME_TAG, c) for c in PAIR_KEY])
    )
    members = materialize(
        connected_components(materialize(edges.toDF("src", "dst").distinct()))
        .filter(F.col("node").startswith(_ID_TAG))
        .select(F.substr("node", F.lit(2)).alias("pub_omid"), "component")
    )
    groups = members.groupBy("component").agg(
        F.min("pub_omid").alias("merged_into"), F.count("*").alias("group_omids")
    )
    return skew_join(members, groups, ["component"]).drop("component")


def _publisher_digest() -> Column:
    return F.unhex(F.sha2("publisher", 256))


def _build_corrections(records: DataFrame, merge_map: DataFrame) -> DataFrame:
    """The ``_correction`` of each distinct publisher string that changes, under its ``_digest``."""
    publishers = drop_missing_publishers(records).select("publisher").distinct()
    exploded_entries = F.posexplode(F.split("publisher", SEPARATOR)).alias(
        "place", "entry"
    )
    entries = publishers.withColumn("_digest", _publisher_digest()).select(
        "_digest", exploded_entries
    )
    entries = entries.withColumn("pub_omid", extract_omid(extract_id_block("entry")))
    remapped_omids = merge_map.filter(F.col("pub_omid") != F.col("merged_into"))
    canonical_omid = F.coalesce("merged_into", "pub_omid")
    updated_entry = F.coalesce(replace_omid("entry", "merged_into"), "entry").alias(
        "entry"
    )
    correction = F.struct(
        F.array_join(F.sort_array(F.collect_list("first"))["entry"], SEPARATOR).alias(
            "publisher"
        ),
        F.sum("replaced").alias("num_replaced"),
        F.sum(F.col("mentions") - 1).alias("num_dropped"),
    )
    return (
        skew_join(
            entries,
            remapped_omids.select("pub_omid", "merged_into"),
            ["pub_omid"],
            "left",
        )
        .repartition("_digest")
        .groupBy(
            "_digest", canonical_omid, F.when(F.isnull("pub_omid"), F.col("entry"))
        )
        .agg(
            F.min(F.struct("place", updated_entry)).alias("first"),
            F.count("merged_into").alias("replaced"),
            F.count("*").alias("mentions"),
        )
        .groupBy("_digest")
        .agg(correction.alias("_correction"))
        .filter(
            F.col("_correction.num_replaced") + F.col("_correction.num_dropped") > 0
        )
    )


def apply_merges(records: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace each OMID in ``publisher`` with its canonical OMID, then deduplicate the entries.

    Entries are duplicates if they have the same OMID or, lacking one, the same text. All other
    characters and columns are preserved; ``num_replaced`` and ``num_dropped`` are added. Each
    distinct string is corrected once, and only those that change are joined to the records.
    """
    keyed = records.withColumn("_digest", _publisher_digest())
    joined = skew_join(
        keyed, _build_corrections(records, merge_map), ["_digest"], "left"
    )
    corrected = joined.withColumn(
        "publisher", F.coalesce("_correction.publisher", "publisher")
    )
    counts = {
        name: F.zeroifnull(f"_correction.{name}")
        for name in ("num_replaced", "num_dropped")
    }
    return corrected.withColumns(counts).drop("_digest", "_correction")
