"""Idempotent merge rules for stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.schemas import PUBLISHER_KEY


def keep_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order``; nulls sort first."""
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("winner")
    )
    return latest.select(*key, "winner.*").select(rows.columns)


def merge_publishers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` publishers into ``stored``, marking new rows 'added' and matches 'seen'.

    Stored rows keep their entry id, and their ``status`` is updated only if it is 'kept'.
    """
    target = stored.alias("old")
    source = incoming.withColumn("arrived", F.lit(True)).alias("new")
    join_condition = [
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in PUBLISHER_KEY
    ]
    is_added = F.isnull("status")
    is_seen = (F.col("status") == "kept") & F.col("arrived")
    return target.join(source, join_condition, "full").select(
        F.when(is_added, F.col("new.entry_id"))
        .otherwise(F.col("old.entry_id"))
        .alias("entry_id"),
        *[
            F.coalesce(f"old.{name}", f"new.{name}").alias(name)
            for name in PUBLISHER_KEY
        ],
        F.when(is_added, "added")
        .when(is_seen, "seen")
        .otherwise(F.col("status"))
        .alias("status"),
    )
