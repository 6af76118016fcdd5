"""Resolve parsed records to stored publishers by OMID, Crossref ids or name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.lineage import materialize
from colophon.operators.skew import skew_join
from colophon.schemas import PUBLISHER_KEY

UNRESOLVED = "none"
_RULES = ("omid", "crossref", "name")


def _explode_lookup_keys(publishers: DataFrame) -> DataFrame:
    """Explode each row into one row per applicable match ``rule``, with its join ``key``."""
    keys = F.array("pub_omid", "pub_cr", F.nullif("literal", F.lit("")))
    return publishers.select("*", F.posexplode(keys).alias("rule", "key")).filter(
        F.isnotnull("key")
    )


@dataclass(frozen=True)
class Directory:
    """Index of stored publishers in which each lookup returns at most one row."""

    entries: DataFrame
    first_names: DataFrame

    @classmethod
    def of(cls, stored: DataFrame) -> "Directory":
        """Build an index of ``stored`` that can be reused across batches."""
        entries = materialize(
            _explode_lookup_keys(stored).select("rule", "key", "literal").distinct()
        )
        first_names = entries.groupBy("rule", "key").agg(
            F.min("literal").alias("first_name")
        )
        return cls(
            entries.withColumn("own_name", F.col("literal")), materialize(first_names)
        )

    def resolve(self, parsed: DataFrame) -> DataFrame:
        """Add ``matched_by``, the first rule that matches a stored row, and its ``known_name``.

        If multiple rows match, prefer an exact name match, then the name that sorts first.
        """
        lookup_keys = _explode_lookup_keys(parsed.select(*PUBLISHER_KEY).distinct())
        matches = skew_join(lookup_keys, self.first_names, ["rule", "key"])
        matches = skew_join(matches, self.entries, ["rule", "key", "literal"], "left")
        candidate = F.struct(
            "rule", F.coalesce("own_name", "first_name").alias("known_name")
        )
        best_matches = matches.groupBy(*PUBLISHER_KEY).agg(
            F.min(candidate).alias("answer")
        )
        matched_by = F.lit([*_RULES, UNRESOLVED])[
            F.coalesce("answer.rule", F.lit(len(_RULES)))
        ]
        return skew_join(parsed, best_matches, PUBLISHER_KEY, "left").select(
            *parsed.columns, matched_by.alias("matched_by"), "answer.known_name"
        )
