"""Join text analysis results back to their source document rows.

Operators only read ``doc_id`` and ``text``, so other columns can have any name. IDs may be
duplicated or null: the join key combines the ID with ``version``, a hash of the text.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.operators.skew import skew_join

DOC_KEY = ["doc_id", "version"]


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, version, text)`` for each row."""
    return docs_df.select("doc_id", F.xxhash64("text").alias("version"), "text")


def join_findings(docs_df: DataFrame, findings_df: DataFrame, how: str) -> DataFrame:
    """Join ``findings_df`` on :data:`DOC_KEY`, nesting the original columns in a ``doc`` struct."""
    keyed_df = docs_df.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("doc")
    )
    return skew_join(keyed_df, findings_df, DOC_KEY, how)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``, shuffling only rows whose ``equals`` count is greater than 1."""
    is_duplicate = F.coalesce(F.col("equals") > 1, F.lit(False))
    return df.filter(~is_duplicate).union(
        df.filter(is_duplicate).dropDuplicates(list(key))
    )


def apply_document_updates(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``doc`` struct, replacing or appending the columns in ``updates``.

    If ``text`` is updated, an existing ``n_chars`` column is recomputed.
    """
    doc = F.col("doc")
    for name, value in updates.items():
        doc = doc.withField(name, value)
    docs_df = df.select(F.inline(F.array(doc)))
    if "text" in updates and "n_chars" in docs_df.columns:
        return docs_df.withColumn(
            "n_chars", F.length("text").cast(docs_df.schema["n_chars"].dataType)
        )
    return docs_df
