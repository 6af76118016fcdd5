"""Build a training mix from raw documents: clean, deduplicate, decontaminate and weight by source.

Part of :mod:`colophon.llm`. Each stage consumes the previous stage's output. The first stage drops
null and blank texts, and the second drops duplicate rows. Extra columns are passed through, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from colophon.llm import decontamination, mixing, near_duplicates, passages, quality
from colophon.llm.queries import read_corpus_table
from colophon.sources.folders import join, workspace
from colophon.sources.tables import write_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return quality.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it."""
    return passages.drop_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target weight."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, writing each output to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), join(work_dir, name))
    return docs
