"""Group near-duplicate documents by bottom-k sketches (Broder 1997; Cohen and Kaplan 2007).

A sketch holds the k smallest hashes of a document's shingles, under a single hash function.
An inverted index on these hashes generates candidate pairs. Their Jaccard similarity is estimated
from the k smallest values in the union of both sketches, then verified on the full shingle sets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.lineage import materialize
from colophon.llm import linking
from colophon.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    deduplicate_by_key,
    join_findings,
)
from colophon.llm.hashing import ShingleSets, rebatch_by_text_size
from colophon.llm.staging import staging
from colophon.operators.skew import skew_join


@dataclass(frozen=True)
class SketchConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold is never compared.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def least_matches(self, sample_size: Column) -> Column:
        """Return the minimum number of union sketch values that a candidate pair must share.

        A union sketch with fewer than ``sketch_size`` values is the whole union, so the bound is
        then exact.
        """
        k, p = self.sketch_size, self.threshold
        binomial_pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        full_sketch_min = max(
            sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)), 1
        )
        return F.least(F.lit(full_sketch_min), F.ceil(sample_size * p - 1e-9))


def _compute_sketches(docs: DataFrame, sketching: SketchConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = ShingleSets.of_texts(batch["text"], sketching.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": shingle_sets.digests(),
                    "sketch": shingle_sets.smallest(sketching.sketch_size),
                }
            )

    texts = select_keyed_texts(docs)
    key_ddl = texts.select(DOC_KEY).schema.toNullable().toDDL()
    return texts.mapInArrow(
        sketch_batches, f"{key_ddl}, n_shingles long, digest binary, sketch array<long>"
    )


def _build_inverted_index(items: DataFrame, sketching: SketchConfig) -> DataFrame:
    """Build a prefix-filtered inverted index from shared sketch values to items.

    Two sketches with m common values still collide if each omits its m - 1 most frequent values.
    This keeps very common text, such as a line in half the corpus, from generating candidate pairs.
    """
    sized_items = items.select(
        F.struct("item", F.size("sketch").alias("size")).alias("item"), "sketch"
    )
    collisions = (
        linking.find_bucket_collisions(sized_items, "sketch")
        .groupBy("item.item", "item.size")
        .agg(
            F.sum("crowd").alias("typicality"),
            F.sort_array(F.collect_list(F.struct("crowd", "bucket")))["bucket"].alias(
                "rarest"
            ),
        )
    )
    prefix_length = F.greatest(
        F.size("rarest") - sketching.least_matches(F.col("size")) + 1, F.lit(0)
    )
    return collisions.select(
        "item",
        "typicality",
        F.explode(F.slice("rarest", 1, prefix_length.cast("int"))).alias("bucket"),
    )


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, sketching: SketchConfig
) -> DataFrame:
    """Keep the ``(item, pivot)`` pairs with enough union sketch matches to need verification."""
    joined = skew_join(
        skew_join(pairs, sketches, ["item"]), sketches.toDF("pivot", "other"), ["pivot"]
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch", "other")), 1, sketching.sketch_size
    )
    n_matches = F.size(
        F.array_intersect(union_sketch, F.array_intersect("sketch", "other"))
    )
    return joined.filter(
        n_matches >= sketching.least_matches(F.size(union_sketch))
    ).select("item", "pivot")


def _assign_duplicate_groups(docs: DataFrame, sketching: SketchConfig) -> DataFrame:
    """Return ``(doc_id, version, n_shingles, component_id, kept)`` for each input row."""
    with staging(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(docs, sketching))
        items = stage(linking.deduplicate_by_digest(sketches.filter("n_shingles > 0")))
        postings = stage(_build_inverted_index(items, sketching))
        candidates = stage(
            items.join(postings, "item", "semi").select("item", *DOC_KEY, "sketch")
        )
        texts = skew_join(select_keyed_texts(docs), candidates.drop("sketch"), DOC_KEY)
        shingle_sets = stage(
            linking.build_shingle_sets(texts, sketching.shingle_words).dropDuplicates(
                ["item"]
            )
        )
        pair_filter = partial(
            _filter_candidate_pairs,
            sketches=candidates.select("item", "sketch"),
            sketching=sketching,
        )
        labels = linking.cluster_similar_items(
            postings, shingle_sets, sketching.threshold, stage, pair_filter
        )

        first_doc_ids = linking.get_first_doc_ids(items, labels)
        component_id = F.coalesce("first_doc", "doc_id")
        return materialize(
            skew_join(sketches, first_doc_ids, ["digest"], "left").select(
                *DOC_KEY,
                "n_shingles",
                component_id.alias("component_id"),
                F.col("doc_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, sketching: SketchConfig = SketchConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    Documents are linked if the Jaccard similarity of their shingle sets reaches the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null or blank text has no shingles and is never linked; text shorter than a shingle counts as
    one shingle. Rows with duplicate ids are each evaluated on their own text. A row with a null id
    is kept only if its component has no non-null id. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, sketching).drop("version")


def drop_near_duplicates(
    docs: DataFrame, sketching: SketchConfig = SketchConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    keep_flags = (
        _assign_duplicate_groups(docs, sketching)
        .groupBy(*DOC_KEY, "kept")
        .agg(F.count("*").alias("equals"))
    )
    flagged_docs = join_findings(
        docs, keep_flags.filter("NOT kept OR equals > 1"), "left"
    )
    return deduplicate_by_key(
        flagged_docs.filter(F.coalesce("kept", F.lit(True))), DOC_KEY
    ).select("doc.*")
