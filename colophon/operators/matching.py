"""Find similar names by the cosine similarity of their weighted trigram vectors.

``names`` has one row per ``literal``, and ``block_col`` is the blocking key: names are compared and
weights are fitted within each block. Results are exact unless a function says otherwise.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.batches import to_list_array
from colophon.functions import text
from colophon.functions.scores import (
    CANDIDATE_THRESHOLD,
    PERFECT_SCORE,
    TUNED_THRESHOLD,
    cosine_lower_bound,
    score_to_similarity,
)
from colophon.functions.scripts import is_cjk
from colophon.lineage import materialize, materialize_and_count
from colophon.operators import signatures
from colophon.operators.cosine import LONG_VECTOR, all_candidates, best_candidates
from colophon.operators.skew import skew_join
from colophon.operators.tfidf import (
    CHUNK_NAMES,
    Vocabulary,
    distinct_wordings,
    enrol,
    vectorize,
)
from colophon.schemas import NOISE, PAIR_COLUMNS, PAIR_KEY


@dataclass(frozen=True)
class TaskSizing:
    """Settings for partitioning a search into tasks. They affect performance, never the result."""

    chunk_names: int = CHUNK_NAMES
    small_block: int = 1024
    common_gram: int = 8192
    tile_rows: int = 4096
    twin_slice: int = 256
    falling_floors: tuple[float, ...] = (0.5, 0.25)

    def prefixes(self) -> Column:
        """Return the expression for lossless prefix-filter signatures."""
        return signatures.by_prefix(self.small_block, self.common_gram)


def drop_noise(names: DataFrame, block_col: str = "label") -> DataFrame:
    """Keep only the names that belong to a cluster."""
    return names.filter(F.col(block_col) != NOISE)


def join_pair_attribute(pairs: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_from`` and ``<column>_to`` by looking up both names of a pair in ``names``."""
    for side in ("from", "to"):
        lookup = names.select("literal", column).toDF(
            f"name_{side}", f"{column}_{side}"
        )
        pairs = skew_join(pairs, lookup, [f"name_{side}"], "left")
    return pairs


def _add_signatures(
    vectors: DataFrame, threshold: float, signature_expr: Column
) -> DataFrame:
    """Materialize vectors with the ``signatures`` needed for matches at or above ``threshold``."""
    with_bound = vectors.withColumn("floor", F.lit(cosine_lower_bound(threshold)))
    return materialize(
        with_bound.drop("counts", "doc_freqs").withColumn("signatures", signature_expr)
    )


def _explode_signatures(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("signature", F.explode("signatures"))


def _map_names_to_representatives(corpus: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each name that has n-grams to the representative ``name`` of its vector."""
    is_member = F.col("is_member").alias("name_is_member")
    lookup = vectors.select("block", "wording", "name", "copies", is_member)
    return skew_join(corpus, lookup, ["block", "wording"])


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Select the top-scoring candidate per block and ``name``; ties go to the smallest partner."""
    sort_key = F.struct((-F.col("score")).alias("loss"), "partner")
    best = candidates.groupBy("block", "name").agg(F.min(sort_key).alias("best"))
    return best.select(
        "block", "name", "best.partner", (-F.col("best.loss")).alias("score")
    )


def _select_best_partners(
    corpus: DataFrame, vectors: DataFrame, scored: DataFrame
) -> DataFrame:
    """Select each probe's best match from names with the same vector and its vector's matches."""
    name_matches = skew_join(
        _map_names_to_representatives(corpus, vectors),
        _select_top_candidates(scored),
        ["block", "name"],
        "left",
    )
    literal = F.col("literal")
    name = F.col("name")
    perfect_score = F.lit(PERFECT_SCORE).cast("bigint")
    # A name's candidates are its vector's best match and its representative (the smallest name with
    # the same vector). The name is also a candidate for that representative.
    candidate_structs = [
        F.struct(probe.alias("name"), partner.alias("partner"), score.alias("score"))
        for probe, partner, score in (
            (literal, F.col("partner"), F.col("score")),
            (literal, F.when(F.col("name_is_member"), name), perfect_score),
            (name, F.when(F.col("is_member"), literal), perfect_score),
        )
    ]
    candidates = name_matches.filter("is_probe").select(
        "block", F.inline(F.array(*candidate_structs))
    )
    return _select_top_candidates(candidates.filter(F.col("partner") != name)).select(
        "block",
        name.alias("name_from"),
        F.col("partner").alias("name_to"),
        score_to_similarity("score").alias("similarity"),
    )


def _find_best_partners_above(
    corpus: DataFrame, threshold: float, sizing: TaskSizing
) -> DataFrame:
    vectors = _add_signatures(
        vectorize(corpus, sizing.chunk_names), threshold, sizing.prefixes()
    )
    best_matches = _select_best_partners(
        corpus, vectors, best_candidates(_explode_signatures(vectors), sizing.tile_rows)
    )
    return best_matches.filter(F.col("similarity") >= threshold)


def _find_all_pairs(
    corpus: DataFrame, vectors: DataFrame, sizing: TaskSizing
) -> DataFrame:
    """Find name pairs whose vectors are equal or score at least ``floor``, smaller name first."""
    vector_pairs = (
        all_candidates(_explode_signatures(vectors), sizing.tile_rows)
        .groupBy("block", "name", "partner", "partner_copies")
        .agg(F.max("score").alias("score"))
        .union(vectors.select("block", "name", "name", "copies", F.lit(PERFECT_SCORE)))
    )
    # Two vectors that are each shared by many names expand to very many name pairs. To spread the
    # work across tasks, repartition by one side's names and use a salted join for the other side.
    salt = F.pmod(F.xxhash64("literal"), F.ceil(F.col("copies") / sizing.twin_slice))
    salts = F.sequence(
        F.lit(0), F.ceil(F.col("partner_copies") / sizing.twin_slice) - 1
    )
    names = _map_names_to_representatives(corpus, vectors).select(
        "block", "name", "literal", salt.alias("salt")
    )
    names = materialize(names)
    left = (
        skew_join(
            vector_pairs,
            names.drop("salt").toDF("block", "name", "one"),
            ["block", "name"],
        )
        .repartition(corpus.sparkSession.sparkContext.defaultParallelism, "one")
        .withColumn("salt", F.explode(salts))
    )
    right = names.toDF("block", "partner", "other", "salt")
    pairs = skew_join(left, right, ["block", "partner", "salt"])
    return pairs.filter(
        (F.col("name") != F.col("partner")) | (pairs.one < pairs.other)
    ).select(
        "block",
        F.least("one", "other").alias("name_from"),
        F.greatest("one", "other").alias("name_to"),
        "score",
        score_to_similarity("score").alias("similarity"),
    )


def find_duplicate_pairs(
    names: DataFrame,
    block_col: str = "label",
    threshold: float = CANDIDATE_THRESHOLD,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Pair each name with its best match, if the match meets ``threshold`` and sorts after it.

    A pair is omitted when it is the best match only for the name that sorts last;
    :func:`find_similar_pairs` returns all pairs.
    """
    best_matches = _find_best_partners_above(enrol(names, block_col), threshold, sizing)
    pairs = join_pair_attribute(
        best_matches.filter(F.col("name_from") < F.col("name_to")), names, "entry_id"
    )
    return pairs.select(F.col("block").alias(block_col), *PAIR_COLUMNS)


def _refine_matches(
    search_vectors: DataFrame, min_cosine: float, sizing: TaskSizing
) -> DataFrame:
    """Find each probe's matches that meet both ``min_cosine`` and its best score ``seen``."""
    single_gram_signatures = signatures.by_prefix(small_block=0, common_gram=math.inf)
    with_signatures = materialize(
        search_vectors.withColumn("floor", F.lit(min_cosine))
        .withColumn("signatures", single_gram_signatures)
        .withColumn("floor", F.greatest("seen", "floor"))
        .withColumn(
            "prefix",
            F.when(F.col("is_probe"), single_gram_signatures).otherwise(F.array()),
        )
        .withColumn("floor", F.col("seen"))
    )
    probe_signatures = with_signatures.select(
        "block", F.explode("prefix").alias("signature")
    ).distinct()
    postings = skew_join(
        _explode_signatures(with_signatures),
        materialize_and_count(probe_signatures)[0],
        ["block", "signature"],
        "semi",
    )
    postings = postings.withColumn(
        "is_probe", F.array_contains("prefix", F.col("signature"))
    )
    return best_candidates(postings, sizing.tile_rows)


def find_best_matches(
    names: DataFrame, block_col: str = "label", sizing: TaskSizing = TaskSizing()
) -> DataFrame:
    """Find every name's best match, with no threshold; null and 0 if it shares no n-gram with any.

    The first pass resolves small blocks and all high-similarity matches. The remaining names are
    retried with decreasing thresholds, looking only for matches at least as good as their current
    best. Other names are indexed only under the n-grams that those retries query.
    """
    corpus = enrol(names, block_col)
    vectors = _add_signatures(
        vectorize(corpus, sizing.chunk_names), CANDIDATE_THRESHOLD, sizing.prefixes()
    )
    vectors = vectors.withColumn("floor", F.lit(0.0))
    current_best = materialize(
        _select_top_candidates(
            best_candidates(_explode_signatures(vectors), sizing.tile_rows)
        )
    )

    large_block_vectors = vectors.filter(F.col("block_names") > sizing.small_block)
    prev_threshold = CANDIDATE_THRESHOLD
    for threshold in (*sizing.falling_floors, 0.0):
        search_vectors = (
            large_block_vectors.join(current_best, ["block", "name"], "left")
            .withColumn(
                "seen", F.greatest((F.col("score") - 1) / PERFECT_SCORE, F.lit(0.0))
            )
            .withColumn("is_probe", F.col("seen") < prev_threshold)
        )
        if search_vectors.filter("is_probe").isEmpty():
            break
        current_best = materialize(
            _select_top_candidates(
                current_best.unionByName(
                    _refine_matches(search_vectors, threshold, sizing)
                )
            )
        )
        prev_threshold = threshold

    best_matches = _select_best_partners(corpus, vectors, current_best)
    all_names = corpus.select("block", F.col("literal").alias("name_from"))
    matches = all_names.join(best_matches, ["block", "name_from"], "left").fillna(
        0.0, ["similarity"]
    )
    return matches.withColumnRenamed("block", block_col)


def find_similar_pairs(
    names: DataFrame,
    block_col: str = "label",
    threshold: float = CANDIDATE_THRESHOLD,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Find all pairs that meet ``threshold``; ``is_best`` flags those in :func:`find_duplicate_pairs`."""
    corpus = enrol(names, block_col)
    vectors = _add_signatures(
        vectorize(corpus, sizing.chunk_names), threshold, sizing.prefixes()
    )
    pairs = _find_all_pairs(corpus, vectors, sizing)
    pairs = materialize(pairs.filter(F.col("similarity") >= threshold))
    both_directions = F.stack(F.lit(2), "name_from", "name_to", "name_to", "name_from")
    top_candidates = _select_top_candidates(
        pairs.select("block", both_directions.alias("name", "partner"), "score")
    )
    best_matches = top_candidates.select(
        "block", F.col("name").alias("name_from"), "partner"
    )
    return skew_join(pairs, best_matches, ["block", "name_from"]).select(
        F.col("block").alias(block_col),
        "name_from",
        "name_to",
        "similarity",
        (F.col("name_to") == F.col("partner")).alias("is_best"),
    )


def find_unblocked_pairs(
    names: DataFrame,
    threshold: float = TUNED_THRESHOLD,
    approximate: bool = False,
    seed: int = 42,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Find the pairs that meet ``threshold``, treating all names as one block.

    With ``approximate``, MinHash scales about linearly but misses a few per cent of the pairs near
    0.9. Returned pairs are scored exactly, and names with identical vectors are always paired.
    """
    corpus = enrol(names)
    signature_expr = signatures.by_minhash(seed) if approximate else sizing.prefixes()
    vectors = _add_signatures(
        vectorize(corpus, sizing.chunk_names), threshold, signature_expr
    )
    pairs = _find_all_pairs(corpus, vectors, sizing)
    return pairs.filter(F.col("similarity") >= threshold).select(
        *PAIR_KEY, "similarity"
    )


def flag_same_cluster(pairs: DataFrame, cluster_labels: DataFrame) -> DataFrame:
    """Add ``same_cluster``: whether both names have the same non-noise cluster label."""
    is_same_cluster = (F.col("label_from") == F.col("label_to")) & (
        F.col("label_from") != NOISE
    )
    return join_pair_attribute(pairs, cluster_labels, "label").select(
        *pairs.columns, F.coalesce(is_same_cluster, F.lit(False)).alias("same_cluster")
    )


def _estimate_bucket_sizes(
    documents: DataFrame, vocabulary: Vocabulary, min_cosine: float
) -> np.ndarray:
    """Estimate each n-gram's bucket size as twice the lesser of its probe and member prefix counts.

    An n-gram in the prefix of a long vector is treated as rare, because that vector would otherwise
    generate thousands of n-gram pairs.
    """
    vocab_size = len(vocabulary.grams)
    role_cols = ["is_probe", "is_member"]

    def count_prefix_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, vocab_size), np.int64)
        for batch in filter(len, batches):
            grams, weights = vocabulary.weigh(batch["wording"])
            gram_ids = grams.flatten().to_numpy()
            in_prefix = signatures.is_leading(weights, min_cosine)
            lengths = grams.value_lengths().to_numpy()
            for row, flags in zip(
                totals, [*batch.select(role_cols).columns, lengths > LONG_VECTOR]
            ):
                mask = in_prefix & np.asarray(flags).repeat(lengths)
                row += np.bincount(gram_ids[mask], minlength=vocab_size)
        used_grams = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [used_grams, *totals[:, used_grams]],
            ["gram", "probes", "members", "lengthy"],
        )

    schema = "gram bigint, probes bigint, members bigint, lengthy bigint"
    counts = (
        documents.select("wording", *role_cols)
        .mapInArrow(count_prefix_grams, schema)
        .groupBy("gram")
    )
    min_count = F.least(
        F.sum("probes"), F.sum("members"), F.when(F.sum("lengthy") > 0, 1)
    )
    used_grams, bucket_sizes = counts.agg(2 * min_count).toArrow().columns
    return np.bincount(used_grams.to_numpy(), bucket_sizes.to_numpy(), vocab_size)


def _find_best_member_candidates(
    documents: DataFrame, vocabulary: Vocabulary, min_cosine: float, sizing: TaskSizing
) -> DataFrame:
    """Find candidates that include each probe's best member, without member-to-member comparisons.

    Comparisons per indexed name grow with the smaller side of a bucket, so that side determines
    whether an n-gram is common. N-grams that occur in only one side's prefixes are not indexed.
    """
    bucket_sizes = _estimate_bucket_sizes(documents, vocabulary, min_cosine)

    @F.arrow_udf("array<bigint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        (grams, weights), min_cosines = vocabulary.weigh(texts), np.full(
            len(texts), min_cosine
        )
        gram_freqs = to_list_array(
            bucket_sizes[grams.flatten().to_numpy()], grams.value_lengths()
        )
        return signatures.prefixes(
            grams, weights, gram_freqs, min_cosines, sizing.common_gram
        )

    with_signatures = documents.withColumns(
        {"floor": F.lit(min_cosine), "signatures": compute_signatures("wording")}
    )
    return best_candidates(
        _explode_signatures(materialize(with_signatures)), sizing.tile_rows, vocabulary
    )


def match_new_names(
    names: DataFrame,
    known_names: DataFrame,
    threshold: float = CANDIDATE_THRESHOLD,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Match each name not in ``known_names`` to its best ``known_name``; null below ``threshold``.

    Weights are fitted on the known names alone, which are not compared with each other.
    """
    new_names = materialize(
        names.select("literal").join(known_names, "literal", "left_anti")
    )
    corpus = enrol(new_names, is_member=False).union(enrol(known_names, is_probe=False))
    documents = materialize(distinct_wordings(corpus))
    vocabulary = Vocabulary.fit(documents)
    non_empty_docs = documents.filter(F.col("wording") != "")
    scored = _find_best_member_candidates(
        non_empty_docs, vocabulary, cosine_lower_bound(threshold), sizing
    )
    best_matches = _select_best_partners(
        corpus.filter("is_probe"), non_empty_docs.filter("is_probe"), scored
    )
    best_matches = best_matches.filter(F.col("similarity") >= threshold).drop("block")
    return new_names.join(
        best_matches.toDF("literal", "known_name", "similarity"), "literal", "left"
    )


def find_unicode_pairs(
    names: DataFrame,
    threshold: float = CANDIDATE_THRESHOLD,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Find pairs whose Unicode trigram sets have a Jaccard similarity of at least ``threshold``.

    Sets with a Jaccard similarity of t have a cosine of at least 2t / (1 + t), so the cosine
    search finds them all.
    """
    ngram_text = F.array_join(F.sort_array(text.unicode_ngrams("literal")), " ")
    corpus = enrol(names).withColumn("wording", ngram_text)
    binary_vectors = vectorize(corpus, sizing.chunk_names, weighted=False)
    vectors = _add_signatures(
        binary_vectors, 2 * threshold / (1 + threshold), sizing.prefixes()
    )
    left, right = (text.unicode_ngrams(name) for name in PAIR_KEY)
    jaccard = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return (
        _find_all_pairs(corpus, vectors, sizing)
        .select(*PAIR_KEY, jaccard.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def find_unscorable_names(names: DataFrame) -> DataFrame:
    """Find the distinct names that the trigram matcher skips for being CJK or having no n-grams."""
    return (
        names.filter(is_cjk("literal") | ~text.has_ngrams("literal"))
        .select("literal")
        .distinct()
    )


def find_unmatchable_names(names: DataFrame, block_col: str = "label") -> DataFrame:
    """Return the names in blocks where no name has n-grams, with ``block_size`` and ``reason``."""
    unmatchable_blocks = (
        names.groupBy(block_col)
        .agg(
            F.count("*").alias("block_size"),
            F.bool_or(text.has_ngrams("literal")).alias("usable"),
        )
        .filter(~F.col("usable"))
    )
    return skew_join(
        names.filter(~text.has_ngrams("literal")), unmatchable_blocks, [block_col]
    ).select(block_col, "literal", "block_size", F.lit("no_grams").alias("reason"))
