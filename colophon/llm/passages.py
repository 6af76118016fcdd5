"""Remove passages that already occur in an earlier document.

Paragraphs are compared by MinHash banding (Broder 1997; Indyk and Motwani 1998): those that collide
in a band are verified on their full shingle sets, matches are grouped into connected components,
and each component's text is kept only in its first document.

Banding misses passages that are embedded in a longer paragraph or spread over short lines, so an
exact-match pass handles these. Every window of ``run_words`` words is keyed by its minimum shingle
hash, equivalent to a one-row band. Adjacent windows usually share this anchor and are merged into
one span (winnowing; Schleimer, Wilkerson and Aiken 2003). Only spans with the same anchor but
different content are compared window by window.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.batches import Runs, to_list_array
from colophon.lineage import materialize
from colophon.llm import linking
from colophon.llm.columns import WHITE_SPACE, let, uncovered_spans
from colophon.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    apply_document_updates,
    join_findings,
)
from colophon.llm.hashing import (
    ShingleSets,
    TokenizedTexts,
    mix64,
    rebatch_by_text_size,
)
from colophon.llm.staging import Stage, staging
from colophon.operators.skew import skew_join, union_by_name

_SPAN_KEY = [*DOC_KEY, "start", "end"]

PassageSpans = tuple[np.ndarray, np.ndarray, dict[str, np.ndarray | pa.Array]]
"""Word spans as start indices, exclusive stop indices and extra per-span columns."""


@dataclass(frozen=True)
class PassageDedupConfig:
    """Parameters for passage deduplication.

    A repeated passage is a line of at least ``paragraph_words`` words whose similarity to another
    reaches ``threshold``, or any ``run_words`` consecutive words that recur exactly. A pair of
    paragraphs exactly at the threshold is found with probability ``recall``, using at most
    ``max_hashes`` hash functions.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    paragraph_words: int = 25
    run_words: int = 50
    recall: float = 0.999
    max_hashes: int = 64

    def banding(self) -> tuple[int, int]:
        """Return the most selective LSH ``(bands, rows)`` that still meets the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def _compute_band_hashes(
    shingle_sets: ShingleSets, bands: int, rows: int
) -> pa.ListArray:
    """Hash each band of each set's MinHash signature. All sets must be non-empty."""
    seeds = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    values = shingle_sets.values.astype(np.uint32)
    starts = shingle_sets.starts
    band_hashes = np.empty((len(starts), bands), np.uint64)
    permuted = np.empty_like(values)
    for band, multipliers in enumerate(seeds.reshape(bands, rows)):
        band_hash = np.full(len(starts), band << 32, np.uint64)
        for multiplier in multipliers:
            np.multiply(values, multiplier, out=permuted)
            band_hash = mix64(band_hash + np.minimum.reduceat(permuted, starts))
        band_hashes[:, band] = band_hash
    return to_list_array(
        band_hashes.view(np.int64).ravel(), np.full(len(starts), bands)
    )


def _extract_paragraphs(
    words: TokenizedTexts, repeats: PassageDedupConfig
) -> PassageSpans:
    bounds = words.line_bounds()
    is_paragraph = np.diff(bounds) >= max(repeats.paragraph_words, 1)
    starts = bounds[:-1][is_paragraph]
    stops = bounds[1:][is_paragraph]
    shingle_sets = ShingleSets.of(words, starts, stops, repeats.shingle_words)
    return (
        starts,
        stops,
        {
            "digest": shingle_sets.digests(),
            "bands": _compute_band_hashes(shingle_sets, *repeats.banding()),
        },
    )


def _window_starts(words: TokenizedTexts, width: int) -> np.ndarray:
    windows = Runs.of(np.maximum(np.diff(words.bounds) - width + 1, 0))
    return windows.counting_from(words.bounds[:-1])


def _extract_anchor_spans(
    words: TokenizedTexts, repeats: PassageDedupConfig
) -> PassageSpans:
    """Merge adjacent windows with the same minimum hash (the ``anchor``) into maximal spans."""
    ngram_size = math.ceil(repeats.run_words / 5)
    ngram_starts = np.arange(len(words.starts) - ngram_size + 1)
    min_hashes = words.run_hashes(ngram_starts, ngram_starts + ngram_size).view(
        np.int64
    )
    n_covered = 1
    ngrams_per_window = repeats.run_words - ngram_size + 1
    while step := min(n_covered, ngrams_per_window - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step

    window_starts = _window_starts(words, repeats.run_words)
    anchors = min_hashes[window_starts]
    is_span_start = np.ones(len(window_starts), bool)
    is_span_start[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(window_starts) > 1)
    starts = window_starts[is_span_start]
    stops = window_starts[np.roll(is_span_start, -1)] + repeats.run_words
    content_hashes = words.run_hashes(starts, stops).view(np.int64)
    return starts, stops, {"anchor": anchors[is_span_start], "content": content_hashes}


def _extract_windows(
    words: TokenizedTexts, repeats: PassageDedupConfig
) -> PassageSpans:
    starts = _window_starts(words, repeats.run_words)
    stops = starts + repeats.run_words
    return starts, stops, {"content": words.run_hashes(starts, stops).view(np.int64)}


def _scan(
    texts: DataFrame,
    extract_spans: Callable[[TokenizedTexts], PassageSpans],
    span_ddl: str,
) -> DataFrame:
    """Return one row per span extracted from ``text``.

    Each row has the other input columns, the byte offsets ``start`` and ``end``, and the columns
    declared in ``span_ddl``.
    """
    passthrough_schema = texts.drop("text").schema.toNullable()

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = TokenizedTexts(batch["text"])
            word_starts, word_stops, span_cols = extract_spans(words)
            row_indices, byte_starts, byte_ends = words.locate(word_starts, word_stops)
            passthrough_cols = {
                name: batch[name].take(row_indices) for name in passthrough_schema.names
            }
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    "start": byte_starts,
                    "end": byte_ends,
                    **span_cols,
                }
            )

    return texts.mapInArrow(
        scan_batches, f"{passthrough_schema.toDDL()}, start int, end int, {span_ddl}"
    )


def _add_span_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``text`` column with the substring that each span covers."""
    span_cols = [name for name in spans.columns if name not in DOC_KEY]
    spans_by_doc = spans.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct(*span_cols)).alias("places")
    )

    def extract_substrings(text_bytes: Column) -> Column:
        return F.transform(
            "places",
            lambda span: span.withField(
                "text",
                text_bytes.substr(span["start"] + 1, span["end"] - span["start"]).cast(
                    "string"
                ),
            ),
        )

    excerpts = let(F.col("text").cast("binary"), extract_substrings)
    return skew_join(texts, spans_by_doc, DOC_KEY).select(*DOC_KEY, F.inline(excerpts))


def _is_later_document() -> Column:
    return ~F.col("doc_id").eqNullSafe(F.col("first_doc"))


def _with_first_doc(spans: DataFrame) -> DataFrame:
    """Add ``first_doc``, the smallest ``doc_id`` with the same anchor and content hash."""
    first_doc_ids = spans.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("first_doc")
    )
    return skew_join(spans, first_doc_ids, ["anchor", "content"])


def _find_anchor_collisions(
    texts: DataFrame, repeats: PassageDedupConfig, stage: Stage
) -> DataFrame:
    """Return spans that share an anchor, with ``first_doc`` and ``varied`` (contents differ)."""
    with staging(texts.sparkSession) as temp_stage:
        extract_spans = partial(_extract_anchor_spans, repeats=repeats)
        spans = temp_stage(_scan(texts, extract_spans, "anchor long, content long"))
        anchor_stats = spans.groupBy("anchor").agg(
            F.count("*").alias("crowd"),
            (F.min("content") != F.max("content")).alias("varied"),
        )
        collisions = temp_stage(
            skew_join(spans, anchor_stats.filter("crowd > 1").drop("crowd"), ["anchor"])
        )
        return stage(_with_first_doc(collisions))


def _find_repeated_windows(
    excerpts: DataFrame, repeats: PassageDedupConfig, stage: Stage
) -> DataFrame:
    """Return the document offsets of windows in ``excerpts`` that occur in an earlier document."""
    texts = excerpts.select(*DOC_KEY, "anchor", F.col("start").alias("origin"), "text")
    windows = stage(
        _scan(texts, partial(_extract_windows, repeats=repeats), "content long")
    )
    doc_offsets = {name: F.col("origin") + F.col(name) for name in ("start", "end")}
    return (
        _with_first_doc(windows).filter(_is_later_document()).withColumns(doc_offsets)
    )


def find_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``(doc_id, version, cuts, n_paragraphs)`` for each text with a passage to remove.

    ``cuts`` holds ``(start, end)`` UTF-8 byte ranges, which may overlap. ``n_paragraphs`` counts
    those that are whole paragraphs with an exact or near duplicate in an earlier document.
    """
    texts = select_keyed_texts(docs)
    with staging(docs.sparkSession) as stage:
        anchor_spans = _find_anchor_collisions(texts, repeats, stage)
        extract_spans = partial(_extract_paragraphs, repeats=repeats)
        paragraphs = stage(
            _scan(texts, extract_spans, "digest binary, bands array<long>")
        )
        items = stage(linking.deduplicate_by_digest(paragraphs))
        postings = stage(
            linking.find_bucket_collisions(items, "bands")
            .groupBy("item")
            .agg(
                F.sum("crowd").alias("typicality"),
                F.collect_list("bucket").alias("buckets"),
            )
            .select("item", "typicality", F.explode("buckets").alias("bucket"))
        )

        candidates = items.join(postings, "item", "semi").select(*_SPAN_KEY, "item")
        unresolved_spans = anchor_spans.filter(
            F.col("varied") & ~_is_later_document()
        ).select(*_SPAN_KEY, "anchor")
        excerpts = stage(
            _add_span_text(texts, union_by_name([candidates, unresolved_spans]))
        )
        shingle_sets = stage(
            linking.build_shingle_sets(
                excerpts.dropna(subset="item"), repeats.shingle_words
            )
        )
        labels = linking.cluster_similar_items(
            postings,
            stage(shingle_sets.dropDuplicates(["item"])),
            repeats.threshold,
            stage,
        )

        paragraphs = skew_join(
            paragraphs, linking.get_first_doc_ids(items, labels), ["digest"]
        )
        duplicate_spans = [
            paragraphs.filter(_is_later_document()).select(*_SPAN_KEY, "digest"),
            anchor_spans.filter(_is_later_document()).select(_SPAN_KEY),
            _find_repeated_windows(
                excerpts.dropna(subset="anchor"), repeats, stage
            ).select(_SPAN_KEY),
        ]
        paragraph_start = F.when(F.isnotnull("digest"), F.col("start"))
        return materialize(
            union_by_name(duplicate_spans)
            .groupBy(DOC_KEY)
            .agg(
                F.collect_set(F.struct("start", "end")).alias("cuts"),
                F.size(F.collect_set(paragraph_start)).alias("n_paragraphs"),
            )
        )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, then trim the remaining segments and join with newlines."""

    def get_remaining_segments(text_bytes: Column) -> Column:
        return F.transform(
            uncovered_spans(spans, F.length(text_bytes)),
            lambda gap: F.btrim(
                text_bytes.substr(gap["start"] + 1, gap["length"]).cast("string"),
                F.lit(WHITE_SPACE),
            ),
        )

    return F.array_join(
        F.array_remove(let(text.cast("binary"), get_remaining_segments), ""), "\n"
    )


def _apply_passage_removal(docs: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return each row as a ``doc`` struct, with its repeated spans and deduplicated ``text``."""
    original_text = F.col("doc.text")
    deduped_text = F.when(F.isnull("cuts"), original_text).otherwise(
        _remove_spans(original_text, F.col("cuts"))
    )
    joined = join_findings(docs, find_repeated_passages(docs, repeats), "left")
    return joined.withColumn("text", F.explode(F.array(deduped_text)))


def remove_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return each row of ``docs`` with repeated passages removed from its ``text``.

    The document with the smallest ``doc_id`` keeps all its occurrences of a passage. The columns
    ``n_removed_paragraphs`` and ``n_removed_chars`` are added, or replaced if present.

    Text without repeats, including null, is unchanged; fully duplicated text becomes empty. Rows
    with the same id count as one document and are not deduplicated against each other. Rows with
    a null id count as one document that sorts last.
    """
    n_removed_chars = F.length("doc.text") - F.length("text")
    return apply_document_updates(
        _apply_passage_removal(docs, repeats),
        {
            "text": F.col("text"),
            "n_removed_paragraphs": F.zeroifnull("n_paragraphs").cast("long"),
            "n_removed_chars": F.zeroifnull(n_removed_chars).cast("long"),
        },
    )


def drop_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Like :func:`remove_repeated_passages`, but add no columns and drop emptied documents."""
    remaining_docs = _apply_passage_removal(docs, repeats).filter(
        F.isnull("cuts") | (F.col("text") != "")
    )
    return apply_document_updates(remaining_docs, {"text": F.col("text")})
