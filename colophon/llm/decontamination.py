"""Find benchmark text in training documents, and remove it. Built-in functions only.

The hashes of all word windows of the benchmark are broadcast. Each document's windows are probed
against them where the document is read, so only hits are shuffled, and hits are then verified word
for word. Text is normalised by putting A-Z in lower case and splitting at any other ASCII character
than letters and digits.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.lineage import materialize_and_count
from colophon.llm.columns import (
    ascii_lower,
    covered_length,
    let,
    uncovered_spans,
    extract_words,
)
from colophon.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    apply_document_updates,
    join_findings,
)
from colophon.llm.staging import staging
from colophon.operators.skew import skew_join, union_by_name

# Listed one by one, these are a table lookup for Java's patterns; ranges are several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
TOKEN_PATTERN = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class ContaminationConfig:
    """What counts as contamination.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. A document
    is contaminated if windows cover at least ``min_percent`` of its words. At most about
    ``broadcast_windows`` hashes are broadcast at once; a larger benchmark takes several scans.
    """

    window_words: int = 13
    min_percent: int = 5
    broadcast_windows: int = 4_000_000


def _tokenize(text: str) -> Column:
    return extract_words(ascii_lower(text), TOKEN_PATTERN)


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """The distinct ``(phrase, item_id)``, where a phrase is an array of words."""

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(words, start, width))

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    phrases = benchmark.select(
        F.explode(let(_tokenize("text"), windows)).alias("phrase"), item_id
    )
    return phrases.filter(F.size("phrase") > 0).distinct()


def _find_candidate_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The places in documents whose words have the hash of one of a bounded set of windows.

    A first lookup by opening word says which widths are worth hashing at a place, mostly none.
    """
    openings = windows.select(
        F.xxhash64(F.col("phrase")[0]).alias("opening"), F.size("phrase").alias("width")
    )
    hashes = windows.select(F.xxhash64("phrase").alias("hash"))
    start, width = F.col("start"), F.col("width")
    return (
        select_keyed_texts(docs)
        .select(*DOC_KEY, F.explode(F.array(_tokenize("text"))).alias("words"))
        .select(*DOC_KEY, "words", F.posexplode("words").alias("start", "word"))
        .join(F.broadcast(openings.distinct()), F.xxhash64("word") == F.col("opening"))
        .withColumn("phrase", F.slice("words", start + 1, width))
        .join(
            F.broadcast(hashes.distinct()),
            F.xxhash64("phrase") == F.col("hash"),
            "semi",
        )
        .select(
            *DOC_KEY,
            F.size("words").alias("n_words"),
            start,
            (start + width).alias("end"),
            "phrase",
        )
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Per text with a hit: key, word ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``."""
    with staging(docs.sparkSession) as stage:
        windows = stage(_build_benchmark_ngrams(benchmark, overlap.window_words))
        num_scans = max(math.ceil(windows.count() / overlap.broadcast_windows), 1)
        scan_of = F.pmod(F.xxhash64("phrase"), num_scans)
        hits = [
            stage(_find_candidate_matches(docs, windows.filter(scan_of == scan)))
            for scan in range(num_scans)
        ]
        found = (
            union_by_name(hits)
            .join(windows, "phrase")
            .groupBy(*DOC_KEY, "n_words")
            .agg(
                F.collect_set(F.struct("start", "end")).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
            .withColumn("n_hit", covered_length(F.col("spans"), F.col("n_words")))
        )
        contaminated = 100 * F.col("n_hit") >= overlap.min_percent * F.col(
            "n_words"
        ).cast("long")
        return materialize_and_count(
            found.withColumn("contaminated", contaminated).drop("n_words")
        )[0]


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids, contaminated)`` for each row of ``(doc_id, text)``.

    ``n_hit`` words lie inside a window of ``benchmark``, a table of ``(item_id, text)``.
    ``item_ids`` are the items that those windows come from, as sorted strings.

    Null and wordless texts hit nothing, on either side, and an empty benchmark leaves all clean.
    Repeated documents each get a row and are judged by their own text. Repeated items count once,
    and a null item id reads as ''. Other columns are ignored.
    """
    sizes = select_keyed_texts(docs).select(
        *DOC_KEY, F.size(extract_words("text", TOKEN_PATTERN)).alias("n_words")
    )
    return skew_join(
        sizes, find_overlaps(docs, benchmark, overlap), DOC_KEY, "left"
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """The rows that :func:`contamination_report` does not call contaminated, unchanged."""
    contaminated = (
        find_overlaps(docs, benchmark, overlap).filter("contaminated").select(DOC_KEY)
    )
    return join_findings(docs, materialize_and_count(contaminated)[0], "anti").select(
        "doc.*"
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """All rows, with each hit word and the separators after it cut from ``text``.

    A text without hits comes back as it is, null included.
    """
    text = F.col("doc.text")

    def remains(pieces: Column) -> Column:
        gaps = uncovered_spans(F.col("spans"), F.size(pieces))
        return F.transform(
            gaps, lambda gap: F.slice(pieces, gap["start"] + 1, gap["length"])
        )

    kept = F.flatten(
        let(extract_words(text, f"{TOKEN_PATTERN}[{_SEPARATORS}]*"), remains)
    )
    cut = F.concat(
        F.regexp_extract(text, rf"\A[{_SEPARATORS}]*", 0), F.array_join(kept, "")
    )
    spans = find_overlaps(docs, benchmark, overlap).select(*DOC_KEY, "spans")
    changes = {"text": F.when(F.isnull("spans"), text).otherwise(cut)}
    return apply_document_updates(join_findings(docs, spans, "left"), changes)
