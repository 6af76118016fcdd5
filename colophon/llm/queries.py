"""Predefined queries on a corpus directory, each applying one operator to a whole table.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``conversations`` (conv_id, turn, role, text).
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm import (
    decontamination,
    mixing,
    near_duplicates,
    passages,
    quality,
    urls,
    warc,
)
from colophon.llm.chat import build_speaker_examples
from colophon.llm.language_model import LanguageModel
from colophon.llm.main_text import extract_main_text
from colophon.operators.skew import skew_join
from colophon.sources.folders import join, workspace
from colophon.sources.tables import table_path, write_parquet

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-speaker examples of each conversation, using the tokenizer in ``TOKENIZER_DIR``."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return build_speaker_examples(
        turns, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make the archives seekable, and list the records read back.

    A revisit record takes its payload length and digest from the record that it refers to.
    """
    work_dir = workspace(spark, "archives")
    raw_dir = join(work_dir, "whole")
    seekable_dir = join(work_dir, "seekable")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), raw_dir)
    if (
        error_row := warc.normalise_archives(spark, raw_dir, seekable_dir)
        .dropna(subset="error")
        .first()
    ):
        raise OSError(f"{error_row.source} is damaged: {error_row.error}")

    records = warc.read_records(warc.read_index(spark, seekable_dir)).select(
        F.col("page_id").cast("long"),
        "record_type",
        F.coalesce("refers_to", "record_id").alias("response"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    records = write_parquet(records, join(work_dir, "records"))
    responses = (
        records.filter("record_type = 'response'").drop("record_type").distinct()
    )
    resolved = skew_join(
        records.select("page_id", "record_type", "response"),
        responses.withColumnRenamed("page_id", "original"),
        ["response"],
        "left",
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS last_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_page
            THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN last_page END AS refers_to
FROM payloads
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to host reputation.

    A page's URL path ends in its document id. The page counts as bad if that document is labelled
    as toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        "url", r"\A[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|\z)", 1
    ).try_cast("long")
    labelled_urls = pages.select("url", doc_id.alias("doc_id")).join(
        read_corpus_table(spark, data_dir, "labels").select(
            "doc_id", "quality", "toxic"
        ),
        "doc_id",
    )
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    return urls.classify_urls(
        pages, labelled_urls.select("url", is_bad.alias("bad")), URL_RULES
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and cleaned text."""
    return quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with a seventh of the documents held out and return every log probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = LanguageModel.fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicates.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1:i + 5], ' ')
        FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM docs
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report how much was removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a digest of the matched item ids."""
    report = decontamination.build_contamination_report(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_TOKENS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_TOKENS} AS words FROM documents),
items AS (SELECT item_id, {_TOKENS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item_id, width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
places AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM places JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sample counts for a 150% corpus mix, with sources weighted 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
