"""Tests for the end-to-end pipeline and for every query on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

import corpus_pipeline
from colophon.llm import queries
from tests.helpers import make_arrow_table
from tests.llm.corpora import TextGenerator

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def write_corpus(data_dir, **rows_by_table):
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    generator = TextGenerator()
    clean_text, unique_text, passage, question = (
        generator.text(count) for count in (200, 90, 60, 20)
    )
    original = f"{clean_text} {passage}"
    texts = [
        f"{original}\nAll rights reserved.",
        generator.edited(original, 2),
        f"{unique_text} {passage}",
    ]
    texts += [
        f"{generator.text(50)} {question}",
        " | ".join(generator.words(60)),
        None,
        "",
    ]
    docs = [(n, text, "en", None, None) for n, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path, documents=docs + docs[:1], benchmark=[(1, question)]
    )

    mix_df = corpus_pipeline.run(spark, data_dir)

    assert mix_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert sorted(
        (row.doc_id, row.text, row.n_chars, row.copy) for row in mix_df.collect()
    ) == [
        (0, original, len(original), 1),
        (2, unique_text, len(unique_text), 1),
        (2, unique_text, len(unique_text), 2),
    ]


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    all_queries = [
        queries.chat_perspectives,
        queries.archived_pages,
        queries.url_verdicts,
        queries.document_quality,
        queries.document_likelihood,
        queries.page_articles,
        queries.near_duplicate_groups,
        queries.documents_without_repeats,
        queries.benchmark_contamination,
        queries.source_mix,
        corpus_pipeline.run,
    ]

    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), data_dir).collect(), all_queries
        )

    assert list(results) == [[]] * len(all_queries)
