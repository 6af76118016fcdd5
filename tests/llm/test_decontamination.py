"""Tests for benchmark decontamination against SQL and pure Python reference implementations."""

import re
from collections import Counter

import pytest

from colophon.llm import decontamination, queries
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    TextGenerator,
    ascii_lower,
    make_documents_df,
    run_duckdb_query,
    texts_by_id,
)

BENCHMARK_SCHEMA = "item_id long, text string, phrase int"


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_row(doc_id, text, items):
    words = tokens(text)
    matched_positions = set()
    matched_ids = set()
    ids_by_ngram = {}
    for item_id, item, _ in items:
        if item := tokens(item):
            for start in range(max(len(item) - 12, 1)):
                id_str = "" if item_id is None else str(item_id)
                ids_by_ngram.setdefault(tuple(item[start : start + 13]), set()).add(
                    id_str
                )
    for width in {len(ngram) for ngram in ids_by_ngram}:
        for start in range(len(words) - width + 1):
            if item_ids := ids_by_ngram.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids)),
        0 < len(words) <= 20 * len(matched_positions),
    )


def test_sample_corpus_matches_sql(spark, sample_dir):
    expected = run_duckdb_query(
        queries.BENCHMARK_CONTAMINATION_SQL, sample_dir, "documents", "benchmark"
    )

    assert to_multiset(queries.benchmark_contamination(spark, sample_dir)) == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("broadcast_windows", [10**6, 12])
def test_handles_edge_cases_with_single_or_multiple_scans(spark, broadcast_windows):
    generator = TextGenerator()
    question = generator.text(20)
    single_ngram = generator.text(13)
    items = [
        (10, question, 0),
        (9, question, 0),
        (9, question, 0),
        (2, single_ngram, 0),
        (3, None, 0),
    ]
    items += [(4, "?!", 0), (5, "Émile", 0), (None, "red, GREEN_blue", 0)]
    texts = [
        None,
        "",
        "...",
        question,
        question[: question.rindex(" ")],
        "émile",
        "ÉMILE émile",
    ]
    texts += [
        f"{single_ngram} {generator.text(count)}" for count in (247, 248, 100_000)
    ]
    texts += [
        "Red green blue red green",
        "red green",
        single_ngram.replace(" ", ",\n"),
        single_ngram[:-2],
    ]
    rows = [*enumerate(texts), (3, question), (3, single_ngram), (None, single_ngram)]
    config = decontamination.ContaminationConfig(broadcast_windows=broadcast_windows)

    report_df = decontamination.build_contamination_report(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), config
    )

    actual = Counter(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in report_df.collect()
    )
    assert actual == Counter(expected_row(*row, items) for row in rows)


def test_removes_contaminated_documents_or_spans(spark):
    generator = TextGenerator()
    question = generator.text(15)
    filler = generator.text(400)
    benchmark_df = make_df(spark, [(1, question, 0)], BENCHMARK_SCHEMA)
    rows = [
        (1, f"- Quiz: {question} Done, {question}"),
        (2, f"{question} {filler}"),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)

    assert (
        texts_by_id(decontamination.drop_contaminated(docs_df, benchmark_df))
        == rows[1:]
    )
    assert (
        texts_by_id(decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)))
        == rows
    )
    assert texts_by_id(
        decontamination.remove_benchmark_spans(docs_df, benchmark_df)
    ) == [
        (1, "- Quiz: Done, "),
        (2, filler),
        (3, None),
    ]
