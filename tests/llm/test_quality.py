"""Tests for quality metrics against a pure Python reference, and for line rules on examples."""

import re
from collections import Counter

from pyspark.sql import functions as F

from colophon.llm import queries
from colophon.llm.quality import (
    QualityRules,
    assess_quality,
    clean_documents,
    first_failed_rule,
)
from tests.helpers import make_df, read_stored_rows
from tests.llm.corpora import TextGenerator, make_documents_df, texts_by_id, split_words

# Synthetic lines mapped to the first rule they fail, or None if they pass.
LINES = {
    "The ferry left at noon.": None,
    'She said: "Wait here!"': None,
    "It cost $5 & was worth it, by 100% of those who were asked about it.": None,
    "A finished sentence comes first. Then one breaks": None,
    "渡し船は正午に出た。": None,
    "": None,
    "Home | News | Contact us.": "navigation",
    "Shop › Garden › Tools": "navigation",
    "Read more...": "navigation",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a list of keywords without any end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today***.": "punctuation",
}


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_line_rules(spark):
    lines_df = make_df(spark, [(line,) for line in LINES], "line string")

    assert (
        dict(
            lines_df.select(
                "line", first_failed_rule(F.col("line"), QualityRules())
            ).collect()
        )
        == LINES
    )


def test_metrics_match_reference_on_edge_cases(spark):
    generator = TextGenerator()
    repeated_phrase = generator.text(15)
    long_text = generator.text(100_000)
    texts = [
        None,
        "",
        " \n \n",
        "x\nx\n x\n\n\n\t\n\t",
        "la " * 8,
        "la " * 9,
        "a\xa0b\x1cc\vd 😀<",
    ]
    texts += [
        f"{repeated_phrase} {generator.text(count)} {repeated_phrase}"
        for count in (69, 70)
    ]
    texts += [
        generator.text(19),
        generator.text(20),
        f"{long_text}\n{long_text[:5000]}",
        "One line.\n" * 20_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[7])]

    result = assess_quality(make_documents_df(spark, rows)).collect()

    assert Counter(row[:7] for row in result) == Counter(
        expected_base_metrics(*row) for row in rows
    )
    assert {row.doc_id for row in result if row.kept} == {8, 10, 11}


def test_sample_corpus_matches_reference_metrics_and_labels(spark, sample_dir):
    result = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    for row in read_stored_rows(sample_dir, "documents"):
        assert result[row["doc_id"]][:7] == expected_base_metrics(
            row["doc_id"], row["text"]
        )

    labelled_rows = [
        (result[row["doc_id"]], row["quality"])
        for row in read_stored_rows(sample_dir, "labels")
    ]
    matches = [
        row.kept == bool(quality) for row, quality in labelled_rows if row.n_words >= 20
    ]
    assert sum(matches) > 0.97 * len(matches)


def test_cleaning_removes_lines_and_then_documents(spark):
    generator = TextGenerator()
    first = generator.text(30)
    second = generator.text(30)
    menu = " | ".join(generator.words(80))
    rows = [
        (1, f"Home | News | Shop\n{first}\n\n{second}\nAll rights reserved."),
        (2, None),
    ]
    rows += [(3, f"{menu}\n{first}"), (4, f"  {second} "), (4, f"  {second} ")]

    cleaned_df = clean_documents(make_documents_df(spark, rows))

    assert texts_by_id(cleaned_df) == [(1, f"{first}\n\n{second}"), *rows[3:]]


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys):
    clean_documents(queries.read_corpus_table(spark, sample_dir, "documents")).explain()

    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
