"""Tests for passage deduplication against a pure Python reference implementation."""

import re
from itertools import groupby

import pytest

from colophon.llm.passages import (
    PassageDedupConfig,
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.helpers import read_stored_rows
from tests.llm.corpora import (
    TextGenerator,
    ascii_lower,
    connected_components,
    make_documents_df,
    shingles,
    texts_by_id,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_texts(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    removal_masks = [[False] * len(text or "") for _, text in rows]
    first_doc_by_ngram, paragraphs = {}, []
    for mask, (doc_id, text) in zip(removal_masks, rows):
        words = list(WORD.finditer(ascii_lower(text)))
        for start in range(len(words) - 49):
            window = words[start : start + 50]
            if (
                first_doc_by_ngram.setdefault(tuple(word[0] for word in window), doc_id)
                != doc_id
            ):
                begin, end = window[0].start(), window[-1].end()
                mask[begin:end] = [True] * (end - begin)
        for line in re.finditer("[^\n]+", text or ""):
            if len(WORD.findall(line[0])) >= 25:
                paragraphs.append((doc_id, mask, line))
    roots = connected_components([shingles(line[0]) for *_, line in paragraphs])
    for (doc_id, mask, line), root in zip(paragraphs, roots):
        if paragraphs[root][0] != doc_id:
            mask[line.start() : line.end()] = [True] * len(line[0])

    def remove_masked_spans(text, mask):
        runs = groupby(zip(mask, text), key=lambda pair: pair[0])
        segments = [
            "".join(char for _, char in run).strip()
            for is_removed, run in runs
            if not is_removed
        ]
        return "\n".join(filter(None, segments))

    results = [
        (n, remove_masked_spans(text, mask) if any(mask) else text)
        for (n, text), mask in zip(rows, removal_masks)
    ]
    return sorted(results, key=repr)


def test_picks_most_selective_banding_that_meets_target_recall():
    bands, rows_per_band = PassageDedupConfig().banding()

    assert (bands, rows_per_band) == (13, 3) and 1 - (
        1 - 0.75**rows_per_band
    ) ** bands >= 0.999
    with pytest.raises(ValueError, match="recall"):
        PassageDedupConfig(max_hashes=2).banding()


def test_removes_duplicate_passages_and_handles_edge_cases(spark, many_tasks):
    generator = TextGenerator()
    paragraph, passage, short_passage, long_text = (
        generator.text(count) for count in (120, 50, 49, 40_000)
    )
    multiline = "\n".join(generator.text(6) for _ in range(10))
    texts = [
        f"{generator.text(30)}\n{generator.edited(paragraph, n % 3)}\nEnd."
        for n in range(40)
    ]
    texts += [
        f"{generator.text(40 + n)} {passage} {generator.text(n)}" for n in range(40)
    ]
    texts += [
        f"{generator.text(60)} {short_passage} {generator.text(60)}" for _ in range(3)
    ]
    texts += [
        f"{generator.text(9)}\n{multiline}",
        f"{multiline.replace('a', 'A')} {generator.text(9)}",
    ]
    texts += [
        f"{(intra_doc_repeat := generator.text(70))}\n{intra_doc_repeat}",
        long_text,
        f"Again: {long_text}",
        "la " * 300,
        "la " * 60,
    ]
    texts += [None, "", " \n", "Short.", "Short."]
    rows = list(enumerate(texts))
    rows += [
        rows[0],
        rows[1],
        (0, passage),
        (None, paragraph),
        (None, generator.text(80)),
    ]

    result_df = remove_repeated_passages(make_documents_df(spark, rows)).cache()

    assert texts_by_id(result_df) == expected_texts(rows)
    metrics = {
        row.doc_id: (row.n_removed_paragraphs, row.n_removed_chars)
        for row in result_df.collect()
    }
    assert metrics[3] == (1, len(f"\n{paragraph}\nEnd.")) and metrics[45] == (
        0,
        len(passage) + 1,
    )
    assert metrics[0] == metrics[82] == metrics[len(texts) - 5] == (0, 0)


def test_drops_emptied_documents_from_sample_corpus(spark, small_sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_sample_dir, "documents")
    ]
    expected = expected_texts(rows)

    result_df = drop_repeated_passages(make_documents_df(spark, rows))

    assert texts_by_id(result_df) == [row for row in expected if row[1]] != expected
