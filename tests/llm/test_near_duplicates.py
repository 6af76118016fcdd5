"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from colophon.llm import linking, queries
from colophon.llm.hashing import ShingleSets
from colophon.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from colophon.llm.staging import staging
from tests.helpers import to_multiset, make_df, read_stored_rows
from tests.llm.corpora import (
    TextGenerator,
    connected_components,
    make_documents_df,
    shingles,
    run_duckdb_query,
    texts_by_id,
)


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [shingles(text) for _, text in rows]
    return Counter(
        (doc_id, len(shingle_set), rows[root][0], doc_id == rows[root][0])
        for (doc_id, _), shingle_set, root in zip(
            rows, shingle_sets, connected_components(shingle_sets)
        )
    )


@given(
    st.lists(
        st.none() | st.text("aAbÉé \n\t\x00\x1c\xa0", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_hashing_preserves_shingle_overlap_and_equality(texts):
    shingle_sets = ShingleSets.of_texts(
        pa.array(["skipped", *texts], pa.string())[1:], 2
    )
    hashed = [set(values) for values in shingle_sets.smallest(100).to_pylist()]
    unhashed = [shingles(text, 2) for text in texts]
    digests = shingle_sets.digests().to_pylist()

    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]
    assert [a == b for a in digests for b in digests] == [
        a == b for a in unhashed for b in unhashed
    ]


def test_sample_corpus_matches_brute_force_and_sql(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]

    actual = to_multiset(queries.near_duplicate_groups(spark, sample_dir))

    assert actual == expected_groups(rows)
    assert actual == run_duckdb_query(
        queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir, "documents"
    )


def test_handles_variants_transitive_matches_boilerplate_and_edge_cases(
    spark, many_tasks
):
    generator = TextGenerator()
    original, boilerplate, chain, long_text = (
        generator.text(count) for count in (150, 60, 200, 60_000)
    )
    texts = [generator.edited(original, 2 + n % 3) for n in range(120)]
    texts += [f"{generator.text(n)} {boilerplate}" for n in range(1, 60)]
    texts += [chain := generator.edited(chain, 4) for _ in range(30)]
    threshold_words = generator.words(104)
    texts += [" ".join(threshold_words[:count]) for count in (104, 79)]
    texts += [" ".join(threshold_words[:count][::-1]) for count in (104, 78)]
    texts += [long_text, generator.edited(long_text, 1000), *[generator.text(30)] * 100]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        "la " * 9,
        "la " * 5,
    ]
    rows = list(enumerate(texts))
    rows += [
        rows[0],
        (1, generator.text(20)),
        (None, original),
        (None, generator.text(9)),
        (-5, "É"),
    ]

    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == expected_groups(rows)


def test_tiling_a_skewed_bucket_preserves_clusters(spark, many_tasks):
    generator = TextGenerator(1)
    originals = [generator.text(150) for _ in range(3)]
    texts = [generator.edited(originals[n % 3], 2 + n % 2) for n in range(90)]
    items_df = make_df(spark, list(enumerate(texts)), "item long, text string")
    postings_df = items_df.select(
        "item", F.lit(7).alias("bucket"), F.lit(0).alias("typicality")
    )

    with staging(spark) as stage:
        shingle_sets_df = stage(linking.build_shingle_sets(items_df, 5))
        cluster_by_item = dict(
            linking.cluster_similar_items(
                postings_df, shingle_sets_df, 0.75, stage, block_items=8
            ).collect()
        )

    labels = [cluster_by_item[item] for item in range(len(texts))]
    assert [labels.index(label) for label in labels] == connected_components(
        list(map(shingles, texts))
    )


def test_deduplication_keeps_one_row_per_group(spark):
    generator = TextGenerator()
    text = generator.text(200)
    other_text = generator.text(50)
    rows = [
        (2, text),
        (2, text),
        (3, generator.edited(text, 1)),
        (3, other_text),
        (4, None),
        (5, ""),
    ]

    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))

    assert texts_by_id(deduplicated_df) == [
        (2, text),
        (3, other_text),
        (4, None),
        (5, ""),
    ]
