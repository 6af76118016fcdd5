"""Test parsing of publisher strings and identifiers. Input strings are synthetic."""

import random
from collections import Counter

import pytest

from colophon import schemas
from colophon.operators import audits, cleaning
from colophon.queries import dump
from tests import brute_force
from tests.helpers import to_multiset, make_df, read_stored_rows

CASES = {
    "Acme [omid:ra/1 crossref:78]": ("Acme", "ra/1", "78"),
    "Acme [crossref:1 crossref:2 omid:ra/1]": ("Acme", "ra/1", "1; 2"),
    "Acme [omid:ra/1]; Other [omid:ra/2]": ("Acme", "ra/1", None),
    "Acme": ("Acme", None, None),
    "[omid:ra/1]": ("", "ra/1", None),
    "": ("", None, None),
    "Smith; Sons [omid:ra/3]": ("Smith", None, None),
    "A [omid:ra/1] B [crossref:9]": ("A  B [crossref:9", "ra/1", None),
    "A [omid:ra/1]\n$1\\ [x:y]z": ("A \n$1\\ [x:y]z", "ra/1", None),
    "[s.n.] [omid:ra/4]": ("s.n.", "ra/4", None),
    "Acme [crossref:1,2]": ("Acme", None, "1,2"),
    "Acme [схема:1 omid:ra/7]": ("Acme", "ra/7", None),
    "J\xfclich [omid:ra/5]": ("Ju\N{COMBINING DIAERESIS}lich", "ra/5", None),
    "ＡＢＣ": ("ABC", None, None),
    "Acme\N{NO-BREAK SPACE}[omid:ra/6]": ("Acme ", "ra/6", None),
    None: (None, None, None),
}


def parse(spark, publishers):
    raw_df = make_df(
        spark, [(publisher,) for publisher in publishers], "publisher string"
    )
    return {
        row[0]: tuple(row[1:]) for row in cleaning.parse_publishers(raw_df).collect()
    }


def test_parses_example_publishers(spark):
    assert parse(spark, CASES) == CASES


def test_parser_matches_reference_on_random_strings(spark):
    rng = random.Random(1)
    tokens = [
        "[",
        "]",
        "omid:",
        "crossref:",
        "; ",
        ";",
        " ",
        "\n",
        "\xa0",
        "a",
        "é",
        "ﬁ",
        "한",
        "7",
    ]
    publishers = {
        "".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000)
    }
    publishers.add("é" * 100_000 + " [omid:ra/1]")
    expected = {
        publisher: brute_force.parse_publisher(publisher) for publisher in publishers
    }

    assert parse(spark, publishers) == expected


def test_entry_id_is_first_non_empty_omid(spark):
    cases = {
        "doi:1 omid:br/1 omid:br/2": "br/1",
        "omid: omid:br/3": "br/3",
        "omid:br/4\N{EM SPACE}doi:1": "br/4",
        "doi:1": None,
        None: None,
    }
    records_df = make_df(
        spark, [(raw_id, "x") for raw_id in cases], "id string, publisher string"
    )

    assert (
        dict(cleaning.extract_entry_ids(records_df, "id").drop("publisher").collect())
        == cases
    )


def test_flags_non_latin_names(spark):
    expected = {
        "出版": (True, False, True),
        "a\U00020000": (True, False, True),
        "Наука Press": (False, True, True),
        "สำนัก": (False, False, False),
        "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}": (False, False, False),
        "": (False, False, False),
    }
    names_df = make_df(spark, [(name,) for name in expected], "literal string")

    assert {
        row[0]: row[1:] for row in cleaning.flag_non_latin_names(names_df).collect()
    } == expected


def test_deduplicate_names_keeps_ids_from_single_row(spark):
    rows = [
        (None, "A", "ra/0", "0"),
        ("br/1", "A", "ra/9", None),
        ("br/2", "A", "ra/1", "1"),
    ]

    assert to_multiset(
        cleaning.deduplicate_names(make_df(spark, rows, schemas.PUBLISHERS))
    ) == {rows[1]: 1}


@pytest.mark.parametrize("catalogue", ["large_sample_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, catalogue):
    data_dir = request.getfixturevalue(catalogue)
    groups = {(True, None): []}
    for row in read_stored_rows(data_dir, "dump_records"):
        has_publisher = row["publisher"] is not None
        parsed = (
            brute_force.parse_publisher(row["publisher"])[:2]
            if has_publisher
            else (None, None)
        )
        for group_key in ((True, None), (False, row["resource_type"])):
            groups.setdefault(group_key, []).append(
                (brute_force.entry_id(row["id"]), *parsed)
            )

    profile = {
        row[:2]: row[2:]
        for row in dump.approx_distinct_profile(spark, data_dir).collect()
    }

    assert profile.keys() == groups.keys()
    for group_key, rows in groups.items():
        exact_counts = tuple(len({row[i] for row in rows} - {None}) for i in range(3))
        assert profile[group_key][0] == len(rows)
        assert profile[group_key][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_frequent_names_are_counted_exactly(spark, large_sample_dir, share):
    publishers = [
        row["publisher"] for row in read_stored_rows(large_sample_dir, "dump_records")
    ]
    exact_counts = Counter(
        brute_force.parse_publisher(publisher)[0]
        for publisher in publishers
        if publisher is not None
    )
    min_count = share * exact_counts.total()

    raw_df = dump.raw_table(spark, large_sample_dir).repartition(9)
    actual = dict(audits.find_frequent_names(raw_df, share).collect())

    assert actual == {
        name: count for name, count in exact_counts.items() if count >= min_count
    }
