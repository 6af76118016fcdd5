"""End-to-end tests for batch jobs, including reruns after an interruption."""

import json
import logging
from collections import Counter, defaultdict

import pytest

from colophon import cli, schemas
from colophon.sources.csv_tables import read_csv, read_pairs
from colophon.sources.tables import table_path
from tests import brute_force


def check_pairs(spark, pairs, results_dir):
    """Assert that the pairs match a brute-force search within the saved clusters.

    They must also cover at least half of the groups of identically tokenized names.
    """
    labelled_rows = read_csv(
        spark, f"{results_dir}/labels", schemas.LABELLED_NAMES
    ).collect()
    blocks = defaultdict(list)
    entry_ids = {}
    expected = Counter()
    for row in labelled_rows:
        blocks[row.label].append(row.literal)
        entry_ids[row.literal] = row.entry_id
    for label, block in blocks.items():
        for name_from, (name_to, score) in brute_force.best_matches(
            block * (label >= 0), block
        ).items():
            if score >= 0.8 and name_from < name_to:
                expected[
                    name_from, score, name_to, entry_ids[name_from], entry_ids[name_to]
                ] += 1
    assert pairs == expected

    matchable_names = filter(brute_force.grams, entry_ids)
    tokens = {name: tuple(brute_force.tokenize_name(name)) for name in matchable_names}
    duplicate_keys = [
        key for key, count in Counter(tokens.values()).items() if count > 1
    ]
    assert (
        len({tokens[p[0]] for p in pairs if tokens[p[0]] == tokens[p[2]]})
        >= len(duplicate_keys) / 2
        > 0
    )


def test_cli_commands_can_be_chained(spark, sample_dir, tmp_path, capsys):
    output_dir = str(tmp_path)

    cli.main(
        [
            "match",
            table_path(sample_dir, "clustered_names"),
            output_dir,
            "--threshold",
            "0.95",
        ]
    )
    cli.main(
        ["export-pairs", f"{output_dir}/duplicates", output_dir, "--threshold", "1"]
    )
    cli.main(["query", "duplication_profile", sample_dir, output_dir])
    cli.main(["watch-precision", f"{output_dir}/inbox", output_dir, "--once"])

    assert {
        row.similarity
        for row in read_pairs(spark, f"{output_dir}/accepted_pairs").collect()
    } == {1.0}
    stdout = capsys.readouterr().out
    assert "with_crossref" in stdout and "[0.9, 1.01)" in stdout


def test_cli_option_types_match_job_parameters():
    options = cli.build_parser().parse_args(
        ["cluster", "in", "out", "--no-reduce", "--seed", "7"]
    )

    assert (options.reduce, options.seed, options.vectors) == (False, 7, None)
    assert options.selection == "eom"
